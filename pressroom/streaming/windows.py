"""Event-time window counts that never drop late rows.

Spark's watermark drops rows older than the watermark and never closes the
last windows when input stops.  These jobs keep the open windows as
versioned state instead (see ``BatchTables``): a micro-batch adds its
counts to the open windows, and a window is emitted once the greatest
event time seen has passed its end by ``allowed_lateness``.  A row that
arrives for an already emitted window is emitted again as an increment,
so nothing is lost; ``read_windows`` adds increments up.  ``flush`` emits
what is still open once the input has ended.  Distinct counts are emitted
as the distinct values themselves and counted when read, so increments of
a window never count one value twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pressroom.functions.columns import utc_day, utc_hour
from pressroom.streaming.common import BatchTables, read_landing


@dataclass
class WindowSpec:
    """What to count: window start, grouping columns, counters and one distinct count."""
    table: str
    dedupe_on: str
    time_col: str
    window: str                      # 'hour' or 'day'
    keys: list[str]
    counts: dict[str, Column] = field(default_factory=dict)
    distinct_name: str | None = None
    distinct_col: Column | None = None

    def start_of(self) -> Column:
        return utc_hour(self.time_col) if self.window == "hour" else utc_day(self.time_col)

    def length_micros(self) -> int:
        return 3_600_000_000 if self.window == "hour" else 86_400_000_000


def _end_micros(spec: WindowSpec) -> Column:
    start = F.unix_micros(F.col("window_start").cast("timestamp"))
    return start + F.lit(spec.length_micros())


def start_window_counts(spark: SparkSession, spec: WindowSpec, landing_dir: str, output_root: str,
                        checkpoint: str, allowed_lateness_hours: int = 24 * 7,
                        files_per_batch: int | None = 1) -> StreamingQuery:
    rows = read_landing(spark, spec.table, landing_dir, files_per_batch).dropDuplicates([spec.dedupe_on])
    tables = BatchTables(output_root)
    lateness = allowed_lateness_hours * 3_600_000_000
    count_cols = list(spec.counts)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.persist()  # read for the counts, the clock and the names
        keyed = batch.withColumn("window_start", spec.start_of())
        part = keyed.groupBy("window_start", *spec.keys).agg(
            *[F.count(F.when(cond, 1)).alias(n) for n, cond in spec.counts.items()])
        clock = batch.agg(F.max(F.unix_micros(spec.time_col)).alias("t")).first()["t"]
        prev = tables.latest(session, before=batch_id)
        if prev is not None:
            part = part.unionByName(tables.read(session, "open", prev, part.schema))
            old_clock = tables.read(session, "clock", prev, "t bigint").first()["t"]
            clock = old_clock if clock is None else max(clock, old_clock or clock)
        opened = part.groupBy("window_start", *spec.keys).agg(*[F.sum(c).alias(c) for c in count_cols])
        names = None
        if spec.distinct_col is not None:
            names = keyed.select("window_start", *spec.keys, spec.distinct_col.alias("_d")).filter("_d IS NOT NULL")
            if prev is not None:
                names = names.unionByName(tables.read(session, "names", prev, names.schema))
            names = names.distinct()
        final = F.lit(clock is not None) & (_end_micros(spec) + F.lit(lateness) <= F.lit(clock or 0))
        opened = opened.withColumn("_final", final).cache()
        emitted = opened.filter("_final").drop("_final")
        if names is not None:
            names = names.withColumn("_final", final).cache()
            tables.write(names.filter("_final").drop("_final"), "emitted_names", batch_id)
            tables.write(names.filter(~F.col("_final")).drop("_final"), "names", batch_id)
            names.unpersist()
        tables.write(emitted, "emitted", batch_id)
        tables.write(opened.filter(~F.col("_final")).drop("_final"), "open", batch_id)
        tables.write(session.createDataFrame([(clock,)], "t bigint"), "clock", batch_id)
        tables.commit(session, batch_id)
        opened.unpersist()
        batch.unpersist()

    return (rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def flush(spark: SparkSession, spec: WindowSpec, output_root: str) -> None:
    """Emit every window still open, once the input has ended."""
    tables = BatchTables(output_root)
    latest = tables.latest(spark)
    if latest is None:
        return
    opened = spark.read.parquet(tables.path("open", latest))
    flush_id = latest + 1
    tables.write(opened, "emitted", flush_id)
    tables.write(opened.limit(0), "open", flush_id)
    if spec.distinct_col is not None:
        names = spark.read.parquet(tables.path("names", latest))
        tables.write(names, "emitted_names", flush_id)
        tables.write(names.limit(0), "names", flush_id)
    tables.write(spark.read.parquet(tables.path("clock", latest)), "clock", flush_id)
    tables.commit(spark, flush_id)


def read_windows(spark: SparkSession, spec: WindowSpec, output_root: str) -> DataFrame:
    """Emitted window counts, increments of a window added up."""
    tables = BatchTables(output_root)
    commits = tables.committed(spark)
    if commits is None:
        return None
    ok = commits.select(F.col("batch_id").alias("_batch")).distinct()

    def committed(name: str) -> DataFrame:
        rows = spark.read.parquet(f"{output_root.rstrip('/')}/{name}").withColumn("_batch", F.col("batch").cast("long"))
        return rows.join(ok, "_batch", "left_semi")

    keys = ["window_start", *spec.keys]
    out = committed("emitted").groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in spec.counts])
    if spec.distinct_name:
        names = committed("emitted_names").groupBy(*keys).agg(F.countDistinct("_d").alias(spec.distinct_name))
        out = (out.join(names, keys, "left")
               .withColumn(spec.distinct_name, F.coalesce(spec.distinct_name, F.lit(0)).cast("long")))
    return out


def change_volume_spec() -> WindowSpec:
    """Change-log operations per UTC hour of client time and collection."""
    op = F.col("op")
    return WindowSpec("kv_changes", "seq", "ts", "hour", ["ns"], {
        "changes": F.lit(True), "puts": op == "put", "deletes": op == "delete",
        "appends": op == "append", "truncates": op == "truncate"})


def comment_activity_spec() -> WindowSpec:
    """Topic-log activity per UTC day and topic, with distinct comment authors."""
    kind = F.col("kind")
    return WindowSpec("topic_log", "seq", "ts", "day", ["topic"], {
        "publishes": kind == "publish", "subscribes": kind == "subscribe", "leaves": kind == "leave"},
        distinct_name="authors",
        distinct_col=F.when(kind == "publish", F.col("payload.name")))
