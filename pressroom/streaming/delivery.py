"""Live delivery streams: comments to topic subscribers, socket broadcast.

The order of the log alone (``seq``) decides who was live when a message
came, whatever order its rows arrive in.  Who was live at a message depends
only on rows before it, so a batch can change deliveries only from the
smallest ``seq`` it brings to a topic on.  The connections live at a point of
the log are kept as state, so no batch starts from the beginning.  Each
micro-batch

1. notes, per topic, the first ``seq`` it touches (its cut) and the last one known,
2. takes the live connections saved nearest before the cut, and the topic's rows after
   that point: just its own, unless it brings rows older than some that came before,
3. writes the deliveries of every message of the topic from the cut on, with the
   same spans and interval join as the batch jobs, and the spans, whose open ones are
   the live connections at the last ``seq`` known.

A reader takes a delivery unless a later batch has a cut at or before it.  When
a log arrives in order, cuts lie behind all earlier messages and each batch
delivers its own; when an older row arrives, deliveries it makes due appear and
those it rules out are gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pressroom.operators import delivery
from pressroom.operators.keyed import LONG_MIN
from pressroom.streaming.common import BatchTables, read_landing

COMMENT_EVENT = "commentPostedEvent"
COMMENT_OUT = ("seq bigint, topic string, subscriber_id string, message string, date string, "
               "name string, event string")
SOCKET_OUT = "seq bigint, session_id string, text string"

# The kept log of either stream: a message's payload is empty on control rows.
_LOG = "seq bigint, topic string, kind string, connection string, payload struct<message:string,date:string,name:string>"
_DELIVERIES = "seq bigint, topic string, connection string, payload struct<message:string,date:string,name:string>"
# What a batch did to a topic: its cut, the last seq known after it, and the saved spans it started from.
_MARKS = "topic string, cut bigint, last bigint, from_batch bigint, from_seq bigint, reread boolean"
_SPANS = "topic string, connection string, start_seq bigint, end_seq bigint"


def _start(events: DataFrame, output_root: str, checkpoint: str, opens: list[str], closes: list[str]) -> StreamingQuery:
    """Deliver the messages of ``events`` (columns of ``_LOG``; other kinds than opens and closes are messages)."""
    tables, by = BatchTables(output_root), ["topic", "connection"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tables.write(batch, "log", batch_id)
        log = tables.read(session, "log", batch_id, batch.schema)
        # A retried batch sees only the batches before it, whatever it wrote the first time.
        tables.write(_marks(log, tables.read_all(session, "marks", _schema(session, _MARKS), before=batch_id, with_batch=True)),
                     "marks", batch_id)
        marks = tables.read(session, "marks", batch_id, _schema(session, _MARKS))
        saved = tables.read_all(session, "spans", _schema(session, _SPANS), before=batch_id, with_batch=True).filter("end_seq IS NULL")
        live = saved.join(marks.select("topic", F.col("from_batch").alias("_batch")), ["topic", "_batch"])
        controls = live.select(*by, F.col("start_seq").alias("seq"), F.lit(opens[0]).alias("kind"))
        first = marks.filter("reread").agg(F.min(F.coalesce("from_seq", F.lit(LONG_MIN)))).first()[0]
        if first is not None:
            older = tables.read_all(session, "log", batch.schema, before=batch_id).filter(F.col("seq") > first)
            since = marks.filter("reread").select("topic", "from_seq")
            log = log.unionByName(older.join(since, "topic").filter("from_seq IS NULL OR seq > from_seq").drop("from_seq"))
        controls = controls.unionByName(log.filter(F.col("kind").isin(*opens, *closes)).select(*by, "seq", "kind"))
        tables.write(delivery.spans(delivery.annotate_controls(controls, by, opens, closes), by), "spans", batch_id)
        spans = tables.read(session, "spans", batch_id, _schema(session, _SPANS))
        messages = log.filter(~F.col("kind").isin(*opens, *closes)).join(marks.select("topic", "cut"), "topic").filter("seq >= cut")
        due = delivery.fan_out(messages.select("seq", "topic", "payload"), spans, ["topic"])
        tables.write(due.select("seq", "topic", "connection", "payload"), "deliveries", batch_id)
        tables.commit(session, batch_id)

    return (events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def _until(marks: DataFrame) -> DataFrame:
    """``marks`` with ``until``: the smallest cut of a later batch; what a batch wrote holds before it."""
    later = Window.partitionBy("topic").orderBy(F.desc("_batch")).rowsBetween(Window.unboundedPreceding, -1)
    return marks.withColumn("until", F.min("cut").over(later))


def _marks(log: DataFrame, earlier: DataFrame) -> DataFrame:
    """The marks of a batch with these rows, after the marks of the batches before it."""
    touched = log.groupBy("topic").agg(F.min("seq").alias("cut"), F.max("seq").alias("high"))
    known = _until(earlier).select(F.col("topic").alias("_topic"), "last", "_batch", "until")
    usable = (F.col("last") < F.col("cut")) & (F.col("until").isNull() | (F.col("last") < F.col("until")))
    return touched.join(known, F.col("topic") == F.col("_topic"), "left").groupBy("topic", "cut", "high").agg(
        F.max("last").alias("known"), F.max(F.when(usable, F.col("last"))).alias("from_seq"),
        F.max_by("_batch", F.when(usable, F.col("last"))).alias("from_batch")).select(
        "topic", "cut", F.greatest("high", "known").alias("last"), "from_batch", "from_seq",
        F.coalesce(F.col("known") > F.col("cut"), F.lit(False)).alias("reread"))


def _current(spark: SparkSession, output_root: str) -> DataFrame:
    """Deliveries that no later batch has replaced."""
    tables = BatchTables(output_root)
    made = tables.read_all(spark, "deliveries", _schema(spark, _DELIVERIES), with_batch=True)
    marks = _until(tables.read_all(spark, "marks", _schema(spark, _MARKS), with_batch=True))
    valid = marks.select("topic", "_batch", "until")
    return made.join(valid, ["topic", "_batch"]).filter(F.col("until").isNull() | (F.col("seq") < F.col("until")))


def _events(log: DataFrame, topic: Column, connection: str, payload: Column) -> DataFrame:
    return log.select("seq", topic.alias("topic"), "kind", F.col(connection).alias("connection"), payload.alias("payload"))


def start_comment_fan_out(spark: SparkSession, landing_dir: str, output_root: str, checkpoint: str,
                          files_per_batch: int | None = 1) -> StreamingQuery:
    """Deliver each published comment to the connections live on its topic."""
    log = read_landing(spark, "topic_log", landing_dir, files_per_batch).dropDuplicates(["seq"])
    log = log.filter(F.col("kind").isin("subscribe", "leave", "publish"))
    return _start(_events(log, F.col("topic"), "subscriber_id", F.col("payload")), output_root, checkpoint, ["subscribe"], ["leave"])


def read_comment_deliveries(spark: SparkSession, output_root: str) -> DataFrame:
    """The comment deliveries due by all rows read so far."""
    return _current(spark, output_root).select("seq", "topic", F.col("connection").alias("subscriber_id"), "payload.*",
                                               F.lit(COMMENT_EVENT).alias("event"))


def start_socket_broadcast(spark: SparkSession, landing_dir: str, output_root: str, checkpoint: str,
                           files_per_batch: int | None = 1) -> StreamingQuery:
    """Send each peer message to every session open at that moment."""
    log = read_landing(spark, "socket_log", landing_dir, files_per_batch).dropDuplicates(["seq"])
    log = log.filter(F.col("kind").isin("open", "close", "error", "message"))
    text = F.struct(F.col("text").alias("message"), F.lit(None).cast("string").alias("date"), F.lit(None).cast("string").alias("name"))
    return _start(_events(log, F.lit("socket"), "session_id", text), output_root, checkpoint, ["open"], ["close", "error"])


def read_socket_deliveries(spark: SparkSession, output_root: str) -> DataFrame:
    """The socket deliveries due by all rows read so far."""
    return _current(spark, output_root).select("seq", F.col("connection").alias("session_id"), F.col("payload.message").alias("text"))
