"""Jobs over the key/value store image and its change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.functions.columns import json_object, key_namespace, utc_day
from pressroom.operators import catalog, keyed, profiles, quality, rollforward, snapshots
from pressroom.operators.ordered import number_rows, previous_in_group, running_max_before
from pressroom.plans.common import (
    NAMESPACES, current_version_path, publish_version, remove_run, write_run,
)
from pressroom.session import new_run_dir, work_root
from pressroom.sources import read_table


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_store")


def _log(spark: SparkSession, data_dir: str, where: Column | None = None, *columns: str) -> DataFrame:
    """The change log with redelivered copies removed.

    Copies are alike in every column, so rows are chosen by ``where`` and cut
    to ``columns`` first: the scan reads and the shuffle moves only those.
    """
    log = read_table(spark, data_dir, "kv_changes")
    log = log if where is None else log.filter(where)
    return keyed.dedupe(log.select(*columns) if columns else log, "seq")


def current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current key/value table: the store image with the whole log replayed."""
    return keyed.replay_changes(_store(spark, data_dir), read_table(spark, data_dir, "kv_changes"))


def kv_replay_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log over the store image and write the current table.

    Appends take consecutive keys from their collection counter, truncates
    empty a collection, counters end at their start plus the appends.
    """
    return write_run(spark, current_table(spark, data_dir), "kv_replay_current", "current")


def kv_truncate_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries that a delete-all wiped and nobody has written since, with the value they held.

    Also writes the restored store: the current table with these entries put back.  Later changes and counters stay.
    """
    log = read_table(spark, data_dir, "kv_changes")
    lost = write_run(spark, keyed.truncated_entries(_store(spark, data_dir), log), "kv_truncate_recovery", "recovered")
    back = lost.select("key", "value", F.col("value_seq").alias("seq"))
    write_run(spark, current_table(spark, data_dir).unionByName(back), "kv_truncate_recovery", "store")
    return lost


def store_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults of the current books and records under the form rules that direct writes bypass."""
    return catalog.entry_faults(current_table(spark, data_dir))


def user_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and value types of the current users' JSON bodies, to plan a typed user table."""
    users = keyed.scan_namespace(current_table(spark, data_dir), "user")
    fields = write_run(spark, users.select(profiles.body_fields("value").alias("fields")), "user_field_profile", "fields")
    return profiles.field_profile(fields)


def kv_push_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The puts and deletes that bring the live store from its image to the current table.

    One row per key whose text value differs; unchanged keys give none, so
    applying the rows again changes nothing.
    """
    old = _store(spark, data_dir).select("key", F.col("value").alias("_old"), F.lit(True).alias("_had"))
    new = current_table(spark, data_dir).select("key", "value", F.lit(True).alias("_has"))
    both = new.join(old, "key", "full_outer")
    same = F.col("_had") & F.col("_has") & F.col("value").eqNullSafe(F.col("_old"))
    return both.filter(~F.coalesce(same, F.lit(False))).select(
        "key", F.when(F.col("_has"), "put").otherwise("delete").alias("op"), "value")


def kv_current_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current table with one folder per collection.

    Keys outside ``user-``, ``record-`` and ``book-`` (the counters among
    them) go to ``ns=other``.  Each export is published as a new version, so
    readers never see a mix of two exports.
    """
    cur = current_table(spark, data_dir)
    ns = key_namespace("key")
    out = cur.select(F.when(ns.isin(*NAMESPACES), ns).otherwise(F.lit("other")).alias("ns"),
                     "key", "value")
    root = f"{work_root(spark)}/pressroom/kv_current_export"
    publish_version(out, root, ["ns"])
    path = current_version_path(spark, root)
    return spark.read.schema(out.schema).parquet(path).select("ns", "key", "value")


def lower_median(df: DataFrame, col: str) -> int | None:
    """The ceil(n/2)-th smallest distinct value of ``col``, computed in parallel."""
    distinct = df.select(col).filter(F.col(col).isNotNull()).distinct()
    n = distinct.count()
    if n == 0:
        return None
    ranked = number_rows(distinct.withColumn("_all", F.lit(0)), ["_all"], col, "_k")
    row = ranked.filter(F.col("_k") == (n + 1) // 2 - 1).select(col).first()
    return row[0]


def kv_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    """The key/value table just after log position ``as_of`` (default: median seq)."""
    raw = read_table(spark, data_dir, "kv_changes")
    if as_of is None:
        as_of = lower_median(raw, "seq")
    log = raw.filter(F.col("seq") <= F.lit(as_of)) if as_of is not None else raw.limit(0)
    return keyed.replay_changes(_store(spark, data_dir), log)


def key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive keys for every append; writes the advanced counters."""
    appends = _log(spark, data_dir, F.col("op") == "append", "seq", "ns", "value")
    counters = keyed.store_counters(_store(spark, data_dir))
    assigned, advanced = keyed.assign_keys_and_counters(appends, counters)
    write_run(spark, advanced, "key_assignment", "counters")
    return assigned.select("seq", "ns", "key", "value")


def counter_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each collection counter after all appends, with the numbers used."""
    appends = _log(spark, data_dir, F.col("op") == "append", "seq", "ns")
    counters = keyed.store_counters(_store(spark, data_dir))
    wanted = spark.createDataFrame([("user",), ("record",)], "ns string")
    used = appends.groupBy("ns").agg(F.count(F.lit(1)).alias("appends"))
    return (wanted.join(counters, "ns", "left").join(used, "ns", "left")
            .select("ns",
                    F.coalesce("start_val", F.lit(0)).cast("long").alias("start_val"),
                    F.coalesce("appends", F.lit(0)).cast("long").alias("appends"))
            .withColumn("next_val", F.col("start_val") + F.col("appends")))


def append_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends whose assigned key was live just before them.

    Bucketed scans over narrow rows find the event before each append on its
    key, then the last truncation of the collection before the append; if
    that came after the event, the key was not live.  Values are fetched
    afterwards, for the hits alone.
    """
    store, log = _store(spark, data_dir), read_table(spark, data_dir, "kv_changes")
    appends = _log(spark, data_dir, F.col("op") == "append", "seq", "ns", "value")
    assigned = write_run(spark, keyed.assign_keys(appends, keyed.store_counters(store)), "append_overwrites", "assigned")
    named = log.filter(F.col("op").isin("put", "delete")).select("key", "seq", "op").distinct()
    events = (store.select("key", F.lit(None).cast("long").alias("seq"), F.lit("put").alias("op"))
              .unionByName(named).unionByName(assigned.select("key", "seq", F.lit("append").alias("op")))
              .withColumn("_ord", F.coalesce("seq", F.lit(keyed.LONG_MIN))))
    prev = previous_in_group(events, ["key"], "_ord", ["seq", "op"], prefix="p_")
    hits = prev.filter((F.col("op") == "append") & F.col("p_op").isin("put", "append")).select(
        "seq", "key", key_namespace("key").alias("ns"), "p__ord", F.col("p_seq").alias("previous_seq"))
    truncates = log.filter(F.col("op") == "truncate").select("ns", "seq", F.col("seq").alias("_t")).distinct()
    both = running_max_before(hits.unionByName(truncates, allowMissingColumns=True), ["ns"], "seq", "_t", "_cut")
    live = both.filter(F.col("key").isNotNull() & (F.col("_cut").isNull() | (F.col("_cut") < F.col("p__ord"))))
    live = write_run(spark, live.select("seq", "key", "previous_seq"), "append_overwrites", "live")
    puts = log.filter(F.col("op") == "put").select(F.col("seq").alias("previous_seq"), "value")
    values = puts.unionByName(assigned.select(F.col("seq").alias("previous_seq"), "value"))
    from_log = keyed.dedupe(live.join(values, "previous_seq"), "seq")
    from_store = live.filter(F.col("previous_seq").isNull()).join(store.select("key", "value"), "key")
    return from_log.unionByName(from_store).select("seq", "key", "previous_seq", F.col("value").alias("previous_value"))


def namespace_scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current ``user-`` entry with its opaque value."""
    return keyed.scan_namespace(current_table(spark, data_dir), "user").select("key", "value")


def namespace_scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current ``record-`` entry with its text."""
    return keyed.scan_namespace(current_table(spark, data_dir), "record").select("key", "value")


def namespace_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current entries per collection, 0 for an empty one (a keys-only replay)."""
    keys = keyed.replay_changes(_store(spark, data_dir), read_table(spark, data_dir, "kv_changes"),
                                keep_values=False)
    return keyed.count_namespaces(keys, NAMESPACES)


def kv_lookup_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored entry of every book id named in the form posts; a miss gives nulls."""
    ids = (read_table(spark, data_dir, "book_edits").select("book_id").distinct()
           .withColumn("key", F.concat(F.lit("book-"), F.col("book_id"))))
    # Only book entries can match, so the prefix filter goes to the store scan.
    books = keyed.scan_namespace(_store(spark, data_dir), "book")
    return keyed.lookup(books, ids, "key").select("book_id", "key", "found", "value")


def kv_upsert_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the explicit puts of the log into the store image and write it."""
    store = _store(spark, data_dir).withColumn("seq", F.lit(None).cast("long"))
    puts = read_table(spark, data_dir, "kv_changes").filter(F.col("op") == "put").select("key", "value", "seq")
    return write_run(spark, keyed.upsert(store, puts, "key", "seq"), "kv_upsert_puts", "store")


def kv_delete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every key named by a log delete; write survivors and removed rows.

    The written table is partitioned by ``removed``: ``removed=false`` is the
    surviving store, ``removed=true`` the rows that went.
    """
    deletes = (read_table(spark, data_dir, "kv_changes")
               .filter((F.col("op") == "delete") & F.col("key").isNotNull()).select("key"))
    flagged = keyed.flag_deleted(_store(spark, data_dir), deletes)
    return write_run(spark, flagged.select("key", "value", "removed"), "kv_delete_keys",
                     "store", ["removed"])


def namespace_reset_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty the record collection; users, books and counters stay."""
    return write_run(spark, keyed.reset_namespace(_store(spark, data_dir), "record"),
                     "namespace_reset_records", "store")


def kv_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key named in the log: op counts, first and last change."""
    log = _log(spark, data_dir, F.col("key").isNotNull())
    return (log.groupBy("key").agg(
        F.count(F.when(F.col("op") == "put", 1)).alias("puts"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("deletes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max_by("op", "seq").alias("last_op"),
        F.min_by("ts", "seq").alias("first_ts"),
        F.max_by("ts", "seq").alias("last_ts")))


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check record writes: the data must not be empty; invalid ones are quarantined."""
    rows = _log(spark, data_dir, (F.col("ns") == "record") & F.col("op").isin("put", "append"))
    checked = quality.check(rows.select("seq", "op", "value"), quality.record_rules("value"))
    run = write_run(spark, checked, "record_validation", "checked", ["valid"])
    return run.select("seq", "op", "valid", "errors")


LATE_MICROS = 3_600_000_000


def late_change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose client time is over an hour behind earlier arrivals."""
    log = _log(spark, data_dir, None, "seq", "ns", "key", "ts")
    with_prior = running_max_before(log, [], "seq", "ts", "prior_max_ts")
    lag = F.unix_micros("prior_max_ts") - F.unix_micros("ts")
    return (with_prior.filter(lag > LATE_MICROS)
            .select("seq", "ns", "key", "ts", "prior_max_ts",
                    F.floor(lag / 1_000_000).cast("long").alias("lag_seconds")))


def log_redelivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once in each arrival-ordered log."""
    parts = []
    for table, col in [("kv_changes", "seq"), ("book_edits", "seq"),
                       ("topic_log", "seq"), ("chat_inbox", "msg_seq")]:
        per = read_table(spark, data_dir, table).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per.agg(
            F.sum("n").cast("long").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_seq"),
            F.count(F.when(F.col("n") > 1, 1)).alias("repeated_seq"))
            .select(F.lit(table).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
                      "distinct_seq", "repeated_seq",
                      (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_seq")).alias("extra_rows"))


def change_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations per UTC day of client time, collection and kind."""
    log = _log(spark, data_dir).withColumn("day", utc_day("ts"))
    return log.groupBy("day", "ns", "op").agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("key").alias("keys"))


def key_change_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most changed keys, ties by key in code point order."""
    counts = (_log(spark, data_dir, F.col("key").isNotNull())
              .groupBy("key").agg(F.count(F.lit(1)).alias("changes")))
    w = Window.orderBy(F.col("changes").desc(), F.col("key").asc())
    top = counts.orderBy(F.col("changes").desc(), F.col("key").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "key", "changes")


def distinct_keys_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per collection and day, and per collection overall."""
    log = (read_table(spark, data_dir, "kv_changes").filter(F.col("key").isNotNull())
           .select("ns", "key", utc_day("ts").alias("day")))
    per_day = log.groupBy("ns", "day").agg(F.approx_count_distinct("key", rsd).alias("keys_est"))
    overall = log.groupBy("ns").agg(F.approx_count_distinct("key", rsd).alias("keys_est"))
    return per_day.unionByName(overall.withColumn("day", F.lit(None).cast("date")))\
        .select("ns", "day", F.col("keys_est").cast("long"))


def hot_key_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each collection's log rows taken by its busiest key."""
    per_key = (_log(spark, data_dir, F.col("key").isNotNull())
               .groupBy("ns", "key").agg(F.count(F.lit(1)).alias("n")))
    # The least (-rows, key) is the busiest key, ties going to the least key.
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("key").alias("key")))
    top = per_key.groupBy("ns").agg(F.sum("n").alias("rows"), best.alias("best"))
    return top.select("ns", F.col("rows").cast("long").alias("rows"),
                      F.col("best.key").alias("top_key"),
                      (-F.col("best.neg")).cast("long").alias("top_rows"),
                      (-F.col("best.neg") / F.col("rows")).alias("share"))


def user_body_json_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: user writes, JSON object bodies, empty and long values."""
    rows = (_log(spark, data_dir, (F.col("ns") == "user") & F.col("op").isin("put", "append"))
            .withColumn("day", utc_day("ts")))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count(json_object("value")).alias("json_objects"),
        F.count(F.when(F.col("value") == "", 1)).alias("empty"),
        F.count(F.when(F.char_length("value") > 1000, 1)).alias("long_values"))


def rollforward_kv(spark: SparkSession, store: DataFrame, log: DataFrame, root: str) -> None:
    """Write one snapshot of the key/value table per day under ``root``.

    When ``root`` already holds snapshots, the run goes on after the last log
    row applied.  Further rows of the last written day complete its snapshot.
    """
    days = rollforward.arrival_days(keyed.dedupe(log, "seq"), "ts")
    last = snapshots.last_applied(spark, root, "key", "seq")
    if last is None:
        base = store.select("key", "value", F.lit(None).cast("long").alias("seq"))
    else:
        # Written again, so that the snapshot can be replaced while it is read.
        base = write_run(spark, snapshots.read_snapshot(spark, root, last[0], "key").select("key", "value", "seq"),
                         "kv_daily_rollforward", "base")
        days = days.filter(F.col("seq") > F.lit(last[1]))
    days = days.cache()
    versions = write_run(spark, rollforward.kv_versions(base, days), "kv_daily_rollforward", "versions")
    snapshots.write_snapshots(versions, days, root, "key", "seq")
    remove_run(versions)
    days.unpersist()


def kv_daily_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the key/value table forward a day at a time; entries per day and collection."""
    root = f"{new_run_dir(spark, 'kv_daily_rollforward')}/snapshots"
    rollforward_kv(spark, _store(spark, data_dir), read_table(spark, data_dir, "kv_changes"), root)
    snaps = spark.read.parquet(root)
    ns = key_namespace("key")
    counts = (snaps.filter(ns.isin(*NAMESPACES)).groupBy("day", ns.alias("ns"))
              .agg(F.count(F.lit(1)).alias("entries")))
    grid = snaps.select("day").distinct().select("day", F.explode(F.array(*[F.lit(n) for n in NAMESPACES])).alias("ns"))
    return (grid.join(counts, ["day", "ns"], "left")
            .select("day", "ns", F.coalesce("entries", F.lit(0)).cast("long").alias("entries")))


# A key number as appends write it: decimal without leading zeros.
CANONICAL_NUMBER = r"^(0|[1-9][0-9]*)\z"


def append_collision_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current keys that a future append of their collection will overwrite.

    Appends take ``<ns>-<counter>`` and count up, so every current key of
    the collection written in that form at or above the counter will be
    overwritten by a later append (``user-0123`` never will: appends write no
    leading zeros).  One row per collection with a counter after the log:
    the counter, how many keys are at risk and the nearest one.
    """
    cur = keyed.replay_changes(_store(spark, data_dir), read_table(spark, data_dir, "kv_changes"),
                               keep_values=False)
    counters = (cur.filter(F.col("key").endswith(keyed.COUNTER_SUFFIX))
                .select(F.expr(f"left(key, length(key) - {len(keyed.COUNTER_SUFFIX)})").alias("ns"),
                        F.expr("try_cast(value AS BIGINT)").alias("next_val")))
    ns = key_namespace("key")
    suffix = F.expr("substring(key, length(substring_index(key, '-', 1)) + 2)")
    numbered = (cur.select(ns.alias("ns"), suffix.alias("_n"))
                .filter(F.col("_n").rlike(CANONICAL_NUMBER))
                .select("ns", F.expr("try_cast(_n AS BIGINT)").alias("number")))
    at_risk = (numbered.join(counters, "ns")
               .filter(F.col("number") >= F.col("next_val"))
               .groupBy("ns").agg(F.count(F.lit(1)).alias("keys_at_risk"), F.min("number").alias("nearest")))
    return (counters.join(at_risk, "ns", "left")
            .select("ns", "next_val", F.coalesce("keys_at_risk", F.lit(0)).alias("keys_at_risk"),
                    F.col("nearest").alias("nearest_at_risk")))
