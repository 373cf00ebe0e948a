"""Keyed tables and change logs.

A key/value table is a DataFrame ``key STRING, value STRING`` (plus ``seq``
where the last writer matters).  A collection is the set of keys starting
with ``<ns>-``; its counter lives under ``<ns>_nextval`` as decimal text and
holds the next unused number.  A change log has ``seq, ns, key, op, value``
with ``op`` one of ``put``, ``delete``, ``append`` (no key: the next number
of the collection) and ``truncate`` (no key: empty the collection).

All operators are set-based: last-writer-wins is an aggregation keyed by
``key`` (combined map-side, so a hot key does not overload one task), and
consecutive numbering goes through ``ordered.number_rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.functions.columns import key_namespace
from pressroom.operators.joins import join_on
from pressroom.operators.ordered import DEFAULT_WIDTH, number_rows_with_totals, running_max_before

COUNTER_SUFFIX = "_nextval"
LONG_MIN = -(1 << 63)


def dedupe(df: DataFrame, col: str = "seq") -> DataFrame:
    """Keep one row per ``col``; rows sharing it are redelivered copies."""
    return df.dropDuplicates([col])


def counter_key(ns: F.Column | str) -> F.Column:
    return F.concat(F.col(ns) if isinstance(ns, str) else ns, F.lit(COUNTER_SUFFIX))


def store_counters(store: DataFrame) -> DataFrame:
    """``ns, start_val`` for every counter key of a store (0 when unparsable)."""
    return (store.filter(F.col("key").endswith(COUNTER_SUFFIX))
            .select(F.expr(f"left(key, length(key) - {len(COUNTER_SUFFIX)})").alias("ns"),
                    F.coalesce(F.expr("try_cast(value AS BIGINT)"), F.lit(0)).alias("start_val")))


def assign_keys_and_counters(appends: DataFrame, counters: DataFrame,
                             width: int = DEFAULT_WIDTH, start: int = 0) -> tuple[DataFrame, DataFrame]:
    """Give appends consecutive keys ``<ns>-<counter + k>`` and advance the counters.

    ``appends``: ``seq, ns, value`` (copies of a seq get the same key; other
    columns are carried along).  ``counters``: ``ns, start_val``; a
    collection without a counter starts at ``start``.  Returns the appends with
    ``key`` and ``number``, and ``ns, start_val, appends, next_val,
    last_seq`` for every collection with appends (from the numbering's own
    bucket summary, so without another pass over the appends).
    """
    extra = [c for c in appends.columns if c not in ("seq", "ns", "value")]
    numbered, totals = number_rows_with_totals(appends, ["ns"], "seq", "k", width)
    starts = counters
    assigned = (numbered.join(starts, "ns", "left")
                .withColumn("number", F.coalesce(F.col("start_val"), F.lit(start)) + F.col("k"))
                .select("seq", "ns",
                        F.concat(F.col("ns"), F.lit("-"), F.col("number").cast("string")).alias("key"),
                        "value", "number", *extra))
    advanced = (totals.join(starts, "ns", "left")
                .withColumn("start_val", F.coalesce(F.col("start_val"), F.lit(start)))
                .select("ns", "start_val", F.col("_rows").alias("appends"),
                        (F.col("start_val") + F.col("_rows")).alias("next_val"), F.col("_last").alias("last_seq")))
    return assigned, advanced


def assign_keys(appends: DataFrame, counters: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Appends with consecutive keys; see ``assign_keys_and_counters``."""
    return assign_keys_and_counters(appends, counters, width)[0]


def log_events(log: DataFrame, counters: DataFrame, width: int = DEFAULT_WIDTH,
               appends: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a log into keyed events, truncations and new counters.

    Redelivered rows are identical copies: last-writer-wins and maxima are
    unaffected by them and are combined map-side, so only appends, which
    are numbered, are de-duplicated; the whole log is never shuffled by
    ``seq`` just to drop copies.

    Returns ``(events, truncations, advanced)``: events are ``key, value,
    seq, op`` with appends turned into puts of their assigned keys and the
    advanced counters written as puts at their collection's last append;
    truncations are ``ns, truncate_seq`` (the last truncate of each
    collection); advanced is the output of ``advance_counters``.
    ``appends`` (``seq, ns, value``, each once) are taken instead of those in the log.
    """
    keyed = (log.filter(F.col("op").isin("put", "delete"))
             .select("key", "value", "seq", "op"))
    # Copies of an append are combined map-side before the numbering shuffle,
    # so even one seq redelivered very many times never lands in one task.
    if appends is None:
        appends = dedupe(log.filter(F.col("op") == "append").select("seq", "ns", "value"), "seq")
    numbered, advanced = assign_keys_and_counters(appends, counters, width)
    assigned = numbered.select("key", "value", "seq", F.lit("put").alias("op"))
    counter_puts = advanced.select(counter_key("ns").alias("key"),
                                   F.col("next_val").cast("string").alias("value"),
                                   F.col("last_seq").alias("seq"), F.lit("put").alias("op"))
    truncations = (log.filter(F.col("op") == "truncate")
                   .groupBy("ns").agg(F.max("seq").alias("truncate_seq")))
    return keyed.unionByName(assigned).unionByName(counter_puts), truncations, advanced


def latest_state(base: DataFrame, events: DataFrame, truncations: DataFrame) -> DataFrame:
    """Last event per key, deletes kept as tombstones: ``key, op, value, seq``.

    ``base`` rows (``key, value, seq`` and optionally ``op``, so a previous
    state with tombstones can be continued) come before every event when
    their ``seq`` is null, otherwise they compete by ``seq``.  A key whose
    last event is older than its collection's last truncation is gone: if
    the last event came before the truncation, all of them did.  So the
    truncation marks are applied after the per-key aggregation, to one row
    per key; counters are never truncated.
    """
    base_op = F.col("op") if "op" in base.columns else F.lit("put")
    rows = (base.select("key", "value", "seq", base_op.alias("op"))
            .unionByName(events.select("key", "value", "seq", "op"))
            .withColumn("_ord", F.coalesce(F.col("seq"), F.lit(LONG_MIN))))
    last = rows.groupBy("key").agg(
        F.max_by(F.struct("op", "value", "seq", "_ord"), F.col("_ord")).alias("_last"))
    marks = truncations.withColumnRenamed("ns", "_ns")
    last = (last.withColumn("_ns", key_namespace("key")).join(marks, "_ns", "left")
            .filter(F.col("truncate_seq").isNull() | (F.col("_last._ord") > F.col("truncate_seq"))))
    return last.select("key", "_last.op", "_last.value", "_last.seq")


def replay_changes(store: DataFrame, log: DataFrame, width: int = DEFAULT_WIDTH,
                   keep_values: bool = True, counters: DataFrame | None = None, appends: DataFrame | None = None) -> DataFrame:
    """The table left by applying a change log to a store: ``key, value, seq``.

    ``store``: ``key, value`` (``seq`` optional).  ``log``: ``seq, ns, key,
    op, value``; redelivered copies are dropped here.  ``seq`` of a result
    row is the log row that last set it, null for untouched store rows.
    With ``keep_values`` false only keys (and counter values) are kept.
    Appends are numbered from ``counters`` (``ns, start_val``), by default those of the store.
    A caller that has the appends apart (``seq, ns``, each once) passes them as ``appends``; those in the log are then not looked for.
    """
    counters = store_counters(store) if counters is None else counters
    seq = F.col("seq") if "seq" in store.columns else F.lit(None).cast("long")
    # Who wrote each key last is settled on narrow rows: of all values only those of counters take part.
    counter = F.when(F.col("key").endswith(COUNTER_SUFFIX), F.col("value"))
    narrow = store.select("key", counter.alias("value"), seq.alias("seq"))
    nothing = F.lit(None).cast("string")
    appends = None if appends is None else appends.select("seq", "ns", nothing.alias("value"))
    events, truncations, _ = log_events(log.withColumn("value", nothing), counters, width, appends)
    state = latest_state(narrow, events, truncations).filter(F.col("op") == "put").select("key", "value", "seq")
    return fetch_values(state, store, log) if keep_values else state


def fetch_values(state: DataFrame, store: DataFrame, log: DataFrame) -> DataFrame:
    """``state`` (``key, value, seq``) with the values it lacks: of log row ``seq``, or of the store where ``seq`` is null."""
    def source(seq: Column, key: Column) -> Column:
        return F.coalesce(F.concat(F.lit("="), seq.cast("string")), F.concat(F.lit("."), key))

    nothing = F.lit(None).cast("string")
    values = log.filter(F.col("op").isin("put", "append")).select(source(F.col("seq"), nothing).alias("_from"), F.col("value").alias("_value"))
    # Rows of an earlier replay are known by their own seq; it may be that of a counter too, which keeps its value.
    stored_seq = F.col("seq") if "seq" in store.columns else F.lit(None).cast("long")
    values = values.unionByName(store.filter(~F.col("key").endswith(COUNTER_SUFFIX)).select(
        source(stored_seq, F.col("key")).alias("_from"), F.col("value").alias("_value")))
    wanted = state.withColumn("_source", F.when(F.col("value").isNull(), source(F.col("seq"), F.col("key"))).otherwise(F.col("key")))
    found = wanted.join(values, F.col("_source") == F.col("_from"), "left")
    # Copies of a log row are removed among the winners, by the column they were joined on.
    return found.dropDuplicates(["_source"]).select("key", F.coalesce("value", "_value").alias("value"), "seq")


def truncated_entries(store: DataFrame, log: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Entries that a truncate removed and nothing has written since: ``key, value, value_seq, truncate_seq``.

    A key's last write is followed by the first truncate of its collection
    after it; the entry was lost to that truncate unless a delete named the
    key in between.  ``value_seq`` is null for entries of the store.
    """
    events, _, _ = log_events(log.withColumn("value", F.lit(None).cast("string")), store_counters(store), width)
    stored = store.select("key", F.lit(None).cast("long").alias("seq"))
    last = (stored.unionByName(events.filter(F.col("op") == "put").select("key", "seq"))
            .groupBy("key").agg(F.max("seq").alias("seq")).withColumn("ns", key_namespace("key")))
    truncates = log.filter(F.col("op") == "truncate").select("ns", "seq").distinct()
    first = truncates.groupBy("ns").agg(F.min("seq").alias("truncate_seq"))
    untouched = last.filter(F.col("seq").isNull()).join(first, "ns")
    # Read backwards, the next truncate is the last one before: the greatest of the negated positions.
    back = (last.filter(F.col("seq").isNotNull() & F.col("ns").isNotNull()).select("key", "seq", "ns", F.lit(None).cast("long").alias("_t"))
            .unionByName(truncates.select(F.lit(None).cast("string").alias("key"), "seq", "ns", (-F.col("seq")).alias("_t")))
            .withColumn("_back", -F.col("seq")))
    written = running_max_before(back, ["ns"], "_back", "_t", "_next", width).filter("key IS NOT NULL AND _next IS NOT NULL")
    wiped = untouched.select("key", "seq", "truncate_seq").unionByName(
        written.select("key", "seq", (-F.col("_next")).alias("truncate_seq")))
    deletes = log.filter((F.col("op") == "delete") & F.col("key").isNotNull()).select("key", F.col("seq").alias("_d"))
    after_write = F.col("seq").isNull() | (F.col("_d") > F.col("seq"))
    deleted = deletes.join(wiped, "key").filter(after_write & (F.col("_d") < F.col("truncate_seq"))).select("key").distinct()
    lost = wiped.join(deleted, "key", "left_anti")
    values = fetch_values(lost.select("key", F.lit(None).cast("string").alias("value"), "seq"), store.select("key", "value"), log)
    return values.join(lost.select("key", "truncate_seq"), "key").select("key", "value", F.col("seq").alias("value_seq"), "truncate_seq")


def upsert(table: DataFrame, rows: DataFrame, key: str = "key", order: str = "seq") -> DataFrame:
    """Insert or replace whole rows, the greatest ``order`` winning per key.

    Untouched table rows keep a null ``order``.
    """
    cols = [c for c in table.columns if c not in (key, order)]
    # The last write of each key is found first, so that only its columns are moved; rows that share both are copies.
    last = rows.groupBy(key).agg(F.max(order).alias(order))
    winners = join_on(rows.select(key, *cols, order), last, [key, order]).dropDuplicates([key, order])
    kept = (table.join(last.select(key), key, "left_anti")
            .select(key, *cols, F.lit(None).cast("long").alias(order)))
    return kept.unionByName(winners)


def flag_deleted(table: DataFrame, keys: DataFrame, key: str = "key") -> DataFrame:
    """Every table row with ``removed`` true when ``keys`` names it.

    Survivors are ``filter(~removed)``, removed rows ``filter(removed)``;
    unknown keys in ``keys`` produce nothing.
    """
    names = keys.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    return (table.join(names, table[key] == names["_k"], "left")
            .withColumn("removed", F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_k", "_hit"))


def delete_keys(table: DataFrame, keys: DataFrame, key: str = "key") -> tuple[DataFrame, DataFrame]:
    """``(survivors, removed rows)`` after deleting the keys named in ``keys``."""
    names = keys.select(F.col(key)).filter(F.col(key).isNotNull()).distinct()
    return table.join(names, key, "left_anti"), table.join(names, key, "left_semi")


def scan_namespace(kv: DataFrame, ns: str) -> DataFrame:
    """Entries of one collection: keys starting with ``<ns>-`` exactly."""
    return kv.filter(F.col("key").startswith(f"{ns}-"))


def count_namespaces(kv: DataFrame, namespaces: list[str]) -> DataFrame:
    """``ns, entries`` for every listed collection, 0 when it is empty."""
    spark = kv.sparkSession
    wanted = spark.createDataFrame([(n,) for n in namespaces], "ns string")
    counts = (kv.select(key_namespace("key").alias("ns"))
              .filter(F.col("ns").isin(*namespaces))
              .groupBy("ns").agg(F.count(F.lit(1)).alias("entries")))
    return (wanted.join(counts, "ns", "left")
            .select("ns", F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries")))


def reset_namespace(kv: DataFrame, ns: str, seed: DataFrame | None = None) -> DataFrame:
    """Remove every ``<ns>-`` key and, when given, load ``seed`` (key, value)."""
    kept = kv.filter(~F.col("key").startswith(f"{ns}-"))
    return kept if seed is None else kept.unionByName(seed.select(*kept.columns))


def lookup(table: DataFrame, requests: DataFrame, key: str = "key") -> DataFrame:
    """One row per request with the stored value; a miss gives nulls, ``found`` false."""
    hits = table.select(F.col(key).alias("_k"), F.col("value"), F.lit(True).alias("_f"))
    return (requests.join(hits, requests[key] == hits["_k"], "left")
            .withColumn("found", F.coalesce(F.col("_f"), F.lit(False)))
            .drop("_k", "_f"))
