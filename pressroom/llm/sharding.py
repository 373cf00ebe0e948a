"""Reproducible shuffle into shards by a permutation of global row numbers.

Rows are numbered 0 .. n-1 in the order of their key.  A keyed Feistel
network permutes these numbers; the permuted number alone gives the shard
and the slot in it, so the place of any row can be computed without moving
data, shard sizes differ by one row at most, and the same seed gives the
same shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.llm.common import read_corpus, unfold, whole_row, written

ROUNDS = 6
SHARDS = 24


def _div(x: Column, by: int) -> Column:
    """Whole-number division; ``/`` would round large numbers."""
    return F.call_function("div", x, F.lit(by))


def _network(x: Column, low: int, high: int, seed: int) -> Column:
    """One pass of the network: a permutation of 0 .. low*high-1.

    A number is split into ``x % low`` and ``x div low``; rounds in turn add
    a hash of one half to the other.
    """
    left, right = x % low, _div(x, low)
    for r in range(ROUNDS):
        if r % 2 == 0:
            left = (left + F.pmod(F.xxhash64(F.lit(seed + r), right), F.lit(low))) % low
        else:
            right = (right + F.pmod(F.xxhash64(F.lit(seed + r), left), F.lit(high))) % high
    return right * low + left


def permuted(x: Column, n: int, seed: int = 42) -> Column:
    """Where the permutation of 0 .. n-1 under ``seed`` takes ``x``.

    The network works on slightly more than ``n`` numbers.  A result outside
    is permuted again until it falls inside; the walk meets each outside
    number once at most, which bounds it.
    """
    low = math.isqrt(max(n - 1, 0)) + 1
    high = max(1, -(-n // low))
    first = _network(x, low, high, seed)
    outside = low * high - n
    if not outside:
        return first
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(outside)), first,
                         lambda y, _: F.when(y >= n, _network(y, low, high, seed)).otherwise(y))
    return F.when(first < n, first).otherwise(walked)


def number_rows(docs: DataFrame, key: str = "doc_id") -> tuple[DataFrame, int]:
    """Rows packed in ``_row`` with ``_number`` 0 .. n-1 in order of ``key``, and n.

    Rows with equal keys are ordered by a hash of their content; rows equal in
    everything are interchangeable.  The rows are shuffled once, by key range,
    and written; each range then starts where the ones before it end.
    """
    rows = docs.select(whole_row(docs).alias("_row"), F.col(key).alias("_key"),
                       F.xxhash64(*[docs[f"`{c}`"].cast("string") for c in docs.columns]).alias("_hash"),
                       F.monotonically_increasing_id().alias("_copy"))  # splits masses of equal rows
    order = ["_key", "_hash", "_copy"]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "_row", F.monotonically_increasing_id().alias("_at"))
    ranges = written(ranges, "sharding", "ranges").select(
        "_row", F.shiftright("_at", 33).alias("_range"), F.col("_at").bitwiseAND((1 << 33) - 1).alias("_in_range"))
    sizes = ranges.groupBy("_range").count()
    starts = sizes.select(F.col("_range").alias("_of"), (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias("_start"))
    numbered = ranges.join(F.broadcast(starts), F.col("_range") == F.col("_of"))  # one row per range
    return numbered.select("_row", (F.col("_start") + F.col("_in_range")).alias("_number")), ranges.count()


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 42, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 .. shards-1) and ``slot`` (0, 1, ... in the shard).

    Columns of these names are replaced.  Null and repeated keys are rows like
    others.  With fewer rows than shards the last shards stay empty.
    """
    numbered, n = number_rows(docs, key)
    placed = numbered.select("_row", permuted(F.col("_number"), n, seed).alias("_place"))
    return unfold(placed, "_row", shard=(F.col("_place") % shards).cast("int"),
                  slot=_div(F.col("_place"), shards))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_corpus(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
