"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint is the bitwise majority of the hashes of a text's three-word
shingles; documents whose fingerprints differ in at most three bits are
linked, and linked documents form components.

Equal fingerprints are first joined into one.  Two fingerprints within three
bits agree in at least one of four 16-bit blocks, so each fingerprint is sent
to the four shards named by its blocks and every link is found within a
shard.  A shard is a BK-tree over its members.  A crowded shard is cut into
several trees of bounded size, and its members query each of them.  Shards
return a star of links for each local component, never all pairs; the stars
are then joined across shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pressroom.llm.bk_tree import Forest, smallest_linked
from pressroom.llm.common import read_corpus, texts, unfold, whole_row, written

SHINGLE = 3
MAX_BITS = 3
SEED = 42
# Members of a shard above which it is cut into several trees.
TREE_SIZE = 4096
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int = SHINGLE, seed: int = SEED) -> int:
    """SimHash of a text; 0 without words; the whole sequence is hashed if it is shorter than a shingle."""
    words = text.lower().split()  # on bytes both know ASCII only
    if not words:
        return 0
    if len(words) < shingle:
        return xxh64_intdigest(b" ".join(words), seed)
    n, ones = len(words) - shingle + 1, np.zeros(64, dtype=np.int64)
    for start in range(0, n, _SHINGLES_AT_ONCE):
        part = words[start:start + _SHINGLES_AT_ONCE + shingle - 1]
        joined = map(b" ".join, zip(*[part[i:] for i in range(shingle)]))
        hashes = np.fromiter(map(xxh64_intdigest, joined, repeat(seed)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE, keep_text: bool = False) -> DataFrame:
    """The columns of ``docs`` packed in ``_row``, and ``_print``, the fingerprint as a long."""
    rows = docs.select(whole_row(docs if keep_text else docs.drop(text)).alias("_row"), F.col(text).alias("_text"))
    if keep_text:
        rows = rows.drop("_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0)
            column = row.field(text) if keep_text else batch.column(1)
            found = np.fromiter((fingerprint(t, shingle) for t in texts(column)), dtype=np.uint64, count=len(batch))
            yield pa.RecordBatch.from_arrays([row, pa.array(found.view(np.int64))], ["_row", "_print"])

    return rows.mapInArrow(run, f"_row {rows.schema['_row'].dataType.simpleString()}, _print long")


def _links_of_shards(max_bits: int):
    """Links as stars, from rows ``shard, own, asks, bits, node`` in which a shard's rows lie together."""
    def links(rows: pa.Table) -> pa.RecordBatch:
        shard, own, asks, bits, node = (rows.column(i).to_numpy() for i in range(5))
        bits = bits.view(np.uint64)
        members, queries = np.flatnonzero(own), np.flatnonzero(asks)
        a, b = np.empty(0, np.int64), np.empty(0, np.int64)
        if members.size:
            # Numbered by node, so that the smallest index of a component is its smallest node.
            members = members[np.argsort(node[members], kind="stable")]
            forest, found, size = Forest(shard[members], bits[members]), [], 0
            for query, point in forest.within(shard[queries], bits[queries], max_bits):
                query, point = queries[query], members[point]
                other = query != point
                found.append((query[other], point[other]))
                size += int(other.sum())
                if size > 1 << 20:  # many links tell the same; keep one per row
                    label = smallest_linked(len(node), *map(np.concatenate, zip(*found)))
                    found, size = [(np.arange(len(node)), label)], 0
            a, b = map(np.concatenate, zip(*found)) if found else (a, b)
        label = smallest_linked(len(node), a, b)
        linked = label != np.arange(len(node))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            shard = batch.column(0).to_numpy()
            last = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0
            if last:  # the last shard of a batch may go on in the next one
                yield links(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, tree_size: int = TREE_SIZE) -> DataFrame:
    """``a, b``: links that connect exactly the nodes within ``max_bits`` of each other, directly or in steps.

    ``prints`` has distinct fingerprints ``bits`` with their ``node``.
    """
    blocks = max_bits + 1
    width = -(-64 // blocks)
    keys = F.array(*[F.shiftrightunsigned("bits", i * width).bitwiseAND((1 << min(width, 64 - i * width)) - 1) * blocks + i
                     for i in range(blocks)])
    placed = prints.select("bits", "node", F.explode(keys).alias("block"))
    crowds = placed.groupBy("block").count().filter("count > 1").select(
        F.col("block").alias("_of"), F.ceil(F.col("count") / tree_size).cast("int").alias("trees"))
    placed = placed.join(crowds, F.col("block") == F.col("_of"))
    # Tree i of a block is queried by parts i, i+1, ... of the block; a link needs one of both directions.
    part = F.pmod(F.xxhash64("bits"), F.col("trees")).cast("int")
    sent = placed.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
    tree, asking = F.least("part", "other"), F.greatest("part", "other")
    sent = sent.select(F.xxhash64("block", tree, asking).alias("shard"), (F.col("part") == tree).alias("own"),
                       (F.col("part") == asking).alias("asks"), "bits", "node")
    return sent.repartition("shard").sortWithinPartitions("shard").mapInArrow(_links_of_shards(max_bits), "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable, for every node of ``links`` that is not its own.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to the smallest node it knows.
    Each round is written, and only counts reach the driver.
    """
    def stars(pairs: DataFrame) -> DataFrame:
        """From ``u, v``: each v linked to the smallest of u and u's neighbours."""
        low = pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low")).withColumnRenamed("u", "_u")
        return pairs.join(low, F.col("u") == F.col("_u")).select("u", "v", "low")

    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .filter("u != v").distinct(), "near_duplicates", "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = stars(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = stars(large)
        small = small.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("low").alias("v")),
                                               F.struct("u", F.col("low").alias("v")))).alias("e")).select("e.*")
        edges = written(small.filter("u != v").distinct(), "near_duplicates", "round")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now


def _named(printed: DataFrame, doc_id: str, max_bits: int) -> DataFrame:
    """``bits, node, component``: smallest id and component of each fingerprint of ``printed``."""
    nodes = written(printed.groupBy(F.col("_print").alias("bits")).agg(F.min(F.col("_row")[doc_id]).alias("node")),
                    "near_duplicates", "nodes")
    joined = components(fingerprint_links(nodes.filter("node IS NOT NULL"), max_bits))
    named = nodes.join(joined.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left")
    return written(named.select("bits", "node", F.coalesce("component", "node").alias("component")),
                   "near_duplicates", "named")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """The columns of ``docs`` but its text, with ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id of the component, a document's own if
    nothing resembles it.  Null and empty texts have fingerprint zero and
    resemble each other.  A row with a null id joins the component of its
    fingerprint but never names one; it is null where no row has an id.
    Repeated rows are documents like others.  Columns of the added names are replaced.
    """
    printed = written(fingerprints(docs, text, shingle), "near_duplicates", "fingerprints")
    result = printed.join(_named(printed, doc_id, max_bits), F.col("_print") == F.col("bits"))
    return unfold(result, "_row", fingerprint=F.lpad(F.lower(F.hex("_print")), 16, "0"), component_id=F.col("component"))


def first_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                  max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each component: that with its smallest id.

    Rows that share an id count as one document.  Of equal texts without any
    id one row stays.
    """
    printed = written(fingerprints(docs, text, shingle, keep_text=True), "near_duplicates", "fingerprints")
    first = _named(printed, doc_id, max_bits).filter("component <=> node")
    kept = printed.join(first, (F.col("_print") == F.col("bits")) & F.col("_row")[doc_id].eqNullSafe(F.col("node")))
    return unfold(kept.dropDuplicates(["_print"]), "_row")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates(read_corpus(spark, data_dir).select("doc_id", "text"))
