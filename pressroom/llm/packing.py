"""Documents packed into training sequences of a fixed length, with as little padding as possible.

Only documents longer than a sequence are cut.  The pieces are dealt to
groups of bounded size; each group is packed in one task by best fit and by
exchanges between underfull sequences (``bin_search``).  The emptiest
sequences of all groups are then packed again together, so that what is left
over shrinks until one group holds it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.bin_search import pack_lengths
from pressroom.llm.common import read_corpus, texts, written
from pressroom.llm.word_encoder import word_encoder

CAPACITY = 2048
END_ID = 0
# Pieces packed together in one task.
GROUP_PIECES = 1 << 14
# Of a group's sequences, the emptiest 1 in so many are packed again with those of other groups.
CARRIED = 16
# Pieces in one batch of encoded text.
BATCH_PIECES = 1 << 10


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids``: the token ids of each document and its end id, cut every ``capacity`` ids.

    ``start`` counts the document's ids before the piece; ``ids`` are
    little-endian unsigned 32-bit numbers.  A null or empty text has the end
    id alone.  Null and repeated document ids are kept as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, size = word_encoder(tokenizer), END_ID.to_bytes(4, "little"), 4 * capacity
        held, names = [], ["doc_id", "piece", "start", "length", "ids"]
        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]

            def table() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

            for i, t in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                ids = encoder.encode(t) + end
                held += [(i, n, n * capacity, len(ids[at:at + size]) // 4, ids[at:at + size])
                         for n, at in enumerate(range(0, len(ids), size))]
                if len(held) >= BATCH_PIECES:
                    yield table()
                    held = []
            if held:
                yield table()
                held = []

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def _pack_groups(capacity: int, last: bool):
    """A function that adds ``sequence``, ``offset`` and ``settled`` to the pieces of one group."""
    def run(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy().astype(np.int64)
        bins = pack_lengths(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        ends, first = np.cumsum(lengths[order]), np.r_[True, np.diff(bins[order]) != 0]
        before = ends - lengths[order]
        offsets = np.empty(len(bins), np.int64)
        offsets[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        fill = np.bincount(bins, lengths)
        used = np.flatnonzero(fill)
        carried = [] if last else used[np.argsort(fill[used], kind="stable")][:-(-len(used) // CARRIED)]
        added = {"sequence": bins, "offset": offsets, "settled": ~np.isin(bins, carried)}
        for name, values in added.items():
            group = group.append_column(name, pa.array(values))
        return group

    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies in as few sequences as possible.

    ``pieces`` has a column ``length`` from 1 to ``capacity`` and any others,
    but none of the names used here.  The pieces of a sequence follow each
    other without gaps.  Without pieces there are no sequences.
    """
    # So many pieces fill four sequences at least, so at most a quarter of all tokens is carried on.
    group_pieces = max(group_pieces, 4 * capacity)
    left, settled, number = written(pieces, "packing", "pieces"), [], 0
    while True:
        groups = -(-left.count() // group_pieces)
        # Dealt by row number, not by value: equal rows spread over all groups.
        dealt = left.withColumn("group", F.monotonically_increasing_id() % F.lit(max(groups, 1)))
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
        packed = written(dealt.groupBy("group").applyInArrow(
            _pack_groups(capacity, groups <= 1), f"{fields}, sequence long, offset long, settled boolean"), "packing", "packed")
        place = F.shiftleft(F.lit(number).cast("long"), 56) + F.shiftleft("group", 24) + F.col("sequence")
        settled.append(packed.filter("settled").select(*pieces.columns, place.alias("sequence_id"), "offset"))
        if groups <= 1:
            return reduce(DataFrame.unionAll, settled)
        left, number = packed.filter("NOT settled").select(*pieces.columns), number + 1


def joined_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed ids of each sequence in one value, to write as training data."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"))


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequence, place and checksum of every piece of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(read_corpus(spark, data_dir), f"{folder}/word_bpe_49k.json")
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
