"""Token ids of a corpus in packed binary form, in the order of the document ids.

The documents are sorted by id across the cluster.  Each task encodes its
range, appends the end id to every document, and writes segments: rows of a
Parquet file that hold the packed ids of some documents (``packed_ids``) and
an index of these documents.  A reader finds a document by its id or by the
position of its first token, and unpacks only the blocks it lies in.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.llm.common import read_corpus, texts, written
from pressroom.llm.packed_ids import pack, unpack
from pressroom.llm.word_encoder import word_encoder

END_ID = 1
# Ids after which a segment is closed; a document is never split.
SEGMENT_IDS = 1 << 18


def write_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the packed ids of ``docs`` and return the written segments.

    Columns: ``at`` (order of the segments), ``doc_ids``, ``lengths`` and
    ``packed``.  A null or empty text has the end id alone.  Null ids come
    first, rows with equal ids next to each other.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), END_ID.to_bytes(4, "little")
        ids, lengths, held, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(held), dtype="<u4"))
            return pa.RecordBatch.from_arrays([pa.array([ids], pa.list_(id_kind)), pa.array([lengths], pa.list_(pa.int64())),
                                               pa.array([packed], pa.binary())], ["doc_ids", "lengths", "packed"])

        for batch in batches:
            id_kind = batch.schema.field(0).type
            for i, t in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                held.append(encoder.encode(t) + end)
                ids.append(i)
                lengths.append(len(held[-1]) // 4)
                size += lengths[-1]
                if size >= SEGMENT_IDS:
                    yield segment()
                    ids, lengths, held, size = [], [], [], 0
        if ids:
            yield segment()

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("at"))
    order = ["id", "at"]  # the second splits masses of rows with one id
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text")
    segments = ordered.mapInArrow(run, f"doc_ids array<{id_type}>, lengths array<long>, packed binary")
    return written(segments.select(F.monotonically_increasing_id().alias("at"), "*"), "token_store", "segments")


def read_tokens(segments: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` from written segments.

    ``start`` counts the ids of all documents before; ``ids`` are the
    document's own as little-endian unsigned 32-bit numbers.
    """
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()
    sizes = segments.select("at", F.shiftright("at", 33).alias("part"),
                            F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before = parts.select(F.col("part").alias("_part"), (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    in_part = F.sum("size").over(Window.partitionBy("part").orderBy("at")) - F.col("size")
    starts = sizes.withColumn("in_part", in_part).join(F.broadcast(before), F.col("part") == F.col("_part"))  # one row a file
    starts = starts.select(F.col("at").alias("_at"), (F.col("before") + F.col("in_part")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                first, packed = batch.column(0)[i].as_py(), batch.column(3)[i].as_py()
                lengths = np.array(batch.column(2)[i].as_py(), dtype=np.int64)
                data, ends = unpack(packed).astype("<u4").tobytes(), np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[i].values, pa.array(first + ends - lengths),
                     pa.array([data[4 * (b - n):4 * b] for b, n in zip(ends.tolist(), lengths.tolist())], pa.binary())],
                    ["doc_id", "start", "ids"])

    placed = segments.join(starts, F.col("at") == F.col("_at")).select("first", "doc_ids", "lengths", "packed")
    return placed.mapInArrow(run, f"doc_id {id_type}, start long, ids binary")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Position, length and checksum of each document's ids, as read back from the files."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    segments = write_tokens(read_corpus(spark, data_dir), f"{folder}/word_bpe_49k.json")
    return read_tokens(segments).select("doc_id", "start", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                        F.crc32("ids").alias("ids_crc32"))
