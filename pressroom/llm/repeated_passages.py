"""Find passages that repeat across documents, down to the word.

A passage repeats where every ``MIN_WORDS`` words in a row also stand, byte for
byte, in another document.  Comparing all such stretches of all texts would take
a row for every word, so anchors choose the ones worth comparing first.

A gear rolling hash runs over the bytes of a text and cuts wherever its low
bits are zero.  Cuts depend on the few bytes before them alone, so the same
stretch has the same cuts wherever it stands.  Of the bytes between its cuts,
those with the least digest are its anchor, which neighbouring stretches mostly
share; a stretch with too few cuts, as in text that repeats one short line, is
its own anchor.  Only stretches whose anchor another document has are
compared as a whole, which loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pressroom.llm.common import read_corpus, texts, whole_row, written
from pressroom.plans.common import remove_run

# One cut in 2**CUT_BITS bytes on average.  The hash sees the last GEAR_WINDOW bytes.
CUT_BITS = 5
GEAR_WINDOW = 16
# A repeated passage of MIN_WORDS words or more is reported.
MIN_WORDS = 50
# Chunks in an anchor: with fewer, more texts share one by chance; with more, fewer stretches hold one.
ANCHOR_CHUNKS = 3
_BYTES_AT_ONCE = 1 << 22
_ROWS_AT_ONCE = 1 << 16

_GEAR = np.random.default_rng(42).integers(0, 1 << 32, size=256, dtype=np.uint32)


def cuts(text: bytes) -> np.ndarray:
    """End of every chunk; the last is the end of the text."""
    found = []
    for start in range(0, len(text), _BYTES_AT_ONCE):
        begin = max(0, start - GEAR_WINDOW + 1)
        h = _GEAR[np.frombuffer(text, dtype=np.uint8, count=min(start + _BYTES_AT_ONCE, len(text)) - begin, offset=begin)]
        step = 1
        while step < GEAR_WINDOW:  # the hash of 2, 4, 8, ... bytes from those of half as many
            h[step:] = h[step:] + (h[:-step] << np.uint32(step))
            step *= 2
        # The top of the 16 low bits depends on all bytes of the window.
        at = np.flatnonzero((h >> np.uint32(GEAR_WINDOW - CUT_BITS)) & np.uint32((1 << CUT_BITS) - 1) == 0) + begin + 1
        found.append(at[at > start])
    if not text:
        return np.empty(0, dtype=np.int64)
    ends = np.union1d(np.concatenate(found), [len(text)]).astype(np.int64)
    following = np.frombuffer(text, dtype=np.uint8)[np.minimum(ends, len(text) - 1)]
    return ends[((following & 0xC0) != 0x80) | (ends == len(text))]  # never inside a character


def _digests(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    found = (xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist()))
    return np.fromiter(found, np.uint64, len(starts)).view(np.int64)


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and digest of the anchor of every ``MIN_WORDS`` words in a row."""
    letters = np.frombuffer(text, dtype=np.uint8) > 32
    edges = np.flatnonzero(np.diff(letters, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2][MIN_WORDS - 1:]
    starts = starts[:len(ends)]
    if not len(starts):
        return starts, ends, np.empty(0, np.int64)
    cut = cuts(text)
    first = np.searchsorted(cut, starts + GEAR_WINDOW)  # cuts before it depend on what stands before the stretch
    count = np.searchsorted(cut, ends) - ANCHOR_CHUNKS - first  # at its end, a cut may depend on what follows
    inside = count > 0
    anchors = np.empty(len(starts), np.int64)
    if inside.any():
        # The least digest of count rows from first on is that of two spans of a power of two rows, which may overlap.
        least, level = _digests(text, cut[:-ANCHOR_CHUNKS], cut[ANCHOR_CHUNKS:]), np.frexp(count)[1] - 1
        for k in range(level[inside].max() + 1):
            at = inside & (level == k)
            anchors[at] = np.minimum(least[first[at]], least[first[at] + count[at] - (1 << k)])
            least = np.minimum(least[:-(1 << k)], least[1 << k:])
    anchors[~inside] = _digests(text, starts[~inside], ends[~inside])
    return starts, ends, anchors


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row ``id, digest`` per different anchor in each of the rows ``id, text``."""
    for batch in batches:
        found = [np.unique(stretches(text)[2]) for text in texts(batch.column(1))]
        row = np.repeat(np.arange(len(found)), [len(f) for f in found])
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(np.concatenate([np.empty(0, np.int64), *found]))],
                                         ["id", "digest"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row ``id, digest, place, size`` per stretch with one of the anchors, from rows ``id, text, anchors``.

    ``place`` holds the number of its first word above that word's first byte,
    both below 2**31 as no text is larger; ``size`` counts its bytes.
    """
    for batch in batches:
        for i, (text, anchors) in enumerate(zip(texts(batch.column(1)), batch.column(2))):
            starts, ends, own = stretches(text)
            word = np.flatnonzero(np.isin(own, anchors.values.to_numpy()))
            for at in range(0, len(word), _ROWS_AT_ONCE):
                part = word[at:at + _ROWS_AT_ONCE]
                start, end = starts[part], ends[part]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.full(len(part), i))),
                     *map(pa.array, (_digests(text, start, end), part << 31 | start, end - start))], ["id", "digest", "place", "size"])


def _elsewhere(found: DataFrame) -> DataFrame:
    """The rows of ``found`` whose ``digest`` another id has as well, with the ``first`` id that has it."""
    repeated = found.groupBy(F.col("digest").alias("_digest")).agg(F.min("id").alias("first"), F.max("id").alias("last"))
    # Written first, so that the join can split the rows of a very common digest.
    repeated = written(repeated.filter("first != last").drop("last"), "repeated_passages", "repeated")
    return found.join(repeated, F.col("digest") == F.col("_digest")).drop("_digest")


def _passages(docs: DataFrame, doc_id: str, text: str, later: bool = False) -> DataFrame:
    """``id, run, start, end, n_words, first`` of each passage, which is a run of repeated stretches.

    ``first`` is the smallest id of a document with the passage's first
    stretch.  With ``later``, only stretches count that an earlier document has.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    own_id = F.coalesce(F.col(doc_id), F.xxhash64(text).cast(id_type))  # texts without an id are told apart by content
    rows = docs.select(own_id.alias("id"), F.col(text).alias("text"))
    anchors = written(rows.mapInArrow(_anchors, f"id {id_type}, digest long"), "repeated_passages", "anchors")
    wanted = _elsewhere(anchors).groupBy(F.col("id").alias("_id")).agg(F.collect_set("digest").alias("anchors"))
    compared = rows.join(wanted, F.col("id") == F.col("_id")).select("id", "text", "anchors").mapInArrow(
        _compared, f"id {id_type}, digest long, place long, size long")
    compared = written(compared, "repeated_passages", "compared")
    remove_run(anchors)
    found = _elsewhere(compared)
    found = found.filter("first != id") if later else found
    word, start = F.shiftright("place", 31), F.col("place").bitwiseAND((1 << 31) - 1)
    in_text = Window.partitionBy("id").orderBy("place")
    begins = F.coalesce(F.lag(word).over(in_text) < word - 1, F.lit(True)).cast("int")  # repeated rows have each word again
    so_far = in_text.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = found.withColumn("begins", begins).withColumn("run", F.sum("begins").over(so_far))
    return runs.groupBy("id", "run").agg(
        F.min(start).alias("start"), F.max(start + F.col("size")).alias("end"), (F.max(word) - F.min(word) + MIN_WORDS).alias("n_words"),
        F.min_by("first", "place").alias("first"))


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per repeated passage: document, byte range, words and the first document that has its first ``MIN_WORDS`` words.

    The range holds whole words, all that are equal elsewhere.  Passages that
    overlap but stand in different documents are reported each.  Ids are
    expected to be unique; rows that share one count as one document, so a
    repeated row repeats nothing.  A row with a null id is known by a hash of
    its text.  Null and empty texts have no passages.
    """
    return _passages(docs, doc_id, text).select(F.col("id").alias(doc_id), "start", "end", "n_words", F.col("first").alias("first_doc_id"))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each repeated passage left only in the first document that has it.

    Rows stay, also those whose text becomes empty.
    """
    later = _passages(docs, doc_id, text, later=True).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_gone"))
    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(whole_row(docs).alias("_row"), F.coalesce(F.col(doc_id), F.xxhash64(text).cast(id_type)).alias("_id"))
    rows = rows.join(later, F.col("_id") == F.col("id"), "left")
    data = F.encode(F.col("_row")[text], "UTF-8")
    gone = F.coalesce(F.col("_gone"), F.array().cast("array<struct<start:bigint,end:bigint>>"))
    # What stays lies between the end of one removed passage and the start of the next, which may overlap.
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(gone, lambda g: g["end"]))
    ends = F.concat(F.transform(gone, lambda g: g["start"]), F.array(F.length(data).cast("long")))
    pieces = F.zip_with(begins, ends, lambda a, b: F.decode(F.substring(data, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int")), "UTF-8"))
    shorter = F.when(F.size(gone) > 0, F.array_join(pieces, "")).otherwise(F.col("_row")[text])
    return rows.select(*[(shorter if c == text else F.col("_row")[c]).alias(c) for c in docs.columns])


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of the documents that stands in more than one of them."""
    return repeated_passages(read_corpus(spark, data_dir).select("doc_id", "text"))
