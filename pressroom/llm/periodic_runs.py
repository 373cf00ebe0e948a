"""Stretches of text that repeat with a period, and the texts with each period kept once.

Texts are handled where they are read, many at a time: their words become
numbers, and a run-length grammar (``recompression``) answers how far a
period reaches in either direction.  Nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.llm.common import texts
from pressroom.llm.recompression import periodic_stretches

# A run has this many words and this many periods at least.
SHORTEST = 24
TIMES = 3
# Words compared at once; a longer text is handled alone.
WORDS_AT_ONCE = 1 << 19
# Most documents and bytes of text in one batch of results.
BATCH_DOCS = 1 << 10
BATCH_BYTES = 1 << 24


def _runs_of(documents: list[list[bytes]], shortest: int, times: int) -> list[np.ndarray]:
    """``start, length, period`` of the runs of each document."""
    named = defaultdict(count().__next__)
    long = [i for i, words in enumerate(documents) if len(words) >= shortest]
    sizes = np.array([len(documents[i]) for i in long], np.int64)
    result = [np.empty((0, 3), np.int64)] * len(documents)
    if not long:
        return result
    starts = np.cumsum(sizes + 1) - sizes  # a mark before each document, and one at the end
    symbols = np.empty(starts[-1] + sizes[-1] + 1, np.int64)
    for start, size, i in zip(starts.tolist(), sizes.tolist(), long):
        symbols[start - 1] = ~i
        symbols[start:start + size] = np.fromiter(map(named.__getitem__, documents[i]), np.int64, size)
    symbols[-1] = ~len(documents)
    runs = periodic_stretches(symbols, int(sizes.max()), shortest, times)
    cuts = np.searchsorted(runs[:, 0], np.r_[starts, len(symbols)])
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        result[long[k]] = runs[cuts[k]:cuts[k + 1]] - [starts[k], 0, 0]
    return result


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that only repeat the first period of a run."""
    if not len(runs):
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()])


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shortest: int = SHORTEST,
                  times: int = TIMES) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs``.

    ``runs`` lists each stretch of words that repeats with a smallest period, holds it
    ``times`` times or more and ``shortest`` words or more, and cannot be
    extended: number of its first word, length and period in words, by start, then period.
    ``collapsed`` is the text, its words joined by one space, with each run
    cut to its first period.  A null text is an empty one.  Null ids and
    repeated rows are kept; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, documents, held = [], [], 0

        def results() -> Iterator[pa.RecordBatch]:
            found, at = _runs_of(documents, shortest, times), 0
            while at < len(ids):
                collapsed, first, size = [], at, 0
                while at < len(ids) and at - first < BATCH_DOCS and size < BATCH_BYTES:
                    collapsed.append(_collapsed(documents[at], found[at]))
                    size += len(collapsed[-1])
                    at += 1
                rows = np.concatenate(found[first:at])
                ends = np.cumsum([0, *map(len, found[first:at])])
                spans = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first:at], kind), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for i, value in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                words = value.split()  # at ASCII white space alone, as these are bytes
                if ids and held + len(words) > WORDS_AT_ONCE:
                    yield from results()
                    ids, documents, held = [], [], 0
                ids.append(i)
                documents.append(words)
                held += len(words)
        if ids:
            yield from results()

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first, then that with the smallest period.  Null if there is none."""
    def order(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.signum(F.when(more != 0, more).when(a["start"] != b["start"], a["start"] - b["start"])
                        .otherwise(a["period"] - b["period"])).cast("int")

    return F.get(F.array_sort(runs, order), 0)


def run_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of runs, its strongest run, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is the number of periods in thousandths, rounded down.
    The digests let two versions of a corpus be compared without their texts.
    """
    best, all_runs = F.col("best"), F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs, doc_id, text).withColumn("best", strongest(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.floor(1000 * best["length"] / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(all_runs, lambda r: F.concat(r, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
