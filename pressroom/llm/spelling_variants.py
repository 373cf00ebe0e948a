"""Spelling variants: words one edit apart, each led back to the form that is far more common.

Words that occur often enough make the vocabulary.  Its Bloom filters, one or
more for each word length, go to all executors, a bounded amount at a time.  There every
word generates its edits; only those that a filter may hold are shuffled, to
a join with the vocabulary that removes the false ones.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.llm.common import texts, written
from pressroom.llm.word_filters import build_filter, hashes, letters_of, likely_neighbours, part_of

MIN_LETTERS = 6
MIN_COUNT = 5
# A form is so many times as common as its variant.
RATIO = 5
# Words from this length on share their filters.
LONGEST = 64
WORDS_PER_FILTER = 1 << 22
# Words whose filters are sent to the executors at once: 64 MB.
WORDS_AT_ONCE = 1 << 25
# Distinct words that a task counts before it hands them on.
COUNTED = 1 << 19


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: words of ``min_letters`` or more that occur ``min_count`` times or more in all texts.

    A word is a run of the letters A to Z and U+00C0 to U+00FF; only A to Z are lower-cased.
    """
    pattern = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for value in texts(batch.column(0)):
                counts.update(pattern.findall(value.lower().decode()))  # bytes: lower-cases A to Z alone
                if len(counts) > COUNTED:
                    yield rows()
                    counts.clear()
        if counts:
            yield rows()

    counted = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _by_length(words: list[str]) -> dict[int, list[int]]:
    """The indices of the words of each length."""
    groups = defaultdict(list)
    for i, word in enumerate(words):
        groups[len(word)].append(i)
    return groups


def _filters(vocabulary: DataFrame, parts: dict[int, int]) -> DataFrame:
    """``length, part, letters, blocks``: the Bloom filters of the vocabulary; together the rows of a length name all its letters."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            for length, members in _by_length(words).items():
                letters, shared = letters_of([words[i] for i in members]), min(length, LONGEST)
                value = hashes(letters)
                yield pa.RecordBatch.from_pydict({
                    "length": pa.array(np.full(len(members), shared), pa.int32()),
                    "part": pa.array(part_of(value, parts[shared]).astype(np.int32)), "hash": pa.array(value.view(np.int64)),
                    "letters": pa.array([np.unique(letters).tobytes()] + [None] * (len(members) - 1), pa.binary())})

    def build(group: pa.Table) -> pa.Table:
        blocks = build_filter(group["hash"].to_numpy().view(np.uint64))
        letters = bytes(sorted(set(b"".join(group["letters"].drop_null().to_pylist()))))
        return pa.table({"length": group["length"][:1], "part": group["part"][:1], "letters": pa.array([letters], pa.binary()),
                         "blocks": pa.array([blocks.tobytes()], pa.binary())})

    rows = vocabulary.select("word").mapInArrow(hashed, "length int, part int, hash long, letters binary")
    return rows.groupBy("length", "part").applyInArrow(build, "length int, part int, letters binary, blocks binary")


def _candidates(vocabulary: DataFrame, filters: list, parts: dict[int, int], alphabets: dict[int, bytes]) -> DataFrame:
    """``word, n, other``: edits of the vocabulary's words that these filters may hold."""
    sent = vocabulary.sparkSession.sparkContext.broadcast([tuple(f) for f in filters])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(dict)
        for length, part, blocks in sent.value:
            held[length][part] = np.frombuffer(blocks, np.uint64)
        for batch in batches:
            words, counts = batch.column(0).to_pylist(), batch.column(1)
            for length, members in _by_length(words).items():
                below, same = min(length - 1, LONGEST), min(length, LONGEST)
                found = list(likely_neighbours([words[i] for i in members], (held[below], parts.get(below, 0)),
                                               (held[same], parts[same]), alphabets[same]))
                rows = pa.array([members[i] for i, _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), counts.take(rows), pa.array([w for _, w in found], pa.string())],
                                                 ["word", "n", "other"])

    return vocabulary.select("word", "n").mapInArrow(run, "word string, n long, other string")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: each pair of words in ``vocabulary`` that differ by one letter added, removed or replaced.

    ``vocabulary`` has distinct words and their counts ``n``, and is read several times.  Each pair comes once.
    """
    length = F.least(F.length("word"), F.lit(LONGEST)).alias("length")
    sizes = {r["length"]: r["count"] for r in vocabulary.groupBy(length).count().collect()}  # LONGEST rows at most
    parts = {n: -(-size // WORDS_PER_FILTER) for n, size in sizes.items()}
    filters = written(_filters(vocabulary, parts), "spelling_variants", "filters")
    passes, room = [[]], WORDS_AT_ONCE
    for n, part in sorted((n, part) for n in parts for part in range(parts[n])):
        size = -(-sizes[n] // parts[n])
        if passes[-1] and size > room:
            passes.append([])
            room = WORDS_AT_ONCE
        passes[-1].append((n << 32) + part)
        room -= size
    alphabets = defaultdict(bytes)
    for n, letters in filters.select("length", "letters").collect():
        alphabets[n] = bytes(sorted({*alphabets[n], *letters}))
    pairs = None
    for chosen in passes:
        sent = filters.filter((F.shiftleft(F.col("length").cast("long"), 32) + F.col("part")).isin(chosen)).select("length", "part", "blocks").collect()
        found = written(_candidates(vocabulary, sent, parts, alphabets), "spelling_variants", "candidates")
        pairs = found if pairs is None else pairs.unionAll(found)
    known = vocabulary.select(F.col("word").alias("_word"), F.col("n").alias("other_n"))
    return pairs.join(known, F.col("other") == F.col("_word")).select("word", "n", "other", "other_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the last form that is reached from each word.

    Every step makes the word ``RATIO`` times as common, so no chain is long,
    and each round doubles the steps taken.
    """
    roots = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling_variants", "roots")
    while roots.filter("moved").limit(1).count():
        onward = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        roots = written(roots.join(onward, F.col("root") == F.col("_word"), "left").select(
            "word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "spelling_variants", "roots")
    return roots.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of ``docs`` (see ``count_words``).

    ``n_near`` counts the frequent words one edit away.  ``form`` is the most common of
    these (of equal ones the first in code-point order), if ``ratio`` times as
    common as the word, else null; ``root`` is where the forms lead in the end,
    the word itself without a form.  Null texts have no words; other columns
    do not matter; texts without frequent words give no rows.
    """
    vocabulary = written(count_words(docs, text, min_letters, min_count), "spelling_variants", "vocabulary")
    pairs = near_words(vocabulary)
    ends = F.array(F.struct("word", "n", F.col("other"), F.col("other_n")),
                   F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    near = pairs.select(F.explode(ends).alias("pair")).select("pair.*").groupBy(F.col("word").alias("_word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    form = F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best.other"))
    named = vocabulary.join(near, F.col("word") == F.col("_word"), "left").select(
        "word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("best.rank")).alias("best_n"))
    named = written(named, "spelling_variants", "forms")
    roots = _roots(named.filter("form IS NOT NULL")).withColumnRenamed("word", "_word")
    return named.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", F.when(F.col("form").isNotNull(), F.col("best_n")).alias("form_n"))
