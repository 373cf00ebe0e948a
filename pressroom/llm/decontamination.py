"""Find documents that contain test items of a benchmark.

The test items are indexed: an inverted index holds, per term, the items
with their BM25 weight, in blocks with the largest weight of each block.
Every passage of every document is a query.  Block-max WAND returns all
items above a threshold and skips whatever cannot reach it.  A hit counts
once its question and its answer are both found in the passage.

Weights are divided by the item's score against itself, so the threshold is
a share of a perfect match and holds for short and long items alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.common import read_corpus, texts, unfold, whole_row

K1, B = 1.2, 0.75
# Share of an item's own score that a passage must reach, and share of its wording that must be there.
THRESHOLD = 0.6
OVERLAP = 0.8
SHINGLE = 5
BLOCK = 16
# Items and bytes of text in one index; more items are searched as several indexes.
INDEX_ITEMS = 20_000
INDEX_BYTES = 16 << 20

_LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """Words without punctuation and, for A-Z, without case."""
    return text.translate(_LETTERS).split()


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def question_and_answer(text: bytes) -> tuple[set, set]:
    """Shingles of an item's last sentence with words, the answer, and of what stands before it."""
    parts = [w for w in map(words_of, re.split(rb"(?<=[.?!])\s+|\n", text)) if w]
    return shingles([w for p in parts[:-1] for w in p]), shingles(parts[-1]) if parts else set()


class ItemIndex:
    """BM25 inverted index of test items in blocks, searched with block-max WAND."""

    def __init__(self, items: list[tuple[object, bytes]]):
        words = [words_of(text) for _, text in items]
        held = [i for i, w in enumerate(words) if w]
        self.ids, words = [items[i][0] for i in held], [words[i] for i in held]
        self.parts = [question_and_answer(items[i][1]) for i in held]
        self.longest = max(map(len, words), default=1)
        mean = sum(map(len, words)) / max(len(words), 1)
        found = Counter(w for item in words for w in set(item))
        rarity = {w: math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) for w, n in found.items()}
        postings = defaultdict(list)
        for i, item in enumerate(words):
            norm = K1 * (1 - B + B * len(item) / mean)
            weights = {w: rarity[w] * n * (K1 + 1) / (n + norm) for w, n in Counter(item).items()}
            own = sum(weights.values())
            for w, x in weights.items():
                postings[w].append((i, x / own))
        self.term = {w: i + 1 for i, w in enumerate(postings)}  # 0: in no item
        self.items = [[i for i, _ in p] for p in postings.values()]
        self.weights = [[x for _, x in p] for p in postings.values()]
        self.block_max = [[max(w[b:b + BLOCK]) for b in range(0, len(w), BLOCK)] for w in self.weights]
        self.most = [max(b) for b in self.block_max]
        self._split_terms()

    def _split_terms(self) -> None:
        """Set the most frequent terms apart, as long as they give no item half of the threshold.

        An item must earn the rest, ``self.needed``, from its rarer terms, whose
        postings are also kept in flat arrays, so that most passages can be
        passed over without a search.
        """
        common, totals = set(), np.zeros(len(self.ids))
        for t in sorted(range(len(self.items)), key=lambda t: -len(self.items[t])):
            more = totals.copy()
            more[self.items[t]] += self.weights[t]
            if more.max() > THRESHOLD / 2:
                break
            common.add(t)
            totals = more
        self.needed = THRESHOLD - totals
        rare = [([], []) if t in common else (self.items[t], self.weights[t]) for t in range(len(self.items))]
        self.ends = np.cumsum([0, *[len(i) for i, _ in rare]])  # by term number, 0: no term
        self.rare_items = np.array([i for items, _ in rare for i in items], dtype=np.int64)
        self.rare_weights = np.array([x for _, weights in rare for x in weights])

    def _worth_a_search(self, terms: np.ndarray) -> np.ndarray:
        """Numbers of the passages in which some item could reach the threshold, counting repeated terms each time."""
        begins = self.ends[np.maximum(terms - 1, 0)]
        many = np.where(terms > 0, self.ends[terms] - begins, 0)
        total = int(many.sum())
        if not total:
            return np.empty(0, dtype=np.int64)
        posting = np.repeat(begins - np.cumsum(many) + many, many) + np.arange(total)
        # Passage p covers steps p and p + 1, so a word counts for the passage of its step and the one before.
        step = np.repeat(np.arange(len(terms)) // self.longest, many)
        pair = (np.concatenate([step, np.maximum(step - 1, 0)]) * len(self.ids) + np.tile(self.rare_items[posting], 2))
        weight = np.concatenate([self.rare_weights[posting], np.where(step > 0, self.rare_weights[posting], 0.0)])
        pairs, place = np.unique(pair, return_inverse=True)
        enough = np.bincount(place, weight) >= self.needed[pairs % len(self.ids)] - 1e-9
        return np.unique(pairs[enough] // len(self.ids))

    def search(self, terms: list[int], threshold: float) -> list[int]:
        """All items whose score for the distinct ``terms`` reaches ``threshold``."""
        lists = [[t - 1, 0] for t in terms]  # term and position in its list
        end, found = len(self.ids), []
        here = lambda c: self.items[c[0]][c[1]] if c[1] < len(self.items[c[0]]) else end

        def seek(c: list[int], item: int) -> None:
            items = self.items[c[0]]
            while c[1] + BLOCK <= len(items) and items[c[1] + BLOCK - 1] < item:
                c[1] += BLOCK
            while c[1] < len(items) and items[c[1]] < item:
                c[1] += 1

        while True:
            lists.sort(key=here)
            reach, pivot = 0.0, None
            for k, c in enumerate(lists):
                reach += self.most[c[0]]
                if reach >= threshold:
                    pivot = k
                    break
            if pivot is None or (item := here(lists[pivot])) == end:
                return found
            while pivot + 1 < len(lists) and here(lists[pivot + 1]) == item:
                pivot += 1
            for c in lists[:pivot + 1]:
                seek(c, item)
            at = [c for c in lists[:pivot + 1] if c[1] < len(self.items[c[0]])]
            if sum(self.block_max[c[0]][c[1] // BLOCK] for c in at) < threshold:
                # No item up to the end of the nearest block, or before the next list begins, can reach it.
                ends = [self.items[c[0]][min(c[1] // BLOCK * BLOCK + BLOCK, len(self.items[c[0]])) - 1] + 1 for c in at]
                after = min([*ends, *[here(c) for c in lists[pivot + 1:pivot + 2]]], default=end)
                for c in lists[:pivot + 1]:
                    seek(c, max(after, item + 1))
                continue
            if sum(self.weights[c[0]][c[1]] for c in at if here(c) == item) >= threshold:
                found.append(item)
            for c in lists[:pivot + 1]:
                seek(c, item + 1)

    def leaks(self, text: bytes) -> dict[object, tuple[float, float]]:
        """Items found in a text, with the shares of their question and answer that are there.

        Passages are twice as long as the longest item and overlap by half, so
        an item lies whole in one of them.
        """
        words = words_of(text)
        terms = np.fromiter(map(self.term.get, words, repeat(0)), dtype=np.int64, count=len(words))
        found: dict[object, tuple[float, float]] = {}
        for start in (self._worth_a_search(terms) * self.longest).tolist():
            end = start + 2 * self.longest
            hits = self.search([int(t) for t in np.unique(terms[start:end]) if t], THRESHOLD - 1e-9)
            there = shingles(words[start:end]) if hits else set()
            for hit in hits:
                shares = tuple(_share(part, there, words[start:end]) for part in self.parts[hit])
                if min(shares) >= OVERLAP:
                    found[self.ids[hit]] = max(shares, found.get(self.ids[hit], shares))
        return found


def _share(part: set[tuple[bytes, ...]], there: set[tuple[bytes, ...]], words: list[bytes]) -> float:
    """Share of the shingles of ``part`` in a passage; a part shorter than a shingle is looked for as it is."""
    if not part:
        return 1.0
    first = next(iter(part))
    if len(first) < SHINGLE:
        return float(any(tuple(words[i:i + len(first)]) == first for i in range(len(words) - len(first) + 1)))
    return len(part & there) / len(part)


def _indexes(items: DataFrame, item_id: str, text: str) -> Iterator[ItemIndex]:
    """The items as one index after another, each of bounded size."""
    kept = items.select(F.col(item_id).alias("id"), F.encode(F.col(text), "UTF-8").alias("text")).filter("text IS NOT NULL")
    n, size = kept.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    parts = max(1, -(-2 * n // INDEX_ITEMS), -(-2 * size // INDEX_BYTES)) if n > INDEX_ITEMS or size > INDEX_BYTES else 1
    for part in range(parts):
        chosen = kept.filter(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        yield ItemIndex(sorted(((r["id"], bytes(r["text"])) for r in chosen.collect()), key=str))


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: the test items that each document contains.

    An element holds ``item`` and the shares of its ``question`` and
    ``answer`` found.  Documents stay in place: nothing is shuffled.  A null
    or empty text leaks nothing, and so does a null or wordless item.  An
    input column ``leaks`` is replaced.
    """
    id_type = items.schema[item_id].dataType
    leak = f"struct<item:{id_type.simpleString()},question:double,answer:double>"
    rows = docs.select(whole_row(docs).alias("_row"), F.array().cast(f"array<{leak}>").alias("_leaks"))
    for index in _indexes(items, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [before + [{"item": i, "question": q, "answer": a} for i, (q, a) in shared.value.leaks(t).items()]
                         for t, before in zip(texts(batch.column(0).field(text)), batch.column(1).to_pylist())]
                yield batch.set_column(1, batch.schema.field(1), pa.array(found, batch.schema.field(1).type))

        rows = rows.mapInArrow(run, rows.schema)
    return unfold(rows, "_row", leaks=F.col("_leaks"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and test item that it contains."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    leaks = find_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), F.col("leak.question").alias("question_overlap"),
        F.col("leak.answer").alias("answer_overlap"))
