"""Quality scores from random-indexing word vectors and a two-layer network.

Random indexing: every word has a fixed sparse random signature, and a word's
vector is the sum of the signatures of its neighbours over the whole corpus.
Words are hashed to a fixed number of rows, so the table has a bound.  A
document is pooled to the mean and the spread of its words' vectors; a network
with one hidden layer is trained on labelled documents, and a temperature
fitted on labels it wasn't trained on makes its scores probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.common import read_corpus, sample_by_hash, texts, written

ROWS = 1 << 13
WIDTH = 32
SIGNS = 4  # entries of a signature that aren't zero
HIDDEN = 32
# The network is trained on this many labelled documents at most, chosen by a hash of their ids.
MAX_LABELLED = 20_000
_WORDS_AT_ONCE = 1 << 20
_TABLE_SIZE = 1 << 19

# Letters and digits, or marks: "WORD!!" is a word and a mark, so that habits of punctuation have vectors too.
_PARTS = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\x20\x09-\x0D]+")
_RANDOM = np.random.default_rng(42)
_PLACES = _RANDOM.integers(0, WIDTH, (ROWS, SIGNS))
_VALUES = _RANDOM.choice([-1.0, 1.0], (ROWS, SIGNS))


class _Rows(dict):
    """The table row of each word, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > _TABLE_SIZE:
            self.clear()
        self[word] = row = crc32(word) % ROWS
        return row


_rows = _Rows()


def words_of(text: bytes) -> np.ndarray:
    """The table row of each word and mark of a text."""
    words = _PARTS.findall(text)
    return np.fromiter(map(_rows.__getitem__, words), dtype=np.int64, count=len(words))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed signatures of the neighbours of each row's words, one column per dimension."""
    total = np.zeros(ROWS * WIDTH)

    def add(held: list[np.ndarray]) -> None:
        left, right = np.concatenate([h[:-1] for h in held]), np.concatenate([h[1:] for h in held])
        for word, other in ((left, right), (right, left)):
            for k in range(SIGNS):
                total[:] += np.bincount(word * WIDTH + _PLACES[other, k], _VALUES[other, k], len(total))

    held, size = [], 0
    for batch in batches:
        for text in texts(batch.column(0)):
            held.append(words_of(text))
            size += len(held[-1])
            if size > _WORDS_AT_ONCE:
                add(held)
                held, size = [], 0
    if held:
        add(held)
    table = total.reshape(ROWS, WIDTH)
    seen = np.flatnonzero(table.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *[pa.array(table[seen, d]) for d in range(WIDTH)]],
                                     ["row", *[f"d{d}" for d in range(WIDTH)]])


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """``ROWS`` vectors of length one (or zero, where no word was seen), from all of ``docs``."""
    names = [f"d{d}" for d in range(WIDTH)]
    sums = docs.select(text).mapInArrow(_neighbours, "row long, " + ", ".join(f"{n} double" for n in names))
    found = sums.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    vectors = np.zeros((ROWS, WIDTH), dtype=np.float32)
    if len(found):
        values = np.stack([found[n].to_numpy() for n in names], axis=1)
        values /= np.linalg.norm(values, axis=1, keepdims=True) + 1e-9
        values -= values.mean(axis=0)  # what all words share, the frequent neighbours, tells nothing
        vectors[found["row"].to_numpy()] = values / (np.linalg.norm(values, axis=1, keepdims=True) + 1e-9)
    return vectors


def pooled(docs: DataFrame, vectors: np.ndarray, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` with ``features``: mean and spread of the vectors; zeros without words."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.zeros((len(batch), 2 * WIDTH), dtype=np.float32)
            for i, t in enumerate(texts(batch.column(batch.num_columns - 1))):
                found = words_of(t)
                if len(found):
                    counts = np.bincount(found, minlength=ROWS) if len(found) > ROWS else None
                    own = shared.value[found] if counts is None else shared.value
                    share = np.full(len(found), 1 / len(found), np.float32) if counts is None else (counts / len(found)).astype(np.float32)
                    mean = share @ own
                    features[i] = np.concatenate([mean, np.sqrt(np.maximum(share @ (own * own) - mean * mean, 0))])
            column = pa.FixedSizeListArray.from_arrays(pa.array(features.ravel()), 2 * WIDTH).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], [*batch.schema.names[:-1], "features"])

    kept = docs.select(*[c for c in docs.columns if c != text], text)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInArrow(run, f"{fields}, features array<float>")


class Network:
    """Two layers on standardized features; trained with Adam, then calibrated by a temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, seed: int = 0, epochs: int = 40, batch: int = 128):
        self.constant = float(y.mean()) if len(y) else 0.5
        self.trained = len(y) >= 10 and 0 < self.constant < 1
        if not self.trained:
            return
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(x))
        held, used = order[:max(2, len(x) // 5)], order[max(2, len(x) // 5):]
        self.mean, self.scale = x[used].mean(axis=0), x[used].std(axis=0) + 1e-4
        self.p = [rng.standard_normal((x.shape[1], HIDDEN)) / np.sqrt(x.shape[1]), np.zeros(HIDDEN),
                  rng.standard_normal(HIDDEN) / np.sqrt(HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        m, s, step = [np.zeros_like(w) for w in self.p], [np.zeros_like(w) for w in self.p], 0
        for epoch in range(epochs):
            for part in np.array_split(rng.permutation(used), max(1, len(used) // batch)):
                step += 1
                z = (x[part] - self.mean) / self.scale
                hidden = np.maximum(z @ self.p[0] + self.p[1], 0)
                off = (_sigmoid(hidden @ self.p[2] + self.p[3]) - y[part]) / len(part)
                back = np.outer(off, self.p[2]) * (hidden > 0)
                for i, g in enumerate((z.T @ back, back.sum(axis=0), hidden.T @ off, off.sum(keepdims=True))):
                    g = g + 1e-4 * self.p[i]
                    m[i] += 0.1 * (g - m[i])
                    s[i] += 0.001 * (g * g - s[i])
                    self.p[i] -= 3e-3 * (1 - epoch / epochs) * m[i] / (1 - 0.9 ** step) / (np.sqrt(s[i] / (1 - 0.999 ** step)) + 1e-8)
        logits = self.logits(x[held])
        loss = lambda t: -np.log(np.maximum(np.where(y[held] > 0, _sigmoid(logits / t), _sigmoid(-logits / t)), 1e-12)).mean()
        self.temperature = min(np.geomspace(0.5, 10, 60), key=loss)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum((x - self.mean) / self.scale @ self.p[0] + self.p[1], 0) @ self.p[2] + self.p[3]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature) if self.trained else np.full(len(x), self.constant)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``labels`` has ids and labels 0 or 1; labels of ``held_out`` rows are never
    read, null ones are left out, and of several for one id the lowest counts.
    Only the text is scored.  Without labels of both kinds the score is their
    share, or a half.  Null and empty texts have zeros as features.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    features = written(pooled(rows, word_vectors(rows)), "quality_model", "features")
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("label")).dropna().groupBy("_id").agg(F.min("label").alias("label"))
    taught = features.filter("NOT held_out").join(known, F.col("doc_id") == F.col("_id"))
    taught = sample_by_hash(taught.select("doc_id", "features", "label"), MAX_LABELLED, "doc_id").select("features", "label").toArrow()
    x = np.array(taught["features"].to_pylist(), dtype=np.float64).reshape(-1, 2 * WIDTH)
    network = docs.sparkSession.sparkContext.broadcast(Network(x, taught["label"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(2).flatten().to_numpy().reshape(-1, 2 * WIDTH)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(network.value.probabilities(x))], ["doc_id", "held_out", "score"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    scored = features.mapInArrow(run, f"doc_id {id_type}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; the labels of a third, chosen by the checksum of the id, are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return score_quality(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels"), held_out)
