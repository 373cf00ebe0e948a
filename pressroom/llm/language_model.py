"""Score texts with a causal self-attention model trained on the corpus itself.

1. Words are counted over all training documents, for the word baseline.
2. Every document is encoded once and kept as ids of the tokenizer.
3. Subwords, which gives the model's vocabulary, and then pairs of neighbouring
   ones are counted over all training documents.
4. Tasks train the attention model on windows of their documents, all from the
   same parameters; the results are averaged, and the next round goes on from
   there.  Each round takes other windows, and together they take every window
   of every training document.
5. Overlapping windows score every subword of every document once.

Only tables of fixed size (frequent words, subword pairs, parameters) pass
through the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pressroom.llm.attention_model import (CONTEXT, Scorer, classes_of, first_params, projected, train, windows)
from pressroom.llm.common import read_corpus, written
from pressroom.llm.word_encoder import word_encoder

# Subwords with an entry of their own in the pair table; the others share one and are told apart by their counts.
VOCABULARY = 2048
END, OTHER = 0, VOCABULARY - 1
# Words whose ids and baseline are looked up in the task; the baseline of rarer words comes from a join with all counts.
FREQUENT_WORDS = 1 << 18
ROUNDS = 2
_WINDOWS_AT_ONCE = 256
_WINDOWS_SHUFFLED = 1 << 14
_BYTES_AT_ONCE = 1 << 25


def _words(column: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The words of the texts, A-Z in lower case, for some texts at a time: how many each has, and all in a row."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes, dtype=np.int64) - sizes) // _BYTES_AT_ONCE, prepend=-1))
    for start, stop in zip(cuts, [*cuts[1:], len(column)]):
        trimmed = pc.ascii_trim_whitespace(column.slice(start, stop - start).cast(pa.string()))
        lines = pc.ascii_split_whitespace(pc.ascii_lower(pc.if_else(pc.equal(trimmed, ""), None, trimmed)))
        yield pc.fill_null(pc.list_value_length(lines), 0).to_numpy(zero_copy_only=False), lines.flatten().cast(pa.binary())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, words in _words(batch.column(0)):
            yield pa.RecordBatch.from_arrays(words.value_counts().flatten(), ["word", "n"])


def _most_frequent(words: DataFrame) -> DataFrame:
    """Words above the lowest step of frequency that no more than ``FREQUENT_WORDS`` words reach."""
    step = F.floor(F.log2("n") * 8)
    enough, total = 1 << 30, 0
    for row in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # a few hundred at most
        total += row["count"]
        if total > FREQUENT_WORDS:
            break
        enough = row["step"]
    return words.filter(step >= enough)


def _id_type(tokenizer: str) -> str:
    """The narrowest numbers that hold every id of the tokenizer."""
    return "<u2" if word_encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def _subword_counts(encoded: DataFrame, tokenizer: str) -> np.ndarray:
    """How often each id of the tokenizer occurs in the documents with these ``ids``."""
    size, id_type = word_encoder(tokenizer).tokenizer.get_vocab_size(), _id_type(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_py(), id_type))
                total[:len(found)] += found
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["id", "n"])

    counts = encoded.mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(size, dtype=np.int64)
    found[counts["id"].to_numpy()] = counts["n"].to_numpy()
    return found


def _narrow(ids: Iterable[bytes], id_type: str) -> list[bytes]:
    """The same numbers, 32 bits wide, in another width."""
    found, width = list(ids), np.dtype(id_type).itemsize
    data = np.frombuffer(b"".join(found), "<u4").astype(id_type).tobytes()
    ends = list(accumulate((len(f) * width // 4 for f in found), initial=0))
    return [data[a:b] for a, b in pairwise(ends)]


def _word_ids(tokenizer: str):
    """Adds the ids of each word to rows ``word, n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, id_type = word_encoder(tokenizer), _id_type(tokenizer)
        for batch in batches:
            ids = _narrow(map(encoder.word_ids, batch.column(0).to_pylist()), id_type)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], ["word", "n", "ids"])

    return run


class _FrequentWords:
    """Ids and baseline of the frequent words, found once for all tasks."""

    def __init__(self, words: pa.Array, base: np.ndarray, ids: pa.Array, id_type: str):
        self.words, self.base, self.ids, self.id_type = words, base, ids, id_type

    def describe(self, sizes: np.ndarray, words: pa.Array, encoder) -> Iterator[tuple]:
        """``n_tokens, n_frequent, base, rare, ids`` of each text, from its number of words and all words in a row."""
        words = words.dictionary_encode()
        place = pc.fill_null(pc.index_in(words.dictionary, value_set=self.words), -1).to_numpy(zero_copy_only=False).copy()
        other = np.flatnonzero(place < 0)
        place[other] = len(self.words) + np.arange(len(other))
        new = words.dictionary.take(pa.array(other)).to_pylist()
        ids = pa.concat_arrays([self.ids, pa.array(_narrow(map(encoder.word_ids, new), self.id_type), pa.binary())])
        hashes = np.fromiter(map(xxh64_intdigest, new, repeat(42)), np.uint64, len(new)).view(np.int64)
        place = place[words.indices.to_numpy()]
        ends = np.cumsum([0, *sizes], dtype=np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(ends, ids.take(pa.array(place))), b"")
        for start, stop, found in zip(ends[:-1].tolist(), ends[1:].tolist(), joined):
            line = place[start:stop]
            rare = line[line >= len(self.words)] - len(self.words)
            yield stop - start + 1, stop - start - len(rare), self.base[line[line < len(self.words)]].sum(), hashes[rare], found.as_py()


def _encode(tokenizer: str, frequent):
    """Per document: its words, its frequent words' baseline, its other words' hashes and its ids."""
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for part in _words(batch.column(2)) for row in frequent.value.describe(*part, word_encoder(tokenizer))]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                             ["doc_id", "held_out", "n_tokens", "n_frequent", "base", "rare", "ids"])

    return run


class _Vocabulary:
    """The model's subwords: ``place`` of each id of the tokenizer, and how rare it is among those that share one."""

    def __init__(self, counts: np.ndarray, id_type: str):
        self.id_type, self.place = id_type, np.full(len(counts), OTHER, dtype=np.int32)
        own = np.argsort(-counts, kind="stable")[:VOCABULARY - 2]
        self.place[own] = np.arange(1, len(own) + 1)
        others = np.where(self.place == OTHER, counts + 0.5, 0)
        self.rarity = np.where(self.place == OTHER, np.log(np.maximum(others, 0.5) / max(others.sum(), 0.5)), 0.0)

    def lines(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The model's subwords of each document with the end behind them."""
        for value in column:
            ids = np.frombuffer(value.as_py(), self.id_type)
            line = np.full(len(ids) + 1, END, self.place.dtype)
            self.place.take(ids, out=line[:-1], mode="clip")
            yield line

    def spelling(self, column: pa.Array) -> list[float]:
        """Log-probability of each document's shared subwords, given that they are such."""
        return [self.rarity[np.frombuffer(value.as_py(), self.id_type)].sum() for value in column]


def _count_pairs(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(VOCABULARY * VOCABULARY, dtype=np.int64)
        for batch in batches:
            line = np.concatenate([[END], *vocabulary.value.lines(batch.column(0))], dtype=np.int64)
            np.add.at(total, line[:-1] * VOCABULARY + line[1:], 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])

    return run


def _round_windows(batches: Iterable[pa.RecordBatch], vocabulary: _Vocabulary, turn: int) -> Iterator[list[np.ndarray]]:
    """Blocks of shuffled windows that round ``turn`` trains on, from rows ``row, ids``.

    Window ``i`` of a document belongs to the round ``(row + i) % ROUNDS``, so
    every window has one, also the only window of a short text.
    """
    rng, held, size = np.random.default_rng(turn), [], 0

    def block() -> list[np.ndarray]:
        parts = [np.concatenate(p) for p in zip(*held)]
        order = rng.permutation(len(parts[0]))
        return [p[order] for p in parts]

    for batch in batches:
        for row, ids in zip(batch.column(0).to_pylist(), vocabulary.lines(batch.column(1))):
            mine = slice((turn - row) % ROUNDS, None, ROUNDS)
            held.append([p[mine] for p in windows(ids, END)])
            size += len(held[-1][0])
            if size >= _WINDOWS_SHUFFLED:
                yield block()
                held, size = [], 0
    if size:
        yield block()


def _train_round(spark: SparkSession, learned_from: DataFrame, vocabulary, scorer, params: dict, turn: int) -> dict:
    """Parameters trained in every task on its own windows, averaged by the number of windows."""
    start = spark.sparkContext.broadcast(params)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new, n = train(scorer.value, start.value, _round_windows(batches, vocabulary.value, turn))
        if n:
            flat = np.concatenate([new[k].ravel() for k in sorted(new)]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * n), pa.array(np.full(len(flat), n))], ["at", "value", "weight"])

    found = learned_from.mapInArrow(run, "at long, value double, weight long").groupBy("at").agg(
        (F.sum("value") / F.sum("weight")).alias("value")).toArrow()
    if not len(found):
        return params
    flat = np.empty(len(found), dtype=np.float32)
    flat[found["at"].to_numpy()] = found["value"].to_numpy()
    names = sorted(params)
    pieces = np.split(flat, np.cumsum([params[k].size for k in names])[:-1])
    return {k: piece.reshape(params[k].shape) for k, piece in zip(names, pieces)}


def _score(vocabulary, scorer, params):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = projected(params.value)

        def scores(lines: list[np.ndarray]) -> np.ndarray:
            x, y, scored = map(np.concatenate, zip(*[windows(ids, END) for ids in lines]))
            of = np.repeat(np.arange(len(lines)), [max(1, -(-len(ids) // (x.shape[1] - CONTEXT))) for ids in lines])
            total = np.zeros(len(lines))
            for i in range(0, len(x), _WINDOWS_AT_ONCE):
                part = slice(i, i + _WINDOWS_AT_ONCE)
                logs = scorer.value.log_probability(params.value, table, x[part], y[part]) * scored[part, CONTEXT:]
                total += np.bincount(of[part], logs.sum(axis=1, dtype=np.float64), len(lines))
            return total

        for batch in batches:
            found, held, size = [], [], 0
            for ids in vocabulary.value.lines(batch.column(1)):
                held.append(ids)
                size += len(ids)
                if size > 1 << 16:
                    found.append(scores(held))
                    held, size = [], 0
            if held:
                found.append(scores(held))
            score = np.concatenate([*found, np.empty(0)]) + vocabulary.value.spelling(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["row", "score"])

    return run


def score_texts(docs: DataFrame, held_out: Column, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Nothing is learned from rows with ``held_out``.  Tokens are the words, A-Z
    in lower case, and one end.  ``base_score`` is the log10 probability under
    smoothed word counts, ``score`` that under the attention model.  Null and
    empty texts consist of the end alone.  Repeated rows are scored each.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    learned = rows.filter("NOT held_out")
    words = written(learned.select("text").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")),
                    "language_model", "words")
    ends = learned.count()
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    base = lambda n: np.log10((n + 0.5) / (tokens + 0.5 * (distinct + 1)))

    often = _most_frequent(words).mapInArrow(_word_ids(tokenizer), "word binary, n long, ids binary").toArrow()
    frequent = _FrequentWords(often["word"].combine_chunks(), base(often["n"].to_numpy()), often["ids"].combine_chunks(), _id_type(tokenizer))

    id_type = docs.schema[doc_id].dataType.simpleString()
    encoded = rows.mapInArrow(_encode(tokenizer, spark.sparkContext.broadcast(frequent)), f"doc_id {id_type}, held_out boolean, n_tokens long, "
                              "n_frequent long, base double, rare array<long>, ids binary")
    encoded = written(encoded.withColumn("row", F.monotonically_increasing_id()), "language_model", "encoded")

    learned_rows = encoded.filter("NOT held_out").select("row", "ids")
    learned_ids = learned_rows.select("ids")
    vocabulary = spark.sparkContext.broadcast(_Vocabulary(_subword_counts(learned_ids, tokenizer), _id_type(tokenizer)))
    found = learned_ids.mapInArrow(_count_pairs(vocabulary), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(VOCABULARY * VOCABULARY, dtype=np.float32)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    pairs = pairs.reshape(VOCABULARY, VOCABULARY)
    of_class, embeddings = classes_of(pairs)
    scorer, params = spark.sparkContext.broadcast(Scorer(pairs, of_class)), first_params(embeddings)
    for turn in range(ROUNDS):
        params = _train_round(spark, learned_rows, vocabulary, scorer, params, turn)
    scores = encoded.select("row", "ids").mapInArrow(_score(vocabulary, scorer, spark.sparkContext.broadcast(params)), "row long, score double")

    # Words that are not frequent: a word never learned keeps the baseline of zero occurrences.
    unseen = float(base(0))
    value = F.log10((F.col("n") + 0.5) / (tokens + 0.5 * (distinct + 1))) - unseen
    rare = encoded.select("row", F.explode("rare").alias("hash")).join(
        words.select(F.xxhash64("word").alias("_hash"), "n"), F.col("hash") == F.col("_hash"))
    rare = rare.groupBy("row").agg(F.sum(value).alias("more"), F.count("*").alias("n_rare"))
    end = float(base(ends))
    result = encoded.drop("ids").join(scores, "row").join(rare, "row", "left")
    return result.select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + (1 if ends else 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + end + F.size("rare") * unseen + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") / float(np.log(10))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of all documents; a fifth, chosen by the checksum of the id, is held out."""
    docs = read_corpus(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(docs, held_out, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
