import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pressroom.llm import attention_model as model
from pressroom.llm import language_model
from pressroom.llm.language_model import score_texts
from tests.llm.corpus import frame, odd_texts, sentence


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/word_bpe_49k.json"


@pytest.fixture(scope="module")
def small():
    rng = np.random.default_rng(3)
    pairs = rng.poisson(0.4, (60, 60)).astype(np.float32)
    of_class, embeddings = model.classes_of(pairs)
    params = {k: v + rng.standard_normal(v.shape).astype(np.float32) * 0.1 for k, v in model.first_params(embeddings).items()}
    return model.Scorer(pairs, of_class), params


def test_probabilities_of_all_next_subwords_add_up_to_one(small):
    scorer, params = small
    x = np.repeat(np.random.default_rng(4).integers(0, 60, (1, model.LENGTH)), 60, axis=0)
    y = np.repeat(np.arange(60)[:, None], model.LENGTH, axis=1)
    total = np.exp(scorer.log_probability(params, model.projected(params), x, y)).sum(axis=0)
    assert np.allclose(total, 1, atol=1e-4)


def test_later_subwords_do_not_change_earlier_predictions(small):
    scorer, params = small
    x = np.random.default_rng(5).integers(0, 60, (1, model.LENGTH))
    changed = x.copy()
    changed[0, -3:] = 7
    one, two = (scorer.log_probability(params, model.projected(params), v, x) for v in (x, changed))
    assert np.allclose(one[0, :-3], two[0, :-3]) and not np.allclose(one[0, -3:], two[0, -3:])


def test_gradient_equals_differences(small):
    scorer, params = small
    rng = np.random.default_rng(6)
    x, y = rng.integers(0, 60, (2, 3, model.LENGTH))
    scored = np.ones(x.shape, dtype=bool)
    scored[:, :model.CONTEXT] = False
    gradient = scorer.gradient(params, x, y, scored)
    loss = lambda p: -scorer.log_probability(p, model.projected(p), x, y).astype(np.float64).mean()
    for name, g in gradient.items():
        direction = np.sign(g).astype(np.float32) * 2e-3
        up, down = ({**params, name: params[name] + s * direction} for s in (1, -1))
        assert loss(up) - loss(down) == pytest.approx(2 * (g * direction).sum(), rel=0.1, abs=1e-4), name


def test_windows_score_every_subword_once():
    for n in (1, 15, 16, 17, 100):
        ids = np.arange(1, n + 1)
        x, y, scored = model.windows(ids, 0)
        assert sorted(y[scored]) == ids.tolist() and np.array_equal(x[:, 1:], y[:, :-1])


def test_sixteen_subwords_before_a_target_count(small):
    scorer, params = small
    ids = np.random.default_rng(7).integers(1, 60, 48)
    changed = ids.copy()
    changed[16] = ids[16] % 59 + 1
    logs = []
    for line in (ids, changed):
        x, y, _ = model.windows(line, 0)
        logs.append(scorer.log_probability(params, model.projected(params), x, y).ravel())  # one for each subword
    assert not np.isclose(logs[0][32], logs[1][32], rtol=0, atol=1e-7)


def test_training_rounds_take_every_window_once():
    # ids of a tokenizer with 3,000 entries; each text has ids of its own
    texts = [np.arange(a, b) for a, b in ((0, 5), (5, 21), (21, 300), (300, 310), (310, 2000))]
    counts = np.zeros(3000, dtype=np.int64)
    counts[:2000] = 1
    vocabulary = language_model._Vocabulary(counts, "<u2")
    batch = pa.RecordBatch.from_arrays([pa.array([7, 8, 11, 12, 14]), pa.array([t.astype("<u2").tobytes() for t in texts])], ["row", "ids"])
    taken = Counter()
    for turn in range(language_model.ROUNDS):
        for x, y, scored in language_model._round_windows([batch], vocabulary, turn):
            taken.update(y[scored].tolist())
    assert taken == {**dict.fromkeys(vocabulary.place[:2000].tolist(), 1), language_model.END: len(texts)}


def test_baseline_equals_its_definition_and_the_model_beats_it(spark, tokenizer, monkeypatch):
    monkeypatch.setattr("pressroom.llm.language_model.FREQUENT_WORDS", 50)
    rng = random.Random(19)
    words = [sentence(rng, 1) for _ in range(400)]
    # each word is mostly followed by one of a few others, which counts of single words cannot know
    after = {w: rng.sample(words, 3) for w in words}
    texts = odd_texts(rng)[:-1]
    for _ in range(300):
        line = [rng.choice(words)]
        while len(line) < 120:
            line.append(rng.choice(after[line[-1]]))
        texts.append(" ".join(line))
    rows = score_texts(frame(spark, texts), F.col("doc_id") % 5 == 1, tokenizer).collect()
    split = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower() if (t or "").isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), t)) + [None]
             for t in texts]
    counts = Counter(w for i, s in enumerate(split) if i % 5 != 1 for w in s)
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        own = split[r.doc_id]
        expected = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(expected, abs=1e-6) and r.score < 0
    held = [r for r in rows if r.held_out and r.doc_id > 20]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_no_rows_and_nothing_to_learn_from(spark, tokenizer):
    assert score_texts(frame(spark, []), F.lit(False), tokenizer).count() == 0
    row = score_texts(frame(spark, ["a b"]), F.lit(True), tokenizer).first()
    assert row.n_known == 0 and row.train_tokens == 0 and row.score < 0


def test_embedding_gradient_sums_all_places_of_a_subword(small):
    scorer, params = small
    x, y = np.random.default_rng(8).integers(0, 60, (2, 4, model.LENGTH))
    scored = np.ones(x.shape, dtype=bool)
    scored[:, :model.CONTEXT] = False
    whole = scorer.gradient(params, x, y, scored)
    parts = [scorer.gradient(params, x[i:i + 1], y[i:i + 1], scored[i:i + 1]) for i in range(4)]
    for name, g in whole.items():
        assert g.shape == params[name].shape and g.dtype == np.float32
        assert np.allclose(g, sum(p[name] for p in parts) / 4, atol=1e-6), name


def test_words_of_texts_taken_in_parts(monkeypatch):
    monkeypatch.setattr("pressroom.llm.language_model._BYTES_AT_ONCE", 40)
    # made-up texts: every character below 256, other blanks that do not end a word, and texts without words
    texts = ["".join(map(chr, range(256))), None, "", " \n", "  A b\u0085C\x1cd\x0b\x0cÉ ", "İX " * 30, "a\u00a0b\u2028c", "x"]
    parts = list(language_model._words(pa.array(texts, pa.string())))
    expected = [(t or "").encode().lower().split() for t in texts]
    assert len(parts) > 2
    assert [n for sizes, _ in parts for n in sizes.tolist()] == [len(e) for e in expected]
    assert [w for _, words in parts for w in words.to_pylist()] == sum(expected, [])


def test_tasks_encode_only_words_that_are_not_frequent():
    class Encoder:
        asked = []

        def word_ids(self, word):
            self.asked.append(word)
            return np.array([len(word), 7], "<u4").tobytes()

    ids = pa.array([np.array(v, "<u2").tobytes() for v in ([1], [2, 3])], pa.binary())
    frequent = language_model._FrequentWords(pa.array([b"the", b"of"], pa.binary()), np.array([-1.0, -2.0]), ids, "<u2")
    words = pa.array([b"of", b"rare", b"the", b"rare", b"the"], pa.binary())
    rows = list(frequent.describe(np.array([4, 0, 1]), words, Encoder()))
    assert Encoder.asked == [b"rare"]
    assert [(r[0], r[1], r[2], len(r[3])) for r in rows] == [(5, 2, -3.0, 2), (1, 0, 0.0, 0), (2, 1, -1.0, 0)]
    assert [np.frombuffer(r[4], "<u2").tolist() for r in rows] == [[2, 3, 4, 7, 1, 4, 7], [], [1]]
