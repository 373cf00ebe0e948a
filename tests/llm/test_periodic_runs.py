import hashlib
import random
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pressroom.llm import periodic_runs
from pressroom.llm.recompression import Grammar, periodic_stretches
from tests.llm.corpus import frame, odd_texts, sentence


def runs_by_trial(words, shortest=24, times=3):
    """Every run, by comparing the words at every distance."""
    found = {}
    for p in range(1, len(words) // times + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j - i + p >= max(shortest, times * p):
                found.setdefault((i, j - i + p), p)
            i = max(j, i + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@st.composite
def documents(draw):
    """Short texts over few words, most with a planted period."""
    words = draw(st.lists(st.integers(0, draw(st.sampled_from([0, 1, 2, 20]))), max_size=90))
    if words and draw(st.booleans()):
        first = draw(st.integers(0, len(words) - 1))
        period = draw(st.integers(1, 1 + (len(words) - first) // 3))
        words = words[:first] + [words[first + i % period] for i in range(len(words) - first)]
    return words


@settings(deadline=None, max_examples=400)
@given(st.lists(documents(), min_size=1, max_size=4), st.sampled_from([3, 24]))
def test_runs_against_every_distance(docs, shortest):
    symbols, expected = [-1], []
    for d, words in enumerate(docs):
        expected += [[s + len(symbols), n, p] for s, n, p in runs_by_trial(words, shortest)]
        symbols += words + [-2 - d]
    assert periodic_stretches(np.array(symbols), max(map(len, docs)), shortest).tolist() == expected


def test_common_extensions_of_all_places():
    rng = random.Random(6)
    words = [rng.choice([0, 0, 0, 1]) for _ in range(40)] + [rng.choice([0, 1, 2]) for _ in range(40)]
    symbols = [-1, *words, -2]
    a, b = (x.ravel() for x in np.meshgrid(np.arange(1, 81), np.arange(1, 81)))
    a, b = a[a != b], b[a != b]
    grammar = Grammar(np.array(symbols))

    def shared(x, y, way):
        n = 0
        while symbols[x + way * n - (way < 0)] == symbols[y + way * n - (way < 0)]:
            n += 1
        return n

    assert grammar.common_after(a, b).tolist() == [shared(x, y, 1) for x, y in zip(a.tolist(), b.tolist())]
    assert grammar.common_before(a, b).tolist() == [shared(x, y, -1) for x, y in zip(a.tolist(), b.tolist())]


def test_report_of_odd_and_repeating_texts(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BATCH_DOCS", 3)
    rng = random.Random(7)
    texts = odd_texts(rng) + ["word " * 20_000, "a b " * 12, "a b " * 11 + "a", " ".join(["x y z"] * 9 + ["q"] * 30)]
    for _ in range(30):
        text, again = sentence(rng, rng.randint(1, 80)), sentence(rng, rng.randint(1, 20))
        texts.append(f"{text}\n{' '.join([again] * rng.randint(2, 9))}\t {text}")
    docs = frame(spark, texts).selectExpr("*", "1 as runs", "2 as collapsed").repartition(3)
    rows = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert len(rows) == len(texts) and sum(r.n_runs > 0 for r in rows.values()) > 15
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_by_trial(words) if len(words) < 5000 else [(0, 20_000, 1)] if words[0] == words[1] else []
        dropped = {w for s, n, p in runs for w in range(s + p, s + n)}
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        collapsed = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert tuple(rows[i])[1:] == (len(runs), *best, best[1] and 1000 * best[1] // best[2],
                                      hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest())


def test_no_rows_and_null_ids(spark):
    assert periodic_runs.periodic_runs(frame(spark, [])).count() == 0
    rows = periodic_runs.periodic_runs(frame(spark, ["a " * 30, "a " * 30], ids=[None, None])).collect()
    assert [(r.doc_id, r.collapsed, len(r.runs)) for r in rows] == [(None, "a", 1)] * 2
