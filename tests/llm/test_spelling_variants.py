import random
import re
from collections import Counter

import pytest

from pressroom.llm import spelling_variants
from tests.llm.corpus import frame, odd_texts


def one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def variants_by_trial(texts, min_count=5):
    """The result, by comparing every two words."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= min_count}
    near = {w: [o for o in counts if one_edit_apart(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(rows)


def corpus(rng):
    """Invented words, each with rarer and rarer misspellings of misspellings."""
    texts = odd_texts(rng)[:9] + ["ÀÉÎÕÜ× àéîõü÷ ÿÿÿÿÿÿ ÿÿÿÿÿÿÿ " * 6, "Aaaaaa aaaaaaa, AAAAAAAA " * 5 + "x" * 300 + " " + ("y" * 299 + " ") * 6 + ("y" * 300 + " ") * 30]
    for _ in range(60):
        word, n = "".join(rng.choice("abcdeéÀ") for _ in range(rng.randint(6, 9))), rng.randint(5, 700)
        while n >= 3:
            texts.append(f"{word} 1 {word.upper() if word.isascii() else word}_" * (n // 2))
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            word = word[:at] + rng.choice(["", "b", "é", "ÿ"]) + word[at + (kind > 0):]
            n //= rng.choice([1, 4, 6, 8])
            if rng.random() < .1:
                break
    return texts


@pytest.mark.parametrize("limits", [{}, {"WORDS_PER_FILTER": 16, "WORDS_AT_ONCE": 40, "LONGEST": 8, "COUNTED": 3}])
def test_against_every_pair_of_words(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(spelling_variants, name, value)
    texts = corpus(random.Random(8))
    expected = variants_by_trial(texts)
    assert sum(r[1] is not None for r in expected) > 20 and any(r[1] not in (None, r[2]) for r in expected)
    docs = frame(spark, texts).selectExpr("*", "1 as word", "2 as n").repartition(3)
    assert sorted(map(tuple, spelling_variants.spelling_variants(docs).collect())) == expected


def test_no_words(spark):
    assert spelling_variants.spelling_variants(frame(spark, [])).count() == 0
    assert spelling_variants.spelling_variants(frame(spark, [None, "rarely"])).count() == 0
