import random
import re
from collections import Counter

from pressroom.llm.quality_rules import host_rates, judge
from tests.llm.corpus import frame, odd_texts, sentence


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    seen, dup_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup_lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(repeated))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = odd_texts(rng) + ["a b c d e", "a b c d e f a b c d e", "x " * 50, "l1 a\nl1 a\n l1 a\nb\n\nb #$%<> |"]
    for _ in range(60):
        few = sentence(rng, 6).split()
        texts.append("".join(rng.choice(few) + rng.choice(["", "#", "|"]) + rng.choice(" \n\t") for _ in range(rng.randint(1, 80))))
    rows = judge(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = plain_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_a_bad_host_loses_its_documents_and_others_keep_theirs(spark):
    rng = random.Random(2)
    texts = [sentence(rng, 40) for _ in range(120)] + [sentence(rng, 4) for _ in range(40)]
    sources = [f"good{i % 4}" for i in range(100)] + ["bad"] * 60
    kept = {r.doc_id for r in judge(frame(spark, texts, sources)).filter("kept").collect()}
    assert kept == set(range(100))


def test_rates_of_small_hosts_are_shrunk(spark):
    rows = [(f"h{i}", j < 5) for i in range(8) for j in range(100)] + [("tiny", True)]
    rates = {r.host: r.rate for r in host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert abs(rates["h0"] - 0.05) < 0.03 and rates["tiny"] < 1


def test_empty_table_clashing_columns_and_null_hosts(spark):
    assert judge(frame(spark, [])).count() == 0
    docs = frame(spark, ["one two three", None], [None, None]).selectExpr("*", "1 as kept", "'x' as _m", "2 as N_Words")
    out = judge(docs)
    assert [c.lower() for c in out.columns].count("n_words") == 1 and out.filter("kept").count() == 0
    assert out.filter("_m = 'x' AND host_rate IS NOT NULL").count() == 2
