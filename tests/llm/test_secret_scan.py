import random

from pressroom.llm.secret_scan import FEATURES, candidates, described, dictionary, find_secrets, judged
from tests.llm.corpus import frame, odd_texts, sentence

# All values below are made up for these tests and open nothing.
UPPER, HEX = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789abcdef"


def card(rng):
    """A made-up card number with a right check digit."""
    digits = [4, *[rng.randrange(10) for _ in range(14)]]
    total = sum(d if i % 2 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits))
    return "".join(map(str, digits)) + str(-total % 10)


def secret(rng):
    value = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    return rng.choice(["AKIA" + value(UPPER, 15) + "7", f'token = "{value(HEX, 39)}1"', f"password={value(HEX, 17)}1"])


def test_planted_secrets_are_found_and_numbers_are_not(spark):
    rng = random.Random(21)
    texts, expected = [], set()
    for i in range(400):
        parts = [sentence(rng, rng.randint(5, 60))]
        if i % 4 == 0:
            parts.append(secret(rng))
            expected.add(i)
        elif i % 4 == 1:
            parts.append(card(rng))
        elif i % 4 == 2:
            parts.append("https://example.com/2024/" + "-".join(sentence(rng, 4).split()) + "-2024")
        texts.append(" ".join([*parts, sentence(rng, 30)]))
    rows = find_secrets(frame(spark, texts)).collect()
    assert {r.doc_id for r in rows} == expected
    assert all(texts[r.doc_id].split()[r.word_no].find(r.value) >= 0 for r in rows)


def test_copies_do_not_make_a_secret_a_dictionary_word(spark):
    rng = random.Random(24)
    copied = "notice " + sentence(rng, 20) + " password=kTqWmZrVbNxPdLs7 " + sentence(rng, 20)  # made up for this test
    texts = [copied] * 60 + [f"{sentence(rng, 20)} {secret(rng) if i % 2 else card(rng)} {sentence(rng, 9)}" for i in range(200)]
    docs = frame(spark, texts)
    entries = {r.entry for r in dictionary(docs).collect()}
    assert "notice" in entries and "ktqwmzrvbnxpdls" not in entries
    assert {r.doc_id for r in find_secrets(docs).collect()} >= set(range(60))


def test_every_value_assigned_to_a_credential_name_is_judged(spark):
    rng = random.Random(25)
    # made up for this test
    assigned = {"password=hunter22": "hunter22", "secret: correcthorsebattery": "correcthorsebattery", "pwd=P@ssw0rd!2024": "P@ssw0rd!2024",
                'password = "four words of it"': "four words of it", '{"user":"me","token":"q!7","n":1}': "q!7", "/?pwd=x1&page=2": "x1"}
    texts = [f"{sentence(rng, 20)} {a} {sentence(rng, 20)}" for a in assigned]
    rows = candidates(frame(spark, texts)).collect()
    assert [(r.doc_id, r.value) for r in sorted(rows, key=lambda r: r.doc_id)] == list(enumerate(assigned.values()))
    assert all(texts[r.doc_id].split()[r.word_no].find(r.value.split()[0]) >= 0 for r in rows)
    texts += [f"{sentence(rng, 20)} {secret(rng) if i % 2 else card(rng)} {sentence(rng, 9)}" for i in range(200)]
    assert {r.value for r in find_secrets(frame(spark, texts)).collect()} >= {"hunter22", "correcthorsebattery", "P@ssw0rd!2024"}


def test_forest_learns_from_reviewed_findings(spark):
    rng = random.Random(22)
    texts = [f"{sentence(rng, 5)} {'x9' * 10 if i % 2 else '7' * 30} {sentence(rng, 3)}" for i in range(200)]
    docs = frame(spark, texts)
    found = described(candidates(docs), dictionary(docs)).cache()
    reviewed = found.filter("doc_id < 100").selectExpr(*FEATURES, "CAST(doc_id % 2 = 0 AS DOUBLE) AS label")
    rows = judged(found.filter("doc_id >= 100"), reviewed).collect()
    assert len(rows) == 100 and all((r.probability > 0.5) == (r.doc_id % 2 == 0) for r in rows)


def test_odd_rows(spark):
    docs = frame(spark, [*odd_texts(random.Random(23)), "a-" * 60_000 + "1", "key=abc123abc123abc&pwd=1a2b3c4d5e6f7a8b,x"] * 2,
                 ids=[None, *range(11)] * 2).selectExpr("*", "1 as value", "2 as label", "3 as length")
    rows = find_secrets(docs).collect()
    assert {r.doc_id for r in rows} <= {9, 10} and len({r.value for r in rows if r.doc_id == 10}) >= 1
    assert find_secrets(frame(spark, [])).count() == 0
