import random
import re

from pressroom.llm.repeated_passages import cuts, repeated_passages, without_repeats
from tests.llm.corpus import frame, odd_texts, sentence


def test_cuts_depend_on_the_bytes_before_them_only():
    rng = random.Random(13)
    text = (sentence(rng, 800) + " é à ü 💡 " + sentence(rng, 100)).encode()
    ends = cuts(text).tolist()
    assert ends == sorted(set(ends)) and ends[-1] == len(text) and 10 < len(text) / len(ends) < 60
    for a, b in zip([0, *ends], ends):
        text[a:b].decode()
    moved = {e - 7 for e in cuts(b"inserts" + text).tolist()}
    assert {e for e in ends if e > 16} <= moved


def test_planted_passages_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(14)
    passages = [sentence(rng, rng.randint(55, 90)) for _ in range(60)]
    texts = [" ".join([sentence(rng, rng.randint(1, 200)), passages[i % 60], sentence(rng, rng.randint(1, 200))])
             for i in range(120)]
    texts += [sentence(rng, 300) for _ in range(60)]
    shared = sentence(rng, 12)  # a sentence in common is no passage
    texts += [sentence(rng, 100) + " " + shared + " " + sentence(rng, 100) for _ in range(60)]
    found = repeated_passages(frame(spark, texts)).collect()
    ids = {r.doc_id for r in found}
    assert ids <= set(range(120)) and len(ids) == 120
    for r in found:
        part = texts[r.doc_id].encode()[r.start:r.end].decode()
        assert len(set(part.split()[1:-1]) - set(passages[r.doc_id % 60].split())) <= 6
        assert r.first_doc_id == r.doc_id % 60


def test_passages_of_just_enough_words_are_reported_exactly(spark):
    rng = random.Random(17)
    line = "to be read again and again by everyone "  # repeats without end, so few or no cuts fall into it
    passages = [sentence(rng, 50 + i % 3) for i in range(150)] + [(line * 9).strip(), "la " * 51 + "la", "é " * 49 + "é"]
    passages += [sentence(rng, 49) for _ in range(20)]  # one word too few
    n = len(passages)
    texts = [" ".join([sentence(rng, rng.randint(1, 80)), passages[i % n], sentence(rng, rng.randint(1, 80))]) for i in range(2 * n)]
    found = {r.doc_id: r for r in repeated_passages(frame(spark, texts)).collect()}
    assert set(found) == {i for i in range(2 * n) if len(passages[i % n].split()) >= 50}
    for i, r in found.items():
        assert texts[i].encode()[r.start:r.end].decode() == passages[i % n]
        assert (r.n_words, r.first_doc_id) == (len(passages[i % n].split()), i % n)


def test_overlapping_passages_of_two_documents_are_removed_once(spark):
    words = sentence(random.Random(18), 120).split()
    texts = [" ".join(words[:70]), " ".join(words[40:]), "new " + " ".join(words) + " end"]
    rows = {r.doc_id: r.text for r in without_repeats(frame(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: texts[1], 2: "new  end"}


def test_removal_keeps_every_text_once(spark):
    rng = random.Random(15)
    text, other = sentence(rng, 500), sentence(rng, 500)
    rows = {r.doc_id: r.text for r in without_repeats(frame(spark, [text, other + " " + text, text, None, "é"])).collect()}
    assert rows[0] == text and rows[1].startswith(other) and len(rows[1]) < len(other) + 250
    assert len(rows[2]) < 60 and rows[3] is None and rows[4] == "é"


def test_odd_rows(spark):
    texts = odd_texts(random.Random(16))
    long = texts[-1]
    docs = frame(spark, [*texts, long, long, "x" * 300_000], ids=[*range(9), 50, 50, None, 51])
    docs = docs.selectExpr("*", "1 as digest", "2 as start", "3 as id")
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found} > {50} and len({r.doc_id for r in found}) == 2
    assert repeated_passages(docs.filter("doc_id = 50")).count() == 0
    assert without_repeats(docs).count() == 13 and repeated_passages(frame(spark, [])).count() == 0


def test_against_every_fifty_words_of_every_document(spark):
    rng = random.Random(19)
    parts = [sentence(rng, rng.randint(5, 60)) for _ in range(25)]
    texts = [rng.choice([" ", "\n", " \t"]).join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(60)]
    where = {}
    for i, text in enumerate(texts):
        at = [m.span() for m in re.finditer(r"\S+", text)]
        for w in range(len(at) - 49):
            where.setdefault(text[at[w][0]:at[w + 49][1]], set()).add(i)
    expected = set()
    for i, text in enumerate(texts):
        at, first = [m.span() for m in re.finditer(r"\S+", text)], None
        for w in range(max(0, len(at) - 49) + 1):
            repeated = w + 49 < len(at) and len(where[text[at[w][0]:at[w + 49][1]]]) > 1
            if repeated and first is None:
                first = w
            if not repeated and first is not None:
                expected.add((i, at[first][0], at[w + 48][1], w - first + 49, min(where[text[at[first][0]:at[first + 49][1]]])))
                first = None
    assert len(expected) > 30
    assert {tuple(r) for r in repeated_passages(frame(spark, texts)).collect()} == expected
