import random

from pressroom.llm.decontamination import THRESHOLD, ItemIndex, find_leaks, words_of
from tests.llm.corpus import frame, odd_texts, sentence


def item(rng):
    """A made-up test item: some sentences of question, a short answer."""
    return sentence(rng, rng.randint(8, 40)).capitalize() + ". " + sentence(rng, rng.randint(2, 9)) + "."


def test_search_returns_exactly_the_items_above_the_threshold():
    rng = random.Random(9)
    words = [sentence(rng, 1) for _ in range(80)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(3, 30))).encode()) for i in range(400)]
    index = ItemIndex(items)
    for _ in range(200):
        asked = set(words_of(" ".join(rng.choices(words, k=rng.randint(1, 40))).encode()))
        terms = [index.term[w] for w in asked if w in index.term]
        scores = [0.0] * len(items)
        for t in terms:
            for i, x in zip(index.items[t - 1], index.weights[t - 1]):
                scores[i] += x
        for threshold in (0.3, THRESHOLD):
            assert sorted(index.search(terms, threshold)) == [i for i, s in enumerate(scores) if s >= threshold]


def test_planted_items_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(10)
    items = [item(rng) for _ in range(60)]
    texts, expected = [], set()
    for i in range(80):
        parts = sentence(rng, rng.randint(0, 900)).split(" ")
        if i % 2:
            for _ in range(rng.randint(1, 3)):
                k = rng.randrange(len(items))
                parts.insert(rng.randint(0, len(parts)), "\n" + items[k].upper())
                expected.add((i, k))
        elif i % 4:  # the question alone is no leak
            parts.insert(0, items[i % 60].split(". ")[0])
        texts.append(" ".join(parts))
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = find_leaks(frame(spark, texts), tests).collect()
    # an item put inside another one breaks it, so a few expected pairs may be gone, never new ones there
    found = {(r.doc_id, leak["item"]) for r in rows for leak in r.leaks}
    assert found <= expected and len(expected - found) <= 2


def test_odd_rows_several_indexes_and_clashing_columns(spark, monkeypatch):
    rng = random.Random(11)
    texts = odd_texts(rng)
    tests = spark.createDataFrame([("a", texts[4]), ("b", None), (None, " "), ("c", texts[4]), ("d", "word")], "item_id string, text string")
    for size in (20_000, 1):
        monkeypatch.setattr("pressroom.llm.decontamination.INDEX_ITEMS", size)
        rows = find_leaks(frame(spark, texts).selectExpr("*", "1 as leaks", "2 as _text"), tests).collect()
        assert len(rows) == len(texts) and rows[0]["_text"] == 2
        found = {r.doc_id: {leak["item"] for leak in r.leaks} for r in rows}
        assert found[4] == found[5] == {"a", "c"} and found[3] == {"d"} and not found[0] and not found[9]
    assert find_leaks(frame(spark, []), tests).count() == 0
    assert find_leaks(frame(spark, texts), tests.limit(0)).count() == len(texts)
