import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from pressroom.llm.bk_tree import Forest
from pressroom.llm.near_duplicates import components, fingerprint, fingerprint_links, near_duplicates
from tests.llm.corpus import frame, odd_texts, sentence


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(bits):
    """Smallest index reachable over pairs at most three bits apart."""
    label = list(range(len(bits)))
    changed = True
    while changed:
        changed = False
        for i in range(len(bits)):
            low = min(label[j] for j in range(len(bits)) if (bits[i] ^ bits[j]).bit_count() <= 3)
            changed, label[i] = changed or low != label[i], low
    return label


def clouds(rng, centres, size):
    """Distinct 64-bit numbers, most of them in chains a few bits apart."""
    found = set()
    for _ in range(centres):
        at = rng.getrandbits(64)
        for _ in range(size):
            found.add(at)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                at ^= 1 << bit
    return sorted(found)


def test_fingerprint_equals_its_definition():
    rng = random.Random(5)
    for text in [*odd_texts(rng)[:-1], "Two Words", "a b c", sentence(rng, 300), "É é E e"]:
        assert fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_tree_search_equals_brute_force():
    rng = random.Random(6)
    points = np.array(clouds(rng, 20, 20), dtype=np.uint64)
    tree = np.sort(np.array([rng.randrange(5) for _ in points]))
    found = {(int(q), int(p)) for a, b in Forest(tree, points).within(tree, points, 3) for q, p in zip(a, b)}
    assert found == {(i, j) for i in range(len(points)) for j in range(len(points))
                     if tree[i] == tree[j] and int(points[i] ^ points[j]).bit_count() <= 3}


def test_components_equal_brute_force_also_with_crowded_shards(spark):
    bits = clouds(random.Random(7), 25, 16)
    signed = [(b - (1 << 64) if b >> 63 else b, i) for i, b in enumerate(bits)]
    prints = spark.createDataFrame(signed, "bits long, node long")
    for tree_size in (4096, 3):
        found = dict(range_pair for range_pair in enumerate(range(len(bits))))
        found.update({r.node: r.component for r in components(fingerprint_links(prints, tree_size=tree_size)).collect()})
        assert [found[i] for i in range(len(bits))] == plain_components(bits)


def test_documents_with_odd_rows(spark):
    rng = random.Random(8)
    text = sentence(rng, 400)
    texts = odd_texts(rng) + [text, text.upper(), text + " end", sentence(rng, 400)]
    ids = [i + 100 for i in range(len(texts))]
    ids[4] = None
    rows = near_duplicates(frame(spark, texts, ids=ids).selectExpr("*", "1 as component_id", "2 as bits", "3 as node")).collect()
    assert len(rows) == len(texts)
    group = {r.doc_id: r.component_id for r in rows}
    assert group[110] == group[111] == group[112] == 110 and group[113] == 113
    assert group[100] == group[101] == group[102] == group[108] == 100  # no words: fingerprint zero
    assert group[None] == group[105] == 105
    assert near_duplicates(frame(spark, [])).count() == 0
    assert near_duplicates(frame(spark, ["a"], ids=[None])).first().component_id is None
