import random

import pytest

from pressroom.llm.sharding import assign_shards, permuted
from pyspark.sql import functions as F
from tests.llm.corpus import frame, odd_texts


@pytest.mark.parametrize("n", [1, 2, 3, 5, 24, 97, 1000, 10_007])
def test_permutation_hits_every_number_once(spark, n):
    rows = spark.range(n).select("id", permuted(F.col("id"), n, 7).alias("to")).collect()
    assert sorted(r.to for r in rows) == list(range(n))
    if n > 900:
        assert sum(r.id == r.to for r in rows) < 10
        assert abs(sum(r.to for r in rows[:n // 2]) / (n // 2) - n / 2) < n / 10


def test_shards_are_even_and_gapless_and_the_same_again(spark):
    docs = frame(spark, odd_texts(random.Random(3)) * 20, ids=[None, 5, 5, 5, -1, 7, 8, 9, 10, 11] * 20)
    rows = assign_shards(docs, 7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == 200 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = assign_shards(docs.repartition(5), 7).collect()
    of = lambda rs: sorted((str(r.doc_id), str(r.text), r.shard, r.slot) for r in rs)
    assert of(rows) == of(again)


def test_empty_small_and_clashing(spark):
    assert assign_shards(frame(spark, [])).count() == 0
    out = assign_shards(frame(spark, ["a", "b"]).selectExpr("*", "9 as shard", "9 as _number", "9 as _at"))
    assert out.columns.count("shard") == 1 and out.filter("slot = 0 AND _number = 9 AND _at = 9").count() == 2
