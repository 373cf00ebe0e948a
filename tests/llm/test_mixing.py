import math
import random
from collections import Counter

from pyspark.sql import functions as F

from pressroom.llm.mixing import mix_sources
from tests.llm.corpus import frame, odd_texts


def test_counts_follow_a_poisson_distribution_with_the_target_mean(spark):
    texts = [f"document {i:06d}" for i in range(12_000)]
    sources = ["big"] * 8000 + ["small"] * 4000
    rows = mix_sources(frame(spark, texts, sources), {"big": 1.0, "small": 2.0}).select("doc_id", "source", "copy").collect()
    times = Counter(r.doc_id for r in rows)
    for ids, mean in ((range(8000), 0.5), (range(8000, 12_000), 2.0)):
        seen = Counter(times[i] for i in ids)
        for k in range(5):
            expected = math.exp(-mean) * mean ** k / math.factorial(k)
            assert abs(seen[k] / len(ids) - expected) < 0.03
    assert all(r.copy <= times[r.doc_id] for r in rows)
    # the order is a shuffle: copies and sources are spread over the whole result
    first = Counter(r.source for r in rows[:len(rows) // 2])
    assert abs(first["big"] / sum(first.values()) - 1 / 3) < 0.05


def test_large_means_and_zero_weights(spark):
    rows = mix_sources(frame(spark, ["x" * 1000, *["y" * 10] * 20], ["a", *["b"] * 20], ids=range(21)),
                       {"a": 0.0, "b": 1.0}).select("doc_id", "source").collect()
    assert {r.source for r in rows} == {"b"}
    assert abs(len(rows) - 120) < 60  # 1200 bytes in texts of 10
    rows = mix_sources(frame(spark, ["x" * 100_000, *[f"{i:010d}" for i in range(50)]], ["a", *["b"] * 50]), {"a": 1.0, "b": 1.0})
    assert abs(rows.filter("source = 'b'").count() / 50 / 100 - 1) < 0.1


def test_same_result_again_and_odd_rows(spark):
    docs = frame(spark, odd_texts(random.Random(4)), [None, "a", "a", None, "b", "b", "c", "c", "only blank", "d"])
    docs = docs.selectExpr("*", "'mine' as _count", "5 as copy")
    one, two = (mix_sources(d, epochs=3.0).drop("text").collect() for d in (docs, docs.repartition(4)))
    assert sorted(map(str, one)) == sorted(map(str, two)) and one
    assert mix_sources(frame(spark, [])).count() == 0
    assert mix_sources(frame(spark, [None, ""])).count() >= 0


def test_equal_rows_are_split(spark):
    docs = spark.range(40_000, numPartitions=8).selectExpr("7L as doc_id", "'same' as text", "'a' as source")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would join partitions this small again
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        sizes = mix_sources(docs, {"a": 1.0}, epochs=3.0).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(merging, before)
    assert len(sizes) > 4 and max(r["count"] for r in sizes) < 0.5 * sum(r["count"] for r in sizes)
