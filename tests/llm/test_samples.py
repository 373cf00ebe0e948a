from pyspark.sql import functions as F

from pressroom.llm.common import sample_by_hash


def test_the_least_hashes_are_taken(spark):
    rows = spark.range(50_000, numPartitions=8)
    for limit in (0, 10, 1000, 60_000):
        taken = [r.id for r in sample_by_hash(rows, limit, "id").collect()]
        assert taken == [r.id for r in rows.orderBy(F.xxhash64("id"), "id").limit(limit).collect()]


def test_one_task_receives_little_more_than_the_limit(spark):
    plan = sample_by_hash(spark.range(50_000), 100, "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan and "xxhash64" in plan
    assert sample_by_hash(spark.range(0), 100, "id").count() == 0
