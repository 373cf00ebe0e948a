"""Daily rollforward restarts, its laws, and the failure-risk model."""

import base64
import datetime as dt
import os
import random

from pyspark.sql import functions as F

from pressroom.operators import keyed, risk
from pressroom.plans import catalog, kv
from pressroom.sources import read_table
from pressroom.sources.tables import SCHEMAS


def _snapshots(spark, root):
    return sorted((tuple(r) for r in spark.read.parquet(root).select("day", "key", "value", "seq").collect()), key=str)


def test_restart_within_a_day_loses_nothing(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    store, log = read_table(spark, data, "kv_store"), read_table(spark, data, "kv_changes")
    books, posts = catalog.stored_catalog(spark, data), read_table(spark, data, "book_edits")
    kv_run = lambda rows, root: kv.rollforward_kv(spark, store, rows, root)
    book_run = lambda rows, root: catalog.rollforward_catalog(spark, books, rows, root)
    for name, run, rows in (("kv", kv_run, log), ("catalog", book_run, posts)):
        full, parts = f"{scratch_dir}/{name}-full", f"{scratch_dir}/{name}-parts"
        run(rows, full)
        seqs = sorted(r["seq"] for r in rows.select("seq").distinct().collect())
        for share in (0.31, 0.32, 1):
            run(rows.filter(F.col("seq") <= seqs[int(share * (len(seqs) - 1))]), parts)
        every = lambda root: sorted((tuple(r) for r in spark.read.parquet(root).collect()), key=str)
        assert every(parts) == every(full)


def test_a_day_that_empties_the_table_keeps_its_snapshot(spark, scratch_dir):
    day = lambda d: dt.datetime(2026, 1, d, 12, tzinfo=dt.timezone.utc)
    rows = [(1, "user", "user-1", "put", "a", day(5)), (2, "user", "user-1", "delete", None, day(6)),
            (3, "user", "user-2", "put", "b", day(7))]
    kv.rollforward_kv(spark, spark.createDataFrame([], "key string, value string"),
                      spark.createDataFrame(rows, SCHEMAS["kv_changes"]), scratch_dir + "/s")
    found = spark.read.parquet(scratch_dir + "/s").groupBy("day").agg(F.count("key").alias("n")).orderBy("day").collect()
    assert [r["n"] for r in found] == [1, 0, 1]


def test_risk_model_learns_a_planted_signal(spark):
    # Made-up requests: numbers typed with '+' fail far more often than others.
    rng = random.Random(7)
    rows = []
    t0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    for i in range(2000):
        plus = rng.random() < 0.4
        fails = rng.random() < (0.8 if plus else 0.1)
        rows.append((i, "hello", None, ("+33" if plus else "06") + "12345678", t0 + dt.timedelta(minutes=i),
                     1.0 if fails else 0.0))
    df = risk.request_features(spark.createDataFrame(
        rows, "transaction_id bigint, message string, sender string, target string, requested_at timestamp, "
              "label double"))
    train, test = df.filter("transaction_id < 1500"), df.filter("transaction_id >= 1500")
    scored = risk.score(risk.train(train), test)
    assert risk.area_under_roc(scored) > 0.8
    assert scored.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
