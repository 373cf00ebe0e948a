"""Keyed tables and change logs, against fixtures and a sequential model."""

import random

import pytest
from pyspark.sql import functions as F

from pressroom.operators import keyed
from pressroom.operators.ordered import bucket_scan, number_rows
from tests import models

LOG = "seq bigint, ns string, key string, op string, value string"
KV = "key string, value string"


def _table(df):
    return {r["key"]: (r["value"], r["seq"]) for r in df.collect()}


def test_change_log_fixture(spark):
    log = spark.createDataFrame([
        (1, "user", "user-0", "put", "a"), (2, "book", "book-1", "put", "b"),
        (3, "user", "user-0", "put", "c"), (4, "book", None, "truncate", None),
        (5, "book", "book-2", "put", "d"), (6, "user", "user-1", "put", "e"),
        (7, "user", "user-1", "delete", None), (8, "user", "user-9", "delete", None)], LOG)
    store = spark.createDataFrame([], KV)
    got = _table(keyed.replay_changes(store, log))
    assert got == {"user-0": ("c", 3), "book-2": ("d", 5)}


def test_appends_take_consecutive_keys_and_reuse_explicit_ones(spark):
    rows = [(i, "user", None, "append", f"v{i}") for i in range(11)]
    rows += [(20, "user", "user-10", "delete", None), (21, "user", None, "append", "x"),
             (22, "user", "user-12", "put", "explicit"), (23, "user", None, "append", "y")]
    log = spark.createDataFrame(rows, LOG)
    store = spark.createDataFrame([("record-0", "r")], KV)
    got = _table(keyed.replay_changes(store, log, width=4))
    assert [k for k in got if k.startswith("user-")] and "user-10" not in got
    assert got["user-11"] == ("x", 21)
    assert got["user-12"] == ("y", 23)
    assert got["user_nextval"] == ("13", 23)
    users = keyed.scan_namespace(keyed.replay_changes(store, log), "user").collect()
    assert {r["key"] for r in users} == {f"user-{i}" for i in range(10)} | {"user-11", "user-12"}


def test_redelivered_rows_count_once(spark):
    rows = [(1, "record", None, "append", "a"), (1, "record", None, "append", "a"), (2, "record", None, "append", "b")]
    store = spark.createDataFrame([("record_nextval", "5")], KV)
    got = _table(keyed.replay_changes(store, spark.createDataFrame(rows, LOG)))
    assert got == {"record-5": ("a", 1), "record-6": ("b", 2), "record_nextval": ("7", 2)}


def _random_log(rng: random.Random, n: int):
    keys = ["user-1", "user-2", "user-01", "record-1", "book-1", "user-7"]
    rows = []
    for seq in rng.sample(range(1000), n):
        ns = rng.choice(["user", "record", "book"])
        op = rng.choices(["put", "delete", "append", "truncate"], [5, 2, 3, 1])[0]
        key = rng.choice([k for k in keys if k.startswith(ns)] or [f"{ns}-0"]) if op in ("put", "delete") else None
        if rng.random() < 0.3 and op in ("put", "delete"):
            key = "user-7"
        value = f"v{seq}" if op in ("put", "append") else None
        rows.append((seq, key.split("-")[0] if key else ns, key, op, value))
    rows += rng.sample(rows, 3)
    return rows


@pytest.mark.parametrize("seed,width", [(1, 1 << 20), (2, 8), (3, 3)])
def test_replay_matches_sequential_model(spark, seed, width):
    rng = random.Random(seed)
    log = _random_log(rng, 60)
    store = {"user-1": "s1", "book-9": "s9", "user_nextval": "3", "other": "o"}
    want = models.replay(store, log)
    got = _table(keyed.replay_changes(spark.createDataFrame(list(store.items()), KV),
                                      spark.createDataFrame(log, LOG), width=width))
    assert got == want


@pytest.mark.parametrize("width", [1, 4, 1 << 20])
def test_bucket_scan_matches_a_plain_loop(spark, width):
    rng = random.Random(width)
    rows = [(rng.choice(["a", "b", None]), seq, rng.randint(0, 50)) for seq in rng.sample(range(200), 80)]
    df = spark.createDataFrame(rows, "g string, o bigint, v bigint")
    got = bucket_scan(df, ["g"], "o", prev={"p": "v"}, max_before={"m": "v"},
                      sum_upto={"su": "v"}, sum_before={"sb": "v"}, width=width).collect()
    got = {(r["g"], r["o"]): (r["p"], r["m"], r["su"], r["sb"]) for r in got}
    want = {}
    for g in {r[0] for r in rows}:
        seq = sorted([r for r in rows if r[0] == g], key=lambda r: r[1])
        total, best, prev = 0, None, None
        for _, o, v in seq:
            want[(g, o)] = (prev, best, total + v, total)
            total += v
            best = v if best is None else max(best, v)
            prev = v
    assert got == want
    numbered = number_rows(df, ["g"], "o", "k", width).collect()
    for g in {r[0] for r in rows}:
        ks = sorted((r["o"], r["k"]) for r in numbered if r["g"] == g)
        assert [k for _, k in ks] == list(range(len(ks)))


def test_catalog_store_operations(spark):
    seed = spark.createDataFrame([(f"book-{i}", f"b{i}") for i in range(1, 9)] + [("user-1", "u")], KV)
    saved = keyed.upsert(seed.withColumn("seq", F.lit(None).cast("long")),
                         spark.createDataFrame([("book-13", "new", 1)], "key string, value string, seq bigint"))
    assert keyed.count_namespaces(saved, ["book"]).first()["entries"] == 9
    deleted = keyed.flag_deleted(seed, spark.createDataFrame([("book-1",), ("book-99",)], "key string"))
    assert deleted.filter(~F.col("removed")).filter(F.col("key").startswith("book-")).count() == 7
    assert deleted.filter("removed").count() == 1
    assert keyed.reset_namespace(seed, "book").filter(F.col("key").startswith("book-")).count() == 0
    reseeded = keyed.reset_namespace(saved.drop("seq"), "book", seed.filter(F.col("key").startswith("book-")))
    assert keyed.count_namespaces(reseeded, ["book", "user", "record"]).orderBy("ns").collect() == [
        ("book", 8), ("record", 0), ("user", 1)]
    found = keyed.lookup(seed, spark.createDataFrame([("book-1",), ("book-0",)], "key string")).collect()
    assert {r["key"]: (r["found"], r["value"]) for r in found} == {"book-1": (True, "b1"), "book-0": (False, None)}


def test_scan_does_not_match_counters_or_other_collections(spark):
    kv = spark.createDataFrame([("user-0", "a"), ("user_nextval", "1"), ("record-0", "r"), ("user-0123", "z")], KV)
    assert {r["key"] for r in keyed.scan_namespace(kv, "user").collect()} == {"user-0", "user-0123"}


def test_a_replayed_table_can_be_continued(spark):
    store = spark.createDataFrame([("user_nextval", "3"), ("user-1", "s"), ("book-1", None)], KV)
    rows = [(1, "user", None, "append", "a"), (2, "user", "user-1", "put", "b"), (3, "record", None, "append", "c"), (4, "user", None, "append", "d"),
            (5, "user", "user-3", "delete", None), (6, "record", None, "append", "e"), (7, "user", None, "append", "f")]
    first, second = (spark.createDataFrame(part, LOG) for part in (rows[:4], rows[4:]))
    in_steps = keyed.replay_changes(keyed.replay_changes(store, first), second)
    assert sorted(map(tuple, in_steps.collect())) == sorted(map(tuple, keyed.replay_changes(store, first.unionByName(second)).collect()))
