"""Jobs without SQL of the expected result: laws and round trips over the small tables."""

import json
import os

from pyspark.sql import functions as F

from pressroom.plans import catalog, kv, outbox
from pressroom.plans.common import current_version_path, publish_version
from pressroom.sources import read_table


def test_export_then_import_gives_the_seed_catalog(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    pairs = catalog.catalog_export_kv(spark, data)
    seed = catalog.seed_catalog(spark, data)[0].drop("line_id")
    back = catalog.cat.kv_to_catalog(pairs).filter("ok").drop("key", "ok")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, seed.select(*back.columns).collect()))
    for row in pairs.limit(20).collect():
        obj = json.loads(row["value"])
        assert set(obj) == {"id", "name", "publisher", "dateOfPublication", "description", "photo"}
        assert row["key"] == "book-" + obj["id"]


def test_restore_replaces_books_only_and_is_idempotent(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    restored = catalog.catalog_restore(spark, data)
    store = read_table(spark, data, "kv_store")
    others = store.filter(~F.col("key").startswith("book-"))
    assert restored.filter(~F.col("key").startswith("book-")).exceptAll(others).count() == 0
    assert others.exceptAll(restored.filter(~F.col("key").startswith("book-"))).count() == 0
    seed_ids = {r["id"] for r in catalog.seed_catalog(spark, data)[0].collect()}
    assert {r["key"][5:] for r in restored.filter(F.col("key").startswith("book-")).collect()} == seed_ids
    again = catalog.cat.catalog_to_kv(catalog.seed_catalog(spark, data)[0])
    twice = catalog.keyed.reset_namespace(restored, "book", again)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, restored.collect()))


def test_export_versions_are_published_whole(spark, scratch_dir):
    root = os.path.join(scratch_dir, "export")
    first = spark.createDataFrame([("user", "user-1", "a")], "ns string, key string, value string")
    second = spark.createDataFrame([("book", "book-1", "b"), ("other", "x", "c")], "ns string, key string, value string")
    p1 = publish_version(first, root, ["ns"])
    assert current_version_path(spark, root) == p1
    p2 = publish_version(second, root, ["ns"])
    assert current_version_path(spark, root) == p2
    got = spark.read.parquet(p2).collect()
    assert sorted((r["ns"], r["key"]) for r in got) == [("book", "book-1"), ("other", "x")]
    assert sorted(f for f in os.listdir(p2) if f.startswith("ns=")) == ["ns=book", "ns=other"]


def test_snapshot_laws(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    log = read_table(spark, data, "kv_changes")
    top = log.agg(F.max("seq")).first()[0]
    low = log.agg(F.min("seq")).first()[0]
    current = sorted(map(tuple, kv.current_table(spark, data).collect()))
    assert sorted(map(tuple, kv.kv_snapshot_as_of(spark, data, top).collect())) == current
    store = sorted((r["key"], r["value"], None) for r in read_table(spark, data, "kv_store").collect())
    assert sorted(map(tuple, kv.kv_snapshot_as_of(spark, data, low - 1).collect())) == store


def test_daily_rollforward_ends_at_the_current_counts(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    daily = kv.kv_daily_rollforward(spark, data)
    last = daily.agg(F.max("day")).first()[0]
    got = {r["ns"]: r["entries"] for r in daily.filter(F.col("day") == F.lit(last)).collect()}
    assert got == {r["ns"]: r["entries"] for r in kv.namespace_counts(spark, data).collect()}


def test_failure_model_scores_every_held_out_request(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    scored = outbox.sms_failure_model(spark, data)
    assert scored.count() > 0
    assert scored.filter(F.col("risk").isNull() | (F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0


def test_append_collision_risk_on_built_tables(spark, scratch_dir):
    import datetime as dt
    from pressroom.sources.tables import SCHEMAS
    t0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    store = [("user_nextval", "5"), ("user-7", "a"), ("user-07", "b"), ("user-4", "c"), ("record_nextval", "0")]
    changes = [(1, "user", "user-9", "put", "d", t0), (2, "user", None, "append", "e", t0),
               (3, "user", "user-9", "delete", None, t0), (4, "user", "user-12", "put", "f", t0)]
    folder = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(store, SCHEMAS["kv_store"]).write.parquet(os.path.join(folder, "kv_store.parquet"))
    spark.createDataFrame(changes, SCHEMAS["kv_changes"]).write.parquet(os.path.join(folder, "kv_changes.parquet"))
    got = {r["ns"]: (r["next_val"], r["keys_at_risk"], r["nearest_at_risk"])
           for r in kv.append_collision_risk(spark, folder).collect()}
    # the append took user-5, so the counter is 6; user-7 and user-12 lie ahead, user-07 never collides
    assert got == {"user": (6, 2, 7), "record": (0, 0, None)}


def test_append_overwrites_on_built_tables(spark, scratch_dir):
    import datetime as dt
    from pressroom.sources.tables import SCHEMAS
    t0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    store = [("user_nextval", "5"), ("user-5", "stored"), ("record-0", "r")]
    changes = [(1, "user", "user-6", "put", "explicit", t0), (2, "user", None, "append", "a", t0),
               (3, "user", None, "append", "b", t0), (4, "record", None, "truncate", None, t0),
               (5, "record", None, "append", "c", t0), (6, "user", "user-8", "put", "x", t0),
               (7, "user", "user-8", "delete", None, t0), (8, "user", None, "append", "d", t0),
               (9, "user", None, "append", "e", t0)]
    folder = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(store, SCHEMAS["kv_store"]).write.parquet(os.path.join(folder, "kv_store.parquet"))
    spark.createDataFrame(changes, SCHEMAS["kv_changes"]).write.parquet(os.path.join(folder, "kv_changes.parquet"))
    got = sorted(tuple(r) for r in kv.append_overwrites(spark, folder).collect())
    # user-5 held a stored value, user-6 an explicit put; record-0 was truncated first and user-8 deleted
    assert got == [(2, "user-5", None, "stored"), (3, "user-6", 1, "explicit")]
