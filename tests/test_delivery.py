"""Subscription spans and fan-out, against fixtures and a sequential model."""

import random

import pytest
from pyspark.sql import functions as F

from pressroom.operators import delivery
from tests import models

BY = ["topic", "subscriber_id"]
LOG = "seq bigint, topic string, kind string, subscriber_id string"


def _spans(spark, rows, width=1 << 20):
    df = spark.createDataFrame(rows, LOG)
    controls = df.filter(F.col("kind").isin("subscribe", "leave"))
    ann = delivery.annotate_controls(controls, BY, ["subscribe"], ["leave"], width=width)
    return delivery.spans(ann, BY, width=width), ann


def test_topic_log_fixture(spark):
    rows = [(1, "t1", "publish", None), (2, "t1", "subscribe", "a"), (3, "t1", "subscribe", "b"),
            (4, "t2", "subscribe", "c"), (5, "t1", "publish", None), (6, "t1", "leave", "a"),
            (7, "t1", "publish", None)]
    spans, _ = _spans(spark, rows)
    msgs = spark.createDataFrame(rows, LOG).filter("kind = 'publish'").select("seq", "topic")
    got = {(r["seq"], r["subscriber_id"]) for r in delivery.fan_out(msgs, spans, ["topic"]).collect()}
    assert got == {(5, "a"), (5, "b"), (7, "b")}
    everyone = spans.select("subscriber_id", "start_seq", "end_seq")
    broadcast = {(r["seq"], r["subscriber_id"]) for r in delivery.fan_out(msgs.drop("topic"), everyone, []).collect()}
    assert broadcast == {(5, "a"), (5, "b"), (5, "c"), (7, "b"), (7, "c")}


def _random_topic_log(rng, n):
    rows = []
    for seq in rng.sample(range(10_000), n):
        kind = rng.choices(["subscribe", "leave", "publish"], [3, 2, 5])[0]
        topic = rng.choice(["general", "general", "t1", "t2"])
        conn = rng.choice(["a", "b", "c", None]) if kind != "publish" else None
        rows.append((seq, topic, kind, conn))
    return rows


@pytest.mark.parametrize("seed,width,per_bucket", [(1, 1 << 20, 50_000), (2, 64, 3), (3, 7, 1)])
def test_spans_and_fan_out_match_sequential_model(spark, seed, width, per_bucket):
    rows = _random_topic_log(random.Random(seed), 120)
    spans, ann = _spans(spark, rows, width)
    got_spans = {(r["topic"], r["subscriber_id"], r["start_seq"], r["end_seq"]) for r in spans.collect()}
    controls = [(s, t, c, k) for s, t, k, c in rows if k != "publish"]
    assert got_spans == set(models.spans(controls))
    msgs = spark.createDataFrame(rows, LOG).filter("kind = 'publish'").select("seq", "topic")
    got = [(r["seq"], r["topic"], r["subscriber_id"])
           for r in delivery.fan_out(msgs, spans, ["topic"], per_bucket).collect()]
    want = models.fan_out([(s, t, c, k) for s, t, k, c in rows])
    assert sorted(got, key=repr) == sorted(want, key=repr)
    events = ann.select("topic", "seq", "opens_span", "closes_span").unionByName(
        msgs.select("topic", "seq", F.lit(False).alias("opens_span"), F.lit(False).alias("closes_span")))
    live = delivery.live_counts(events, ["topic"], width).join(msgs, ["topic", "seq"])
    per_msg = {}
    for seq, _, _ in want:
        per_msg[seq] = per_msg.get(seq, 0) + 1
    assert {r["seq"]: r["live"] for r in live.collect() if r["live"]} == per_msg


def test_socket_sessions_end_on_close_or_error(spark):
    rows = [(1, "s1", "open"), (2, "s2", "open"), (3, "peer", "message"), (35, "s1", "ping"), (4, "s1", "error"),
            (5, "s1", "close"), (6, "peer", "message"), (7, "s1", "open"), (8, "peer", "message")]
    df = spark.createDataFrame(rows, "seq bigint, session_id string, kind string")
    ann = delivery.annotate_controls(df.filter("kind IN ('open', 'close', 'error')"), ["session_id"], ["open"],
                                     ["close", "error"])
    spans = delivery.spans(ann, ["session_id"], end_kind=True)
    got = {(r["session_id"], r["start_seq"], r["end_seq"], r["end_kind"]) for r in spans.collect()}
    assert got == {("s1", 1, 4, "error"), ("s2", 2, None, None), ("s1", 7, None, None)}
    msgs = df.filter("kind = 'message'").select("seq")
    out = {(r["seq"], r["session_id"]) for r in delivery.fan_out(msgs, spans.drop("end_kind"), []).collect()}
    assert out == {(3, "s1"), (3, "s2"), (6, "s2"), (8, "s2"), (8, "s1")}


def test_few_messages_to_many_connections_spread_over_tasks(spark):
    spans = spark.range(1, 2001).select(F.lit("t").alias("topic"), F.col("id").alias("subscriber_id"),
                                        F.col("id").alias("start_seq"), F.lit(None).cast("long").alias("end_seq"))
    msgs = spark.createDataFrame([(s, "t") for s in (3000, 3001, 3500, 4000)], "seq long, topic string")
    out = delivery.fan_out(msgs, spans, ["topic"], 500)
    assert out.distinct().count() == out.count() == 4 * 2000
    spark.conf.set("spark.sql.adaptive.enabled", False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = delivery.fan_out(msgs, spans, ["topic"], 500).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(rows) > 3 and max(r["count"] for r in rows) < 4000


def test_audit_names_what_became_of_each_delivery(spark):
    due = spark.createDataFrame([(1, "a", "t"), (1, "b", "t"), (1, None, "t"), (2, "a", "t")], "seq long, subscriber_id string, topic string")
    sends = [(10, 1, "a", True), (11, 1, "a", False), (12, 1, "b", True), (12, 1, "b", True), (13, 2, "z", False), (14, 9, "a", True)]
    rows = delivery.audit(due, spark.createDataFrame(sends, "send_id long, seq long, subscriber_id string, failed boolean"), ["seq", "subscriber_id"])
    assert {tuple(r) for r in rows.collect()} == {
        (1, "a", "t", 2, "delivered"), (1, "b", "t", 1, "failed"), (1, None, "t", 0, "missed"), (2, "a", "t", 0, "missed"),
        (2, "z", None, 1, "stray"), (9, "a", None, 1, "stray")}
