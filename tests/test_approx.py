"""Approximate jobs stay within their stated error of the exact answer."""

import math
import os

import pytest

from pressroom.plans import catalog, delivery, kv, outbox
from tests.compare import duck_rows


def _within_count(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def _rank_ok(values, v, q):
    n = len(values)
    s = sorted(values)
    lo = s.index(v) + 1
    hi = n - s[::-1].index(v)
    target = math.ceil(q * n)
    return lo - 0.01 * n <= target <= hi + 0.01 * n or any(abs(r - target) <= 0.01 * n for r in range(lo, hi + 1))


@pytest.fixture()
def data(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_keys(spark, data):
    got = {(r["ns"], r["day"]): r["keys_est"] for r in kv.distinct_keys_approx(spark, data).collect()}
    _, rows = duck_rows("""SELECT ns, CAST(ts AT TIME ZONE 'UTC' AS DATE), count(DISTINCT key) FROM kv_changes
                           WHERE key IS NOT NULL GROUP BY ALL
                           UNION ALL SELECT ns, NULL, count(DISTINCT key) FROM kv_changes WHERE key IS NOT NULL GROUP BY ns""",
                        data)
    assert len(got) == len(rows)
    for ns, day, exact in rows:
        assert _within_count(got[(ns, day)], exact), (ns, day, got[(ns, day)], exact)


def test_distinct_subscribers_and_targets(spark, data):
    got = {(r["topic"], r["day"]): r["subscribers_est"]
           for r in delivery.topic_distinct_subscribers_approx(spark, data).collect()}
    _, rows = duck_rows("""SELECT topic, CAST(ts AT TIME ZONE 'UTC' AS DATE), count(DISTINCT subscriber_id)
                           FROM topic_log WHERE kind = 'subscribe' GROUP BY ALL""", data)
    assert len(got) == len(rows) and all(_within_count(got[(t, d)], n) for t, d, n in rows)
    targets = outbox.sms_distinct_targets_approx(spark, data).collect()
    assert sum(r["requests"] for r in targets) == outbox.prepared(spark, data)[0].count()


def test_quantiles_are_actual_values_within_rank_error(spark, data):
    lengths = {}
    for r in delivery.publishes(spark, data).filter("payload.message IS NOT NULL").collect():
        lengths.setdefault(r["topic"], []).append(len(r["payload"]["message"]))
    for r in delivery.comment_length_quantiles_approx(spark, data).collect():
        vals = lengths[r["topic"]]
        assert r["n"] == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert r[col] in vals and _rank_ok(vals, r[col], q)
    sizes = {}
    for r in catalog.media_ingest(spark, data).filter("status = 'accepted'").collect():
        sizes.setdefault(r["content_type"], []).append(r["bytes"])
    for r in catalog.upload_size_quantiles_approx(spark, data).collect():
        vals = sizes[r["content_type"]]
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90"), (0.99, "p99")]:
            assert r[col] in vals and _rank_ok(vals, r[col], q)


def test_delivery_delays(spark, data):
    delays = {}
    _, rows = duck_rows("""SELECT topic, epoch_us(sent_at) - epoch_us(ts) FROM (SELECT DISTINCT * FROM comment_sends) s
                           JOIN (SELECT DISTINCT seq, topic, ts FROM topic_log WHERE kind = 'publish') t ON t.seq = s.comment_seq""", data)
    for topic, delay in rows:
        delays.setdefault(topic, []).append(delay / 1_000_000)
    got = {r["topic"]: r for r in delivery.comment_delivery_latency(spark, data).collect()}
    assert got.keys() == delays.keys()
    for topic, vals in delays.items():
        assert (got[topic]["attempts"], got[topic]["max_delay"]) == (len(vals), max(vals))
        assert all(_rank_ok(vals, got[topic][c], q) for q, c in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")])
