"""Physical plans: no cartesian products, no Python in batch jobs, filters pushed to the scan."""

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from pressroom.operators import catalog as cat
from pressroom.operators import delivery, keyed
from pressroom.operators.ordered import previous_in_group
from pressroom.plans import catalog, delivery as delivery_plans, kv, outbox
from pressroom.sources import read_table

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture()
def data(data_root):
    return os.path.join(data_root, "sf0.001")


def _batch_jobs(spark, data):
    return {
        "replay": keyed.replay_changes(read_table(spark, data, "kv_store"), read_table(spark, data, "kv_changes")),
        "append_overwrites": kv.append_overwrites(spark, data),
        "late_rows": kv.late_change_rows(spark, data),
        "merge": catalog.merged_catalog(spark, data)[0],
        "seed": catalog.seed_catalog(spark, data)[0],
        "spans": delivery_plans.topic_spans(spark, data),
        "fan_out": delivery_plans.fan_out_rows(spark, data),
        "subscriber_counts": delivery_plans.subscriber_delivery_counts(spark, data),
        "reconcile": outbox.settled(spark, data),
    }


def test_batch_plans_have_no_cartesian_products_or_python(spark, data):
    for name, df in _batch_jobs(spark, data).items():
        plan = _plan(df)
        for op in FORBIDDEN:
            assert op not in plan, (name, op)


def test_prefix_filter_and_columns_reach_the_scan(spark, data):
    store = read_table(spark, data, "kv_store")
    plan = _plan(keyed.scan_namespace(store, "user").select("key"))
    assert "StringStartsWith(key,user-)" in plan
    log_plan = _plan(read_table(spark, data, "kv_changes").filter(F.col("op") == "delete").select("key"))
    assert "EqualTo(op,delete)" in log_plan
    assert "ReadSchema: struct<key:string,op:string>" in log_plan


def test_hot_keys_are_bucketed_before_windows(spark, data):
    ann = delivery.annotate_controls(read_table(spark, data, "topic_log").filter("kind != 'publish'")
                                     .select("topic", "subscriber_id", "seq", "kind"),
                                     ["topic", "subscriber_id"], ["subscribe"], ["leave"])
    plan = _plan(ann)
    assert "_bucket" in plan and "Window" in plan
    merged, _ = cat.merge_edits(catalog.stored_catalog(spark, data), read_table(spark, data, "book_edits"), "X")
    assert "Window" not in _plan(merged)


def _shuffled(df) -> list[str]:
    """The columns of every exchange of rows in the plan."""
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", _plan(df))


def test_uploads_are_not_shuffled_unless_returned(spark, data):
    jobs = [catalog.catalog_edit_rejects, catalog.book_form_validation, catalog.catalog_publisher_summary,
            catalog.catalog_photo_audit, catalog.catalog_after_edits_report, catalog.media_status_daily,
            catalog.upload_size_quantiles_approx, catalog.media_type_audit]
    for job in jobs:
        columns = _shuffled(job(spark, data))
        assert columns and not any(re.search(r"\bcontent#", c) for c in columns), job.__name__


def test_a_bucketed_scan_joins_its_summary_without_moving_rows_again(spark, data):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        log = read_table(spark, data, "sms_requests").select("target", "transaction_id", "message")
        scanned = previous_in_group(log, ["target"], "transaction_id", [])
        assert sum("message#" in c for c in _shuffled(scanned)) == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_photos_that_stay_are_read_out(spark, data, monkeypatch):
    plans, write = {}, catalog.write_run
    monkeypatch.setattr(catalog, "write_run", lambda s, df, job, name: plans.update({name: df}) or write(s, df, job, name))
    catalog.catalog_edit_merge(spark, data)
    assert "base64" not in _plan(plans["marked"]).lower()
    assert "base64" in _plan(plans["catalog"]).lower()
    assert not any(re.search(r"\bcontent#", c) for c in _shuffled(plans["marked"]))


def test_replay_settles_the_last_writes_without_their_values(spark, data):
    plan = _plan(keyed.replay_changes(read_table(spark, data, "kv_store"), read_table(spark, data, "kv_changes")))
    scans = re.findall(r"ReadSchema: (struct<.*seq.*>)", plan)
    # One scan of the log reads values, for the join that fetches those of the winners.
    assert len(scans) > 2 and sum("value" in s for s in scans) == 1
