"""Every job with SQL of the expected result returns the same rows as DuckDB over the same tables."""

import os

import pytest

from pressroom.plans import catalog, catalog_sql, chat, delivery, delivery_sql, kv, kv_sql, outbox, outbox_sql
from tests.compare import assert_same

CASES = {
    "kv_replay_current": (kv.kv_replay_current, kv_sql.CURRENT_TABLE_SQL),
    "kv_current_export": (kv.kv_current_export, kv_sql.CURRENT_EXPORT_SQL),
    "kv_snapshot_as_of": (kv.kv_snapshot_as_of, kv_sql.SNAPSHOT_AS_OF_MEDIAN_SQL),
    "key_assignment": (kv.key_assignment, kv_sql.KEY_ASSIGNMENT_SQL),
    "counter_final": (kv.counter_final, kv_sql.COUNTER_FINAL_SQL),
    "append_overwrites": (kv.append_overwrites, kv_sql.APPEND_OVERWRITES_SQL),
    "namespace_scan_users": (kv.namespace_scan_users, kv_sql.USERS_SQL),
    "namespace_scan_records": (kv.namespace_scan_records, kv_sql.RECORDS_SQL),
    "namespace_counts": (kv.namespace_counts, kv_sql.NAMESPACE_COUNTS_SQL),
    "kv_lookup_books": (kv.kv_lookup_books, kv_sql.LOOKUP_BOOKS_SQL),
    "kv_upsert_puts": (kv.kv_upsert_puts, kv_sql.UPSERT_PUTS_SQL),
    "kv_delete_keys": (kv.kv_delete_keys, kv_sql.DELETE_KEYS_SQL),
    "namespace_reset_records": (kv.namespace_reset_records, kv_sql.RESET_RECORDS_SQL),
    "kv_key_history": (kv.kv_key_history, kv_sql.KEY_HISTORY_SQL),
    "record_validation": (kv.record_validation, kv_sql.RECORD_VALIDATION_SQL),
    "kv_truncate_recovery": (kv.kv_truncate_recovery, kv_sql.TRUNCATE_RECOVERY_SQL),
    "store_health_check": (kv.store_health_check, catalog_sql.STORE_HEALTH_SQL),
    "kv_push_delta": (kv.kv_push_delta, kv_sql.PUSH_DELTA_SQL),
    "late_change_rows": (kv.late_change_rows, kv_sql.LATE_ROWS_SQL),
    "log_redelivery_counts": (kv.log_redelivery_counts, kv_sql.REDELIVERY_SQL),
    "change_volume_daily": (kv.change_volume_daily, kv_sql.CHANGE_VOLUME_DAILY_SQL),
    "key_change_top_k": (kv.key_change_top_k, kv_sql.KEY_CHANGE_TOP_K_SQL),
    "hot_key_share": (kv.hot_key_share, kv_sql.HOT_KEY_SHARE_SQL),
    "user_body_json_share": (kv.user_body_json_share, kv_sql.USER_BODY_JSON_SHARE_SQL),
    "kv_daily_rollforward": (kv.kv_daily_rollforward, kv_sql.DAILY_ROLLFORWARD_SQL),
    "append_collision_risk": (kv.append_collision_risk, kv_sql.APPEND_COLLISION_RISK_SQL),
    "catalog_seed_load": (catalog.catalog_seed_load, catalog_sql.SEED_CATALOG_SQL),
    "catalog_seed_rejects": (catalog.catalog_seed_rejects, catalog_sql.SEED_REJECTS_SQL),
    "catalog_import_kv": (catalog.catalog_import_kv, catalog_sql.IMPORT_SQL),
    "catalog_seed_vs_store": (catalog.catalog_seed_vs_store, catalog_sql.SEED_VS_STORE_SQL),
    "catalog_list_report": (catalog.catalog_list_report, catalog_sql.LIST_REPORT_SQL),
    "catalog_list_report_fr": (catalog.catalog_list_report_fr, catalog_sql.LIST_REPORT_FR_SQL),
    "catalog_detail_report": (catalog.catalog_detail_report, catalog_sql.DETAIL_REPORT_SQL),
    "book_form_validation": (catalog.book_form_validation, catalog_sql.FORM_VALIDATION_SQL),
    "catalog_history": (catalog.catalog_history, catalog_sql.HISTORY_SQL),
    "catalog_edit_merge": (catalog.catalog_edit_merge, catalog_sql.EDIT_MERGE_SQL),
    "catalog_edit_rejects": (catalog.catalog_edit_rejects, catalog_sql.EDIT_REJECTS_SQL),
    "catalog_after_edits_report": (catalog.catalog_after_edits_report, catalog_sql.AFTER_EDITS_REPORT_SQL),
    "catalog_publisher_summary": (catalog.catalog_publisher_summary, catalog_sql.PUBLISHER_SUMMARY_SQL),
    "catalog_photo_audit": (catalog.catalog_photo_audit, catalog_sql.PHOTO_AUDIT_SQL),
    "catalog_daily_rollforward": (catalog.catalog_daily_rollforward, catalog_sql.DAILY_ROLLFORWARD_SQL),
    "media_ingest": (catalog.media_ingest, catalog_sql.MEDIA_INGEST_SQL),
    "media_export": (catalog.media_export, catalog_sql.MEDIA_EXPORT_SQL),
    "media_status_daily": (catalog.media_status_daily, catalog_sql.MEDIA_STATUS_DAILY_SQL),
    "photo_download": (catalog.photo_download, catalog_sql.PHOTO_DOWNLOAD_SQL),
    "media_type_audit": (catalog.media_type_audit, catalog_sql.MEDIA_TYPE_AUDIT_SQL),
    "subscription_intervals": (delivery.subscription_intervals, delivery_sql.SUBSCRIPTION_INTERVALS_SQL),
    "comment_fan_out": (delivery.comment_fan_out, delivery_sql.COMMENT_FAN_OUT_SQL),
    "comment_delivery_counts": (delivery.comment_delivery_counts, delivery_sql.COMMENT_DELIVERY_COUNTS_SQL),
    "undelivered_comments": (delivery.undelivered_comments, delivery_sql.UNDELIVERED_SQL),
    "subscriber_delivery_counts": (delivery.subscriber_delivery_counts, delivery_sql.SUBSCRIBER_COUNTS_SQL),
    "live_subscribers_final": (delivery.live_subscribers_final, delivery_sql.LIVE_FINAL_SQL),
    "repeat_subscriptions": (delivery.repeat_subscriptions, delivery_sql.REPEAT_SQL),
    "orphan_leaves": (delivery.orphan_leaves, delivery_sql.ORPHAN_SQL),
    "comment_topic_top_k": (delivery.comment_topic_top_k, delivery_sql.TOPIC_TOP_K_SQL),
    "comment_delivery_audit": (delivery.comment_delivery_audit, delivery_sql.COMMENT_DELIVERY_AUDIT_SQL),
    "socket_session_spans": (delivery.socket_session_spans, delivery_sql.SOCKET_SPANS_SQL),
    "socket_broadcast_fan_out": (delivery.socket_broadcast_fan_out, delivery_sql.SOCKET_FAN_OUT_SQL),
    "topic_peak_concurrency": (delivery.topic_peak_concurrency, delivery_sql.TOPIC_PEAK_CONCURRENCY_SQL),
    "sms_outbox_prepare": (outbox.sms_outbox_prepare, outbox_sql.OUTBOX_SQL),
    "sms_outbox_rejects": (outbox.sms_outbox_rejects, outbox_sql.OUTBOX_REJECTS_SQL),
    "sms_reconcile": (outbox.sms_reconcile, outbox_sql.RECONCILE_SQL),
    "sms_billed_parts": (outbox.sms_billed_parts, outbox_sql.BILLED_PARTS_SQL),
    "sms_resend_outbox": (outbox.sms_resend_outbox, outbox_sql.RESEND_OUTBOX_SQL),
    "sms_status_daily": (outbox.sms_status_daily, outbox_sql.STATUS_DAILY_SQL),
    "sms_unanswered": (outbox.sms_unanswered, outbox_sql.UNANSWERED_SQL),
    "sms_orphan_answers": (outbox.sms_orphan_answers, outbox_sql.ORPHAN_ANSWERS_SQL),
    "sms_target_volume": (outbox.sms_target_volume, outbox_sql.TARGET_VOLUME_SQL),
    "sms_duplicate_sends": (outbox.sms_duplicate_sends, outbox_sql.DUPLICATE_SENDS_SQL),
    "chat_rejects": (chat.chat_rejects, outbox_sql.CHAT_REJECTS_SQL),
    "chat_volume_by_id": (chat.chat_volume_by_id, outbox_sql.CHAT_VOLUME_SQL),
}

# The jobs whose rules the odd tables (nulls, repeats, shuffled order) exercise most.
ODD = ["kv_replay_current", "kv_push_delta", "kv_snapshot_as_of", "append_overwrites", "late_change_rows", "kv_key_history",
       "catalog_seed_load", "catalog_import_kv", "catalog_edit_merge", "subscription_intervals", "comment_fan_out",
       "subscriber_delivery_counts", "orphan_leaves", "topic_peak_concurrency", "comment_delivery_audit", "socket_session_spans", "sms_reconcile", "sms_resend_outbox", "chat_rejects",
       "media_export", "hot_key_share", "kv_upsert_puts", "append_collision_risk",
       "kv_truncate_recovery", "store_health_check", "sms_billed_parts", "catalog_history"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, data_root, name):
    job, sql = CASES[name]
    data = os.path.join(data_root, "sf0.001")
    assert_same(job(spark, data), sql, data)


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, data_root, name):
    data = os.path.join(data_root, "odd")
    if not os.path.isdir(data):
        pytest.skip("no odd tables")
    job, sql = CASES[name]
    assert_same(job(spark, data), sql, data)
