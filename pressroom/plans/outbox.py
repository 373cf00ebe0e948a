"""Jobs over the SMS requests and the provider's answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.columns import utc_day
from pressroom.operators import outbox as ob
from pressroom.operators import risk
from pressroom.plans.common import write_run
from pressroom.sources import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_requests")


def _answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_answers")


def prepared(spark: SparkSession, data_dir: str):
    return ob.prepare(_requests(spark, data_dir))


def settled(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.settle(_requests(spark, data_dir), _answers(spark, data_dir))


def sms_outbox_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send-ready outbox (written); unsendable requests written as LOCAL_ERROR."""
    outbox, rejects = prepared(spark, data_dir)
    write_run(spark, rejects, "sms_outbox_prepare", "rejects")
    out = write_run(spark, outbox, "sms_outbox_prepare", "outbox")
    return out.select("transaction_id", "target", "message", "sender", "validity_hours")


def sms_outbox_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that fail before any send, with the reason."""
    return prepared(spark, data_dir)[1]


def sms_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled status, batch id and message id of every request (written)."""
    return write_run(spark, settled(spark, data_dir), "sms_reconcile", "settled")


def sms_resend_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next outbox, of messages that never got through, each with the carrier that fails least in its country (written)."""
    again = ob.resend(prepared(spark, data_dir)[0], settled(spark, data_dir), read_table(spark, data_dir, "sms_routes"))
    return write_run(spark, again, "sms_resend_outbox", "outbox")


def sms_billed_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message parts billed per month, country and carrier, and those of texts outside the SMS alphabet."""
    return ob.billed_parts(prepared(spark, data_dir)[0], settled(spark, data_dir), read_table(spark, data_dir, "sms_routes"))


def sms_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC day of request and settled status."""
    days = _requests(spark, data_dir).select("transaction_id", utc_day("requested_at").alias("day"))
    return (settled(spark, data_dir).join(days, "transaction_id")
            .groupBy("day", "status").agg(F.count(F.lit(1)).alias("requests")))


def sms_unanswered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sendable requests the provider never answered."""
    outbox = prepared(spark, data_dir)[0]
    return (outbox.join(_answers(spark, data_dir).select("transaction_id"), "transaction_id", "left_anti")
            .select("transaction_id", "target", "requested_at"))


def sms_orphan_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider answers that match no request."""
    return (_answers(spark, data_dir)
            .join(_requests(spark, data_dir).select("transaction_id"), "transaction_id", "left_anti")
            .select("transaction_id", "batch_id", "error_kind", "answered_at"))


def sms_target_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends and failures per prepared phone number."""
    outbox = prepared(spark, data_dir)[0].select("transaction_id", "target")
    j = outbox.join(settled(spark, data_dir).select("transaction_id", "status"), "transaction_id")
    return j.groupBy("target").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") == ob.SENT, 1)).alias("sent"),
        F.count(F.when(F.col("status") == ob.ERROR, 1)).alias("errors"),
        F.count(F.when(F.col("status") == ob.LOCAL_ERROR, 1)).alias("local_errors"))


def sms_duplicate_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same prepared message sent more than once to the same number."""
    outbox = prepared(spark, data_dir)[0]
    g = outbox.groupBy("target", "message").agg(
        F.count(F.lit(1)).alias("requests"), F.min("transaction_id").alias("first_id"),
        F.max("transaction_id").alias("last_id"), F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"))
    return g.filter(F.col("requests") >= 2)


def sms_distinct_targets_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct prepared numbers and exact outbox rows per UTC day."""
    outbox = prepared(spark, data_dir)[0]
    return (outbox.groupBy(utc_day("requested_at").alias("day"))
            .agg(F.approx_count_distinct("target", rsd).cast("long").alias("targets_est"),
                 F.count(F.lit(1)).alias("requests")))


def sms_answer_latency_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of answer delay per UTC day."""
    j = _requests(spark, data_dir).join(_answers(spark, data_dir), "transaction_id")
    delay = (F.unix_micros("answered_at") - F.unix_micros("requested_at")) / F.lit(1_000_000.0)
    rows = j.select(utc_day("requested_at").alias("day"), delay.alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    per = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select("day", "n", *[F.get("_q", i).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def sms_failure_model(spark: SparkSession, data_dir: str, train_share: float = 0.8,
                      threshold: float = 0.5) -> DataFrame:
    """Learn which sendable requests end in ERROR and score the newest ones.

    Requests are split by time: the oldest ``train_share`` train a logistic
    regression, the rest are scored as new requests.  Returns, for every
    scored request, its risk, the predicted outcome and the actual one.
    """
    requests = _requests(spark, data_dir)
    outbox_ids = prepared(spark, data_dir)[0].select("transaction_id")
    status = settled(spark, data_dir).select("transaction_id", "status")
    rows = (requests.join(outbox_ids, "transaction_id", "left_semi").join(status, "transaction_id")
            .withColumn("label", (F.col("status") == ob.ERROR).cast("double")))
    rows = risk.request_features(rows)
    cut = rows.select(F.unix_micros("requested_at").alias("t")).approxQuantile("t", [train_share], 0.001)[0]
    older = F.unix_micros("requested_at") <= F.lit(int(cut))
    model = risk.train(rows.filter(older))
    scored = risk.score(model, rows.filter(~older))
    return scored.select("transaction_id", "requested_at", "risk",
                         (F.col("risk") >= threshold).alias("predicted_error"),
                         (F.col("label") == 1.0).alias("actual_error"))
