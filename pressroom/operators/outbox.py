"""SMS outbox: preparing requests for sending and settling the provider's answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.columns import fold_accents, utc_day, utf16_length

# Statuses of a settled request.
SENT, ERROR, LOCAL_ERROR = "SENT", "ERROR", "LOCAL_ERROR"


def reject_reason() -> F.Column:
    return (F.when(F.col("target").isNull() | (F.col("target") == ""), F.lit("no_target"))
            .when(F.col("message").isNull(), F.lit("no_message")))


def international(target: F.Column, country_prefix: str) -> F.Column:
    """Numbers starting with '00' or '+' stay; otherwise the first character,
    whatever it is, is replaced by the country prefix."""
    keep = target.startswith("00") | target.startswith("+")
    return F.when(keep, target).otherwise(F.concat(F.lit(country_prefix), F.expr("substring(target, 2)")))


def prepare(requests: DataFrame, country_prefix: str = "0033") -> tuple[DataFrame, DataFrame]:
    """Requests -> ``(outbox, rejects)``.

    The outbox holds the international number, the message with accents
    folded, the sender and a one-hour validity; rejects are requests
    without a target or message, with status LOCAL_ERROR and a reason.
    """
    checked = requests.withColumn("reason", reject_reason())
    rejects = (checked.filter(F.col("reason").isNotNull())
               .select("transaction_id", F.lit(LOCAL_ERROR).alias("status"), "reason"))
    ok = checked.filter(F.col("reason").isNull())
    outbox = ok.select("transaction_id", international(F.col("target"), country_prefix).alias("target"),
                       fold_accents("message").alias("message"), "sender",
                       F.lit(1).alias("validity_hours"), "requested_at")
    return outbox, rejects


def settle(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per request: ``transaction_id, status, batch_id, sms_id``.

    Unsendable requests are LOCAL_ERROR; a missing answer, an http or
    provider error, or an answer without a batch id and at least one
    message id is ERROR; an 'other' error is LOCAL_ERROR.  Only SENT rows
    carry the batch id and the first message id.
    """
    a = answers.select("transaction_id", "batch_id", "message_ids", "error_kind",
                       F.lit(True).alias("_answered"))
    j = requests.select("transaction_id", reject_reason().alias("_reason")).join(a, "transaction_id", "left")
    complete = F.col("batch_id").isNotNull() & F.col("message_ids").isNotNull() & (F.size("message_ids") >= 1)
    status = (F.when(F.col("_reason").isNotNull(), F.lit(LOCAL_ERROR))
              .when(F.col("_answered").isNull(), F.lit(ERROR))
              .when(F.col("error_kind") == "other", F.lit(LOCAL_ERROR))
              .when(F.col("error_kind").isNotNull(), F.lit(ERROR))
              .when(complete, F.lit(SENT))
              .otherwise(F.lit(ERROR)))
    out = j.withColumn("status", status)
    sent = F.col("status") == SENT
    return out.select("transaction_id", "status", F.when(sent, F.col("batch_id")).alias("batch_id"),
                      F.when(sent, F.get("message_ids", 0)).alias("sms_id"))


# The GSM 03.38 default alphabet in its own order (without the escape), then its extension table.
GSM_ALPHABET = ("@£$¥èéùìòÇ\nØø\rÅåΔ_ΦΓΛΩΠΨΣΘΞÆæßÉ !\"#¤%&'()*+,-./0123456789:;<=>?"
                "¡ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÑÜ§¿abcdefghijklmnopqrstuvwxyzäöñüà")
GSM_EXTENSION = "\f^{}\\[~]|€"


def message_parts(message: F.Column) -> tuple[F.Column, F.Column]:
    """``(plain, parts)``: whether the GSM alphabet holds the message, and how many parts it is sent in.

    A plain message has 160 places, or 153 in each of several parts, and
    characters of the extension take two.  Others have 70 or 67 UTF-16 units.
    """
    plain = F.translate(message, GSM_ALPHABET + GSM_EXTENSION, "") == ""
    size = F.when(plain, 2 * F.length(message) - F.length(F.translate(message, GSM_EXTENSION, ""))).otherwise(utf16_length(message))
    single, joined = F.when(plain, 160).otherwise(70), F.when(plain, 153).otherwise(67)
    return plain, F.when(size <= single, 1).otherwise(F.ceil(size / joined)).cast("long")


def billed_parts(outbox: DataFrame, settled: DataFrame, routes: DataFrame) -> DataFrame:
    """Messages sent and the parts billed for them per UTC month, country and carrier; null without a route."""
    sent = outbox.join(settled.filter(F.col("status") == SENT).select("transaction_id"), "transaction_id")
    plain, parts = message_parts(F.col("message"))
    sized = sent.select("transaction_id", F.trunc(utc_day("requested_at"), "month").alias("month"), plain.alias("_plain"), parts.alias("_parts"))
    routed = sized.join(routes.select("transaction_id", "country", "carrier"), "transaction_id", "left")
    other = ~F.col("_plain")
    return routed.groupBy("month", "country", "carrier").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_parts").alias("parts"), F.count(F.when(other, 1)).alias("unicode_messages"),
        F.coalesce(F.sum(F.when(other, F.col("_parts"))), F.lit(0)).cast("long").alias("unicode_parts"))


def best_carriers(statuses: DataFrame, routes: DataFrame) -> DataFrame:
    """``country, carrier``: the carrier with the lowest share of errors in each country, of equal ones the first by name."""
    sent = statuses.join(routes.filter("country IS NOT NULL AND carrier IS NOT NULL"), "transaction_id")
    share = F.avg(F.when(F.col("status") == ERROR, 1).otherwise(0))
    shares = sent.groupBy("country", "carrier").agg(share.alias("share"))
    return shares.groupBy("country").agg(F.min(F.struct("share", "carrier")).alias("_best")).select("country", "_best.carrier")


def resend(outbox: DataFrame, settled: DataFrame, routes: DataFrame) -> DataFrame:
    """The next outbox: messages that ended in ERROR and never got through to their number, each once.

    The latest failed request of a message names its sender and, by its
    route, its country, whose best carrier is proposed; without one it is null.
    """
    statuses = outbox.select("transaction_id").join(settled.select("transaction_id", "status"), "transaction_id")
    tried = outbox.select("transaction_id", "target", "message").join(statuses, "transaction_id")
    failed = tried.groupBy("target", "message").agg(
        F.max(F.when(F.col("status") == ERROR, F.col("transaction_id"))).alias("transaction_id"),
        F.count(F.when(F.col("status") == SENT, 1)).alias("_sent")).filter("_sent = 0 AND transaction_id IS NOT NULL")
    again = outbox.join(failed.select("transaction_id"), "transaction_id").join(routes.select("transaction_id", "country"), "transaction_id", "left")
    return again.join(best_carriers(statuses, routes), "country", "left").select(
        "transaction_id", "target", "message", "sender", "validity_hours", "carrier")
