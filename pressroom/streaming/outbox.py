"""Settle SMS requests as requests and provider answers stream in.

Both sources are read as streams and unioned.  Pending requests and
answers that arrived before their request are versioned state (see
``BatchTables``).  A request is settled when its answer arrives within 24
hours of ``requested_at``, or at once when it cannot be sent.  It is settled
as unanswered only when no answer can arrive any more: at the end of the
input, by ``flush``, or, where answers are known to arrive in order but for a
given lateness, once the answers themselves have moved past its 24 hours.
Answers later than 24 hours, and answers that match no request, are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pressroom.operators import outbox as ob
from pressroom.streaming.common import BatchTables, read_landing

DAY_MICROS = 86_400_000_000
REQUESTS = "transaction_id bigint, message string, target string, requested_at timestamp"
ANSWERS = ("transaction_id bigint, batch_id string, message_ids array<string>, error_kind string, "
           "answered_at timestamp")
SETTLED = "transaction_id bigint, status string, batch_id string, sms_id string"
_REQUEST = ["transaction_id", "message", "target", "requested_at"]
_ANSWER = ["transaction_id", "batch_id", "message_ids", "error_kind", "answered_at"]


def _events(spark: SparkSession, requests_dir: str, answers_dir: str, files_per_batch: int | None) -> DataFrame:
    req = read_landing(spark, "sms_requests", requests_dir, files_per_batch).select(
        F.lit("request").alias("kind"), "transaction_id", "message", "target", "requested_at",
        F.lit(None).cast("string").alias("batch_id"), F.lit(None).cast("array<string>").alias("message_ids"),
        F.lit(None).cast("string").alias("error_kind"), F.lit(None).cast("timestamp").alias("answered_at"))
    ans = read_landing(spark, "sms_answers", answers_dir, files_per_batch).select(
        F.lit("answer").alias("kind"), "transaction_id", F.lit(None).cast("string").alias("message"),
        F.lit(None).cast("string").alias("target"), F.lit(None).cast("timestamp").alias("requested_at"),
        "batch_id", "message_ids", "error_kind", "answered_at")
    return req.unionByName(ans)


def _settle(spark: SparkSession, tables: BatchTables, batch_id: int, rows: DataFrame, clock: int | None, lateness: int,
            final: bool) -> None:
    """Write as ``batch_id`` the requests that ``rows`` settle, and the requests and answers still pending.

    One pass over each transaction's rows tells whether it is settled.  The
    joins that follow find their rows already together, so that none is sent through the driver.
    """
    asked = F.col("kind") == "request"
    asked_at, answered_at = F.unix_micros("requested_at"), F.unix_micros("answered_at")
    expired = F.lit(final) | (asked_at + F.lit(DAY_MICROS + lateness) < F.lit(clock if clock is not None else -(1 << 62)))
    same = Window.partitionBy("transaction_id")
    closed = F.max(asked & (ob.reject_reason().isNotNull() | expired)).over(same)
    answered = F.min(answered_at).over(same) - F.max(asked_at).over(same) <= F.lit(DAY_MICROS)
    ready = F.coalesce(closed, F.lit(False)) | F.coalesce(answered, F.lit(False))
    # Rows that name no transaction match nothing and stay pending.
    unnamed = rows.filter("transaction_id IS NULL").withColumn("_ready", F.lit(False))
    named = rows.filter("transaction_id IS NOT NULL").withColumn("_ready", ready).persist()
    requests = named.filter(asked & F.col("_ready")).select(*_REQUEST)
    usable = (named.filter(~asked & F.col("_ready")).select(*_ANSWER)
              .join(requests.select("transaction_id", "requested_at").hint("merge"), "transaction_id")
              .filter(answered_at - asked_at <= F.lit(DAY_MICROS)).drop("requested_at"))
    pending = named.filter("NOT _ready").unionByName(unnamed)
    keep_answer = F.lit(not final) & (answered_at + F.lit(DAY_MICROS + lateness) >= F.lit(clock if clock is not None else 0))
    tables.write(ob.settle(requests, usable.hint("merge")), "settled", batch_id)
    tables.write(pending.filter(asked).select(*_REQUEST), "requests", batch_id)
    tables.write(pending.filter(~asked & keep_answer).select(*_ANSWER), "answers", batch_id)
    tables.write(spark.createDataFrame([(clock,)], "t bigint"), "clock", batch_id)
    tables.commit(spark, batch_id)
    named.unpersist()


def _pending(spark: SparkSession, tables: BatchTables, batch_id: int) -> tuple[DataFrame, int | None]:
    """The requests and answers that ``batch_id`` left pending, and the clock it reached."""
    requests = spark.read.schema(REQUESTS).parquet(tables.path("requests", batch_id)).withColumn("kind", F.lit("request"))
    answers = spark.read.schema(ANSWERS).parquet(tables.path("answers", batch_id)).withColumn("kind", F.lit("answer"))
    return requests.unionByName(answers, allowMissingColumns=True), tables.read(spark, "clock", batch_id, "t bigint").first()["t"]


def start_sms_reconcile(spark: SparkSession, requests_dir: str, answers_dir: str, output_root: str,
                        checkpoint: str, allowed_lateness_hours: int | None = None,
                        files_per_batch: int | None = 1) -> StreamingQuery:
    events = _events(spark, requests_dir, answers_dir, files_per_batch)
    tables = BatchTables(output_root)
    lateness = (allowed_lateness_hours or 0) * 3_600_000_000

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session, clock = batch.sparkSession, None
        if allowed_lateness_hours is not None:
            # The progress of the answers alone: requests that run ahead say nothing about them.
            clock = batch.filter("kind = 'answer'").agg(F.max(F.unix_micros("answered_at")).alias("t")).first()["t"]
        prev = tables.latest(session, before=batch_id)
        if prev is not None:
            old_rows, old = _pending(session, tables, prev)
            batch = batch.unionByName(old_rows)
            clock = old if clock is None else (clock if old is None else max(clock, old))
        _settle(session, tables, batch_id, batch, clock, lateness, final=False)

    return (events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def flush(spark: SparkSession, output_root: str) -> None:
    """Settle every pending request once the input has ended."""
    tables = BatchTables(output_root)
    latest = tables.latest(spark)
    if latest is None:
        return
    rows, clock = _pending(spark, tables, latest)
    _settle(spark, tables, latest + 1, rows, clock, 0, final=True)


def read_settled(spark: SparkSession, output_root: str) -> DataFrame:
    return BatchTables(output_root).read_all(spark, "settled", spark.createDataFrame([], SETTLED).schema)
