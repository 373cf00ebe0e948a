"""Batch jobs over the chat inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators import chat, keyed
from pressroom.sources import read_table


def chat_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames that cannot be parsed into an id and message, with the reason."""
    frames = chat.parse_frames(read_table(spark, data_dir, "chat_inbox"))
    return keyed.dedupe(frames.filter(F.col("reason").isNotNull()).select("msg_seq", "reason", "body"), "msg_seq")


def chat_volume_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages per client id, with first and last arrival."""
    frames = chat.parse_frames(read_table(spark, data_dir, "chat_inbox")).drop("body")
    # Copies go before the filter, which would otherwise parse every frame a second time.
    ok = keyed.dedupe(frames, "msg_seq").filter(F.col("reason").isNull())
    return ok.groupBy("id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("message").isNull() | (F.col("message") == ""), 1)).alias("empty_messages"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
