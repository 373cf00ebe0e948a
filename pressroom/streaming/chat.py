"""Chat frames as a stream: parse, stamp with processing time, quarantine rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pressroom.operators.chat import OUTPUT_TOPIC, parse_frames
from pressroom.streaming.common import BatchTables, read_landing


def start_chat_stamp(spark: SparkSession, landing_dir: str, output_root: str, checkpoint: str,
                     files_per_batch: int | None = 1) -> StreamingQuery:
    """Accepted frames to ``accepted/``, rejected ones to ``rejects/``, per batch."""
    frames = read_landing(spark, "chat_inbox", landing_dir, files_per_batch).dropDuplicates(["msg_seq"])
    parsed = parse_frames(frames)
    tables = BatchTables(output_root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        accepted = batch.filter(F.col("reason").isNull()).select(
            "msg_seq", "id", "message", F.lit(OUTPUT_TOPIC).alias("topic"),
            F.current_timestamp().alias("time"), "received_at")
        tables.write(accepted, "accepted", batch_id)
        tables.write(batch.filter(F.col("reason").isNotNull()).select("msg_seq", "reason", "body"),
                     "rejects", batch_id)
        tables.commit(batch.sparkSession, batch_id)
        batch.unpersist()

    return (parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_accepted(spark: SparkSession, output_root: str) -> DataFrame:
    schema = "msg_seq bigint, id int, message string, topic string, time timestamp, received_at timestamp"
    return BatchTables(output_root).read_all(spark, "accepted", spark.createDataFrame([], schema).schema)


def read_rejects(spark: SparkSession, output_root: str) -> DataFrame:
    schema = "msg_seq bigint, reason string, body string"
    return BatchTables(output_root).read_all(spark, "rejects", spark.createDataFrame([], schema).schema)
