"""Chat frames: parse ``{"id": INT, "message": STRING}`` bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.functions.columns import json_object, let

INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1
OUTPUT_TOPIC = "/topic/message"


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted), ``id`` and ``message``.

    A body must be one JSON object (``not_object``).  ``id`` must be a JSON
    integer in the 32-bit range; missing or null gives 0, anything else is
    ``bad_id``.  ``message`` is the string field, null when missing.
    """
    def parsed(obj: Column) -> Column:
        id_v = F.try_variant_get(obj, "$.id", "variant")
        id_type = F.schema_of_variant(id_v)
        id_long = F.try_variant_get(obj, "$.id", "bigint")
        id_missing = id_v.isNull() | (id_type == "VOID")
        id_ok = id_missing | ((id_type == "BIGINT") & id_long.between(INT_MIN, INT_MAX))
        return F.struct(F.when(obj.isNull(), F.lit("not_object")).when(~id_ok, F.lit("bad_id")).alias("reason"),
                        F.when(id_missing, F.lit(0)).when(id_ok, id_long.cast("int")).alias("id"),
                        F.try_variant_get(obj, "$.message", "string").alias("message"))

    accepted = F.col("_frame.reason").isNull()
    return frames.withColumn("_frame", let(json_object("body"), parsed)).select(
        *frames.columns, "_frame.reason", F.when(accepted, F.col("_frame.id")).alias("id"),
        F.when(accepted, F.col("_frame.message")).alias("message"))
