"""Which fields JSON bodies have at their top level, and of which types."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# Names of JSON types by the Python type they are read as.
TYPE_NAMES = {str: "string", int: "integer", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}
_FIELDS = ArrayType(StructType([StructField("field", StringType()), StructField("type", StringType()), StructField("length", LongType())]))


def _refused(constant: str):
    raise ValueError(f"{constant} is not JSON")


def fields_of(body: str | None) -> list[tuple[str, str, int | None]] | None:
    """``(field, type, length of a string)`` of a complete JSON object; null for anything else.

    A field named twice counts with its last value.  Numbers of any size are told apart by how they are written.
    """
    try:
        found = json.loads(body or "", parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_refused)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    # Half a surrogate pair can be escaped in JSON but is no character.
    return [(name.encode("utf-8", "replace").decode(), TYPE_NAMES[type(value)], len(value) if isinstance(value, str) else None)
            for name, value in found.items()]


@F.pandas_udf(_FIELDS)
def body_fields(body: pd.Series) -> pd.Series:
    # Spark's own JSON functions refuse repeated fields or lose the type of a value.
    return body.map(fields_of)


def field_profile(fields: DataFrame, column: str = "fields") -> DataFrame:
    """``field, type, users, share, max_length`` over rows of ``body_fields``, one per body; rows that are null are no bodies."""
    bodies = fields.filter(F.col(column).isNotNull())
    found = bodies.select(F.inline(column)).groupBy("field", "type").agg(
        F.count(F.lit(1)).alias("users"), F.max("length").alias("max_length"))
    return found.select("field", "type", "users", (F.col("users") / F.lit(bodies.count())).alias("share"), "max_length")
