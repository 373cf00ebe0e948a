"""Typed rows to and from key/JSON pairs in a key/value store.

A row is stored under ``prefix + id`` as one JSON object; null fields are
written as JSON null.  Reading parses the value as a VARIANT, so a value
that is not one complete JSON object, or a field of the wrong shape, is
flagged instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.functions.columns import json_object, let

ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def export_entities(df: DataFrame, prefix: str, id_col: str, fields: dict[str, str]) -> DataFrame:
    """Rows -> ``key, value``: ``prefix + id`` and a JSON object of ``fields``.

    ``fields`` maps column names to JSON names; dates are written yyyy-MM-dd.
    """
    types = dict(df.dtypes)
    parts = [(F.date_format(c, "yyyy-MM-dd") if types[c] == "date" else F.col(c)).alias(j)
             for c, j in fields.items()]
    return df.select(F.concat(F.lit(prefix), F.col(id_col)).alias("key"),
                     F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}).alias("value"))


def _typed(v: Column, json_name: str, kind: str) -> tuple[Column, Column]:
    """(value, ok) of one field: missing or null is fine; dates must be yyyy-MM-dd."""
    if kind == "date":
        raw = F.try_variant_get(v, f"$.{json_name}", "variant")
        text = F.try_variant_get(v, f"$.{json_name}", "string")
        parsed = F.when((F.schema_of_variant(raw) == "STRING") & text.rlike(ISO_DATE_TEXT),
                        F.try_to_date(text, "yyyy-MM-dd"))
        return parsed, raw.isNull() | (F.schema_of_variant(raw) == "VOID") | parsed.isNotNull()
    return F.try_variant_get(v, f"$.{json_name}", kind), F.lit(True)


def import_entities(kv: DataFrame, prefix: str, fields: dict[str, str],
                    types: dict[str, str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Entries under ``prefix`` -> ``key``, the columns to ``keep``, ``ok`` and one typed column per field.

    ``types`` gives a column's type ('date' or a Spark type name; default
    string).  When ``ok`` is false every typed column is null.
    """
    types = types or {}

    def typed(v: Column) -> Column:
        found = {c: _typed(v, j, types.get(c, "string")) for c, j in fields.items()}
        ok = v.isNotNull()
        for _, field_ok in found.values():
            ok = ok & field_ok
        return let(ok, lambda good: F.struct(good.alias("ok"), *[F.when(good, value).alias(c) for c, (value, _) in found.items()]))

    # A generator of one row: a filter on its columns stays behind it, so the text is parsed once.
    rows = kv.filter(F.col("key").startswith(prefix))
    return rows.select("key", *keep, F.inline(F.array(let(json_object("value"), typed))))
