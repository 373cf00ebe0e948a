"""Compare a Spark result with SQL of the expected result, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck_rows(sql: str, data_dir: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = tables or [f[:-8] for f in os.listdir(data_dir) if f.endswith(".parquet")]
    for t in names:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _to_utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.astimezone(dt.timezone.utc)
    if isinstance(v, (list, tuple)):
        return type(v)(_to_utc(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Rows of a Spark result; collected timestamps are in the process's local zone."""
    return df.columns, [tuple(_norm(_to_utc(x)) for x in r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str) -> None:
    """Spark result and SQL of the expected result hold the same multiset of rows."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, data_dir)
    assert scols == dcols, (scols, dcols)
    srows.sort(key=_key)
    drows.sort(key=_key)
    if srows != drows:
        extra = [r for r in srows if r not in set(drows)][:5]
        missing = [r for r in drows if r not in set(srows)][:5]
        raise AssertionError(f"{len(srows)} vs {len(drows)} rows; only spark: {extra}; only sql: {missing}")
