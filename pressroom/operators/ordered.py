"""Order-dependent computations that stay parallel on hot keys.

A plain window ``partitionBy(key).orderBy(seq)`` sends every row of a key to
one task; a key holding a third of a log would then be sorted by one core.
``bucket_scan`` splits each key's rows into buckets of consecutive order
values (``floor(order / width)``).  Work inside a bucket is a window over
(key, bucket); what a bucket needs from the buckets before it is computed
on a per-bucket summary, one row per non-empty (key, bucket), which is
small, and joined back.  With unique integer order values a bucket never
holds more than ``width`` rows of one key, so no task is larger than that.

One scan computes any mix of: the previous row's values, running maxima
before each row and running sums up to (or before) each row.  The join of
the summary uses the window's own keys, so it moves no row again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 20

_B = "_bucket"


def _bucketed(df: DataFrame, by: list[str], order: str, width: int) -> tuple[DataFrame, list[str]]:
    """``df`` with its bucket and a text that is never null for each ``by`` column; the names of all these keys.

    Windows and joins on such keys agree on where a row belongs, which
    null-safe joins on the columns themselves do not.
    """
    keys = {f"_key_{c}": F.coalesce(F.concat(F.col(c).cast("string"), F.lit("=")), F.lit("")) for c in by}
    return df.withColumns({**keys, _B: F.floor(F.col(order) / F.lit(width))}), [*keys, _B]


def bucket_scan(df: DataFrame, by: list[str], order: str, *,
                prev: dict[str, str] | None = None,
                max_before: dict[str, str] | None = None,
                sum_upto: dict[str, str] | None = None,
                sum_before: dict[str, str] | None = None,
                width: int = DEFAULT_WIDTH) -> DataFrame:
    """Running computations per ``by`` group in ``order`` (unique per group).

    Each mapping is ``{output column: input column}``:

    * ``prev``: the input column of the row just before (null for the first
      row); the previous row's order is also available as ``prev`` of
      ``order``.
    * ``max_before``: the greatest value among rows before this one.
    * ``sum_upto`` / ``sum_before``: running sums including / excluding
      this row (0 when there is nothing to add).

    Whole rows are shuffled once, by (group, bucket).  Bucket totals are
    whole-bucket window aggregates of that same window, and the per-bucket
    summary is read off the window output.
    """
    prev, max_before = prev or {}, max_before or {}
    sum_upto, sum_before = sum_upto or {}, sum_before or {}
    d, keys = _bucketed(df, by, order, width)
    prev_fields = sorted(set(prev.values()) | {order})
    sums = sorted(set(sum_upto.values()) | set(sum_before.values()))
    maxes = sorted(set(max_before.values()))

    w = Window.partitionBy(*keys).orderBy(order)
    whole = Window.partitionBy(*keys)
    wx = w.rowsBetween(Window.unboundedPreceding, -1)
    wi = w.rowsBetween(Window.unboundedPreceding, 0)
    row = F.struct(*[F.col(c).alias(c) for c in prev_fields])
    cols = []
    if prev:
        cols += [F.lag(row).over(w).alias("_i_last"), F.max_by(row, F.col(order)).over(whole).alias("_b_last")]
    for c in maxes:
        cols += [F.max(c).over(wx).alias(f"_i_mx_{c}"), F.max(c).over(whole).alias(f"_b_mx_{c}")]
    for c in sum_before.values():
        cols.append(F.coalesce(F.sum(c).over(wx), F.lit(0)).alias(f"_i_sb_{c}"))
    for c in sum_upto.values():
        cols.append(F.coalesce(F.sum(c).over(wi), F.lit(0)).alias(f"_i_su_{c}"))
    cols += [F.sum(c).over(whole).alias(f"_b_sm_{c}") for c in sums]
    scanned = d.select("*", *cols)

    bucket_cols = [c for c in scanned.columns if c.startswith("_b_")]
    summary = scanned.groupBy(*keys).agg(*[F.max(c).alias(c) for c in bucket_cols])
    wb = Window.partitionBy(*keys[:-1]).orderBy(_B)
    wbx = wb.rowsBetween(Window.unboundedPreceding, -1)
    carried_cols = []
    if prev:
        carried_cols.append(F.lag("_b_last").over(wb).alias("_c_last"))
    carried_cols += [F.max(f"_b_mx_{c}").over(wbx).alias(f"_c_mx_{c}") for c in maxes]
    carried_cols += [F.coalesce(F.sum(f"_b_sm_{c}").over(wbx), F.lit(0)).alias(f"_c_sm_{c}") for c in sums]
    carried = summary.select(*keys, *carried_cols)

    out = scanned.drop(*bucket_cols).join(carried, keys)
    if prev:
        last = F.coalesce(F.col("_i_last"), F.col("_c_last"))
        for name, c in prev.items():
            out = out.withColumn(name, last.getField(c))
    for name, c in max_before.items():
        out = out.withColumn(name, F.greatest(F.col(f"_i_mx_{c}"), F.col(f"_c_mx_{c}")))
    for name, c in sum_before.items():
        out = out.withColumn(name, F.col(f"_i_sb_{c}") + F.col(f"_c_sm_{c}"))
    for name, c in sum_upto.items():
        out = out.withColumn(name, F.col(f"_i_su_{c}") + F.col(f"_c_sm_{c}"))
    return out.drop(*[c for c in out.columns if c.startswith(("_i_", "_c_"))], *keys)


def number_rows_with_totals(df: DataFrame, by: list[str], order: str, out: str = "k",
                            width: int = DEFAULT_WIDTH) -> tuple[DataFrame, DataFrame]:
    """``number_rows`` plus per-group totals ``by..., _rows, _last`` (count, last order).

    The totals come from the same per-bucket summary as the numbering, so
    they add no pass over the rows.
    """
    d, keys = _bucketed(df, by, order, width)
    ranked = d.withColumn("_r", F.dense_rank().over(Window.partitionBy(*keys).orderBy(order)) - 1)
    sizes = ranked.groupBy(*keys).agg((F.max("_r") + 1).alias("_n"), F.max(order).alias("_hi"),
                                      *[F.first(c).alias(c) for c in by])
    before = Window.partitionBy(*keys[:-1]).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = (ranked.join(offsets, keys)
                .withColumn(out, (F.col("_off") + F.col("_r")).cast("long"))
                .drop(*keys, "_off", "_r"))
    totals = sizes.groupBy(*by).agg(F.sum("_n").cast("long").alias("_rows"), F.max("_hi").alias("_last"))
    return numbered, totals


def number_rows(df: DataFrame, by: list[str], order: str, out: str = "k",
                width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... in ``order`` within each ``by`` group, no gaps.

    Rows sharing ``order`` within a group are copies and get the same
    number.  The input is shuffled once, by (group, bucket): bucket sizes
    are read off the numbered buckets themselves.
    """
    return number_rows_with_totals(df, by, order, out, width)[0]


def previous_in_group(df: DataFrame, by: list[str], order: str, cols: list[str],
                      prefix: str = "prev_", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``prefix + c`` holding ``c`` of the row just before, per ``by`` group.

    ``prefix + order`` is null exactly for the first row of a group.
    """
    wanted = {prefix + c: c for c in [order, *cols]}
    return bucket_scan(df, by, order, prev=wanted, width=width)


def running_max_before(df: DataFrame, by: list[str], order: str, value: str,
                       out: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows with a smaller ``order``."""
    return bucket_scan(df, by, order, max_before={out: value}, width=width)


def running_sum(df: DataFrame, by: list[str], order: str, value: str, out: str,
                inclusive: bool = True, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows up to this one (or before it)."""
    spec = {out: value}
    if inclusive:
        return bucket_scan(df, by, order, sum_upto=spec, width=width)
    return bucket_scan(df, by, order, sum_before=spec, width=width)
