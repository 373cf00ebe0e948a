"""Join helpers.  The planner chooses how to join from the sizes it finds at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``cols`` where null matches null (group keys may be null).

    The right side's copies of ``cols`` are dropped, as with ``join(on=[...])``.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols]
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for c in cols:
            joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"_r_{c}")))
    return joined.drop(*[f"_r_{c}" for c in cols])
