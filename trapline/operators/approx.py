"""Approximate counts for fleets too large for exact distinct counting.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
target relative error.  Heavy values come from a frequent-items sketch, which
is built where the rows are and merged, so one pass and bounded memory do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RSD = 0.01
#: Values that a sketch keeps: counts are off by less than a thousandth of all rows.
TRACKED = 10_000


def approx_distinct(keyed: DataFrame, value_cols: list[str], out: str = "estimate") -> DataFrame:
    """Per ``route``: estimated distinct non-null values (pairs hashed to one 64-bit key)."""
    nonnull = keyed
    for c in value_cols:
        nonnull = nonnull.filter(F.col(c).isNotNull())
    key = F.col(value_cols[0]) if len(value_cols) == 1 else F.xxhash64(*value_cols)
    return nonnull.groupBy("route").agg(F.approx_count_distinct(key, RSD).cast("double").alias(out))


def approx_top_values(pairs: DataFrame, n: int = 20) -> DataFrame:
    """``field, value, estimate``: up to ``n`` heavy values per field from ``(field, value)`` rows without nulls.

    Values too rare to be told from the sketch's error are left out.
    """
    top = pairs.groupBy("field").agg(F.expr(f"approx_top_k(value, {n}, {TRACKED})").alias("top"))
    return top.select("field", F.inline("top").alias("value", "estimate"))
