"""Distinct counts of addresses and credential pairs per decoy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_counts(keyed: DataFrame) -> DataFrame:
    """Per ``route``: distinct values (an explicit null counts once) and distinct non-null.

    Input rows ``(route, ip)`` are events carrying the key.  The distinct step
    is a partial aggregation on ``(route, ip)``, so a hot address collapses
    before the shuffle.
    """
    return keyed.groupBy("route").agg(
        (F.count_distinct("ip") + F.max(F.col("ip").isNull().cast("int"))).cast("bigint").alias("distinct_values"),
        F.count_distinct("ip").cast("bigint").alias("distinct_non_null"),
    )


def credential_pairs(creds: DataFrame) -> DataFrame:
    """Per ``route``: distinct ``(username, password)`` pairs with both parts non-null."""
    both = creds.filter(F.col("username").isNotNull() & F.col("password").isNotNull())
    return both.groupBy("route").agg(F.count_distinct("username", "password").cast("bigint").alias("pairs"))
