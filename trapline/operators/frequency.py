"""Frequency tables of event keys, their ranking and top-N shares.

One long table ``(field, value, count)`` holds every key's table.  The keys
are unpivoted into one ``(field, value)`` column pair in a single scan, and
the counts use partial aggregation, so a hot value (one scanner address)
is summed map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trapline.operators.ranking import rank_within

SSH_KEYS = ("client_ip", "username", "password")
WEB_KEYS = ("client_ip", "message")
TOP_N = 20


def default_keys(route: str) -> tuple[str, ...]:
    return SSH_KEYS if route == "ssh" else WEB_KEYS


def key_pairs(
    events: DataFrame, keys: list[str] | tuple[str, ...], source: Column | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Unpivot ``keys`` of the ``fields`` map into ``(field, value)`` rows after the columns ``keep``, nulls dropped."""
    f = F.col("fields") if source is None else source
    pairs = F.array(*[F.struct(F.lit(k).alias("field"), f.getItem(k).alias("value")) for k in keys])
    return events.select(*(keep or []), F.inline(pairs)).filter(F.col("value").isNotNull())


def count_pairs(pairs: DataFrame, group: list[str] | None = None) -> DataFrame:
    g = list(group or []) + ["field", "value"]
    return pairs.groupBy(*g).agg(F.count(F.lit(1)).alias("count"))


def frequency_counts(events: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """``(field, value, count)`` for every non-null value of each key.

    Keys never seen simply give no rows.  Events are counted, not attempts.
    """
    return count_pairs(key_pairs(events, keys))


def _order() -> list[Column]:
    return [F.col("count").desc(), F.col("value").asc()]


def sorted_frequencies(counts: DataFrame) -> DataFrame:
    """Add a gapless ``rank`` per field: count descending, then value in code-point order."""
    return rank_within(counts, ["field"], _order()).select("field", "value", "count", "rank")


def top_n(counts: DataFrame, n: int = TOP_N, group: list[str] | None = None) -> DataFrame:
    """The first ``n`` values per field by count, ties cut by value.

    A row-number filter over a window is planned with a group limit before
    the shuffle, so only ``n`` rows per field and partition move.
    """
    g = list(group or []) + ["field"]
    w = Window.partitionBy(*g).orderBy(*_order())
    return counts.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= n)


def with_share(top: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Add ``percentage`` of the top-N total of the field and a one-decimal ``label``."""
    g = list(group or []) + ["field"]
    total = F.sum("count").over(Window.partitionBy(*g))
    pct = F.col("count") * 100.0 / total
    return top.withColumn("percentage", pct).withColumn(
        "label", F.format_string("%.1f%%", F.col("percentage"))
    )


def top_n_share(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    return with_share(top_n(counts, n)).select("field", "value", "count", "rank", "percentage", "label")
