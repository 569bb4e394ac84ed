"""Shipping quality of the decoy logs per sensor and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapline.plans.ingest import with_location
from trapline.sources import logs


def is_late() -> Column:
    """Whether a row of a located line was shipped more than 24 hours after the end of its file's day."""
    return F.col("shipped_at") > F.timestamp_add("DAY", F.lit(2), F.col("day").cast("timestamp_ntz"))


def log_quality(lines: DataFrame) -> DataFrame:
    """Lines, parsed kinds, duplicate copies and late shipments per ``(sensor, day)``.

    A row is late when shipped more than 24 hours after the end of its file's
    day.  Copies are rows beyond the first of each ``(file_path, line_no)``.
    """
    located = with_location(lines)
    per_line = located.groupBy("sensor", "day", "file_path", "line_no").agg(
        F.max_by("value", "shipped_at").alias("value"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(is_late()).alias("_late"),
    )
    kinds = logs.classify_lines(per_line)
    k = F.col("kind")
    return kinds.groupBy("sensor", "day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(k == "json").alias("json"),
        F.count_if(k == "access").alias("access"),
        F.count_if(k == "reject").alias("rejects"),
        F.count_if(k == "blank").alias("blank"),
        F.sum(F.col("_rows") - 1).alias("copies"),
        F.sum("_late").alias("late"),
    )
