"""Gapless ranks within a few large groups, without one task per group.

A window partitioned by a low-cardinality key (a frequency table's ``field``)
sends every row of a group to one task.  Instead, sort globally with range
partitioning, number rows inside each partition, and add the number of rows
of the same group held by earlier partitions.  The per-partition counts have
one row per group and partition, so they are small and broadcast safely.
The sorted rows are checkpointed first, so a recomputation cannot reorder
them between the two passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trapline.session import shared_dir


def rank_within(
    df: DataFrame, group: list[str], order: list[Column], rank_col: str = "rank"
) -> DataFrame:
    """Add ``rank_col``: 1-based row number within ``group`` by ``order``.

    ``order`` must make rows unique within a group, so ranks are deterministic.
    """
    shared_dir(df.sparkSession)
    keys = [F.col(g) for g in group] + list(order)
    numbered = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    stats = numbered.groupBy(*group, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = numbered.join(F.broadcast(offsets.drop("_n")), [*group, "_pid"])
    return ranked.withColumn(
        rank_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    ).drop("_pid", "_pos", "_offset", "_first")
