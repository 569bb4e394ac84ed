"""Reading the stored tables of a telemetry folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trapline.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table of ``base`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))
