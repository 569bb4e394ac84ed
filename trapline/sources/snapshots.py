"""A stored table that each run replaces by a new version and the next run finds by itself.

Every version has a folder of its own under ``<store>/data``.  A version counts
once it is listed in ``<store>/versions``, which happens after all its rows are
written, so a run that fails leaves the version before it as the latest.  One run
at a time may save to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSIONS = "version long, path string"


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _latest(spark: SparkSession, store: str) -> tuple[int, str] | None:
    versions = read_or_none(spark, f"{store}/versions", VERSIONS)
    return versions and versions.agg(F.max(F.struct("version", "path"))).first()[0]


def latest_version(spark: SparkSession, store: str) -> DataFrame | None:
    """The rows saved last, or None if no version is complete."""
    found = _latest(spark, store)
    return found and spark.read.parquet(f"{store}/{found[1]}")


def save_version(rows: DataFrame, store: str) -> DataFrame:
    """Save ``rows`` as the latest version and read them back; they may come from the version before."""
    spark = rows.sparkSession
    before = _latest(spark, store)
    number = before[0] + 1 if before else 0
    path = f"data/{number:06d}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{store}/{path}")
    spark.createDataFrame([(number, path)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{store}/versions")
    return spark.read.schema(rows.schema).parquet(f"{store}/{path}")
