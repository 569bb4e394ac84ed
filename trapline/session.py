"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that store snapshots (caches, results, reports) or cut lineage write
under the folder named by ``spark.checkpoint.dir``.  On a cluster that must be
a shared file system, so a missing setting is an error there; only a session
whose executors run inside the driver gets a fresh local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session; a fresh local one only for a local session without the setting."""
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="trapline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder path, not yet created, unique to this call, under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/outputs/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage, survives lost executors, computes ``df`` only once
    and lets the optimizer see the true size of the rows.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
