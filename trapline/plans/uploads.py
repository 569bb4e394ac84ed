"""Which logged upload owns each stored file, and the files' reputations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.functions.text import first_segment
from trapline.operators import payloads
from trapline.operators.events import event_ts
from trapline.plans import payloads as payload_jobs
from trapline.plans.inputs import route_events
from trapline.sources.tables import read_table


def current_uploads_of(web: DataFrame, listing: DataFrame) -> DataFrame:
    """Per ``(sensor, filename)``: the last ``file_upload`` event (log order) and the stored size."""
    f = F.col("fields")
    ups = web.filter(F.col("event_type") == "file_upload").select(
        first_segment("file_path").alias("sensor"),
        f.getItem("filename").alias("filename"),
        F.struct(
            F.col("client_ip").alias("owner_ip"),
            event_ts(F.col("timestamp")).alias("uploaded_at"),
            f.getItem("size").try_cast("bigint").alias("declared_size"),
        ).alias("u"),
        F.struct("file_path", "line_no").alias("_order"),
    )
    last = ups.groupBy("sensor", "filename").agg(F.max_by("u", "_order").alias("u"), F.count(F.lit(1)).alias("uploads"))
    stored = listing.select(F.col("path").alias("_path"), F.col("length").alias("stored_length"))
    path = F.concat(F.col("sensor"), F.lit("/uploads/"), F.col("filename"))
    return last.join(stored, path == F.col("_path"), "left").select(
        "sensor", "filename", "u.owner_ip", "u.uploaded_at", "u.declared_size", "uploads", "stored_length"
    )


def current_uploads(spark: SparkSession, base: str) -> DataFrame:
    return current_uploads_of(route_events(spark, base, "web"), read_table(spark, base, "payload_files"))


def upload_reputation(spark: SparkSession, base: str) -> DataFrame:
    owners = current_uploads(spark, base).select("sensor", "filename", "owner_ip", "uploads")
    rep = payload_jobs.reputation(spark, base, ["sha256"]).select("path", "digest", "report", "malicious")
    files = payload_jobs.files(spark, base).select("path", "sensor", "filename")
    return files.join(owners, ["sensor", "filename"], "left").join(rep, "path", "left").select(
        "path", "owner_ip", "uploads", "digest", "report", "malicious"
    )
