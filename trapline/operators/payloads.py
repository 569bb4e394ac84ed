"""Captured uploads: listing, hashing, reputation lookups and the results store.

Digests are computed on the executors with Spark's built-in hash functions.
Lookups go out once per distinct digest: many uploads are byte-identical
copies, so deduplicating before the lookup saves most calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trapline.functions import jsontext
from trapline.operators.lookup import Lookup

ALGORITHMS = ("md5", "sha256", "sha1")
UPLOAD_PATH = r"^([^/]+)/uploads/([^/]+)$"
MALICIOUS_PATH = "$.data.attributes.last_analysis_stats.malicious"


def read_payload_files(listing: DataFrame) -> DataFrame:
    """Regular files directly inside ``<sensor>/uploads/``, empty and dot-files included."""
    return listing.filter(F.col("path").rlike(UPLOAD_PATH)).select(
        "path",
        F.regexp_extract("path", UPLOAD_PATH, 1).alias("sensor"),
        F.regexp_extract("path", UPLOAD_PATH, 2).alias("filename"),
        F.octet_length("content").cast("bigint").alias("length"),
        "content",
    )


def _digest(algorithm: str) -> F.Column:
    if algorithm == "md5":
        return F.md5("content")
    if algorithm == "sha256":
        return F.sha2("content", 256)
    if algorithm == "sha1":
        return F.sha1("content")
    raise ValueError(f"unsupported hash algorithm {algorithm!r}; use md5, sha256 or sha1")


def hash_payloads(files: DataFrame, algorithms=ALGORITHMS) -> DataFrame:
    """One row per file and algorithm: ``path, algorithm, position, digest``."""
    digests = [F.struct(F.lit(a).alias("algorithm"), _digest(a).alias("digest")) for a in algorithms]
    return files.select("path", F.posexplode(F.array(*digests)).alias("position", "d")).select(
        "path", "d.algorithm", F.col("position").cast("int").alias("position"), "d.digest"
    )


def fetch_hash_reports(digests: DataFrame, lookup: Lookup) -> DataFrame:
    """``(digest, report)`` per distinct digest; only a 200 answer gives a report."""
    keys = digests.select(F.col("digest").alias("key")).distinct()
    answers = lookup(keys).select(
        F.col("key").alias("digest"), F.when(F.col("http_status") == 200, F.col("body")).alias("report")
    )
    return keys.withColumnRenamed("key", "digest").join(answers, "digest", "left")


def malicious_count(report: F.Column) -> F.Column:
    v = F.try_variant_get(F.try_parse_json(report), MALICIOUS_PATH, "variant")
    return F.when(F.schema_of_variant(v) == "BIGINT", v.cast("bigint"))


def payload_reputation(hashes: DataFrame, reports: DataFrame) -> DataFrame:
    joined = hashes.join(reports, "digest", "left")
    return joined.select(
        "path", "algorithm", "position", "digest", "report", malicious_count(F.col("report")).alias("malicious")
    )


def latest_scan_result(reputation: DataFrame) -> DataFrame:
    """Per file, the result of the last listed algorithm, kept even when null."""
    w = Window.partitionBy("path").orderBy(F.col("position").desc())
    return reputation.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        "path", "algorithm", "digest", "report", "malicious"
    )


def _empty_object_to_null(report: F.Column) -> F.Column:
    fields = jsontext.object_fields(report)
    return F.when(fields.isNotNull() & (F.size(fields) == 0), F.lit(None).cast("string")).otherwise(report)


def upsert_scan_results(store: DataFrame, new: DataFrame) -> DataFrame:
    """Store rows with this run's results replacing older ones, even by null."""
    fresh = new.select("path", _empty_object_to_null(F.col("report")).alias("report"), F.lit(True).alias("updated"))
    kept = store.select("path", "report").join(fresh.select("path"), "path", "left_anti").withColumn(
        "updated", F.lit(False)
    )
    return kept.unionByName(fresh)


def duplicate_payloads(files: DataFrame) -> DataFrame:
    """Identical files grouped by sha256: file and sensor counts, length, sorted names."""
    h = files.withColumn("digest", F.sha2("content", 256))
    return h.groupBy("digest").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("sensor").alias("sensors"),
        F.max("length").alias("length"),
        F.array_sort(F.collect_set("filename")).alias("names"),
    )
