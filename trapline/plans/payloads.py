"""Payload jobs over stored tables: hashing, reputation, the scan results store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.operators import families, payloads
from trapline.operators.lookup import Lookup, table_lookup
from trapline.session import new_output_dir
from trapline.sources.snapshots import latest_version, save_version
from trapline.sources.tables import read_table


def files(spark: SparkSession, base: str) -> DataFrame:
    return payloads.read_payload_files(read_table(spark, base, "payload_files"))


def hash_lookup(spark: SparkSession, base: str) -> Lookup:
    """The stored stand-in answers of the file-reputation service."""
    return table_lookup(read_table(spark, base, "hash_intel"), "digest")


def _write_once(df: DataFrame, name: str) -> DataFrame:
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def reputation(spark: SparkSession, base: str, algorithms=payloads.ALGORITHMS) -> DataFrame:
    hashes = payloads.hash_payloads(files(spark, base), algorithms)
    hashes = _write_once(hashes, "payload_hashes")
    reports = _write_once(payloads.fetch_hash_reports(hashes, hash_lookup(spark, base)), "hash_reports")
    return payloads.payload_reputation(hashes, reports)


def read_payload_files(spark: SparkSession, base: str) -> DataFrame:
    return files(spark, base)


def hash_payloads(spark: SparkSession, base: str) -> DataFrame:
    return payloads.hash_payloads(files(spark, base))


def fetch_hash_reports(spark: SparkSession, base: str) -> DataFrame:
    hashes = payloads.hash_payloads(files(spark, base))
    return _write_once(payloads.fetch_hash_reports(hashes, hash_lookup(spark, base)), "hash_reports")


def payload_reputation(spark: SparkSession, base: str) -> DataFrame:
    return reputation(spark, base)


def latest_scan_result(spark: SparkSession, base: str) -> DataFrame:
    return payloads.latest_scan_result(reputation(spark, base))


def merge_results(spark: SparkSession, base: str, latest: DataFrame) -> DataFrame:
    """Merge per-file results into the stored results and write the new snapshot."""
    store = read_table(spark, base, "scan_store")
    return _write_once(payloads.upsert_scan_results(store, latest), "scan_store")


def upsert_scan_results(spark: SparkSession, base: str) -> DataFrame:
    return merge_results(spark, base, latest_scan_result(spark, base))


def payload_scan_report(spark: SparkSession, base: str) -> DataFrame:
    """Hash every upload with sha256, look each digest up once, merge into the store."""
    latest = payloads.latest_scan_result(reputation(spark, base, ["sha256"]))
    merged = merge_results(spark, base, latest)
    return merged.join(latest.select("path", "digest"), "path", "left").select(
        "path", "digest", "report", payloads.malicious_count(F.col("report")).alias("malicious"), "updated"
    )


def duplicate_payloads(spark: SparkSession, base: str) -> DataFrame:
    return payloads.duplicate_payloads(files(spark, base))


def payload_families(spark: SparkSession, base: str) -> DataFrame:
    return families.payload_families(files(spark, base))


SCAN_RUN = "files long, lookups long, reported long, stored long"


def scan_uploads(uploads: DataFrame, results: DataFrame, lookup: Lookup, store: str) -> DataFrame:
    """Scan the ``uploads`` now in the decoys' folders (as read by ``read_upload_folders``), and count what was done.

    The run continues from the results and the looked-up digests that the last one
    saved in ``store``; the first one starts from ``results``.  Digests that an earlier
    run looked up are not looked up again.
    """
    spark = uploads.sparkSession
    hashes = _write_once(payloads.hash_payloads(payloads.read_payload_files(uploads), ["sha256"]), "payload_hashes")
    known = latest_version(spark, f"{store}/reports")
    new = hashes.select("digest").distinct()
    if known:
        new = new.join(known, "digest", "left_anti")
    found = _write_once(payloads.fetch_hash_reports(new, lookup), "hash_reports")
    reports = save_version(known.unionByName(found) if known else found, f"{store}/reports")
    scanned = hashes.join(reports, "digest", "left").select("path", "report")
    merged = payloads.upsert_scan_results(latest_version(spark, f"{store}/results") or results, scanned)
    saved = save_version(merged, f"{store}/results")
    counts = saved.agg(F.count_if("updated"), F.count_if(F.col("updated") & F.col("report").isNotNull()), F.count(F.lit(1))).first()
    return spark.createDataFrame([(counts[0], found.count(), counts[1], counts[2])], SCAN_RUN)


# Expected results as SQL over the stored tables, for checking the jobs above.
UPLOAD_FILES_SQL = r"""
SELECT path,
       regexp_extract(path, '^([^/]+)/uploads/([^/]+)$', 1) AS sensor,
       regexp_extract(path, '^([^/]+)/uploads/([^/]+)$', 2) AS filename,
       octet_length(content) AS length,
       content
FROM payload_files
WHERE regexp_matches(path, '^([^/]+)/uploads/([^/]+)$')
"""

FILE_DIGESTS_SQL = r"""
WITH files AS (
  SELECT path, content FROM payload_files WHERE regexp_matches(path, '^([^/]+)/uploads/([^/]+)$')
)
SELECT path, 'md5' AS algorithm, 0 AS position, md5(content) AS digest FROM files
UNION ALL SELECT path, 'sha256', 1, sha256(content) FROM files
UNION ALL SELECT path, 'sha1', 2, sha1(content) FROM files
"""

IDENTICAL_FILES_SQL = r"""
WITH files AS (
  SELECT regexp_extract(path, '^([^/]+)/uploads/([^/]+)$', 1) AS sensor,
         regexp_extract(path, '^([^/]+)/uploads/([^/]+)$', 2) AS filename,
         octet_length(content) AS length, sha256(content) AS digest
  FROM payload_files WHERE regexp_matches(path, '^([^/]+)/uploads/([^/]+)$')
)
SELECT digest, count(*) AS files, count(DISTINCT sensor) AS sensors, max(length) AS length,
       list_sort(list_distinct(list(filename))) AS names
FROM files GROUP BY digest
"""

DIGEST_REPORTS_SQL = r"""
WITH files AS (
  SELECT content FROM payload_files WHERE regexp_matches(path, '^([^/]+)/uploads/([^/]+)$')
), digests AS (
  SELECT md5(content) AS digest FROM files
  UNION SELECT sha256(content) FROM files
  UNION SELECT sha1(content) FROM files
)
SELECT d.digest, CASE WHEN h.http_status = 200 THEN h.body END AS report
FROM digests d LEFT JOIN hash_intel h ON h.digest = d.digest
"""
