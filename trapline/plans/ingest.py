"""Batch ingest: parse the shipped decoy log once into a stored event table.

The event table is partitioned by ``sensor`` and ``day`` so later jobs prune
by decoy and date; rejects go to a quarantine table with the raw line and a
reason.  A rerun adds only lines whose ``(file_path, line_no)`` is not stored
yet; the anti-join also matches on the partition columns, so only the
partitions of incoming files are read from the store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.functions.text import first_segment
from trapline.operators.routing import route_of
from trapline.sources import logs
from trapline.sources.schemas import DECOY_LINES
from trapline.sources.snapshots import read_or_none

INGESTED_COLUMNS = [
    "file_path", "line_no", "seq", "sensor", "day", "route", "source", "client_ip", "event_type",
    "honeypot_type", "timestamp", "fields",
]

# Schemas of the stored tables; without them an all-digit sensor name would be read as a number.
EVENT_SCHEMA = (
    "file_path string, line_no long, sensor string, day date, route string, source string, client_ip string, "
    "event_type string, honeypot_type string, timestamp string, fields map<string,string>"
)
REJECT_SCHEMA = "file_path string, line_no long, value string, reason string, sensor string, day date"

# Line numbers take the low 32 bits of seq, the rank of the file path the rest.
LINE_BITS = 32

# Lines of one log file that are written to one stored file at most.
STORED_LINES = 1 << 20

# Where a line belongs; very long log files have several parts.
PLACE = ("sensor", "day", "file_path", "part")


def sensor_of(path) -> F.Column:
    return first_segment(path)


def day_of(path) -> F.Column:
    """Date in the rotated file name suffix, ``<sensor>/hp-ssh.log.<yyyy-mm-dd>``."""
    return F.try_to_date(F.regexp_extract(path, r"(\d{4}-\d{2}-\d{2})$", 1), "yyyy-MM-dd")


def with_location(df: DataFrame) -> DataFrame:
    return df.withColumn("sensor", sensor_of(F.col("file_path"))).withColumn("day", day_of(F.col("file_path")))


def gathered(rows: DataFrame) -> DataFrame:
    """The same rows with a number for their ``part`` of a log file, and those of one part together.

    Each stored folder then gets few files.  Otherwise every task adds a small file to every folder.
    """
    return rows.withColumn("part", F.xxhash64("file_path", F.floor(F.col("line_no") / STORED_LINES))).repartition("part")


def file_ranks(files: DataFrame) -> DataFrame:
    """Dense rank of each distinct file path in code-point order.

    The number of files is small next to the number of lines, and the rank
    uses range partitioning, so no task holds all paths.
    """
    from trapline.operators.ranking import rank_within

    return rank_within(
        files.withColumn("_all", F.lit(0)), ["_all"], [F.col("file_path")], "_file_rank"
    ).drop("_all")


def ingest_lines(lines: DataFrame, store: str) -> DataFrame:
    """Parse ``lines`` into ``store``/events and ``store``/rejects; return all stored events."""
    spark = lines.sparkSession
    events_dir = os.path.join(store, "events")
    rejects_dir = os.path.join(store, "rejects")
    new = with_location(lines)
    for stored in (read_or_none(spark, events_dir, EVENT_SCHEMA), read_or_none(spark, rejects_dir, REJECT_SCHEMA)):
        if stored is not None:
            same = [new[c].eqNullSafe(stored[c]) for c in ("sensor", "day", "file_path", "line_no")]  # an unrotated file has no day
            new = new.join(stored, same, "left_anti")
    # The text is moved once, before it is parsed: copies are found, and rows written, where the lines of a file are.
    classified = logs.classify_lines(logs.latest_copies(gathered(new), PLACE)).filter("kind != 'blank'")
    # Events do not need their text again.
    text = F.when(F.col("kind") == "reject", F.col("value")).alias("value")
    classified = classified.select(*PLACE, "line_no", "kind", "fields", text).persist()
    try:
        events = (
            logs.events_of(classified, ["sensor", "day"])
            .withColumn("route", route_of())
            .sortWithinPartitions("sensor", "day", "file_path", "line_no")
            .select(*[c for c in INGESTED_COLUMNS if c != "seq"])
        )
        events.write.mode("append").partitionBy("sensor", "day").parquet(events_dir)
        rejects = classified.filter(F.col("kind") == "reject").select(
            "file_path", "line_no", "sensor", "day", "value",
            F.lit("not_json_object_or_access_line").alias("reason"),
        )
        rejects.write.mode("append").partitionBy("sensor", "day").parquet(rejects_dir)
    finally:
        classified.unpersist()
    return stored_events(spark, store)


def event_table(spark: SparkSession, store: str) -> DataFrame:
    """The events in ``store`` as they are stored; filters on ``sensor`` and ``day`` choose the folders to read."""
    return spark.read.schema(EVENT_SCHEMA).parquet(os.path.join(store, "events"))


def stored_events(spark: SparkSession, store: str) -> DataFrame:
    """All events in ``store``, numbered by ``seq`` in file and line order.

    Files can arrive late and change the order of those already stored, so the
    numbers are made when the table is read.
    """
    events = event_table(spark, store)
    ranks = file_ranks(events.select("file_path").distinct())
    seq = F.shiftleft(F.col("_file_rank"), LINE_BITS) + F.col("line_no")
    return events.join(ranks, "file_path").withColumn("seq", seq).select(*INGESTED_COLUMNS)


def read_decoy_lines(spark: SparkSession, path: str) -> DataFrame:
    """Shipped decoy lines with the declared schema (no inference)."""
    return spark.read.schema(DECOY_LINES).parquet(path)
