"""JSON lines of the third-party SSH decoy (Cowrie).

Each line is one JSON object with an ``eventid`` such as
``cowrie.login.failed``.  Identified by ``(file_path, line_no)``; copies are
identical and count once.  Lines that are not exactly one JSON object are
rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.functions import jsontext, text
from trapline.sources.logs import once

STRING_KEYS = ("eventid", "src_ip", "session", "username", "password", "input", "timestamp")

# Date and time with optional fractional seconds and offset.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:?\d{2})?\z"

COWRIE_COLUMNS = ["file_path", "line_no", *STRING_KEYS, "ts", "fields"]


def _classified(lines: DataFrame) -> DataFrame:
    t = text.strip("value")
    return (
        lines.dropDuplicates(["file_path", "line_no"])
        .withColumn("_text", t)
        .select("*", once(jsontext.object_fields_array(F.col("_text")), "_arr"))
        .withColumn("fields", jsontext.single(F.col("_arr")))
        .drop("_arr")
    )


def parse_cowrie(lines: DataFrame) -> DataFrame:
    """One event per line that is one JSON object; string-typed keys as columns."""
    kept = _classified(lines).filter(F.col("fields").isNotNull())
    typed = kept.select("*", once(jsontext.keyed_values(F.col("_text"), STRING_KEYS), "_values"))
    cols = [jsontext.string_value(F.col("_values"), k).alias(k) for k in STRING_KEYS]
    return typed.select("file_path", "line_no", *cols, "fields").withColumn(
        "ts", F.when(F.col("timestamp").rlike(ISO_TIME), F.try_to_timestamp(F.col("timestamp")))
    ).select(*COWRIE_COLUMNS)


def cowrie_rejects(lines: DataFrame) -> DataFrame:
    c = _classified(lines)
    return c.filter(F.col("fields").isNull()).select(
        "file_path", "line_no", "value",
        F.when(F.col("_text") == "", F.lit("blank")).otherwise(F.lit("not_json_object")).alias("reason"),
    )
