"""Mixed decoy logs: JSON event lines, HTTP access lines and free text.

The collectors ship each line of a rotated log file as a row
``(file_path, line_no, shipped_at, value)``.  A line may be shipped more than
once; the copy shipped last is the line.  Each line is stripped, blank lines
are skipped, a line that is exactly one JSON object is a JSON event, a line in
the access format is an access event, and anything else is a reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapline.functions import access, jsontext, text

EVENT_COLUMNS = [
    "file_path", "line_no", "source", "client_ip", "event_type", "honeypot_type", "timestamp", "fields",
]


def latest_copies(lines: DataFrame, place: tuple[str, ...] = ("file_path",)) -> DataFrame:
    """One row per ``(file_path, line_no)``: the copy with the latest ``shipped_at``.

    A single shuffle on the line key; the key is unique per line apart from
    copies, so it spreads evenly whatever the content.  ``place`` names columns that
    follow from the key, the file path among them; they are kept, and lines that are
    already partitioned by them are not shuffled again.
    """
    return lines.groupBy(*place, "line_no").agg(
        F.max_by("value", "shipped_at").alias("value"),
        F.max("shipped_at").alias("shipped_at"),
    )


def once(expr: Column, name: str) -> Column:
    """Evaluate ``expr`` once per row as a generated column.

    Filters on a generated column stay above the generator, so Catalyst cannot
    copy an expensive expression (a JSON parse, a regular expression) into
    every predicate that refers to it.
    """
    return F.explode(F.array(expr)).alias(name)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (blank, json, access or reject) and ``fields`` to each line.

    Input needs ``value``; every other column passes through.  The JSON parse
    and the access-line match each run once per line.
    """
    stripped = lines.withColumn("_text", text.strip("value"))
    parsed = stripped.select("*", once(jsontext.object_fields_array(F.col("_text")), "_arr")).withColumn(
        "_json", jsontext.single(F.col("_arr"))
    ).drop("_arr")
    t = F.col("_text")
    ip = access.access_ip(t)
    kind = (
        F.when(t == "", F.lit("blank"))
        .when(F.col("_json").isNotNull(), F.lit("json"))
        .when(ip != "", F.lit("access"))
        .otherwise(F.lit("reject"))
    )
    access_fields = F.create_map(
        F.lit("client_ip"), ip,
        F.lit("timestamp"), access.access_time(t),
        F.lit("message"), access.access_message(t),
        F.lit("is_flask"), F.lit("true"),
    )
    fields = F.when(F.col("_json").isNotNull(), F.col("_json")).when(
        (t != "") & (ip != ""), access_fields
    )
    return parsed.select("*", once(F.struct(kind.alias("kind"), fields.alias("fields")), "_c")).select(
        *[c for c in lines.columns], "_text", "_c.kind", "_c.fields"
    )


def _event_projection(extra: list[Column | str] | None = None) -> list[Column | str]:
    f = F.col("fields")
    cols: list[Column | str] = [
        "file_path",
        "line_no",
        F.col("kind").alias("source"),
        f.getItem("client_ip").alias("client_ip"),
        f.getItem("event_type").alias("event_type"),
        f.getItem("honeypot_type").alias("honeypot_type"),
        f.getItem("timestamp").alias("timestamp"),
        "fields",
    ]
    return cols + list(extra or [])


def events_of(classified: DataFrame, extra: list[Column | str] | None = None) -> DataFrame:
    """The JSON and access events of classified lines, in the event layout."""
    return classified.filter(F.col("kind").isin("json", "access")).select(*_event_projection(extra))


def rejects_of(classified: DataFrame) -> DataFrame:
    """Lines that are neither blank nor an event, with their raw value."""
    return classified.filter(F.col("kind") == "reject").select(
        "file_path", "line_no", "value", F.lit("not_json_object_or_access_line").alias("reason")
    )


def read_mixed_log(lines: DataFrame) -> DataFrame:
    """Events of a table of shipped lines, one row per parseable line."""
    return events_of(classify_lines(latest_copies(lines)))


def mixed_log_rejects(lines: DataFrame) -> DataFrame:
    return rejects_of(classify_lines(latest_copies(lines)))
