"""Typed views of parsed events: JSON events, access events, the wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.functions import access, jsontext
from trapline.sources.logs import once

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

TEXT_KEYS = (
    "timestamp", "client_ip", "event_type", "honeypot_type", "request_method", "request_path",
    "username", "password", "email", "command", "filename",
)
INTEGER_KEYS = ("port", "size")


def event_ts(col) -> F.Column:
    """Event time text ``yyyy-MM-dd HH:mm:ss.SSS`` as a timestamp, null if it does not parse."""
    return F.try_to_timestamp(col, F.lit(EVENT_TIME_FORMAT))


def json_events(classified: DataFrame) -> DataFrame:
    """Typed columns of the JSON-object lines of classified lines.

    Text keys come from ``fields``; ``port`` and ``size`` are kept only when the
    JSON value is an integer, which needs a typed parse of those lines.
    """
    j = classified.filter(F.col("kind") == "json")
    typed = j.select("*", once(jsontext.keyed_values(F.col("_text"), INTEGER_KEYS), "_values"))
    f = F.col("fields")
    cols = [f.getItem(k).alias(k) for k in TEXT_KEYS]
    ints = [jsontext.integer_value(F.col("_values"), k).alias(k) for k in INTEGER_KEYS]
    return typed.select(
        "file_path",
        "line_no",
        *cols,
        F.map_contains_key(f, "client_ip").alias("has_client_ip"),
        *ints,
        F.size(f).cast("int").alias("n_keys"),
    ).select(
        "file_path", "line_no", "timestamp", event_ts(F.col("timestamp")).alias("ts"), "client_ip",
        "has_client_ip", "event_type", "honeypot_type", "request_method", "request_path", "username",
        "password", "email", "command", "filename", "port", "size", "n_keys",
    )


def access_events(classified: DataFrame) -> DataFrame:
    """Access lines as client address, bracket time, message, method and status."""
    a = classified.filter(F.col("kind") == "access")
    f = F.col("fields")
    msg = f.getItem("message")
    return a.select(
        "file_path",
        "line_no",
        f.getItem("client_ip").alias("client_ip"),
        f.getItem("timestamp").alias("timestamp"),
        access.access_ts(f.getItem("timestamp")).alias("ts"),
        msg.alias("message"),
        access.request_method(msg).alias("method"),
        access.response_status(msg).alias("status"),
    )


def key_values(events: DataFrame, key: str) -> DataFrame:
    """One row per event carrying ``key`` (even as JSON null), with its value text."""
    f = F.col("fields")
    return events.filter(F.map_contains_key(f, key)).select("file_path", "line_no", f.getItem(key).alias("value"))


def distinct_values(events: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key`` among events carrying it; an explicit null is one value."""
    return key_values(events, key).select("value").distinct()


EVENT_COLUMNS = ("file_path", "line_no", "source", "client_ip", "event_type", "honeypot_type", "timestamp")


def filter_equals(events: DataFrame, key: str, value: str | None) -> DataFrame:
    """Whole events whose ``key`` equals ``value`` exactly; null matches nothing.

    ``key`` is a column of the event layout or a key of ``fields``; an unknown
    name is an error.
    """
    if key in EVENT_COLUMNS:
        c = F.col(key)
    else:
        known = events.select(F.explode(F.map_keys("fields")).alias("k")).filter(F.col("k") == key).limit(1)
        if not known.take(1):
            raise KeyError(f"unknown event key {key!r}")
        c = F.col("fields").getItem(key)
    if value is None:
        return events.limit(0)
    return events.filter(c == F.lit(value))


def events_to_table(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One column per top-level key, null where a row lacks it.

    The key list is the distinct keys of ``fields`` (a small set), found by a
    distributed distinct; only the list itself reaches the driver.  Column
    names are the keys as written; keys are read back with ``getItem``, so
    dots and case need no escaping.
    """
    if keys is None:
        found = events.select(F.explode(F.map_keys("fields")).alias("k")).distinct()
        keys = sorted(r.k for r in found.collect())
    f = F.col("fields")
    return events.select("file_path", "line_no", *[f.getItem(k).alias(k) for k in keys])
