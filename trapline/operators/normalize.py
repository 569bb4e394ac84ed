"""Conforming events to the decoys' log envelopes and writing them as JSON lines.

The SSH envelope is ``timestamp, client_ip, event_type, honeypot_type``; the
web envelope adds ``request_method, request_path, request_headers,
user_agent``.  Every other key is an extra.  A written line is the event's own
JSON object, with the envelope keys that it lacked or had otherwise added at its
end.  Readers take the last of repeated keys, so reading the lines back gives the
conformed event, and no value goes through another JSON writer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapline.functions import jsontext
from trapline.operators.events import event_ts

SSH_ENVELOPE = ("timestamp", "client_ip", "event_type", "honeypot_type")
WEB_ENVELOPE = SSH_ENVELOPE + ("request_method", "request_path", "request_headers", "user_agent")
DEFAULT_EVENT_TYPE = "generic_event"
INDEX_EVENT_PREFIX = "access_index_"
TIME_TEXT = "yyyy-MM-dd HH:mm:ss.SSS"


def _time_text(text: Column) -> Column:
    ts = event_ts(text)
    return F.when(ts.isNotNull(), F.date_format(ts, TIME_TEXT)).otherwise(text)


def _extras(fields: Column, envelope: tuple[str, ...]) -> Column:
    keys = F.array(*[F.lit(k) for k in envelope])
    return F.map_filter(fields, lambda k, _: ~F.array_contains(keys, k))


def normalize_ssh_events(json_ssh: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """SSH events in their envelope; the columns in ``keep`` are passed on."""
    f = F.col("fields")
    return json_ssh.select(
        "file_path", "line_no",
        _time_text(f.getItem("timestamp")).alias("timestamp"),
        f.getItem("client_ip").alias("client_ip"),
        F.coalesce(f.getItem("event_type"), F.lit(DEFAULT_EVENT_TYPE)).alias("event_type"),
        F.lit("ssh").alias("honeypot_type"),
        _extras(f, SSH_ENVELOPE).alias("extras"),
        *keep,
    )


def normalize_web_events(json_web: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Web events in their envelope; the columns in ``keep`` are passed on."""
    f = F.col("fields")
    et = F.coalesce(f.getItem("event_type"), F.lit(DEFAULT_EVENT_TYPE))
    method, path = f.getItem("request_method"), f.getItem("request_path")
    index_hit = (path == "/") & et.startswith(INDEX_EVENT_PREFIX)
    et = F.when(index_hit & method.isNotNull(), F.concat(F.lit(INDEX_EVENT_PREFIX), F.upper(method))).otherwise(et)
    return json_web.select(
        "file_path", "line_no",
        _time_text(f.getItem("timestamp")).alias("timestamp"),
        f.getItem("client_ip").alias("client_ip"),
        et.alias("event_type"),
        F.lit("web").alias("honeypot_type"),
        method.alias("request_method"),
        path.alias("request_path"),
        jsontext.object_fields(f.getItem("request_headers")).alias("request_headers"),
        f.getItem("user_agent").alias("user_agent"),
        _extras(f, WEB_ENVELOPE).alias("extras"),
        *keep,
    )


def event_lines(normalized: DataFrame, envelope: tuple[str, ...]) -> DataFrame:
    """``(file_path, line_no, line)``: one JSON object on one line for each event.

    ``normalized`` has kept the event's ``fields`` and its JSON text ``_text``.
    """
    f = F.col("fields")
    # Headers are an object or null; all other envelope values are text.
    same = {k: F.col(k).isNotNull() if k == "request_headers" else F.col(k).eqNullSafe(f.getItem(k)) for k in envelope}
    value = {k: F.lit(None).cast("string") if k == "request_headers" else F.col(k) for k in envelope}
    entries = [F.struct(F.lit(k).alias("key"), value[k].alias("value"), (F.map_contains_key(f, k) & same[k]).alias("same")) for k in envelope]
    new = F.filter(F.array(*entries), lambda e: ~e["same"])
    added = F.to_json(F.map_from_entries(F.transform(new, lambda e: F.struct(e["key"], e["value"]))))
    text = F.translate("_text", "\r\n", "  ")  # between values only, as strings hold no line breaks
    whole = F.concat(F.substring(text, F.lit(1), F.length(text) - 1), F.lit(","), F.substring(added, F.lit(2), F.length(added)))
    line = F.when(F.size(new) == 0, text).when(F.size(f) == 0, added).otherwise(whole)
    return normalized.select("file_path", "line_no", line.alias("line"))
