"""Explicit schemas of the stored input tables, so reads never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _TS, _B = T.StringType(), T.LongType(), T.TimestampNTZType(), T.BinaryType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


DECOY_LINES = _struct(("file_path", _S), ("line_no", _L), ("shipped_at", _TS), ("value", _S))
COWRIE_LINES = _struct(("file_path", _S), ("line_no", _L), ("value", _S))
IP_CACHE = _struct(("ip", _S), ("entry", _S), ("cached_at", _TS))
IP_SERVICE = _struct(("ip", _S), ("http_status", _L), ("body", _S))
PAYLOAD_FILES = _struct(("path", _S), ("modification_time", _TS), ("length", _L), ("content", _B))
HASH_INTEL = _struct(("digest", _S), ("http_status", _L), ("body", _S))
SCAN_STORE = _struct(("path", _S), ("report", _S), ("scanned_at", _TS))
SITE_USERS = _struct(("id", _L), ("username", _S), ("email", _S), ("password", _S), ("date_created", _TS))
VAULT_ITEMS = _struct(
    ("id", _L), ("user_id", _L), ("website", _S), ("username", _S), ("password", _S), ("date_created", _TS)
)
SHELL_CHUNKS = _struct(("conn_id", _S), ("seq", _L), ("received_at", _TS), ("chunk", _B))
CONN_EVENTS = _struct(
    ("conn_id", _S), ("event_no", _L), ("event_time", _TS), ("event_type", _S), ("client_ip", _S), ("port", _L),
    ("username", _S), ("password", _S), ("kind", _S),
)
AGENT_RULES = _struct(("priority", T.IntegerType()), ("pattern", _S), ("label", _S))
HOST_FILES = PAYLOAD_FILES

TABLES = {
    "decoy_lines": DECOY_LINES,
    "cowrie_lines": COWRIE_LINES,
    "ip_cache": IP_CACHE,
    "ip_service": IP_SERVICE,
    "payload_files": PAYLOAD_FILES,
    "hash_intel": HASH_INTEL,
    "scan_store": SCAN_STORE,
    "site_users": SITE_USERS,
    "vault_items": VAULT_ITEMS,
    "shell_chunks": SHELL_CHUNKS,
    "conn_events": CONN_EVENTS,
    "agent_rules": AGENT_RULES,
    "host_files": HOST_FILES,
}
