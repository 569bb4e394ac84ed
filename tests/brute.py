"""Plain-Python versions of the log rules, used to check the Spark jobs."""

from __future__ import annotations

import json
import re

ACCESS = re.compile(r"^(\d{1,3}\.){3}\d{1,3} - - \[(.*?)\] (.*)", re.S)


def _no_constants(name):
    raise ValueError(name)


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_line(value: str):
    """``(kind, fields)`` of one raw line, kind in blank, json, access, reject."""
    s = value.strip()
    if not s:
        return "blank", None
    try:
        obj = json.loads(s, parse_constant=_no_constants)
    except ValueError:
        obj = None
    if isinstance(obj, dict):
        return "json", {k: text_of(v) for k, v in obj.items()}
    m = ACCESS.match(s)
    if m:
        ip = s.split(" - - [", 1)[0]
        return "access", {"client_ip": ip, "timestamp": m.group(2), "message": m.group(3), "is_flask": "true"}
    return "reject", None


def latest_lines(pdf):
    """One row per (file_path, line_no): the copy with the latest shipped_at."""
    return pdf.sort_values("shipped_at").groupby(["file_path", "line_no"], as_index=False).last()


def events(pdf):
    out = []
    for r in latest_lines(pdf).itertuples():
        kind, fields = parse_line(r.value)
        if kind in ("json", "access"):
            route = "web" if ("is_flask" in fields or "request_method" in fields) else "ssh"
            out.append((r.file_path, r.line_no, kind, route, fields))
    return out
