"""Written event lines, requests, exports and reports against plain Python.  Log lines and credentials are made up for the test."""

from __future__ import annotations

import csv
import io
import json
import statistics
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tests import brute
from tests.test_activity import UNIFIED, minutes
from trapline.operators import commands, imports, normalize, profiles
from trapline.operators.requests import joined, web_requests
from trapline.operators.routing import is_web
from trapline.plans import reports
from trapline.sources import logs

LINES = [
    '{}',
    '{"timestamp": "2026-03-02 00:00:00.000", "client_ip": null, "event_type": "a", "honeypot_type": "ssh", "n": 1.0, "m": 1e3, "b": 12345678901234567890}',
    '{"x": {"y": 1, "y": 2}, "x2": [1.50, null],\r"port": 22, "u": "\\u00e9\\n\\"", "event_type": null}',
    '{"request_method": null, "request_headers": "none", "client_ip": 7, "id": "1", "id": "2"}',
    '{"request_method": "get", "request_path": "/", "event_type": "access_index_GET", "request_headers": {"A": "b", "A": "c"}, "user_agent": ""}',
]


def test_written_events_read_back(spark):
    rows = [("a/hp-ssh.log.2026-03-02", i, minutes(i), line) for i, line in enumerate(LINES)]
    raw = spark.createDataFrame(rows, "file_path string, line_no long, shipped_at timestamp_ntz, value string")
    events, keep = logs.classify_lines(raw), ("fields", "_text")
    for part, conform, envelope in (
        (events.filter(~is_web()), normalize.normalize_ssh_events, normalize.SSH_ENVELOPE),
        (events.filter(is_web()), normalize.normalize_web_events, normalize.WEB_ENVELOPE),
    ):
        written = normalize.event_lines(conform(part, keep), envelope)
        assert not any("\n" in r.line or "\r" in r.line for r in written.collect())
        again = {r.line_no: r.fields for r in logs.classify_lines(written.withColumnRenamed("line", "value")).collect()}
        wanted = {r.line_no: r for r in conform(part).collect()}
        assert again.keys() == wanted.keys() and len(wanted)
        for i, fields in again.items():
            assert {k: v for k, v in fields.items() if k not in envelope} == wanted[i].extras
            for k in envelope:
                got = fields[k] if k != "request_headers" or fields[k] is None else json.loads(fields[k])
                assert got == wanted[i][k], (i, k)


def test_web_requests(spark):
    path = "a/hp-ssh.log"
    event = lambda n, kind, ip="1", method="GET", at="/x": (path, n, "json", ip, kind, {"request_method": method, "request_path": at})
    access = lambda n, request, ip="1": (path, n, "access", ip, None, {"message": request})
    rows = [
        event(1, "access_a"), event(2, "b"), event(3, "search"), event(4, None), access(5, '"GET /x?q=1 HTTP/1.1" 200 -'),
        event(6, "c"), access(7, '"GET /x HTTP/1.1" 404 -'), access(8, '"GET /x HTTP/1.1" 500 -'), event(9, "d"),
        event(10, "e", ip=None), event(11, "f", method=None), access(12, "nonsense"), access(13, '"GET /a b HTTP/1.1" 302 -'), event(14, "g", ip="2"),
    ]
    frame = spark.createDataFrame(rows, "file_path string, line_no long, source string, client_ip string, event_type string, fields map<string,string>")
    got = {r.line_no: (r.path, r.event_types, r.status) for r in web_requests(frame).collect()}
    assert got == {
        1: ("/x", ["access_a", "b", "c"], 404), 3: ("/x", ["search", None], 200), 8: ("/x", [], 500), 9: ("/x", ["d"], None),
        10: ("/x", ["e"], None), 11: ("/x", ["f"], None), 12: (None, [], None), 13: ("/a b", [], 302), 14: ("/x", ["g"], None),
    }


def test_requests_of_many_clients_come_together():
    rows = [("a/hp-ssh.log", f"10.0.{i // 250}.{i % 250}", "GET", "/", i, 200, False, None) for i in range(3000)]
    columns = ["file_path", "client_ip", "method", "path", "line_no", "status", "first", "event_type"]
    assert [len(found) for found in joined(iter([pd.DataFrame(rows, columns=columns)]))] == [3000]


def test_csv_records():
    text = 'a,"b ""c"", \r\nd",\r\n"broken"x,1\nq"uo"te, ,\r,\n\n"open,1\nend,'
    assert list(imports.records(text)) == [["a", 'b "c", \r\nd', ""], None, ['q"uo"te', " ", "\r", ""], [""], None, ["end", ""]]
    rows = [["x", 'y"z'], ["", "a\nb"], [",", " "]]
    out = io.StringIO()
    csv.writer(out).writerows(rows)
    assert list(imports.records(out.getvalue())) == rows


def test_imported_passwords(spark):
    files = {
        "1": b"\xef\xbb\xbfWebsite,USERNAME,password\r\nb.example,u,p\r\na.example,u,p\r\n,u,\r\nshort,u\r\n",
        "2": b"password,username\np,u\n\xff,v\n", "3": b"user,password\nu,p\n", "4": b"",
    }
    attempts = spark.createDataFrame([("u", "p"), ("u", "p"), ("x", "y")], "username string, password string")
    got = imports.imported_passwords(spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary"), attempts)
    assert {(r.username, r.password, r.files, tuple(r.websites), r.attempts) for r in got.collect()} == {
        ("u", "p", 2, ("a.example", "b.example"), 2), ("u", "", 1, (), 0), ("v", "�", 1, (), 0),
    }


def test_early_warnings(spark):
    seen = [("1", 0, "a"), ("1", 60, "b"), ("1", 120, "a"), ("1", 180, "c"), ("2", 5, "a"), ("2", 5, "b"), ("3", 9, "a"), (None, 1, "b")]
    rows = [("ssh", ip, minutes(t), "x", None, None, sensor, True, False) for ip, t, sensor in seen]
    got = {r.sensor: tuple(r)[1:] for r in profiles.early_warnings(spark.createDataFrame(rows, UNIFIED)).collect()}
    assert got == {"a": (3, 0, 4, 1, None), "b": (2, 1, 2, 1, 1.0), "c": (1, 1, 1, 1, 3.0)}


def test_typing_profiles(spark, small):
    chunks = pd.read_parquet(f"{small}/shell_chunks.parquet").sort_values("received_at").drop_duplicates(["conn_id", "seq"])
    expected = {}
    for conn, rows in chunks.sort_values("seq").groupby("conn_id"):
        data, gaps = [bytes(c) for c in rows.chunk], [t.total_seconds() for t in rows.received_at.diff()[1:]]
        pause = statistics.median(gaps) if gaps else None
        jitter = statistics.median(abs(g - pause) for g in gaps) if gaps else None
        deleted = sum(d.count(b"\x7f") + d.count(b"\x08") for d in data)
        expected[conn] = (sum(len(d) == 1 for d in data), sum(len(d) for d in data if len(d) > 1), deleted, pytest.approx(pause), pytest.approx(jitter))
    events, stored = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("conn_events", "shell_chunks"))
    assert {r.conn_id: tuple(r)[2:] for r in commands.typing_profiles(events, stored).collect()} == expected


def report_by_hand(events, fields, key, cache, answers):
    """The rows of a report, without percentages, from the ``fields`` maps of a decoy's events."""
    counts = {f: Counter(e[f] for e in events if e.get(f) is not None) for f in fields}
    countries = Counter()
    for ip in {e[key] for e in events if e.get(key) is not None}:
        entry = json.loads(cache.get(ip, '{"status": 429}'))
        if entry.get("status") == 429:
            status, body = answers.get(ip, (0, ""))
            entry = json.loads(body) if status == 200 else {}
        countries[entry.get("country")] += 1
    del countries[None]
    out = set()
    for field, found in {**counts, "country": countries}.items():
        ranked = sorted(found.items(), key=lambda x: (-x[1], x[0]))
        out |= {("frequency", field, v, n, i + 1) for i, (v, n) in enumerate(ranked)} | {("top", field, v, n, i + 1) for i, (v, n) in enumerate(ranked[:20])}
    ips = {e[key] for e in events if key in e}
    return out | {("scalar", "distinct_ips", None, len(ips), None), ("scalar", "distinct_ips_non_null", None, len(ips - {None}), None)}


def test_reports(spark, small):
    cache = dict(pd.read_parquet(f"{small}/ip_cache.parquet")[["ip", "entry"]].itertuples(index=False))
    answers = {r.ip: (r.http_status, r.body) for r in pd.read_parquet(f"{small}/ip_service.parquet").itertuples()}
    events = defaultdict(list)
    for _, _, _, route, fields in brute.events(pd.read_parquet(f"{small}/decoy_lines.parquet")):
        events[route].append(fields)
    for r in pd.read_parquet(f"{small}/cowrie_lines.parquet").drop_duplicates(["file_path", "line_no"]).itertuples():
        kind, fields = brute.parse_line(r.value)
        if kind == "json":
            events["cowrie"].append(fields)
    for report, route, fields, key in (
        (reports.ssh_report, "ssh", ["client_ip", "username", "password"], "client_ip"),
        (reports.web_report, "web", ["client_ip", "message"], "client_ip"),
        (reports.cowrie_report, "cowrie", ["username", "password", "src_ip", "input"], "src_ip"),
    ):
        expected = report_by_hand(events[route], fields, key, cache, answers)
        if route != "web":
            pairs = {(e["username"], e["password"]) for e in events[route] if e.get("username") is not None and e.get("password") is not None}
            expected.add(("scalar", "credential_pairs", None, len(pairs), None))
        rows = report(spark, small).collect()
        assert len(rows) == len(expected) and {tuple(r)[:5] for r in rows} == expected, route
        for field in {r.field for r in rows if r.section == "top"}:
            top = [r for r in rows if r.section == "top" and r.field == field]
            assert all(r.percentage == pytest.approx(100 * r["count"] / sum(t["count"] for t in top)) for r in top)
