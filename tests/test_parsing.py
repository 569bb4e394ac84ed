"""Log parsing: strict JSON objects, access lines, whitespace, routing, rejects."""

from __future__ import annotations

import os

import datetime
from pyspark.sql import functions as F

from tests import brute
from trapline.functions.text import WHITESPACE, strip
from trapline.operators import routing
from trapline.operators.events import access_events, json_events
from trapline.sources import logs

# Made-up log lines for the test: SSH and web events, an access line, free text
# and broken records, as the decoys would write them.
GOLDEN = [
    '{"timestamp": "2024-01-01 00:00:00.000", "client_ip": null, "event_type": "connection_open", "honeypot_type": "ssh", "host": "192.0.2.1", "port": 40001}',
    '{"timestamp": "2024-01-01 00:00:01.000", "client_ip": "192.0.2.1", "event_type": "get_allowed_auths", "honeypot_type": "ssh", "username": "root"}',
    '{"timestamp": "2024-01-01 00:00:02.000", "client_ip": "192.0.2.1", "event_type": "check_auth_password", "honeypot_type": "ssh", "username": "root", "password": "pw1"}',
    '{"timestamp": "2024-01-01 00:00:02.001", "client_ip": "192.0.2.1", "event_type": "login_fail", "honeypot_type": "ssh", "username": "root", "password": "pw1"}',
    '{"timestamp": "2024-01-01 00:00:03.000", "client_ip": "192.0.2.2", "event_type": "check_auth_password", "honeypot_type": "ssh", "username": "admin", "password": "pw1"}',
    '{"timestamp": "2024-01-01 00:00:04.000", "client_ip": "192.0.2.2", "event_type": "check_auth_password", "honeypot_type": "ssh", "username": "admin", "password": ""}',
    '{"timestamp": "2024-01-01 00:00:05.000", "client_ip": "192.0.2.3", "event_type": "login_success", "honeypot_type": "ssh", "username": "guest", "password": "pw2"}',
    '{"timestamp": "2024-01-01 00:00:06.000", "client_ip": "192.0.2.3", "event_type": "command", "honeypot_type": "ssh", "command": "cd /tmp", "response": ""}',
    "free text from a library logger",
    "",
    '{"timestamp": "2024-01-01 00:00:07.000", "client_ip": "198.51.100.7", "event_type": "attempt_login", "request_method": "POST", "request_path": "/login", "request_headers": {"User-Agent": "curl/8.0"}, "user_agent": "curl", "honeypot_type": "web", "email": "a@example.com", "password": "pw9"}',
    '198.51.100.7 - - [01/Jan/2024 00:00:07] "POST /login HTTP/1.1" 302 -',
    '999.0.0.1 - - [01/Jan/2024 00:00:08] "GET /x HTTP/1.1" 404 -',
    '2001:db8::1 - - [01/Jan/2024 00:00:09] "GET /x HTTP/1.1" 404 -',
    '{"timestamp": "2024-01-01 00:00:10.000", "client_ip": "192.0',
    "{'client_ip': '192.0.2.9'}",
]


def lines_df(spark, values, shipped=None):
    rows = [("s1/hp-ssh.log.2024-01-01", i + 1, datetime.datetime.fromisoformat("2024-01-02"), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, shipped_at timestamp_ntz, value string")


def test_golden_log_kinds_and_routes(spark):
    ev = logs.read_mixed_log(lines_df(spark, GOLDEN))
    got = {r.line_no: r.source for r in ev.collect()}
    assert len(got) == 11
    assert sorted(k for k, v in got.items() if v == "access") == [12, 13]
    assert all(n not in got for n in (9, 10, 14, 15, 16))
    assert routing.ssh_events(ev).count() == 8
    assert routing.web_events(ev).count() == 3
    rejects = logs.mixed_log_rejects(lines_df(spark, GOLDEN)).collect()
    assert sorted(r.line_no for r in rejects) == [9, 14, 15, 16]


def test_explicit_null_kept_and_numbers_as_text(spark):
    ev = logs.read_mixed_log(lines_df(spark, GOLDEN[:1])).collect()[0]
    assert "client_ip" in ev.fields and ev.fields["client_ip"] is None
    assert ev.fields["port"] == "40001"


def test_strict_objects_only(spark):
    # Made-up malformed records for the test.
    odd = ["42", "[1, 2]", '"text"', "{}", '{"a": 1} trailing', '{"a": 1}}', '{"a": 1, "a": 2}', '{"a": NaN}',
           '  {"b": "x"}\t\r', '{"a": 1}, {"b": 2}']
    got = {r.line_no: r.fields for r in logs.read_mixed_log(lines_df(spark, odd)).collect()}
    assert set(got) == {4, 7, 9}
    assert got[4] == {}
    assert got[7] == {"a": "2"}
    assert got[9] == {"b": "x"}


def test_strip_matches_python(spark):
    samples = [WHITESPACE + "a b" + WHITESPACE, "\x1c\x1dkeep　", "​zero-width​", "  "]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = [r.s for r in df.select(strip("v").alias("s")).collect()]
    assert got == [s.strip() for s in samples]


def test_access_fields(spark):
    c = logs.classify_lines(logs.latest_copies(lines_df(spark, GOLDEN)))
    a = {r.line_no: r for r in access_events(c).collect()}
    assert a[12].client_ip == "198.51.100.7" and a[12].method == "POST" and a[12].status == 302
    assert a[13].client_ip == "999.0.0.1" and a[13].message == '"GET /x HTTP/1.1" 404 -'


def test_typed_ports(spark):
    vals = ['{"port": 22}', '{"port": "22"}', '{"port": 2.0}', '{"size": 5, "size": "x"}']
    c = logs.classify_lines(logs.latest_copies(lines_df(spark, vals)))
    got = {r.line_no: (r.port, r.size) for r in json_events(c).collect()}
    assert got == {1: (22, None), 2: (None, None), 3: (None, None), 4: (None, None)}


def test_latest_copy_wins(spark):
    rows = [("f/hp-ssh.log.2024-01-01", 1, datetime.datetime.fromisoformat("2024-01-02"), '{"a": "old"}'),
            ("f/hp-ssh.log.2024-01-01", 1, datetime.datetime.fromisoformat("2024-01-05"), '{"a": "new"}'),
            ("f/hp-ssh.log.2024-01-01", 1, datetime.datetime.fromisoformat("2024-01-02"), '{"a": "old"}')]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, shipped_at timestamp_ntz, value string")
    ev = logs.read_mixed_log(df).collect()
    assert len(ev) == 1 and ev[0].fields == {"a": "new"}


def test_matches_python_parser_on_real_lines(spark, small):
    raw = spark.read.parquet(os.path.join(small, "decoy_lines.parquet"))
    expected = {(fp, ln): (kind, route) for fp, ln, kind, route, _ in brute.events(raw.toPandas())}
    ev = logs.read_mixed_log(raw).select("file_path", "line_no", "source", routing.route_of().alias("route"))
    got = {(r.file_path, r.line_no): (r.source, r.route) for r in ev.collect()}
    assert got == expected
