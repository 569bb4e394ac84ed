"""Streaming jobs equal their batch versions, across restarts and repeated copies."""

from __future__ import annotations

import datetime
import os
import tempfile

from trapline.operators import commands, distinct, frequency, routing
from trapline.operators.quality import log_quality
from trapline.sources import logs
from trapline.streaming import jobs
from trapline.streaming.lines import line_changes

T0 = datetime.datetime(2026, 3, 2)
CHUNKS = "conn_id string, seq bigint, received_at timestamp_ntz, chunk binary"


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))
    src = os.path.join(folder, name)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(folder, "landing", f"{name}-{f}"))


def test_stream_assembly_out_of_order_and_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    os.makedirs(os.path.join(work, "landing"))
    first = [("a", 1, T0, b"s\rpw"), ("b", 0, T0, b"exit\r"), ("a", 3, T0, b"who")]
    second = [("a", 0, T0, b"l"), ("a", 2, T0, b"d\r"), ("a", 1, T0, b"s\rpw")]
    _land(spark, first, CHUNKS, work, "f1")
    out1 = {(r.conn_id, r.n, r.command) for r in jobs.stream_assemble_commands(spark, os.path.join(work, "landing"), work).collect()}
    assert out1 == {("b", 0, "exit")}
    _land(spark, second, CHUNKS, work, "f2")
    got = {(r.conn_id, r.n, r.command, r["class"]) for r in
           jobs.stream_assemble_commands(spark, os.path.join(work, "landing"), work).collect()}
    batch = commands.assemble_commands(spark.createDataFrame(first + second, CHUNKS))
    assert got == {(r.conn_id, r.n, r.command, r["class"]) for r in batch.collect()}
    assert got == {("a", 0, "ls", "ls"), ("a", 1, "pwd", "pwd"), ("b", 0, "exit", "exit")}


LINES = "file_path string, line_no bigint, shipped_at timestamp_ntz, value string"


def _shipments():
    """Made-up decoy log lines in three shipments; later ones ship some lines again, changed or not, and in any order."""
    day, event = datetime.timedelta(days=1), '{"client_ip": "%s", "username": "%s", "event_type": "x"}'
    access = '10.0.0.2 - - [03/Mar/2026 00:00:00] "GET / HTTP/1.1" 200 -'
    path, other = "d1/hp-ssh.log.2026-03-02", "d1/hp-ssh.log"
    first = [(path, 1, T0, event % ("10.0.0.1", "a")), (path, 2, T0, "free text"), (path, 3, T0, event % ("10.0.0.3", "b")),
             (path, 3, T0, event % ("10.0.0.3", "b")), (path, 4, T0 + 5 * day, event % ("10.0.0.4", "new")), (path, 5, T0, " ")]
    second = [(path, 1, T0 + 3 * day, event % ("10.0.0.1", "a")), (path, 2, T0 + 3 * day, event % ("10.0.0.5", "was text")),
              (path, 3, T0 + 3 * day, "now text"), (path, 4, T0, event % ("10.0.0.6", "old")), (other, 1, T0, access)]
    third = [(path, 3, T0 + 4 * day, "\t"), (path, 2, T0 + 4 * day, access), (other, 1, T0 + day, access), (path, 2000, T0, "late text"),
             (path, 5, T0 - day, event % ("10.0.0.7", "older"))]
    return first, second, third


def _run_after_each_shipment(spark, job):
    work = tempfile.mkdtemp(prefix="stream-test-")
    os.makedirs(os.path.join(work, "landing"))
    for i, rows in enumerate(_shipments()):
        _land(spark, rows, LINES, work, f"f{i}")
        job(os.path.join(work, "landing"), work)
    every = spark.createDataFrame([r for rows in _shipments() for r in rows], LINES)
    return every, job(os.path.join(work, "landing"), work), work


def _rows(df, columns):
    return sorted(str(tuple(r)) for r in df.select(*columns).collect())


def test_stream_ingest_equals_batch(spark):
    lines, events, work = _run_after_each_shipment(spark, lambda landing, work: jobs.stream_ingest(spark, landing, work))
    columns = ["file_path", "line_no", "source", "client_ip", "timestamp", "fields"]
    assert _rows(events, columns) == _rows(logs.read_mixed_log(lines), columns)
    rejects = jobs.current_rejects(spark, f"{work}/store")
    assert _rows(rejects, ["file_path", "line_no", "value"]) == _rows(logs.mixed_log_rejects(lines), ["file_path", "line_no", "value"])


def test_stream_finds_changes_before_it_parses_texts(spark):
    changes = line_changes(jobs.read_lines_stream(spark, tempfile.mkdtemp(prefix="stream-test-")))
    plan = changes._jdf.queryExecution().analyzed().toString()
    assert "FlatMapGroupsInPandasWithState" in plan and "from_json" not in plan


def test_stream_quality_equals_batch(spark):
    lines, quality, _ = _run_after_each_shipment(spark, lambda landing, work: jobs.stream_log_quality(spark, landing, work))
    batch = log_quality(lines)
    assert _rows(quality, batch.columns) == _rows(batch, batch.columns)


def test_stream_counts_equal_batch(spark):
    lines, counts, _ = _run_after_each_shipment(spark, lambda landing, work: jobs.stream_frequency_counts(spark, landing, work))
    events = logs.read_mixed_log(lines)
    batch = [f"('{route}', {str(tuple(r))[1:]}" for route in ("ssh", "web") for r in
             frequency.frequency_counts(routing.events_for(events, route), frequency.default_keys(route)).collect()]
    assert _rows(counts, ["route", "field", "value", "count"]) == sorted(batch)


def test_stream_addresses_are_taken_back(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    os.makedirs(os.path.join(work, "cowrie"))
    none = spark.createDataFrame([], "file_path string, line_no long, value string")
    none.coalesce(1).write.mode("append").parquet(os.path.join(work, "cowrie"))
    job = lambda landing, at: jobs.stream_distinct_ips(spark, landing, os.path.join(work, "cowrie"), at)
    lines, counts, _ = _run_after_each_shipment(spark, job)
    keyed = logs.read_mixed_log(lines).select(routing.route_of().alias("route"), "client_ip")
    assert {tuple(r) for r in counts.collect()} == {tuple(r) for r in distinct.distinct_counts(keyed.withColumnRenamed("client_ip", "ip")).collect()}
