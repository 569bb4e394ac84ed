"""Payload hashing and results store; IP cache validity and upserts."""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import functions as F

from trapline.operators import enrich, payloads
from trapline.operators.lookup import table_lookup

T0 = datetime.datetime(2026, 3, 2)


def test_hashes_match_hashlib(spark):
    files = spark.createDataFrame(
        [("s/uploads/a", T0, 3, b"abc"), ("s/uploads/_e", T0, 0, b""), ("t/uploads/b", T0, 3, b"abc"),
         ("s/uploads/sub/c", T0, 1, b"z")],
        "path string, modification_time timestamp_ntz, length bigint, content binary",
    )
    f = payloads.read_payload_files(files)
    assert sorted(r.path for r in f.collect()) == ["s/uploads/_e", "s/uploads/a", "t/uploads/b"]
    got = {(r.path, r.algorithm): r.digest for r in payloads.hash_payloads(f).collect()}
    for p, body in (("s/uploads/a", b"abc"), ("s/uploads/_e", b""), ("t/uploads/b", b"abc")):
        for a in payloads.ALGORITHMS:
            assert got[(p, a)] == hashlib.new(a, body).hexdigest()
    dup = {r.digest: (r.files, r.sensors, r.names) for r in payloads.duplicate_payloads(f).collect()}
    assert dup[hashlib.sha256(b"abc").hexdigest()] == (2, 2, ["a", "b"])


def test_last_algorithm_wins_and_null_replaces(spark):
    rep = spark.createDataFrame(
        [("p", "md5", 0, "d1", '{"x": 1}', None), ("p", "sha256", 1, "d2", None, None), ("p", "sha1", 2, "d3", None, None)],
        "path string, algorithm string, position int, digest string, report string, malicious bigint",
    )
    latest = payloads.latest_scan_result(rep).collect()
    assert [(r.algorithm, r.report) for r in latest] == [("sha1", None)]
    store = spark.createDataFrame([("p", '{"old": 1}', T0), ("q", '{"k": 2}', T0)], "path string, report string, scanned_at timestamp_ntz")
    new = spark.createDataFrame([("p", "{}")], "path string, report string")
    got = {r.path: (r.report, r.updated) for r in payloads.upsert_scan_results(store, new).collect()}
    assert got == {"p": (None, True), "q": ('{"k": 2}', False)}


def test_cache_validity_and_upsert(spark):
    cache = spark.createDataFrame(
        [("192.0.2.1", '{"country": "AU", "city": "X"}', T0), ("192.0.2.2", '{"status": 429, "error": {}}', T0),
         ("192.0.2.3", "{}", T0), ("192.0.2.5", '{"status": "429"}', T0)],
        "ip string, entry string, cached_at timestamp_ntz",
    )
    ips = spark.createDataFrame([("192.0.2.1",), ("192.0.2.2",), ("192.0.2.3",), ("192.0.2.4",), (None,)], "ip string")
    need = sorted(r.ip for r in enrich.ips_needing_lookup(ips, cache).collect())
    assert need == ["192.0.2.2", "192.0.2.4"]
    assert sorted(r.ip for r in enrich.ips_by_attribute(cache, "status", 429).collect()) == ["192.0.2.2"]
    assert sorted(r.ip for r in enrich.ips_by_attribute(cache, "country", None).collect()) == ["192.0.2.2", "192.0.2.3", "192.0.2.5"]
    service = spark.createDataFrame(
        [("192.0.2.1", 200, '{"country": "AU", "readme": "x"}'), ("192.0.2.4", 500, "<html>")],
        "ip string, http_status bigint, body string",
    )
    fetched = enrich.fetch_ip_info(spark.createDataFrame([("192.0.2.1",), ("192.0.2.4",), ("192.0.2.9",)], "ip string"),
                                   table_lookup(service, "ip"))
    got = {r.ip: r.entry for r in fetched.collect()}
    assert got == {"192.0.2.1": '{"country":"AU"}', "192.0.2.4": "{}", "192.0.2.9": "{}"}
    merged = {r.ip: r.entry for r in enrich.upsert_ip_info(cache, fetched).collect()}
    assert merged["192.0.2.1"] == '{"country":"AU"}' and merged["192.0.2.3"] == "{}"
    again = {r.ip: r.entry for r in enrich.upsert_ip_info(enrich.upsert_ip_info(cache, fetched), fetched).collect()}
    assert again == merged
