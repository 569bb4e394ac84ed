"""Stores that runs continue from, and folders of real files.  All rows and file contents are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np

from trapline.operators import enrich
from trapline.operators.families import payload_families, perhaps_alike, run_hashes, sample
from trapline.operators.lookup import function_lookup, table_lookup
from trapline.plans import enrichment, payloads
from trapline.sources import textlogs
from trapline.sources.snapshots import latest_version, save_version
from trapline.sources.uploads import read_upload_folders

T0 = dt.datetime(2026, 3, 2)
CACHE = "ip string, entry string, cached_at timestamp_ntz"


def counting(lookup, asked):
    """``lookup``, noting in ``asked`` what each call looks up."""

    def run(keys):
        asked.append({r.key for r in keys.collect()})
        return lookup(keys)

    return run


def test_versions(spark, tmp_path):
    store = str(tmp_path / "store")
    assert latest_version(spark, store) is None
    save_version(spark.range(3), store)
    again = save_version(latest_version(spark, store).selectExpr("id + 1 as id"), store)
    assert sorted(r.id for r in again.collect()) == sorted(r.id for r in latest_version(spark, store).collect()) == [1, 2, 3]


def test_repeated_nested_keys_change_nothing(spark):
    nested = '"x": {"y": 1, "y": 2}'
    rows = [("1", f'{{"country": "AU", {nested}}}', T0), ("2", f'{{"status": 429, {nested}}}', T0)]
    cache = spark.createDataFrame(rows, CACHE)
    assert {(r.ip, r.country, r.status, r.n_keys) for r in enrich.read_keyed_json(cache).collect()} == {("1", "AU", None, 2), ("2", None, 429, 2)}
    assert [r.ip for r in enrich.ips_by_attribute(cache).collect()] == ["2"]
    assert [r.ip for r in enrich.ips_needing_lookup(cache.select("ip"), cache).collect()] == ["2"]
    bodies = {
        "1": f'{{"country": "AU", "readme": 1, {nested}, "n": 1.50, "u": "é"}}',
        "2": "[1]", "3": '{"a": 1} x', "4": None, "5": "{'a': 1}", "6": "{}", "7": '{"readme": null}',
    }
    answers = spark.createDataFrame([(ip, 200, b) for ip, b in bodies.items()] + [("8", 429, "{}"), ("9", 500, '{"a": 1}')], "ip string, http_status long, body string")
    got = {r.ip: json.loads(r.entry) for r in enrich.answer_entry(answers).collect()}
    assert got == {"1": {"country": "AU", "x": {"y": 2}, "n": 1.5, "u": "é"}, **{ip: {} for ip in "2345679"}, "8": {"status": 429}}


def test_second_run_looks_up_only_rate_limited_addresses(spark, tmp_path):
    def service(ip):
        return {"1": (200, '{"country": "AU"}'), "2": (429, "{}"), "3": None}[ip]

    asked = []
    lookup = counting(function_lookup(service, 2), asked)
    addresses = spark.createDataFrame([("ssh", ip) for ip in ("1", "2", "3", "4", None)], "route string, ip string")
    cache = spark.createDataFrame([("4", '{"country": "NZ", "city": "X"}', T0)], CACHE)
    runs = [enrichment.enrich_addresses(addresses, cache, lookup, str(tmp_path / "store"))[0].collect() for _ in range(2)]
    assert asked == [{"1", "2", "3"}, {"2"}]
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1]))
    assert {(r.ip, r.country, r.status, r.city) for r in runs[0]} == {("1", "AU", None, None), ("2", None, 429, None), ("3", None, None, None), ("4", "NZ", None, "X")}


def test_weekly_enrichment(spark, tmp_path):
    line = lambda n, day, ip: (f"a/hp-ssh.log.{n}", n, T0 + dt.timedelta(days=day), json.dumps({"client_ip": ip}))
    lines = [line(1, 0, "1"), line(2, 6, "2"), line(3, 6, "2"), line(4, 6, None), line(5, 7, "2"), line(6, 8, "3"), line(7, 22, "1"), line(8, 22, "2")]
    lines = spark.createDataFrame(lines, "file_path string, line_no long, shipped_at timestamp_ntz, value string")
    answers = spark.createDataFrame([("1", 200, "{}"), ("2", 429, "{}")], "ip string, http_status long, body string")
    asked = []
    cache = spark.createDataFrame([("9", "{}", T0)], CACHE)
    got = enrichment.enrich_weeks(lines, cache, counting(table_lookup(answers, "ip"), asked), str(tmp_path / "store")).collect()
    assert asked == [{"1", "2"}, {"2", "3"}, {"2"}]
    assert [((r.week - T0.date()).days, *r[1:]) for r in got] == [(0, 2, 2, 1, 1, 3), (7, 2, 2, 1, 1, 4), (21, 2, 1, 1, 0, 4)]


def test_log_files_are_numbered_across_parts(spark, tmp_path):
    rng = random.Random(1)
    files = {"a b+c%/hp-ssh.log.2026-03-02": b"", "b/hp-ssh.log": b'{"client_ip": "1"}\r\n\n \n{"a": "\xff"}\rlast', "c/empty.log": b""}
    files["a b+c%/hp-ssh.log.2026-03-02"] = b"".join(b'{"n": "%d"}%s\n' % (i, b" " * rng.randrange(60)) for i in range(3000))
    for name, data in files.items():
        path = tmp_path / "logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    events, rejects = textlogs.read_log_folder(spark, str(tmp_path / "logs"))
    got = {(r.file_path, r.line_no): r.fields for r in events.collect()}
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big, small = list(files)[:2]
    assert got == {**{(big, i + 1): {"n": str(i)} for i in range(3000)}, (small, 1): {"client_ip": "1"}, (small, 4): {"a": "�"}}
    assert [tuple(r)[:3] for r in rejects.collect()] == [(small, 5, "last")]


def test_missing_log_folder_is_an_error(spark, tmp_path):
    for folder in (str(tmp_path / "nowhere"), "relative"):
        try:
            textlogs.read_log_folder(spark, folder)
        except Exception as e:
            assert "nowhere" in str(e) or "relative" in str(e)
        else:
            raise AssertionError(folder)


def test_upload_scans_continue(spark, tmp_path):
    folder, store = tmp_path / "decoys", str(tmp_path / "store")
    put = lambda files: [((folder / n).parent.mkdir(parents=True, exist_ok=True), (folder / n).write_bytes(d)) for n, d in files.items()]
    asked = []
    answers = payloads.payloads.hash_payloads(spark.createDataFrame([("x", b"bad")], "path string, content binary"), ["sha256"])
    lookup = counting(table_lookup(answers.selectExpr("digest", "200L as http_status", "'{\"k\": 1}' as body"), "digest"), asked)
    results = spark.createDataFrame([("old/uploads/z", '{"k": 2}', T0), ("a/uploads/e", '{"k": 3}', T0)], "path string, report string, scanned_at timestamp_ntz")
    put({"a/uploads/.x": b"bad", "a/uploads/_y": b"good", "a/uploads/e": b"", "a/uploads/sub/n": b"no", "a/n": b"no", "b/logs/n": b"no"})
    files = read_upload_folders(spark, str(folder))
    assert {(r.path, bytes(r.content), r.length) for r in files.collect()} == {("a/uploads/.x", b"bad", 3), ("a/uploads/_y", b"good", 4), ("a/uploads/e", b"", 0)}
    first = payloads.scan_uploads(files, results, lookup, store).first()
    put({"b/uploads/x": b"bad", "b/uploads/w": b"new"})
    second = payloads.scan_uploads(read_upload_folders(spark, str(folder)), results, lookup, store).first()
    assert (tuple(first), tuple(second)) == ((3, 3, 1, 4), (5, 1, 2, 6))
    assert [len(a) for a in asked] == [3, 1]


def test_payload_families(spark):
    rng = random.Random(3)
    families = []
    for _ in range(6):
        data = bytearray(rng.randbytes(rng.choice([2000, 40000])))
        chain = [bytes(data)]
        for _ in range(8):
            at = rng.randrange(len(data) - len(data) // 100)
            data[at : at + len(data) // 100] = rng.randbytes(len(data) // 100)
            chain.append(bytes(data))
        families.append(chain)
    families += [[b""] * 3, [b"\0"], [b"short"], [b"a" * 8, b"a" * 900], [rng.randbytes(3000)]]
    rows = [(f"{rng.randrange(10**9)}-{i}-{j}", data) for i, family in enumerate(families) for j, data in enumerate(family)]
    got = {r.path: (r.family, r.members) for r in payload_families(spark.createDataFrame(rows, "path string, content binary")).collect()}
    for i, family in enumerate(families):
        paths = sorted(p for p, _ in rows if p.split("-")[1] == str(i))
        assert {got[p] for p in paths} == {(paths[0], len(family))}, i


def test_samples_tell_unlike_files():
    rng = random.Random(4)
    for size in (300, 5000, 60000):
        data = rng.randbytes(size)
        # Most of a file is the same in each copy: 0.95, 0.88, 0.7 and 0.6 of it.
        copies = [data[: int(size * share)] + rng.randbytes(size - int(size * share)) for share in (0.95, 0.88, 0.7, 0.6)]
        samples = np.stack([sample(run_hashes(c)) for c in copies])
        assert perhaps_alike(sample(run_hashes(data)), samples).tolist() == [0, 1], size
