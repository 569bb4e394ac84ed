"""Publishing events, against plain Python.  All addresses and accounts are made up for the test."""

from __future__ import annotations

import hmac
import ipaddress
import re

import pandas as pd

from tests import brute
from trapline.operators import publication
from trapline.plans import normalize

SECRET = "made up for the test"
SCHEMA = "file_path string, line_no long, client_ip string, fields map<string,string>"


def name(address):
    digest = hmac.new(SECRET.encode(), address.lower().encode(), "sha256").hexdigest()
    return f"visitor-{digest[:32]}-{6 if ':' in address else 4}"


def is_visitor(ip):
    try:
        return bool(re.fullmatch(r"\d{1,3}(\.\d{1,3}){3}", ip) or ipaddress.IPv6Address(ip))
    except ValueError:
        return False


def hidden(text, visitors):
    """The text with every visitor's address replaced; ``visitors`` has the longest first."""
    for v in visitors:
        digit, mark = ("[0-9a-f]", ":") if ":" in v else ("[0-9]", r"\.")
        if v in text.lower():
            text = re.sub(f"(?i)(?<!{digit})(?<!{digit}{mark}){re.escape(v)}(?!{digit})(?!{mark}{digit})", name(v), text)
    return text


def test_stored_events(spark, small):
    events = brute.events(pd.read_parquet(f"{small}/decoy_lines.parquet"))
    ips = {f["client_ip"].lower() for *_, f in events if f.get("client_ip") and is_visitor(f["client_ip"])}
    visitors = sorted(ips, key=len, reverse=True)
    expected = {}
    for path, line, _, route, f in events:
        kept = {k: v for k, v in f.items() if route != "web" or k not in publication.ACCOUNT_FIELDS}
        expected[path, line] = {k: v and hidden(v, visitors) for k, v in kept.items()}
    got = normalize.shareable_events(spark, small, SECRET).collect()
    assert len(got) == len(expected)
    for r in got:
        want = expected[r.file_path, r.line_no]
        nested = {k for k, v in want.items() if v and v[0] in "[{"}
        assert {k: v for k, v in r.fields.items() if k not in nested} == {k: v for k, v in want.items() if k not in nested}
        assert (r.client_ip, r.event_type, r.timestamp) == tuple(want.get(k) for k in ("client_ip", "event_type", "timestamp"))
        assert not any(hidden(v, visitors) != v for v in r.fields.values() if v)


def test_where_an_address_counts(spark):
    ips = ["10.0.0.1", "10.0.0.12", "::ffff:10.0.0.1", "fe80::1", "FE80::AB", "::1", "1:2:3:4:5:6:7:8", "999.1.1.1", "localhost", "1::2::3", None]
    a, b, mapped, c, d, e, full, odd = map(name, ips[:8])
    texts = {
        "10.0.0.1": a, "x10.0.0.1y": f"x{a}y", "10.0.0.1, 10.0.0.12.": f"{a}, {b}.", "10.0.0.1/10.0.0.1": f"{a}/{a}",
        "110.0.0.1 10.0.0.1.5 5.10.0.0.1 10.0.0.123": "110.0.0.1 10.0.0.1.5 5.10.0.0.1 10.0.0.123",
        "::FFFF:10.0.0.1": mapped, "::2:10.0.0.1": f"::2:{a}", "fe80::1 FE80::1 fe80::ab": f"{c} {c} {d}", "fe80::12 afe80::1 a:fe80::1": "fe80::12 afe80::1 a:fe80::1",
        "[::1]:80": f"[{e}]:80", "2::1": "2::1", "fe80::1: refused": f"{c}: refused", "1:2:3:4:5:6:7:8": full, "1:2:3:4:5:6:7:8:9": "1:2:3:4:5:6:7:8:9",
        "999.1.1.1 8.8.8.8 localhost 1::2::3 12:30:45": f"{odd} 8.8.8.8 localhost 1::2::3 12:30:45",
        '{"via":["10.0.0.1"]}': f'{{"via":["{a}"]}}', "": "", "1." * 5000 + ":" * 5000: "1." * 5000 + ":" * 5000,
    }
    rows = [("clients", i, ip, {"client_ip": ip}) for i, ip in enumerate(ips)]
    rows += [("texts", i, ips[i % 11], {"client_ip": ips[i % 11], "email": t, "none": None}) for i, t in enumerate(texts)]
    rows += [("web", 0, None, {"request_method": "GET", "email": "a@b.example", "id": "pw", "query": "10.0.0.1"})]
    got = {(r.file_path, r.line_no): r for r in publication.shareable_events(spark.createDataFrame(rows, SCHEMA), SECRET).collect()}
    assert len(got) == len(rows)
    assert [got["clients", i].client_ip for i in range(11)] == [a, b, mapped, c, d, e, full, odd, *ips[8:]]
    for i, (text, want) in enumerate(texts.items()):
        assert got["texts", i].fields["email"] == want, text
        assert got["texts", i].fields["none"] is None
    assert got["web", 0].fields == {"request_method": "GET", "query": a}


def test_no_events(spark):
    assert publication.shareable_events(spark.createDataFrame([], SCHEMA), SECRET).collect() == []
