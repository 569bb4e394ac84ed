"""Reports on who did what and when, against plain Python over the stored tables and made-up odd rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pandas as pd
import pytest

from tests import brute
from trapline.operators import commands, profiles, trends
from trapline.plans import activity

T0 = dt.datetime(2026, 3, 2)
UNIFIED = "route string, ip string, ts timestamp, event string, username string, password string, sensor string, attempt boolean, success boolean"


def minutes(n):
    return T0 + dt.timedelta(minutes=n)


def utc(t):
    return None if t is None else t.replace(tzinfo=None)


@pytest.fixture(scope="module")
def decoy(small):
    """``path, route, fields, ts`` of every decoy event."""
    out = []
    for path, _, kind, route, f in brute.events(pd.read_parquet(f"{small}/decoy_lines.parquet")):
        try:
            ts = dt.datetime.strptime(f.get("timestamp") or "", "%Y-%m-%d %H:%M:%S.%f" if kind == "json" else "%d/%b/%Y %H:%M:%S")
        except ValueError:
            ts = None
        out.append((path, route, f, ts))
    return out


def test_episodes_split_at_quiet_times(spark):
    event = lambda ip, t, sensor="a", attempt=False: ("ssh", ip, t, "x", None, None, sensor, attempt, False)
    times = [0, 29, 31, 61, 61 + 30, 122, 200]  # only the last two gaps are longer than 30 minutes
    rows = [event("1", minutes(t), "ab"[t % 2], t == 0) for t in times]
    rows += [event(None, minutes(1)), event("1", None), event("2", minutes(5)), event("2", minutes(5))]
    got = profiles.attack_episodes(spark.createDataFrame(rows, UNIFIED)).collect()
    assert sorted((r.ip, utc(r.started_at), utc(r.ended_at), r.events, r.attempts, r.successes, r.sensors) for r in got) == [
        ("1", minutes(0), minutes(91), 5, 1, 0, 2),
        ("1", minutes(122), minutes(122), 1, 0, 0, 1),
        ("1", minutes(200), minutes(200), 1, 0, 0, 1),
        ("2", minutes(5), minutes(5), 2, 0, 0, 1),
    ]


def test_episodes_of_the_stored_events(spark, small):
    events = defaultdict(list)
    for r in activity._all_events(spark, small).filter("ip is not null and ts is not null").collect():
        events[r.ip].append((utc(r.ts), r.attempt, r.success, r.sensor))
    expected = set()
    for ip, rows in events.items():
        rows.sort(key=lambda r: r[0])
        cuts = [0, *[i for i in range(1, len(rows)) if rows[i][0] - rows[i - 1][0] > dt.timedelta(minutes=30)], len(rows)]
        for a, b in zip(cuts, cuts[1:]):
            part = rows[a:b]
            sums = (len(part), sum(r[1] for r in part), sum(r[2] for r in part), len({r[3] for r in part}))
            expected.add((ip, part[0][0], part[-1][0], *sums))
    got = activity.attack_episodes(spark, small).collect()
    assert {(r.ip, utc(r.started_at), utc(r.ended_at), *r[3:]) for r in got} == expected


def test_leaked_credentials(spark):
    shown = [("u", "p", "1", minutes(0)), ("u", "p", "2", minutes(9)), ("u", "p", None, minutes(1)), ("u", "late", "1", minutes(9)), ("U", "p", "1", minutes(0))]
    tried = [("1", 0), ("1", 5), ("2", 5), ("2", 10), (None, 3), ("3", 2)]
    rows = [("ssh", ip, minutes(t), "x", "u", "p", "a", True, False) for ip, t in tried]
    rows += [("web", "1", minutes(5), "x", "u", "p", "a", True, False), ("cowrie", "1", None, "x", "u", "p", "a", True, False)]
    rows += [("ssh", "1", minutes(5), "x", "u", "late", "a", True, False), ("ssh", "1", minutes(5), "x", "u", "p", "a", False, True)]
    revealed = spark.createDataFrame(shown, "username string, password string, ip string, ts timestamp")
    [r] = profiles.leaked_credential_use(revealed, spark.createDataFrame(rows, UNIFIED)).collect()
    assert (r.username, r.password, utc(r.exposed_at), r.viewers, r.attempts, r.viewer_attempts, utc(r.first_attempt)) == ("u", "p", minutes(0), 2, 5, 2, minutes(2))


def test_searches_reveal_every_result(spark):
    results = '[{"id":1,"username":"a","password":"b","x":{"k":1,"k":2}},{"username":"c","password":null},{"username":"d","password":"e"}]'
    row = ("1", "search", "2026-03-02 00:00:00.000", {"search_results": results})
    events = spark.createDataFrame([row, ("1", "other", row[2], row[3])], "client_ip string, event_type string, timestamp string, fields map<string,string>")
    assert {(r.username, r.password) for r in profiles.revealed_credentials(events).collect()} == {("a", "b"), ("d", "e")}


def test_daily_trends(spark, small, decoy):
    days = defaultdict(list)
    for path, route, f, _ in decoy:
        day = re.search(r"\d{4}-\d{2}-\d{2}$", path)
        if day:
            days[route, dt.date.fromisoformat(day[0])].append(f)
    expected = {}
    for route in ("ssh", "web"):
        mine = sorted(d for r, d in days if r == route)
        seen, counts = set(), []
        for i in range((mine[-1] - mine[0]).days + 1):
            day = mine[0] + dt.timedelta(days=i)
            events = days.get((route, day), [])
            ips = {f["client_ip"] for f in events if f.get("client_ip") is not None}
            attempts = sum(f.get("event_type") == {"ssh": "check_auth_password", "web": "attempt_login"}[route] for f in events)
            counts.append(len(events))
            expected[route, day] = (len(events), attempts, len(ips), len(ips - seen), pytest.approx(sum(counts[-7:]) / len(counts[-7:])))
            seen |= ips
    got = {(r.route, r.day): tuple(r)[2:] for r in activity.daily_trends(spark, small).collect()}
    assert got == expected


def test_days_without_events_have_zeros(spark):
    rows = [("ssh", dt.date(2026, 3, d), "x", ip) for d, ip in ((1, "1"), (1, None), (4, "1"), (4, "2"))] + [("ssh", None, "x", "3")]
    got = trends.daily_trends(spark.createDataFrame(rows, "route string, day date, event_type string, client_ip string")).orderBy("day").collect()
    assert [(r.day.day, r.events, r.ips, r.new_ips, r.average) for r in got] == [(1, 2, 1, 1, 2.0), (2, 0, 0, 0, 1.0), (3, 0, 0, 0, 2 / 3), (4, 2, 2, 1, 1.0)]


def typed_commands(chunks):
    """By connection: each command with the first arrival of the chunk that ends it."""
    first = {}
    for c in chunks:
        old = first.get((c.conn_id, c.seq))
        first[c.conn_id, c.seq] = (bytes(c.chunk), min(c.received_at, old[1]) if old else c.received_at)
    out, held = defaultdict(list), defaultdict(bytes)
    for (conn, _), (data, at) in sorted(first.items()):
        *ends, rest = data.split(b"\r")
        for end in ends:
            out[conn].append(((held.pop(conn, b"") + end).decode("utf-8", "replace").strip(), at))
        held[conn] += rest
    return out


def connections(small):
    chunks = list(pd.read_parquet(f"{small}/shell_chunks.parquet").itertuples())
    events = pd.read_parquet(f"{small}/conn_events.parquet").drop_duplicates(["conn_id", "event_no"]).sort_values("event_no")
    events = events.astype(object).where(events.notna(), None)
    addresses = {}
    for e in events.itertuples():
        if e.client_ip is not None:
            addresses.setdefault(e.conn_id, e.client_ip)
    return chunks, events, addresses


def test_session_timeline(spark, small):
    chunks, events, addresses = connections(small)
    steps = defaultdict(list)
    for e in events[events.event_type == "check_auth_password"].itertuples():
        steps[e.conn_id].append(("auth", e.event_time, e.username, e.password, (e.username, e.password) == ("user", "password123"), None))
    for conn, typed in typed_commands(chunks).items():
        steps[conn] += [("command", at, None, None, None, command) for command, at in typed]
    for e in events[events.event_type == "connection_closed"].itertuples():
        steps[e.conn_id].append(("close", e.event_time, None, None, None, None))
    expected = {(c, i, s[0], s[1], addresses.get(c), *s[2:]) for c, rows in steps.items() for i, s in enumerate(rows)}
    got = activity.session_timeline(spark, small).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_command_playbooks(spark, small):
    chunks, _, addresses = connections(small)
    groups = defaultdict(set)
    for conn, typed in typed_commands(chunks).items():
        groups["\r".join(c for c, _ in typed), len(typed)].add(conn)
    expected = {
        (book, n, len(conns), len({addresses[c] for c in conns if c in addresses}), min(c.received_at for c in chunks if c.conn_id in conns))
        for (book, n), conns in groups.items()
    }
    assert {tuple(r) for r in activity.command_playbooks(spark, small).collect()} == expected


def test_download_sources(spark):
    sent = [
        ("1", "wget http://A.example:80/x; curl 'HTTPS://b.example?q'|sh", 3),
        ("1", "wget http://A.example:80/x http://A.example:80/x", 1),
        (None, "ftp://c d http:// x http://http://e#f", None),
        ("2", None, 0),
        ("2", "xhttp://A.example:80/x`", 2),
    ]
    text = lambda t: None if t is None else minutes(t).strftime("%Y-%m-%d %H:%M:%S.000")
    rows = [(ip, "command", text(t), {"command": c}) for ip, c, t in sent] + [("3", "login", text(0), {"command": "http://no"})]
    ssh = spark.createDataFrame(rows, "client_ip string, event_type string, timestamp string, fields map<string,string>")
    cowrie = spark.createDataFrame([("4", "cowrie.command.input", minutes(9), "ftp://c")], "src_ip string, eventid string, ts timestamp, input string")
    got = {(r.url, r.host, r.commands, r.ips, utc(r.first_seen), utc(r.last_seen)) for r in commands.download_sources(ssh, cowrie).collect()}
    assert got == {
        ("http://A.example:80/x", "a.example", 3, 2, minutes(1), minutes(3)),
        ("HTTPS://b.example?q", "b.example", 1, 1, minutes(3), minutes(3)),
        ("ftp://c", "c", 2, 1, minutes(9), minutes(9)),
        ("http://http://e#f", "http", 1, 0, None, None),
    }
