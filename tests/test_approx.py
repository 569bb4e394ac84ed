"""Approximate counts against exact ones, and counts of decoys without data."""

from __future__ import annotations

from collections import Counter

import pandas as pd

from tests import brute
from trapline.operators import approx, routing
from trapline.plans import activity, reports


def test_heavy_values_of_many(spark):
    """Two heavy values among 200,000 different ones."""
    value = "CASE WHEN id % 10 = 0 THEN 'first' WHEN id % 16 = 1 THEN 'second' ELSE CAST(id AS string) END"
    rows = spark.range(250_000).selectExpr("'f' AS field", f"{value} AS value")
    exact = {r.value: r.n for r in rows.groupBy("value").count().toDF("value", "n").filter("n > 1").collect()}
    got = {r.value: r.estimate for r in approx.approx_top_values(rows).collect()}
    assert set(exact) <= set(got) and len(got) <= 20
    assert all(abs(n - exact.get(v, 1)) <= 2500 for v, n in got.items())
    assert approx.approx_top_values(rows.limit(0)).collect() == []


def test_heavy_values_of_the_stored_events(spark, small):
    events = brute.events(pd.read_parquet(f"{small}/decoy_lines.parquet"))
    exact = {k: Counter(f[k] for *_, route, f in events if route == "ssh" and f.get(k) is not None) for k in ("client_ip", "username", "password")}
    got = {(r.field, r.value): r.estimate for r in activity.approx_top_values(spark, small).collect()}
    for field, counts in exact.items():
        total = sum(counts.values())
        assert {(field, v) for v, n in counts.items() if n > total / 20} <= set(got)
        assert all(abs(n - counts[v]) <= total / 100 and v in counts for (f, v), n in got.items() if f == field)


def test_every_decoy_has_a_row(spark, small):
    counts = spark.createDataFrame([("web", 3, 2)], "route string, distinct_values long, distinct_non_null long")
    assert sorted(map(tuple, routing.for_every_route(counts).collect())) == [("cowrie", 0, 0), ("ssh", 0, 0), ("web", 3, 2)]
    for job in (reports.distinct_ip_count, reports.distinct_credential_pairs, activity.approx_distinct_ips, activity.approx_credential_pairs):
        assert {r.route for r in job(spark, small).collect()} == {"ssh", "web", "cowrie"}
