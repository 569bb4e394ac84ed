"""Frequency tables, ranks, top-N shares and distinct counts against plain Python."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

from tests import brute
from trapline.operators import distinct, frequency, routing
from trapline.operators.ranking import rank_within
from trapline.sources import logs


def _brute_counts(spark, small, route, keys):
    raw = spark.read.parquet(os.path.join(small, "decoy_lines.parquet")).toPandas()
    counts = collections.Counter()
    for _, _, _, r, fields in brute.events(raw):
        if r != route:
            continue
        for k in keys:
            if fields.get(k) is not None:
                counts[(k, fields[k])] += 1
    return counts


def _events(spark, small):
    return logs.read_mixed_log(spark.read.parquet(os.path.join(small, "decoy_lines.parquet")))


def test_counts_match_python(spark, small):
    for route in ("ssh", "web"):
        keys = frequency.default_keys(route)
        ev = routing.events_for(_events(spark, small), route)
        got = {(r.field, r.value): r["count"] for r in frequency.frequency_counts(ev, keys).collect()}
        assert got == dict(_brute_counts(spark, small, route, keys))


def test_ranks_and_top_share(spark, small):
    ev = routing.ssh_events(_events(spark, small))
    counts = frequency.frequency_counts(ev, frequency.SSH_KEYS)
    ranked = frequency.sorted_frequencies(counts).toPandas()
    for field, g in ranked.groupby("field"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        order = sorted(zip(-g["count"], g["value"]))
        assert [v for _, v in order] == list(g["value"])
    share = frequency.top_n_share(counts, 20).toPandas()
    for field, g in share.groupby("field"):
        assert len(g) == min(20, len(ranked[ranked.field == field]))
        assert abs(g["percentage"].sum() - 100.0) < 1e-9
        top = ranked[(ranked.field == field) & (ranked["rank"] <= 20)]
        assert set(top["value"]) == set(g["value"])
    lab = share.iloc[0]
    assert lab["label"] == f"{lab['percentage']:.1f}%"


def test_rank_within_matches_window(spark):
    from pyspark.sql import Window

    rows = [("a" if i % 3 else "b", f"v{i % 17}", i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "field string, value string, c int").groupBy("field", "value").agg(
        F.sum("c").alias("count")
    ).repartition(7)
    order = [F.col("count").desc(), F.col("value").asc()]
    got = {(r.field, r.value): r["rank"] for r in rank_within(df, ["field"], order).collect()}
    w = Window.partitionBy("field").orderBy(*order)
    exp = {(r.field, r.value): r.rk for r in df.withColumn("rk", F.row_number().over(w)).collect()}
    assert got == exp


def test_distinct_counts_null_counted_once(spark):
    rows = [("ssh", None), ("ssh", "a"), ("ssh", "a"), ("ssh", None), ("web", "b")]
    df = spark.createDataFrame(rows, "route string, ip string")
    got = {r.route: (r.distinct_values, r.distinct_non_null) for r in distinct.distinct_counts(df).collect()}
    assert got == {"ssh": (2, 1), "web": (1, 1)}
    creds = spark.createDataFrame(
        [("ssh", "root", "x"), ("ssh", "root", "x"), ("ssh", " root", "x"), ("ssh", None, "x"), ("ssh", "u", "")],
        "route string, username string, password string",
    )
    assert distinct.credential_pairs(creds).collect()[0].pairs == 3


def test_golden_password_shares(spark):
    from tests.test_parsing import GOLDEN, lines_df

    ev = routing.ssh_events(logs.read_mixed_log(lines_df(spark, GOLDEN)))
    counts = frequency.frequency_counts(ev, ["password"])
    got = {r.value: r.percentage for r in frequency.top_n_share(counts, 2).collect()}
    assert got == {"pw1": 75.0, "": 25.0}
