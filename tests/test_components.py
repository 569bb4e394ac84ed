"""Components of small graphs against a plain union-find, and campaigns along a long chain."""

import random

from trapline.operators.clusters import credential_clusters
from trapline.operators.components import connected_components


def brute(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_random_graph_and_odd_edges(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(80)] + [(5, 5), (None, 7), (9, None), (900, 901), (901, 900)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == brute(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_chain_of_300_addresses_is_one_campaign(spark):
    rows = [(f"10.0.{i // 200}.{i % 200}", "root", f"pw{j}") for i in range(300) for j in (i, i + 1)]
    rows += [("192.168.0.1", "root", "other"), (None, "root", "pw5"), ("192.168.0.2", None, None)]
    got = credential_clusters(spark.createDataFrame(rows, "ip string, username string, password string")).collect()
    chain = [r for r in got if r.ip.startswith("10.")]
    assert len(got) == 302 and len(chain) == 300
    assert {(r.cluster, r.size, r.pairs) for r in chain} == {("10.0.0.0", 300, 301)}
