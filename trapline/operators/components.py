"""Connected components of a graph given as an edge table.

Alternates two rewrites of the edges until they form stars: "large" links every
greater neighbour of a node to the node's smallest neighbour, "small" does the
same for the smaller neighbours.  Distances shrink by a constant factor each
round, so long chains need few rounds.  Only minima are aggregated, so a node
with very many neighbours is combined before the shuffle.  Joins are merge joins:
stars take little room when stored, and Spark would send them through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.filter(F.col("v") > F.col("u")).join(smallest.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).filter(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of ``edges``; ``component`` is the smallest node reachable.

    ``a`` and ``b`` are the columns with the two ends of an edge, in any order;
    edges with a null end and loops are ignored.
    """
    u, v = F.greatest(a, b), F.least(a, b)
    ends = edges.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    current = stored(ends.select(u.alias("u"), v.alias("v")).distinct(), "component_edges")
    state = None
    while True:
        # The stars are final once a round leaves the set of edges as it was.
        total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        new_state = tuple(current.agg(F.count(F.lit(1)), total).first())
        if new_state == state or new_state[0] == 0:
            break
        state = new_state
        current = stored(_small_star(_large_star(current)), "component_edges")
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
