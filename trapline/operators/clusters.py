"""Campaigns: addresses linked by trying the same rare credential pair.

A pair is rare when at most ``k`` distinct addresses tried it.  Each rare pair
links its addresses to the smallest of them, which gives at most ``k - 1``
edges per pair; the campaigns are the connected components of those edges,
however long the chains between addresses are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.operators.components import connected_components
from trapline.session import stored

RARE_MAX_ADDRESSES = 5


def credential_clusters(attempts: DataFrame, k: int = RARE_MAX_ADDRESSES) -> DataFrame:
    """``ip, cluster, size, pairs`` for every address with an attempt."""
    tried = attempts.filter(F.col("ip").isNotNull()).select("ip", F.struct("username", "password").alias("pair"))
    tried = stored(tried.distinct(), "address_pairs")
    rare = tried.groupBy("pair").agg(F.count(F.lit(1)).alias("_n"), F.min("ip").alias("first_ip"))
    links = tried.join(rare.filter(F.col("_n") <= k), "pair").select("ip", "pair", "first_ip")
    found = connected_components(links, "ip", "first_ip").select(F.col("node").alias("ip"), "component")
    labels = tried.select("ip").distinct().join(found, "ip", "left")
    labels = labels.select("ip", F.coalesce("component", "ip").alias("cluster"))
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    pairs = links.join(labels, "ip").groupBy("cluster").agg(F.count_distinct("pair").alias("pairs"))
    return (
        labels.join(sizes, "cluster")
        .join(pairs, "cluster", "left")
        .select("ip", "cluster", "size", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"))
    )
