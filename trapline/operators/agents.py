"""User-agent labels from an ordered table of pattern rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rule tables are configuration; above this many rows they are not broadcast.
MAX_BROADCAST_RULES = 100_000


def agent_headers(web: DataFrame) -> DataFrame:
    """Web JSON events with their exact ``User-Agent`` request header (or null)."""
    headers = F.from_json(F.col("fields").getItem("request_headers"), "map<string,string>")
    return web.filter(F.col("source") == "json").select(
        "file_path", "line_no", "client_ip", headers.getItem("User-Agent").alias("header")
    )


def label_headers(headers: DataFrame, rules: DataFrame) -> DataFrame:
    """``(header, label)`` for distinct headers: lowest priority, then pattern, among matching rules."""
    distinct = headers.select("header").filter(F.col("header").isNotNull()).distinct()
    r = rules.select("priority", "pattern", "label").distinct()
    if r.count() <= MAX_BROADCAST_RULES:
        r = F.broadcast(r)
    matched = distinct.join(r, F.rlike(F.col("header"), F.col("pattern")))
    return matched.groupBy("header").agg(F.min_by("label", F.struct("priority", "pattern")).alias("label"))


def enrich_user_agents(web: DataFrame, rules: DataFrame) -> DataFrame:
    h = agent_headers(web)
    labels = label_headers(h, rules)
    return h.join(labels, "header", "left").select("file_path", "line_no", "header", "label", "client_ip")


def user_agent_frequency(labelled: DataFrame) -> DataFrame:
    """Events and distinct addresses per label (null label included), ranked.

    Labels come from the rule table, so the ranking window is small.
    """
    counts = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("client_ip").alias("ips")
    )
    w = Window.orderBy(F.col("events").desc(), F.col("label").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
