"""Parsed inputs shared by the jobs, read from a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapline.operators import routing
from trapline.sources import cowrie, logs
from trapline.sources.tables import read_table


def decoy_events(spark: SparkSession, base: str) -> DataFrame:
    return logs.read_mixed_log(read_table(spark, base, "decoy_lines"))


def route_events(spark: SparkSession, base: str, route: str) -> DataFrame:
    return routing.events_for(decoy_events(spark, base), route)


def cowrie_events(spark: SparkSession, base: str) -> DataFrame:
    return cowrie.parse_cowrie(read_table(spark, base, "cowrie_lines"))
