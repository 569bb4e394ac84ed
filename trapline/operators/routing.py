"""Which decoy an event came from.

Presence of a key decides, whatever its value: an event with an ``is_flask``
or ``request_method`` key is a web event, any other event is an SSH event.
``honeypot_type`` is not consulted, so ``{}`` is an SSH event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SSH, WEB, COWRIE = "ssh", "web", "cowrie"


def is_web(fields: Column | None = None) -> Column:
    f = F.col("fields") if fields is None else fields
    return F.map_contains_key(f, "is_flask") | F.map_contains_key(f, "request_method")


def route_of(fields: Column | None = None) -> Column:
    return F.when(is_web(fields), F.lit(WEB)).otherwise(F.lit(SSH))


def ssh_events(events: DataFrame) -> DataFrame:
    return events.filter(~is_web())


def web_events(events: DataFrame) -> DataFrame:
    return events.filter(is_web())


def events_for(events: DataFrame, route: str) -> DataFrame:
    if route == SSH:
        return ssh_events(events)
    if route == WEB:
        return web_events(events)
    raise ValueError(f"unknown route {route!r}; expected 'ssh' or 'web'")


def for_every_route(counts: DataFrame) -> DataFrame:
    """``counts`` by ``route``, with a row of zeros for each decoy that has none."""
    routes = counts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, (SSH, WEB, COWRIE)))).alias("route"))
    return routes.join(counts, "route", "left").fillna(0)
