"""Daily activity of each decoy type, from the stored event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trapline.operators.routing import SSH, WEB

#: Days in the moving average, the day itself included.
AVERAGE_DAYS = 7


def daily_trends(events: DataFrame) -> DataFrame:
    """``route, day, events, attempts, ips, new_ips, average`` without gaps from a route's first day to its last.

    ``attempts`` are logins that were tried, ``ips`` the addresses seen and ``new_ips`` those
    not seen on an earlier day of the route.  ``average`` is the mean of ``events`` over the
    last ``AVERAGE_DAYS`` days, or as many as there are.  Events without a day are left out.
    """
    event = F.col("event_type")
    tried = ((F.col("route") == SSH) & (event == "check_auth_password")) | ((F.col("route") == WEB) & (event == "attempt_login"))
    # One row for each address and day, so the busiest address weighs no more than others from here on.
    seen = events.filter("day is not null").groupBy("route", "day", "client_ip").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(tried).alias("attempts")
    )
    daily = seen.groupBy("route", "day").agg(F.sum("events").alias("events"), F.sum("attempts").alias("attempts"), F.count("client_ip").alias("ips"))
    first = seen.filter("client_ip is not null").groupBy("route", "client_ip").agg(F.min("day").alias("day"))
    new = first.groupBy("route", "day").agg(F.count(F.lit(1)).alias("new_ips"))
    span = daily.groupBy("route").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    calendar = span.select("route", F.explode("days").alias("day"))
    counts = ["events", "attempts", "ips", "new_ips"]
    full = calendar.join(daily, ["route", "day"], "left").join(new, ["route", "day"], "left").fillna(0, counts)
    week = Window.partitionBy("route").orderBy("day").rowsBetween(1 - AVERAGE_DAYS, 0)
    return full.select("route", "day", *counts, F.avg("events").over(week).alias("average"))
