"""Attacker-centred views across all decoys.

Per-address work is pre-aggregated by address before anything is joined, so
a hot scanner address costs one row per partition, not one row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trapline.functions.text import first_segment
from trapline.operators.events import event_ts


def unified_events(decoy: DataFrame, cowrie: DataFrame) -> DataFrame:
    """All decoys' events as ``route, ip, ts, event, username, password, sensor`` and flags for their kind."""
    f = F.col("fields")
    et = F.col("event_type")
    from trapline.operators.routing import route_of

    d = decoy.select(
        route_of().alias("route"),
        F.col("client_ip").alias("ip"),
        F.coalesce(event_ts(F.col("timestamp")), F.try_to_timestamp(F.col("timestamp"), F.lit("dd/MMM/yyyy HH:mm:ss"))).alias("ts"),
        et.alias("event"),
        f.getItem("username").alias("username"),
        f.getItem("password").alias("password"),
        first_segment("file_path").alias("sensor"),
    )
    d = d.withColumn(
        "attempt",
        ((F.col("route") == "ssh") & (F.col("event") == "check_auth_password"))
        | ((F.col("route") == "web") & (F.col("event") == "attempt_login")),
    ).withColumn("success", (F.col("route") == "ssh") & (F.col("event") == "login_success")).withColumn(
        "command", (F.col("route") == "ssh") & (F.col("event") == "command")
    )
    c = cowrie.select(
        F.lit("cowrie").alias("route"), F.col("src_ip").alias("ip"), "ts", F.col("eventid").alias("event"),
        "username", "password", first_segment("file_path").alias("sensor"),
    )
    c = c.withColumn("attempt", F.coalesce(F.col("event").startswith("cowrie.login."), F.lit(False))).withColumn(
        "success", F.coalesce(F.col("event") == "cowrie.login.success", F.lit(False))
    ).withColumn("command", F.coalesce(F.col("event") == "cowrie.command.input", F.lit(False)))
    return d.unionByName(c).fillna(False, ["attempt", "success", "command"])


def attacker_profiles(unified: DataFrame, countries: DataFrame) -> DataFrame:
    """One profile per non-null address; ``countries`` is ``(ip, country)``."""
    a = F.col("attempt")
    per_ip = unified.filter(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(a).alias("attempts"),
        F.count_if("success").alias("successes"),
        F.count_distinct(F.when(a & (F.col("route") != "web"), F.col("username"))).alias("usernames"),
        F.count_distinct(F.when(a, F.col("password"))).alias("passwords"),
        F.count_if("command").alias("commands"),
    )
    country = countries.filter(F.col("country").isNotNull()).groupBy("ip").agg(F.min("country").alias("country"))
    return per_ip.join(country, "ip", "left")


def country_event_counts(unified: DataFrame, enriched: DataFrame) -> DataFrame:
    """Events and attempts per ``(route, country)``, pre-aggregated per address first."""
    per_ip = unified.groupBy("route", "ip").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("attempt").alias("attempts")
    )
    c = enriched.select("route", "ip", "country")
    j = per_ip.join(c, ["route", "ip"], "left")
    return j.groupBy("route", "country").agg(
        F.sum("events").cast("bigint").alias("events"), F.sum("attempts").cast("bigint").alias("attempts")
    )


def credential_attempts(decoy_ssh: DataFrame, cowrie: DataFrame) -> DataFrame:
    """``(route, ip, username, password)`` of password attempts, both parts non-null."""
    f = F.col("fields")
    s = decoy_ssh.filter(F.col("event_type") == "check_auth_password").select(
        F.lit("ssh").alias("route"), F.col("client_ip").alias("ip"),
        f.getItem("username").alias("username"), f.getItem("password").alias("password"),
    )
    c = cowrie.filter(F.col("eventid").isin("cowrie.login.failed", "cowrie.login.success")).select(
        F.lit("cowrie").alias("route"), F.col("src_ip").alias("ip"), "username", "password"
    )
    return s.unionByName(c).filter(F.col("username").isNotNull() & F.col("password").isNotNull())


def top_credential_pairs(attempts: DataFrame, n: int = 20) -> DataFrame:
    counts = attempts.groupBy("route", "username", "password").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("route").orderBy(F.col("count").desc(), F.col("username").asc(), F.col("password").asc())
    top = counts.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= n)
    totals = counts.groupBy("route").agg(F.sum("count").alias("_total"))
    return top.join(F.broadcast(totals), "route").select(
        "route", "username", "password", "count", "rank", (F.col("count") * 100.0 / F.col("_total")).alias("percentage")
    )


def password_sightings(decoy: DataFrame, cowrie: DataFrame) -> DataFrame:
    from trapline.operators.routing import route_of

    f = F.col("fields")
    d = decoy.select(route_of().alias("route"), F.col("event_type"), f.getItem("password").alias("password")).filter(
        ((F.col("route") == "ssh") & (F.col("event_type") == "check_auth_password"))
        | ((F.col("route") == "web") & F.col("event_type").isin("attempt_login", "attempt_register"))
    ).drop("event_type")
    c = cowrie.filter(F.col("eventid").startswith("cowrie.login.")).select(F.lit("cowrie").alias("route"), "password")
    return d.unionByName(c).filter(F.col("password").isNotNull())


def cross_decoy_credentials(sightings: DataFrame) -> DataFrame:
    per = sightings.groupBy("password").agg(
        F.count_if(F.col("route") == "ssh").alias("ssh"),
        F.count_if(F.col("route") == "web").alias("web"),
        F.count_if(F.col("route") == "cowrie").alias("cowrie"),
    )
    routes = ((F.col("ssh") > 0).cast("int") + (F.col("web") > 0).cast("int") + (F.col("cowrie") > 0).cast("int"))
    return per.withColumn("routes", routes.cast("int")).filter(F.col("routes") >= 2)


def successful_logins(decoy_ssh: DataFrame, cowrie: DataFrame) -> DataFrame:
    f = F.col("fields")
    s = decoy_ssh.filter(F.col("event_type") == "login_success").select(
        F.lit("ssh").alias("route"), F.col("client_ip").alias("ip"), f.getItem("username").alias("username"),
        f.getItem("password").alias("password"), event_ts(F.col("timestamp")).alias("ts"),
    )
    c = cowrie.filter(F.col("eventid") == "cowrie.login.success").select(
        F.lit("cowrie").alias("route"), F.col("src_ip").alias("ip"), "username", "password", "ts"
    )
    return s.unionByName(c).groupBy("route", "ip", "username", "password").agg(
        F.count(F.lit(1)).alias("logins"), F.min("ts").alias("first_login")
    )


#: An address that is quiet for longer than this starts a new episode.
QUIET_MINUTES = 30


def attack_episodes(unified: DataFrame) -> DataFrame:
    """Each address's activity, split where it was quiet for more than ``QUIET_MINUTES``.

    Events within the same half hour of the clock always belong together, so they
    are summed up first, wherever they are read.  What remains of even the busiest
    address is one row for each half hour, and only these rows are put in order.
    """
    seen = unified.filter(F.col("ip").isNotNull() & F.col("ts").isNotNull())
    slot = F.floor(F.unix_seconds("ts") / F.lit(QUIET_MINUTES * 60)).alias("slot")
    slots = seen.groupBy("ip", slot).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("attempt").alias("attempts"),
        F.count_if("success").alias("successes"),
        F.collect_set("sensor").alias("sensors"),
    )
    order = Window.partitionBy("ip").orderBy("slot")
    quiet = F.col("started_at") - F.lag("ended_at").over(order)
    starts = (quiet > F.make_dt_interval(mins=F.lit(QUIET_MINUTES))).cast("int")
    episodes = slots.withColumn("starts", F.coalesce(starts, F.lit(1))).withColumn("episode", F.sum("starts").over(order))
    return episodes.groupBy("ip", "episode").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(c).alias(c) for c in ("events", "attempts", "successes")],
        F.size(F.array_distinct(F.flatten(F.collect_list("sensors")))).cast("long").alias("sensors"),
    ).drop("episode")


def revealed_credentials(decoy_web: DataFrame) -> DataFrame:
    """``username, password, ip, ts`` of each stored credential that a search on the decoy site showed."""
    found = F.from_json(F.col("fields").getItem("search_results"), "array<struct<username: string, password: string>>")
    shown = decoy_web.filter(F.col("event_type") == "search").select(
        F.col("client_ip").alias("ip"), event_ts(F.col("timestamp")).alias("ts"), F.explode(found).alias("item")
    )
    return shown.select("item.username", "item.password", "ip", "ts").dropna(subset=["username", "password", "ts"])


def leaked_credential_use(revealed: DataFrame, unified: DataFrame) -> DataFrame:
    """Which revealed credentials were tried on an SSH decoy later, and how often by someone who had seen them.

    One row for each username and password with an attempt after ``exposed_at``, when
    a search first showed them.  Rows without a time are ignored.
    """
    pair = ["username", "password"]
    per_viewer = revealed.groupBy(*pair, "ip").agg(F.min("ts").alias("viewed_at"))
    exposed = per_viewer.groupBy(*pair).agg(F.min("viewed_at").alias("exposed_at"), F.count("ip").alias("viewers"))
    tried = unified.filter(F.col("attempt") & (F.col("route") != "web") & F.col("ts").isNotNull()).select(*pair, "ip", "ts")
    later = tried.join(exposed, pair).filter(F.col("ts") > F.col("exposed_at")).join(per_viewer, [*pair, "ip"], "left")
    return later.groupBy(*pair, "exposed_at", "viewers").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("ts") > F.col("viewed_at")).alias("viewer_attempts"),
        F.min("ts").alias("first_attempt"),
    )


def early_warnings(unified: DataFrame) -> DataFrame:
    """Per decoy, the addresses and login attempts that another decoy could have warned of.

    An address is known from the moment after its first event on any other decoy.
    ``lead_hours`` is the mean time from there to its first event here.
    """
    seen = unified.filter(F.col("ip").isNotNull() & F.col("ts").isNotNull())
    here = seen.groupBy("ip", "sensor").agg(F.min("ts").alias("first"), F.count_if("attempt").alias("attempts"))
    # The earliest event elsewhere is the first of all, or the second decoy's for the decoy that was first.
    order = F.slice(F.array_sort(F.collect_list(F.struct("first", "sensor"))), 1, 2)
    earliest = here.groupBy("ip").agg(order.alias("e")).filter(F.size("e") == 2)
    elsewhere = F.when(F.col("e")[0]["sensor"] == F.col("sensor"), F.col("e")[1]["first"]).otherwise(F.col("e")[0]["first"])
    known = here.join(earliest, "ip").select("ip", "sensor", elsewhere.alias("elsewhere"))
    warned = seen.filter("attempt").join(known, ["ip", "sensor"]).filter("ts > elsewhere")
    warned = warned.groupBy("ip", "sensor").agg(F.count(F.lit(1)).alias("warned"))
    late = F.col("first") > F.col("elsewhere")
    hours = (F.unix_micros("first") - F.unix_micros("elsewhere")) / 3.6e9
    joined = here.join(known, ["ip", "sensor"], "left").join(warned, ["ip", "sensor"], "left")
    return joined.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("ips"),
        F.count_if(late).alias("known_ips"),
        F.sum("attempts").alias("attempts"),
        F.sum(F.coalesce("warned", F.lit(0))).alias("known_attempts"),
        F.avg(F.when(late, hours)).alias("lead_hours"),
    )
