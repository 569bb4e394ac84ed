"""IP enrichment jobs: which addresses need a lookup, fetching, cache snapshots.

Each job reads the stored cache, looks up only what it must through the
supplied lookup, writes the answers once, and saves the merged cache as a new
version; the version being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.operators import enrich
from trapline.operators.lookup import Lookup, table_lookup
from trapline.operators.routing import COWRIE, route_of
from trapline.plans.inputs import cowrie_events, decoy_events
from trapline.session import new_output_dir, stored
from trapline.sources import logs
from trapline.sources.snapshots import latest_version, save_version
from trapline.sources.tables import read_table


def route_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ``(route, ip)`` of all decoys, nulls included (key present)."""
    decoy = decoy_events(spark, base).select(route_of().alias("route"), F.col("client_ip").alias("ip"))
    cow = cowrie_events(spark, base).select(F.lit(COWRIE).alias("route"), F.col("src_ip").alias("ip"))
    return decoy.unionByName(cow).distinct()


def service_lookup(spark: SparkSession, base: str) -> Lookup:
    """The stored stand-in answers of the IP lookup service."""
    return table_lookup(read_table(spark, base, "ip_service"), "ip")


def _write_once(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def fetch_and_store(needed: DataFrame, lookup: Lookup) -> DataFrame:
    """Look each needed address up once and store the answers before any use."""
    return _write_once(enrich.fetch_ip_info(needed, lookup), "ip_answers")


def store_cache(cache: DataFrame, fetched: DataFrame, store: str | None = None) -> DataFrame:
    """Write the merged cache as the latest version of ``store`` and read it back."""
    store = store or new_output_dir(cache.sparkSession, "ip_cache")
    return save_version(enrich.upsert_ip_info(cache, fetched), store)


def enrich_addresses(
    addresses: DataFrame, cache: DataFrame, lookup: Lookup, store: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Records for ``(route, ip)`` rows and the saved cache.

    Only addresses without a valid entry are fetched; the saved cache then holds a
    record for every address.  A run with the same ``store`` starts from what the
    last one saved, and from ``cache`` if there is nothing yet, so it looks up only
    new and rate-limited addresses.
    """
    known = latest_version(cache.sparkSession, store) if store else None
    ips = stored(addresses.filter(F.col("ip").isNotNull()), "addresses")
    needed = enrich.ips_needing_lookup(ips, known or cache)
    saved = store_cache(known or cache, fetch_and_store(needed, lookup), store)
    records = enrich.entry_columns(saved, ["city", "org"])
    return ips.join(records, "ip", "left").select("route", "ip", "country", "status", "city", "org"), saved


WEEKLY_RUNS = "week date, addresses long, lookups long, rate_limited long, empty long, cached long"


def enrich_weeks(lines: DataFrame, cache: DataFrame, lookup: Lookup, store: str) -> DataFrame:
    """Enrich the addresses of shipped decoy ``lines`` in one run for each week, and report what each run looked up.

    Weeks begin on Monday and go by ``shipped_at``.  Each run starts from the cache
    that the one before saved in ``store``, the first one of all from ``cache``.
    """
    spark = lines.sparkSession
    dated = lines.withColumn("week", F.to_date(F.date_trunc("week", "shipped_at")))
    runs = []
    for (week,) in dated.select("week").distinct().orderBy("week").collect():
        events = logs.read_mixed_log(dated.filter(F.col("week") == F.lit(week)).drop("week"))
        addresses = stored(events.select(F.col("client_ip").alias("ip")).filter("ip is not null").distinct(), "week_addresses")
        known = latest_version(spark, store) or cache
        fetched = fetch_and_store(enrich.ips_needing_lookup(addresses, known), lookup)
        saved = store_cache(known, fetched, store)
        limited = F.col("status").eqNullSafe(enrich.RATE_LIMITED)
        counts = enrich.entry_columns(fetched).agg(F.count(F.lit(1)), F.count_if(limited), F.count_if(F.col("entry") == "{}")).first()
        runs.append((week, addresses.count(), *counts, saved.count()))
    return spark.createDataFrame(runs, WEEKLY_RUNS)


def refresh_rate_limited(cache: DataFrame, lookup: Lookup) -> DataFrame:
    """Look up every rate-limited entry again; refreshed rows win.  Saved as a snapshot."""
    stale = enrich.ips_by_attribute(cache, "status", enrich.RATE_LIMITED)
    fetched = fetch_and_store(stale, lookup)
    saved = store_cache(cache, fetched)
    flagged = saved.join(fetched.select("ip", F.lit(True).alias("refreshed")), "ip", "left")
    return enrich.entry_columns(flagged.fillna({"refreshed": False})).select(
        "ip", "entry", "country", "status", "refreshed"
    )


# Jobs over a folder of stored tables.

def read_keyed_json_job(spark: SparkSession, base: str) -> DataFrame:
    return enrich.read_keyed_json(read_table(spark, base, "ip_cache"))


def ips_by_attribute_job(spark: SparkSession, base: str, key: str = "status", value=enrich.RATE_LIMITED) -> DataFrame:
    return enrich.ips_by_attribute(read_table(spark, base, "ip_cache"), key, value)


def ips_needing_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    return enrich.ips_needing_lookup(route_addresses(spark, base), read_table(spark, base, "ip_cache"))


def fetch_ip_info_job(spark: SparkSession, base: str) -> DataFrame:
    needed = ips_needing_lookup_job(spark, base)
    fetched = fetch_and_store(needed, service_lookup(spark, base))
    return enrich.entry_columns(fetched).select("ip", "entry", "country", "status")


def upsert_ip_info_job(spark: SparkSession, base: str) -> DataFrame:
    cache = read_table(spark, base, "ip_cache")
    needed = enrich.ips_needing_lookup(route_addresses(spark, base), cache)
    fetched = fetch_and_store(needed, service_lookup(spark, base))
    return enrich.entry_columns(store_cache(cache, fetched)).select("ip", "entry", "country", "status")


def enrich_distinct_ips_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Attributes of every decoy's addresses; runs that share a ``store`` continue from each other's cache."""
    cache, lookup = read_table(spark, base, "ip_cache"), service_lookup(spark, base)
    return enrich_addresses(route_addresses(spark, base), cache, lookup, store)[0]


def weekly_ip_enrichment(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """One enrichment run for each week of shipped decoy lines, in a new store unless one is named."""
    tables = [read_table(spark, base, name) for name in ("decoy_lines", "ip_cache")]
    return enrich_weeks(*tables, service_lookup(spark, base), store or new_output_dir(spark, "weekly_ip_cache"))


def refresh_rate_limited_job(spark: SparkSession, base: str) -> DataFrame:
    return refresh_rate_limited(read_table(spark, base, "ip_cache"), service_lookup(spark, base))


def country_frequency(enriched: DataFrame) -> DataFrame:
    """Distinct addresses per ``(route, country)``, unknown countries dropped, ranked per route.

    Countries are a bounded set (ISO codes), so the rank window per route is small.
    """
    from pyspark.sql import Window

    counts = enriched.filter(F.col("country").isNotNull()).groupBy("route", "country").agg(
        F.count_distinct("ip").alias("ips")
    )
    w = Window.partitionBy("route").orderBy(F.col("ips").desc(), F.col("country").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("bigint"))


def country_frequency_job(spark: SparkSession, base: str) -> DataFrame:
    return country_frequency(enrich_distinct_ips_job(spark, base))
