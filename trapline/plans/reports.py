"""The three decoy reports: SSH, web and the third-party SSH decoy.

Each report is one long table ``(section, field, value, count, rank,
percentage)``: section ``frequency`` holds the ranked frequency table of
every field, ``top`` the top-20 shares, ``scalar`` the distinct counts.
Addresses are enriched on the way (countries count distinct addresses), the
cache is saved, and frequency tables and the drill-down are exported as CSV.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.operators import distinct, frequency
from trapline.operators.routing import COWRIE, SSH, WEB, events_for, for_every_route, route_of
from trapline.plans import enrichment, exports
from trapline.plans.inputs import cowrie_events, decoy_events
from trapline.session import new_output_dir, stored
from trapline.sources.tables import read_table

REPORT_COLUMNS = ["section", "field", "value", "count", "rank", "percentage"]
DRILL_DOWN_IP = "10.250.0.7"


@dataclass(frozen=True)
class ReportSpec:
    route: str
    address_key: str
    fields: tuple[str, ...]
    prefix: str
    credential_pairs: bool
    drill_down: bool
    refresh_cache: bool
    extra: dict = field(default_factory=dict)


SSH_REPORT = ReportSpec(SSH, "client_ip", ("client_ip", "username", "password"), "ssh_hp-", True, False, True)
WEB_REPORT = ReportSpec(WEB, "client_ip", ("client_ip", "message"), "web_hp-", False, True, False)
COWRIE_REPORT = ReportSpec(
    COWRIE, "src_ip", ("username", "password", "src_ip", "input"), "c-", True, True, False
)


def _frequency_rows(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        F.lit("frequency").alias("section"), "field", "value", "count", "rank",
        F.lit(None).cast("double").alias("percentage"),
    )


def _top_rows(counts: DataFrame) -> DataFrame:
    return frequency.top_n_share(counts, frequency.TOP_N).select(
        F.lit("top").alias("section"), "field", "value", "count", "rank", "percentage"
    )


def _scalar(name: str, figure) -> DataFrame:
    return figure.select(
        F.lit("scalar").alias("section"), F.lit(name).alias("field"),
        F.lit(None).cast("string").alias("value"), F.col("n").cast("bigint").alias("count"),
        F.lit(None).cast("bigint").alias("rank"), F.lit(None).cast("double").alias("percentage"),
    )


def build_report(events: DataFrame, spec: ReportSpec, cache: DataFrame, lookup, out_dir: str) -> DataFrame:
    """Run one report over routed ``events`` (with ``fields``), writing exports under ``out_dir``."""
    counts = frequency.frequency_counts(events, spec.fields)
    addresses = events.filter(F.map_contains_key("fields", spec.address_key)).select(
        F.lit(spec.route).alias("route"), F.col("fields").getItem(spec.address_key).alias("ip")
    )
    enriched, saved = enrichment.enrich_addresses(addresses.distinct(), cache, lookup)
    countries = enrichment.country_frequency(enriched).select(
        F.lit("country").alias("field"), F.col("country").alias("value"), F.col("ips").alias("count"), "rank"
    )
    ranked = frequency.sorted_frequencies(counts).unionByName(countries)
    exports.write_frequency_csv(ranked, out_dir, spec.prefix, [*spec.fields, "country"])
    if spec.drill_down:
        drill = events.filter(F.col("fields").getItem(spec.address_key) == F.lit(DRILL_DOWN_IP))
        exports.write_filtered_csv(drill, out_dir, spec.prefix, spec.address_key, DRILL_DOWN_IP)
    if spec.refresh_cache:
        enrichment.refresh_rate_limited(saved, lookup)

    ips = stored(distinct.distinct_counts(addresses), "distinct_addresses")
    parts = [
        _frequency_rows(ranked),
        _top_rows(counts.unionByName(countries.drop("rank"))),
        _scalar("distinct_ips", ips.select(F.col("distinct_values").alias("n"))),
        _scalar("distinct_ips_non_null", ips.select(F.col("distinct_non_null").alias("n"))),
    ]
    if spec.credential_pairs:
        creds = events.select(
            F.lit(spec.route).alias("route"),
            F.col("fields").getItem("username").alias("username"),
            F.col("fields").getItem("password").alias("password"),
        )
        parts.append(_scalar("credential_pairs", distinct.credential_pairs(creds).select(F.col("pairs").alias("n"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


def _run(spark: SparkSession, base: str, spec: ReportSpec) -> DataFrame:
    """Parse once, build every section and export from the parsed events, store the report."""
    if spec.route == COWRIE:
        events = cowrie_events(spark, base)
    else:
        events = events_for(decoy_events(spark, base), spec.route)
    events = events.persist()
    try:
        cache = read_table(spark, base, "ip_cache")
        lookup = enrichment.service_lookup(spark, base)
        out_dir = new_output_dir(spark, f"{spec.route}_report")
        report = build_report(events, spec, cache, lookup, out_dir)
        report.write.parquet(f"{out_dir}/report")
    finally:
        events.unpersist()
    return spark.read.parquet(f"{out_dir}/report")


def ssh_report(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, SSH_REPORT)


def web_report(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, WEB_REPORT)


def cowrie_report(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, COWRIE_REPORT)


# Distinct counts across all three decoys.

def keyed_addresses(spark: SparkSession, base: str) -> DataFrame:
    """``(route, ip)`` for every event carrying its decoy's address key."""
    decoy = decoy_events(spark, base).filter(F.map_contains_key("fields", "client_ip")).select(
        route_of().alias("route"), F.col("client_ip").alias("ip")
    )
    cow = cowrie_events(spark, base).filter(F.map_contains_key("fields", "src_ip")).select(
        F.lit(COWRIE).alias("route"), F.col("fields").getItem("src_ip").alias("ip")
    )
    return decoy.unionByName(cow)


def distinct_ip_count(spark: SparkSession, base: str) -> DataFrame:
    return for_every_route(distinct.distinct_counts(keyed_addresses(spark, base)))


def all_credentials(spark: SparkSession, base: str) -> DataFrame:
    f = F.col("fields")
    decoy = decoy_events(spark, base).select(
        route_of().alias("route"), f.getItem("username").alias("username"), f.getItem("password").alias("password")
    )
    cow = cowrie_events(spark, base).select(
        F.lit(COWRIE).alias("route"), f.getItem("username").alias("username"), f.getItem("password").alias("password")
    )
    return decoy.unionByName(cow)


def distinct_credential_pairs(spark: SparkSession, base: str) -> DataFrame:
    return for_every_route(distinct.credential_pairs(all_credentials(spark, base)))
