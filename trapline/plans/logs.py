"""Jobs over the decoys' shared log: parsing, routing and frequency tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.operators import frequency, routing
from trapline.plans.inputs import decoy_events, route_events
from trapline.sources import logs
from trapline.sources.tables import read_table


def read_mixed_log(spark: SparkSession, base: str) -> DataFrame:
    """Every parseable line of the decoy log as an event (JSON or access line)."""
    return decoy_events(spark, base)


def mixed_log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the decoy log that are neither blank nor an event."""
    return logs.mixed_log_rejects(read_table(spark, base, "decoy_lines"))


def ssh_events(spark: SparkSession, base: str) -> DataFrame:
    return route_events(spark, base, "ssh")


def web_events(spark: SparkSession, base: str) -> DataFrame:
    return route_events(spark, base, "web")


def frequency_counts(spark: SparkSession, base: str, route: str = "ssh", keys=None) -> DataFrame:
    keys = keys or frequency.default_keys(route)
    return frequency.frequency_counts(route_events(spark, base, route), keys)


def sorted_frequencies(spark: SparkSession, base: str, route: str = "ssh", keys=None) -> DataFrame:
    return frequency.sorted_frequencies(frequency_counts(spark, base, route, keys))


def top_n(spark: SparkSession, base: str, route: str = "ssh", keys=None, n: int = frequency.TOP_N) -> DataFrame:
    return frequency.top_n(frequency_counts(spark, base, route, keys), n).select(
        "field", "value", "count", "rank"
    )


def top_n_share(spark: SparkSession, base: str, route: str = "ssh", keys=None, n: int = frequency.TOP_N) -> DataFrame:
    return frequency.top_n_share(frequency_counts(spark, base, route, keys), n)


def top_ssh_passwords(spark: SparkSession, base: str) -> DataFrame:
    """The 20 most frequent SSH passwords with their share of the top-20 total."""
    counts = frequency_counts(spark, base, "ssh", ["password"])
    return frequency.top_n_share(counts, 20).select("field", "value", "count", "rank", "percentage")


def _classified(spark: SparkSession, base: str) -> DataFrame:
    return logs.classify_lines(logs.latest_copies(read_table(spark, base, "decoy_lines")))


def parse_json_events(spark: SparkSession, base: str) -> DataFrame:
    from trapline.operators.events import json_events

    return json_events(_classified(spark, base))


def parse_access_events(spark: SparkSession, base: str) -> DataFrame:
    from trapline.operators.events import access_events

    return access_events(_classified(spark, base))


def events_to_table(spark: SparkSession, base: str) -> DataFrame:
    from trapline.operators.events import events_to_table as widen

    return widen(decoy_events(spark, base))


def key_values(spark: SparkSession, base: str, key: str = "password") -> DataFrame:
    from trapline.operators.events import key_values as kv

    return kv(decoy_events(spark, base), key)


def distinct_values(spark: SparkSession, base: str, key: str = "client_ip", route: str = "ssh") -> DataFrame:
    from trapline.operators.events import distinct_values as dv

    return dv(route_events(spark, base, route), key)


def filter_equals(spark: SparkSession, base: str, key: str = "client_ip", value: str | None = "10.250.0.7",
                  route: str = "ssh") -> DataFrame:
    from trapline.operators.events import filter_equals as fe

    return fe(route_events(spark, base, route), key, value)


def ingest_decoy_logs(spark: SparkSession, base: str) -> DataFrame:
    """Parse all shipped lines into a stored event table (partitioned by sensor and day)."""
    from trapline.plans.ingest import ingest_lines
    from trapline.session import new_output_dir

    return ingest_lines(read_table(spark, base, "decoy_lines"), new_output_dir(spark, "decoy_store"))


def ingest_cowrie_logs(spark: SparkSession, base: str) -> DataFrame:
    """Parse the third-party decoy's lines; rejects are written beside the events."""
    from trapline.session import new_output_dir
    from trapline.sources import cowrie

    lines = read_table(spark, base, "cowrie_lines")
    out = new_output_dir(spark, "cowrie_store")
    cowrie.cowrie_rejects(lines).write.parquet(f"{out}/rejects")
    cowrie.parse_cowrie(lines).write.parquet(f"{out}/events")
    return spark.read.parquet(f"{out}/events")


def log_quality(spark: SparkSession, base: str) -> DataFrame:
    from trapline.operators.quality import log_quality as lq

    return lq(read_table(spark, base, "decoy_lines"))


def write_frequency_csv(spark: SparkSession, base: str, route: str = "ssh", keys=None, prefix: str | None = None) -> DataFrame:
    """Write each key's frequency table as CSV and return the ranked rows."""
    from trapline.plans.exports import write_frequency_csv as write
    from trapline.session import new_output_dir

    keys = list(keys or frequency.default_keys(route))
    prefix = prefix or {"ssh": "ssh_hp-", "web": "web_hp-"}[route]
    ranked = sorted_frequencies(spark, base, route, keys)
    out = new_output_dir(spark, "frequency_csv")
    write(ranked, out, prefix, keys)
    return ranked


def write_filtered_csv(spark: SparkSession, base: str, key: str = "client_ip", value: str = "10.250.0.7",
                       route: str = "ssh", prefix: str = "ssh_hp-") -> DataFrame:
    """Write the drill-down rows of one key and value as CSV and return them."""
    from trapline.plans.exports import write_filtered_csv as write
    from trapline.session import new_output_dir

    rows = filter_equals(spark, base, key, value, route)
    out = new_output_dir(spark, "filtered_csv")
    write(rows, out, prefix, key, value)
    return rows
