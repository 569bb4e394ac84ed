"""Jobs over shell activity, user agents, attacker profiles and host files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.operators import agents, approx, archive, clusters, commands, frequency, imports, profiles, requests, trends
from trapline.operators.payloads import read_payload_files
from trapline.operators.routing import for_every_route, route_of
from trapline.plans import enrichment, ingest
from trapline.plans.inputs import cowrie_events, decoy_events, route_events
from trapline.plans.reports import all_credentials, keyed_addresses
from trapline.session import new_output_dir
from trapline.sources.tables import read_table


def classify_commands(spark: SparkSession, base: str) -> DataFrame:
    return commands.classify_commands(route_events(spark, base, "ssh"))


def assemble_commands(spark: SparkSession, base: str) -> DataFrame:
    return commands.assemble_commands(read_table(spark, base, "shell_chunks"))


def pending_commands(spark: SparkSession, base: str) -> DataFrame:
    return commands.pending_tails(read_table(spark, base, "shell_chunks"))


def ssh_request_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return commands.ssh_request_outcomes(route_events(spark, base, "ssh"))


def command_frequency(spark: SparkSession, base: str) -> DataFrame:
    return commands.command_frequency(
        commands.command_inputs(route_events(spark, base, "ssh"), cowrie_events(spark, base))
    )


def enrich_user_agents(spark: SparkSession, base: str) -> DataFrame:
    return agents.enrich_user_agents(route_events(spark, base, "web"), read_table(spark, base, "agent_rules")).drop(
        "client_ip"
    )


def user_agent_frequency(spark: SparkSession, base: str) -> DataFrame:
    labelled = agents.enrich_user_agents(route_events(spark, base, "web"), read_table(spark, base, "agent_rules"))
    return agents.user_agent_frequency(labelled)


def log_file_manifest(spark: SparkSession, base: str) -> DataFrame:
    return archive.log_file_manifest(read_table(spark, base, "host_files")).select("host", "relative", "length")


def archive_logs(spark: SparkSession, base: str) -> DataFrame:
    """Write the selected log files as one stored bundle and return it."""
    rows = archive.archive_rows(archive.log_file_manifest(read_table(spark, base, "host_files")))
    path = new_output_dir(spark, "log_bundle")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _with_countries(spark: SparkSession, base: str, build, name: str) -> DataFrame:
    """Parse all decoys once, enrich their addresses from the same events, store the result."""
    unified = profiles.unified_events(decoy_events(spark, base), cowrie_events(spark, base)).persist()
    try:
        addresses = unified.select("route", "ip").distinct()
        enriched, _ = enrichment.enrich_addresses(
            addresses, read_table(spark, base, "ip_cache"), enrichment.service_lookup(spark, base)
        )
        path = new_output_dir(spark, name)
        build(unified, enriched).write.parquet(path)
    finally:
        unified.unpersist()
    return spark.read.parquet(path)


def attacker_profiles(spark: SparkSession, base: str) -> DataFrame:
    return _with_countries(
        spark, base, lambda u, e: profiles.attacker_profiles(u, e.select("ip", "country")), "attacker_profiles"
    )


def country_event_counts(spark: SparkSession, base: str) -> DataFrame:
    return _with_countries(spark, base, profiles.country_event_counts, "country_event_counts")


def top_credential_pairs(spark: SparkSession, base: str) -> DataFrame:
    return profiles.top_credential_pairs(
        profiles.credential_attempts(route_events(spark, base, "ssh"), cowrie_events(spark, base))
    )


def cross_decoy_credentials(spark: SparkSession, base: str) -> DataFrame:
    return profiles.cross_decoy_credentials(
        profiles.password_sightings(decoy_events(spark, base), cowrie_events(spark, base))
    )


def successful_logins(spark: SparkSession, base: str) -> DataFrame:
    return profiles.successful_logins(route_events(spark, base, "ssh"), cowrie_events(spark, base))


def credential_clusters(spark: SparkSession, base: str) -> DataFrame:
    return clusters.credential_clusters(
        profiles.credential_attempts(route_events(spark, base, "ssh"), cowrie_events(spark, base))
    )


def approx_distinct_ips(spark: SparkSession, base: str) -> DataFrame:
    return for_every_route(approx.approx_distinct(keyed_addresses(spark, base), ["ip"]))


def approx_credential_pairs(spark: SparkSession, base: str) -> DataFrame:
    return for_every_route(approx.approx_distinct(all_credentials(spark, base), ["username", "password"]))


def approx_top_values(spark: SparkSession, base: str) -> DataFrame:
    pairs = frequency.key_pairs(route_events(spark, base, "ssh"), frequency.SSH_KEYS)
    return approx.approx_top_values(pairs)


def _all_events(spark: SparkSession, base: str) -> DataFrame:
    return profiles.unified_events(decoy_events(spark, base), cowrie_events(spark, base))


def attack_episodes(spark: SparkSession, base: str) -> DataFrame:
    return profiles.attack_episodes(_all_events(spark, base))


def leaked_credential_use(spark: SparkSession, base: str) -> DataFrame:
    revealed = profiles.revealed_credentials(route_events(spark, base, "web"))
    return profiles.leaked_credential_use(revealed, _all_events(spark, base))


def session_timeline(spark: SparkSession, base: str) -> DataFrame:
    return commands.session_timeline(read_table(spark, base, "conn_events"), read_table(spark, base, "shell_chunks"))


def command_playbooks(spark: SparkSession, base: str) -> DataFrame:
    return commands.command_playbooks(read_table(spark, base, "conn_events"), read_table(spark, base, "shell_chunks"))


def download_sources(spark: SparkSession, base: str) -> DataFrame:
    return commands.download_sources(route_events(spark, base, "ssh"), cowrie_events(spark, base))


def early_warnings(spark: SparkSession, base: str) -> DataFrame:
    return profiles.early_warnings(_all_events(spark, base))


def typing_profiles(spark: SparkSession, base: str) -> DataFrame:
    return commands.typing_profiles(read_table(spark, base, "conn_events"), read_table(spark, base, "shell_chunks"))


def web_requests(spark: SparkSession, base: str) -> DataFrame:
    return requests.web_requests(route_events(spark, base, "web"))


def imported_passwords(spark: SparkSession, base: str) -> DataFrame:
    attempts = profiles.credential_attempts(route_events(spark, base, "ssh"), cowrie_events(spark, base))
    return imports.imported_passwords(read_payload_files(read_table(spark, base, "payload_files")), attempts)


def daily_trends(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Bring the event table in ``store`` up to date, a new one unless it is named, and report from it."""
    store = store or new_output_dir(spark, "event_store")
    ingest.ingest_lines(read_table(spark, base, "decoy_lines"), store)
    return trends.daily_trends(ingest.event_table(spark, store))


# Expected results as SQL over the stored tables, for checking the jobs above.
ARCHIVED_LOG_FILES_SQL = r"""
WITH f AS (
  SELECT split_part(path, '/', 1) AS host,
         substr(path, length(split_part(path, '/', 1)) + 2) AS relative,
         length, path
  FROM host_files WHERE contains(path, '/')
)
SELECT host, relative, length FROM f
WHERE regexp_matches(regexp_extract(path, '[^/]*$', 0), '(?s)^[^.].*\.(?:json|log)(?:\..*)?$|^[^.].*\.csv$')
  AND NOT list_has_any(string_split(relative, '/'), ['uploads', 'venv', '.venv'])
"""
