"""Jobs conforming decoy events to their envelopes, writing them back as a log and publishing them."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.operators import normalize, publication
from trapline.operators.routing import is_web
from trapline.plans.inputs import decoy_events
from trapline.session import new_output_dir, stored
from trapline.sources import logs
from trapline.sources.tables import read_table


def _json_lines(spark: SparkSession, base: str) -> DataFrame:
    c = logs.classify_lines(logs.latest_copies(read_table(spark, base, "decoy_lines")))
    return c.filter(F.col("kind") == "json")


def normalize_ssh_events(spark: SparkSession, base: str) -> DataFrame:
    return normalize.normalize_ssh_events(_json_lines(spark, base).filter(~is_web()))


def normalize_web_events(spark: SparkSession, base: str) -> DataFrame:
    return normalize.normalize_web_events(_json_lines(spark, base).filter(is_web()))


def write_event_log(spark: SparkSession, base: str, log_dir: str | None = None) -> DataFrame:
    """Append every normalised event as one JSON line to ``log_dir`` and return the lines."""
    j, keep = _json_lines(spark, base), ("fields", "_text")
    ssh = normalize.event_lines(normalize.normalize_ssh_events(j.filter(~is_web()), keep), normalize.SSH_ENVELOPE)
    web = normalize.event_lines(normalize.normalize_web_events(j.filter(is_web()), keep), normalize.WEB_ENVELOPE)
    lines = stored(ssh.unionByName(web), "event_lines")
    lines.select("line").write.mode("append").text(log_dir or new_output_dir(spark, "event_log"))
    return lines


def shareable_events(spark: SparkSession, base: str, secret: str | None = None, target: str | None = None) -> DataFrame:
    """Write all decoy events, fit to be published, to the new folder ``target`` and return them.

    Keep ``secret`` to get the same pseudonyms in later runs; without one, nobody can link two runs.
    """
    events = publication.shareable_events(decoy_events(spark, base), secret or secrets.token_hex(32))
    target = target or new_output_dir(spark, "shareable_events")
    events.write.parquet(target)
    return spark.read.schema(events.schema).parquet(target)
