"""Streaming jobs: ingest, quality, counts, distinct addresses, enrichment, payload scans, keystrokes.

Every job reads an arriving folder of Parquet files with an explicit schema,
checkpoints its progress, and runs with ``availableNow`` so a run processes
what has arrived and stops; running again (or after a crash) resumes from the
checkpoint.  Micro-batches write their results to tables partitioned by
``batch_id`` with dynamic partition overwrite, so a batch replayed after a
failure replaces its own output instead of adding to it.

A line can be shipped again with another text.  The stream's state knows its
earlier version (see ``lines``), so counts take back what that one added, and the
stored event gives way to the new one.
"""

from __future__ import annotations

import datetime
import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from trapline.functions.commands import command_class
from trapline.operators import enrich, frequency, payloads
from trapline.operators.lookup import Lookup
from trapline.operators.routing import COWRIE, SSH, WEB, route_of
from trapline.plans.ingest import gathered
from trapline.sources import cowrie, logs
from trapline.sources.schemas import COWRIE_LINES, DECOY_LINES, PAYLOAD_FILES, SHELL_CHUNKS
from trapline.sources.snapshots import read_or_none
from trapline.streaming.lines import kind_changes, line_changes

STREAM_EVENT_COLUMNS = [
    "file_path", "line_no", "sensor", "day", "route", "source", "client_ip", "event_type", "honeypot_type",
    "timestamp", "fields",
]
EVENTS = (
    "file_path string, line_no long, route string, source string, client_ip string, event_type string, honeypot_type string, "
    "timestamp string, fields map<string,string>, version int, sensor string, day date, batch_id int"
)
REJECTS = "file_path string, line_no long, value string, version int, sensor string, day date, batch_id int"
REPLACED = "file_path string, line_no long, version int, sensor string, day date, batch_id int"
# Arrived files taken per micro-batch.
FILES_PER_BATCH = 8


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    got = read_or_none(spark, path, schema)
    return spark.createDataFrame([], schema) if got is None else got


def _write_batch(df: DataFrame, path: str, batch_id: int, partitions: tuple[str, ...] = ()) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch_id")
        .parquet(path)
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_lines_stream(spark: SparkSession, landing: str, schema=DECOY_LINES, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _current(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    """The rows of a stored table whose line was not replaced since; replaced lines are few."""
    replaced = _read_or_empty(spark, f"{store}/replaced", REPLACED).select("file_path", "line_no", "version")
    return _read_or_empty(spark, f"{store}/{name}", schema).join(replaced, ["file_path", "line_no", "version"], "left_anti")


def current_events(spark: SparkSession, store: str) -> DataFrame:
    """The events that the streaming ingest has stored, each from the copy of its line shipped last."""
    return _current(spark, store, "events", EVENTS).select(*STREAM_EVENT_COLUMNS)


def current_rejects(spark: SparkSession, store: str) -> DataFrame:
    """The stored lines that are neither blank nor an event, by the same rule."""
    return _current(spark, store, "rejects", REJECTS).select("file_path", "line_no", "sensor", "day", "value")


def _store(spark: SparkSession, changes: DataFrame, store: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Store the new events, rejects and replaced versions of a batch; return its new and its replaced events."""
    place = ("sensor", "day")
    lines = logs.classify_lines(gathered(changes.filter("value is not null")))
    # Events do not need their text again.
    text = F.when(F.col("kind") == "reject", F.col("value")).alias("value")
    lines = lines.select("file_path", "line_no", *place, "version", "old_version", "kind", "fields", text).persist()
    try:
        _write_batch(logs.events_of(lines, ["version", *place]).withColumn("route", route_of()), f"{store}/events", batch_id, place)
        rejects = lines.filter("kind = 'reject'").select("file_path", "line_no", "value", "version", *place)
        _write_batch(rejects, f"{store}/rejects", batch_id, place)
        replaced = lines.filter("old_version > 0").select("file_path", "line_no", F.col("old_version").alias("version"), *place)
        _write_batch(replaced, f"{store}/replaced", batch_id, place)
    finally:
        lines.unpersist()
    stored = _read_or_empty(spark, f"{store}/events", EVENTS)
    gone = _read_or_empty(spark, f"{store}/replaced", REPLACED).filter(F.col("batch_id") == batch_id)
    same = [stored[c] == gone[c] for c in ("file_path", "line_no", "version")]
    # The path says the day already; comparing days, an unrotated file's among them, leaves the folders of other days unread.
    day = [F.coalesce(df["day"], F.lit(datetime.date(1970, 1, 1))) for df in (stored, gone)]
    return stored.filter(F.col("batch_id") == batch_id), stored.join(gone, [*same, day[0] == day[1]], "left_semi")


def stream_ingest(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Ingest arriving decoy lines into ``work``/store; return the stored events."""

    def handle(changes: DataFrame, batch_id: int) -> None:
        _store(spark, changes, f"{work}/store", batch_id)

    _run(line_changes(read_lines_stream(spark, landing)), handle, f"{work}/checkpoint")
    return current_events(spark, f"{work}/store")


QUALITY = ("lines", "json", "access", "rejects", "blank", "copies", "late")


def stream_log_quality(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Keep lines, kinds, copies and late shipments per ``(sensor, day)`` current; publish them after each batch."""
    deltas, published = f"{work}/quality_deltas", f"{work}/quality"
    schema = f"sensor string, day date, {', '.join(f'{c} long' for c in QUALITY)}, batch_id int"

    def current() -> DataFrame:
        sums = [F.sum(c).alias(c) for c in QUALITY]
        return _read_or_empty(spark, deltas, schema).groupBy("sensor", "day").agg(*sums)

    def gained(kind: str):
        return F.count_if(F.col("kind") == kind) - F.count_if(F.col("old_kind") == kind)

    def handle(changes: DataFrame, batch_id: int) -> None:
        new = changes.groupBy("sensor", "day").agg(
            F.count_if(F.col("old_version") == 0).alias("lines"),
            gained("json").alias("json"),
            gained("access").alias("access"),
            gained("reject").alias("rejects"),
            gained("blank").alias("blank"),
            F.sum("copies").alias("copies"),
            F.sum("late").alias("late"),
        )
        _write_batch(new, deltas, batch_id)
        _write_batch(current(), published, batch_id)

    _run(kind_changes(read_lines_stream(spark, landing)), handle, f"{work}/checkpoint")
    return current()


def stream_frequency_counts(spark: SparkSession, landing: str, work: str, n: int = frequency.TOP_N) -> DataFrame:
    """Keep SSH and web frequency tables current; publish top-``n`` shares after each batch."""
    deltas, shares = f"{work}/count_deltas", f"{work}/top_shares"

    def current() -> DataFrame:
        d = _read_or_empty(spark, deltas, "route string, field string, value string, count long, batch_id int")
        return d.groupBy("route", "field", "value").agg(F.sum("count").alias("count")).filter("count > 0")

    def counts(events: DataFrame, sign: int) -> DataFrame:
        keys = {route: frequency.default_keys(route) for route in (SSH, WEB)}
        pairs = frequency.key_pairs(events, list(dict.fromkeys([*keys[SSH], *keys[WEB]])), keep=["route"])
        own = F.when(F.col("route") == SSH, F.col("field").isin(*keys[SSH])).otherwise(F.col("field").isin(*keys[WEB]))
        return frequency.count_pairs(pairs.filter(own), ["route"]).withColumn("count", F.col("count") * sign)

    def handle(changes: DataFrame, batch_id: int) -> None:
        new, gone = _store(spark, changes, f"{work}/store", batch_id)
        _write_batch(counts(new, 1).union(counts(gone, -1)), deltas, batch_id)
        _write_batch(frequency.with_share(frequency.top_n(current(), n, ["route"]), ["route"]), shares, batch_id)

    _run(line_changes(read_lines_stream(spark, landing)), handle, f"{work}/checkpoint")
    return current()


ADDRESSES = "route string, ip string, events long, origin string, batch_id int"


def _addresses(spark: SparkSession, work: str) -> DataFrame:
    """The distinct ``(route, ip)`` of all events that have their decoy's address key (null kept)."""
    seen = _read_or_empty(spark, f"{work}/addresses", ADDRESSES).groupBy("route", "ip").agg(F.sum("events").alias("events"))
    return seen.filter("events > 0").select("route", "ip")


def _follow_addresses(spark: SparkSession, decoy_landing: str, cowrie_landing: str, work: str, then=None) -> None:
    """Add up the events of each address as they arrive; ``then(rows, batch)`` sees each batch's new ones."""

    def count(events: DataFrame, key: str, sign: int = 1) -> DataFrame:
        keyed = events.filter(F.map_contains_key("fields", key)).select("route", F.col("fields").getItem(key).alias("ip"))
        return keyed.groupBy("route", "ip").agg((F.count(F.lit(1)) * sign).alias("events"))

    def add(rows: DataFrame, origin: str, batch_id: int) -> None:
        _write_batch(rows.withColumn("origin", F.lit(origin)), f"{work}/addresses", batch_id, ("origin",))
        if then:
            batch = (F.col("origin") == origin) & (F.col("batch_id") == batch_id)
            then(_read_or_empty(spark, f"{work}/addresses", ADDRESSES).filter(batch), f"{origin}-{batch_id}")

    def decoy(changes: DataFrame, batch_id: int) -> None:
        new, gone = _store(spark, changes, f"{work}/store", batch_id)
        add(count(new, "client_ip").union(count(gone, "client_ip", -1)), "decoy", batch_id)

    def third_party(lines: DataFrame, batch_id: int) -> None:
        add(count(cowrie.parse_cowrie(lines).withColumn("route", F.lit(COWRIE)), "src_ip"), "cowrie", batch_id)

    _run(line_changes(read_lines_stream(spark, decoy_landing)), decoy, f"{work}/checkpoint-decoy")
    _run(read_lines_stream(spark, cowrie_landing, COWRIE_LINES), third_party, f"{work}/checkpoint-cowrie")


def stream_distinct_ips(spark: SparkSession, decoy_landing: str, cowrie_landing: str, work: str) -> DataFrame:
    """Keep the events of each ``(route, address)`` pair; counts of addresses per route come from them."""
    _follow_addresses(spark, decoy_landing, cowrie_landing, work)
    return _addresses(spark, work).groupBy("route").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.count("ip").alias("distinct_non_null")
    )


def stream_enrich_ips(spark: SparkSession, decoy_landing: str, cowrie_landing: str, cache: DataFrame,
                      lookup: Lookup, work: str) -> DataFrame:
    """Look up each new invalid address once across batches; write the cache per batch."""
    answers, answer = f"{work}/answers", "ip string, entry string, batch_id string"

    def current_cache() -> DataFrame:
        return enrich.upsert_ip_info(cache, _read_or_empty(spark, answers, answer))

    def look_up(rows: DataFrame, batch: str) -> None:
        earlier = _read_or_empty(spark, answers, answer).filter(F.col("batch_id") != batch)
        needed = enrich.ips_needing_lookup(rows.filter("events > 0"), cache).join(earlier.select("ip"), "ip", "left_anti")
        _write_batch(enrich.fetch_ip_info(needed, lookup), answers, batch)
        _write_batch(current_cache(), f"{work}/cache", batch)

    _follow_addresses(spark, decoy_landing, cowrie_landing, work, look_up)
    records = enrich.entry_columns(current_cache(), ["city", "org"])
    ips = _addresses(spark, work).filter("ip is not null")
    return ips.join(records, "ip", "left").select("route", "ip", "country", "status", "city", "org")


def stream_payload_scan(spark: SparkSession, landing: str, store: DataFrame, lookup: Lookup, work: str) -> DataFrame:
    """Hash landing uploads per batch, look each new digest up once, keep the results store current."""
    reports_dir, results_dir, store_dir = f"{work}/reports", f"{work}/results", f"{work}/store"
    results, reports = "path string, digest string, report string, batch_id int", "digest string, report string, batch_id int"
    start = store.select("path", "report")

    def merged(upto: int | None = None) -> DataFrame:
        r = read_or_none(spark, results_dir, results)
        if r is None:
            return start.withColumn("updated", F.lit(False))
        if upto is not None:
            r = r.filter(F.col("batch_id") <= upto)
        latest = r.groupBy("path").agg(F.max_by(F.struct("digest", "report"), "batch_id").alias("r")).select(
            "path", "r.report"
        )
        return payloads.upsert_scan_results(start, latest)

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = payloads.read_payload_files(batch)
        hashes = payloads.hash_payloads(files, ["sha256"])
        known = read_or_none(spark, reports_dir, reports)
        digests = hashes.select("digest").distinct()
        if known is not None:
            digests = digests.join(known.filter(F.col("batch_id") != batch_id).select("digest"), "digest", "left_anti")
        _write_batch(payloads.fetch_hash_reports(digests, lookup), reports_dir, batch_id)
        all_reports = _read_or_empty(spark, reports_dir, reports).select("digest", "report")
        _write_batch(hashes.join(all_reports, "digest", "left").select("path", "digest", "report"), results_dir, batch_id)
        _write_batch(merged(batch_id), store_dir, batch_id)

    stream = spark.readStream.schema(PAYLOAD_FILES).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(landing)
    _run(stream, handle, f"{work}/checkpoint")
    r = _read_or_empty(spark, results_dir, results)
    digests = r.groupBy("path").agg(F.max_by("digest", "batch_id").alias("digest"))
    return merged().join(digests, "path", "left").select(
        "path", "digest", "report", payloads.malicious_count(F.col("report")).alias("malicious"), "updated"
    )


_ASSEMBLED = "conn_id string, n long, command string"
_STATE = "next_seq long, n long, pending string, buffered string"


def _assemble(key, batches, state):
    """Per connection: buffer chunks until they are in seq order, emit each finished command."""
    conn = key[0]
    if state.exists:
        next_seq, n, pending_hex, buffered_json = state.get
        pending = bytearray.fromhex(pending_hex)
        buffered = {int(k): bytes.fromhex(v) for k, v in json.loads(buffered_json).items()}
    else:
        next_seq, n, pending, buffered = 0, 0, bytearray(), {}
    for pdf in batches:
        for s, c in zip(pdf["seq"], pdf["chunk"]):
            s = int(s)
            if s >= next_seq and s not in buffered:
                buffered[s] = bytes(c)
    out = []
    while next_seq in buffered:
        *ends, rest = buffered.pop(next_seq).split(b"\r")
        next_seq += 1
        for end in ends:
            out.append((conn, n, (pending + end + b"\r").decode("utf-8", "replace").strip()))
            n += 1
            pending.clear()
        pending += rest
    state.update((next_seq, n, pending.hex(), json.dumps({str(k): v.hex() for k, v in buffered.items()})))
    yield pd.DataFrame(out, columns=["conn_id", "n", "command"])


def stream_assemble_commands(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Assemble commands per connection as chunks arrive, in any order, copies included."""
    chunks = spark.readStream.schema(SHELL_CHUNKS).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(landing)
    assembled = chunks.select("conn_id", "seq", "chunk").groupBy("conn_id").applyInPandasWithState(
        _assemble, _ASSEMBLED, _STATE, "append", GroupStateTimeout.NoTimeout
    )
    out = f"{work}/commands"
    q = (
        assembled.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{work}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(_ASSEMBLED).parquet(out).withColumn("class", command_class(F.col("command")))
