"""Shell activity on the SSH decoys: command classes, keystroke assembly, policy audit."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trapline.functions import text
from trapline.functions.commands import command_class
from trapline.operators.events import event_ts

# Credentials the SSH decoy accepts, and the only channel kind it opens.
ACCEPTED_CREDENTIALS = (("user", "password123"),)
ACCEPTED_CHANNEL_KIND = "session"

CR = "\r"
# Chunks per block when numbering commands: prefix sums run per block and per
# connection over blocks, so no task holds a whole connection.
BLOCK = 4096


def classify_commands(ssh: DataFrame) -> DataFrame:
    """Per class: number of commands and of distinct stripped texts."""
    cmd = ssh.filter(F.col("event_type") == "command").select(
        text.strip(F.col("fields").getItem("command")).alias("c")
    ).filter(F.col("c").isNotNull())
    return cmd.withColumn("class", command_class(F.col("c"))).groupBy("class").agg(
        F.count(F.lit(1)).alias("count"), F.count_distinct("c").alias("distinct")
    )


def credentials_pass(username: Column, password: Column, accepted=ACCEPTED_CREDENTIALS) -> Column:
    """Whether the decoy accepts a username and password; null is never accepted."""
    passes = [F.coalesce((username == F.lit(u)) & (password == F.lit(p)), F.lit(False)) for u, p in accepted]
    return reduce(or_, passes, F.lit(False))


def ssh_request_outcomes(ssh: DataFrame, accepted=ACCEPTED_CREDENTIALS, kind: str = ACCEPTED_CHANNEL_KIND) -> DataFrame:
    """Whether the decoy's policy allows each logged auth or channel request."""
    f = F.col("fields")
    u, p, k = f.getItem("username"), f.getItem("password"), f.getItem("kind")
    allowed = (
        F.when(F.col("event_type") == "check_auth_password", credentials_pass(u, p, accepted))
        .otherwise(F.coalesce(k == F.lit(kind), F.lit(False)))
    )
    return ssh.filter(F.col("event_type").isin("check_auth_password", "check_channel_request")).select(
        "file_path", "line_no", "client_ip", "event_type", allowed.alias("allowed")
    )


def chunk_segments(chunks: DataFrame) -> DataFrame:
    """Split each chunk at carriage returns into byte segments with their command number.

    ``n`` is the number of carriage returns before the segment in the
    connection, i.e. the index of the command the segment belongs to.  Bytes
    pass through ISO-8859-1 text, which maps every byte to one character and
    back, so splitting never breaks a multi-byte character.
    """
    once = chunks.groupBy("conn_id", "seq").agg(F.any_value("chunk").alias("chunk"), F.min("received_at").alias("received_at"))
    c = once.select(
        "conn_id", "seq", "received_at", F.split(F.decode("chunk", "ISO-8859-1"), CR, -1).alias("parts")
    ).withColumn("crs", F.size("parts") - 1).withColumn("block", F.floor(F.col("seq") / BLOCK))
    per_block = c.groupBy("conn_id", "block").agg(F.sum("crs").alias("block_crs"))
    earlier_blocks = Window.partitionBy("conn_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.withColumn("block_start", F.coalesce(F.sum("block_crs").over(earlier_blocks), F.lit(0)))
    in_block = Window.partitionBy("conn_id", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("before", F.coalesce(F.sum("crs").over(in_block), F.lit(0)))
    c = c.join(offsets.select("conn_id", "block", "block_start"), ["conn_id", "block"])
    seg = c.select(
        "conn_id", "seq", "received_at", (F.col("block_start") + F.col("before")).alias("base"), "crs",
        F.posexplode("parts").alias("k", "part"),
    )
    return seg.select(
        "conn_id", "seq", "received_at", "k", "part", (F.col("base") + F.col("k")).cast("bigint").alias("n"),
        (F.col("k") < F.col("crs")).alias("closed"),
    )


def _joined(segments: DataFrame) -> DataFrame:
    grouped = segments.groupBy("conn_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("seq", "k", "part"))).alias("_p"), F.max("closed").alias("closed"),
        F.max(F.when(F.col("closed"), F.col("received_at"))).alias("at"),
    )
    raw = F.array_join(F.transform("_p", lambda x: x["part"]), "")
    return grouped.withColumn("_bytes", F.encode(raw, "ISO-8859-1")).drop("_p")


def timed_commands(chunks: DataFrame) -> DataFrame:
    """``conn_id, n, command, at`` for each complete command; ``at`` is when the return that ends it arrived first."""
    done = _joined(chunk_segments(chunks)).filter("closed")
    return done.select("conn_id", "n", text.strip(text.decode_utf8(F.col("_bytes"))).alias("command"), "at")


def assemble_commands(chunks: DataFrame) -> DataFrame:
    """One row per complete command: ``conn_id, n, command, class``."""
    return timed_commands(chunks).drop("at").withColumn("class", command_class(F.col("command")))


def pending_tails(chunks: DataFrame) -> DataFrame:
    """Per connection, the unfinished bytes after its last carriage return (if any)."""
    open_ = _joined(chunk_segments(chunks)).filter(~F.col("closed") & (F.octet_length("_bytes") > 0))
    return open_.select("conn_id", F.col("n").alias("next_n"), F.col("_bytes").alias("pending"))


def command_inputs(ssh: DataFrame, cowrie: DataFrame) -> DataFrame:
    """``(route, ip, value)`` of SSH command events and Cowrie input events."""
    s = ssh.filter(F.col("event_type") == "command").select(
        F.lit("ssh").alias("route"), F.col("client_ip").alias("ip"), F.col("fields").getItem("command").alias("value")
    )
    c = cowrie.filter(F.col("eventid") == "cowrie.command.input").select(
        F.lit("cowrie").alias("route"), F.col("src_ip").alias("ip"), F.col("input").alias("value")
    )
    return s.unionByName(c).filter(F.col("value").isNotNull())


def command_frequency(inputs: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` inputs per route with share of the route's top-``n`` total and distinct senders."""
    counts = inputs.groupBy("route", "value").agg(
        F.count(F.lit(1)).alias("count"), F.count_distinct("ip").alias("ips")
    )
    w = Window.partitionBy("route").orderBy(F.col("count").desc(), F.col("value").asc())
    top = counts.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= n)
    pct = F.col("count") * 100.0 / F.sum("count").over(Window.partitionBy("route"))
    return top.select("route", "value", "count", "rank", pct.alias("percentage"), "ips")


def connection_addresses(conn_events: DataFrame) -> DataFrame:
    """``conn_id, client_ip``: the first address that a connection's events name, for those that name one."""
    return conn_events.filter("client_ip is not null").groupBy("conn_id").agg(F.min_by("client_ip", "event_no").alias("client_ip"))


def session_timeline(conn_events: DataFrame, chunks: DataFrame) -> DataFrame:
    """What happened on each SSH connection: password attempts, then typed commands, then the close.

    Steps are numbered from 0 within a connection.  Late keystrokes can give a
    command a later time than the step after it.
    """
    events = conn_events.dropDuplicates(["conn_id", "event_no"])
    nothing = F.lit(None).cast("string")
    auth = events.filter(F.col("event_type") == "check_auth_password").select(
        "conn_id", F.lit(0).alias("part"), F.col("event_no").alias("n"), F.lit("auth").alias("kind"), F.col("event_time").alias("at"),
        "username", "password", credentials_pass(F.col("username"), F.col("password")).alias("allowed"), nothing.alias("command"),
    )
    typed = timed_commands(chunks).select(
        "conn_id", F.lit(1), "n", F.lit("command"), "at", nothing, nothing, F.lit(None).cast("boolean"), "command"
    )
    close = events.filter(F.col("event_type") == "connection_closed").select(
        "conn_id", F.lit(2), "event_no", F.lit("close"), "event_time", nothing, nothing, F.lit(None).cast("boolean"), nothing
    )
    order = Window.partitionBy("conn_id").orderBy("part", "n")
    steps = auth.union(typed).union(close).withColumn("step", F.row_number().over(order).cast("long") - 1)
    return steps.join(connection_addresses(events), "conn_id", "left").select(
        "conn_id", "step", "kind", "at", "client_ip", "username", "password", "allowed", "command"
    )


def command_playbooks(conn_events: DataFrame, chunks: DataFrame) -> DataFrame:
    """The exact sequences of commands that connections typed, and how many connections and addresses used each.

    ``playbook`` has the commands of a connection in order, joined by carriage returns.
    """
    typed = assemble_commands(chunks).groupBy("conn_id").agg(F.array_sort(F.collect_list(F.struct("n", "command"))).alias("typed"))
    playbooks = typed.select("conn_id", F.array_join("typed.command", CR).alias("playbook"), F.size("typed").cast("long").alias("commands"))
    seen = chunks.groupBy("conn_id").agg(F.min("received_at").alias("seen"))
    known = playbooks.join(seen, "conn_id").join(connection_addresses(conn_events), "conn_id", "left")
    return known.groupBy("playbook", "commands").agg(
        F.count(F.lit(1)).alias("connections"), F.count_distinct("client_ip").alias("ips"), F.min("seen").alias("first_seen")
    )


#: A web or FTP address up to the next white space, quote or shell operator.
URL = rf"(?i)(?:https?|ftp)://[^{text.WHITESPACE}'\"`;|&<>()]+"


def download_sources(ssh: DataFrame, cowrie: DataFrame) -> DataFrame:
    """Every URL in the logged shell commands, with its host, its commands and senders, and when it was seen."""
    sent = ssh.filter(F.col("event_type").isin("command", "check_channel_exec_request")).select(
        F.col("client_ip").alias("ip"), event_ts(F.col("timestamp")).alias("ts"), F.col("fields").getItem("command").alias("command")
    )
    typed = cowrie.filter(F.col("eventid") == "cowrie.command.input").select("src_ip", "ts", "input")
    urls = F.array_distinct(F.regexp_extract_all("command", F.lit(URL), F.lit(0)))
    found = sent.union(typed).select("ip", "ts", F.explode(urls).alias("url"))
    return found.groupBy("url").agg(
        F.lower(F.regexp_extract("url", "://([^/:?#]*)", 1)).alias("host"),
        F.count(F.lit(1)).alias("commands"),
        F.count_distinct("ip").alias("ips"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def typing_profiles(conn_events: DataFrame, chunks: DataFrame) -> DataFrame:
    """How the input of each shell connection was typed, to tell people from scripts.

    ``typed`` counts single keys, ``pasted`` the bytes that came in longer pieces and
    ``corrections`` the deleted characters.  ``pause`` is the median time between
    pieces in seconds and ``jitter`` the median distance from it.
    """
    size = F.octet_length("chunk")
    once = chunks.groupBy("conn_id", "seq").agg(F.min_by("chunk", "received_at").alias("chunk"), F.min("received_at").alias("at"))
    kept = F.translate(F.decode("chunk", "ISO-8859-1"), "\x7f\x08", "")
    deleted = size - F.length(kept)
    micros = F.unix_micros(F.col("at").cast("timestamp"))
    gap = (micros - F.lag(micros).over(Window.partitionBy("conn_id").orderBy("seq"))) / 1e6
    pieces = once.select("conn_id", size.alias("size"), deleted.alias("deleted"), gap.alias("gap"))
    sums = pieces.groupBy("conn_id").agg(
        F.count_if(F.col("size") == 1).alias("typed"),
        F.coalesce(F.sum(F.when(F.col("size") > 1, F.col("size"))), F.lit(0)).cast("long").alias("pasted"),
        F.sum("deleted").cast("long").alias("corrections"),
        F.percentile("gap", F.lit(0.5)).alias("pause"),
    )
    jitter = pieces.join(sums.select("conn_id", "pause"), "conn_id").groupBy("conn_id").agg(
        F.percentile(F.abs(F.col("gap") - F.col("pause")), F.lit(0.5)).alias("jitter")
    )
    known = sums.join(jitter, "conn_id").join(connection_addresses(conn_events), "conn_id", "left")
    return known.select("conn_id", "client_ip", "typed", "pasted", "corrections", "pause", "jitter")
