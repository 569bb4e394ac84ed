"""Command classes and keystroke assembly."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from trapline.functions.commands import command_class
from trapline.functions.text import strip
from trapline.operators import commands

T0 = datetime.datetime(2026, 3, 2)


def test_classes(spark):
    cmds = ["  ls  ", "ls -la", "LS", "cd /tmp", "cd", "", "exit", "whoami", "pwd"]
    df = spark.createDataFrame([(c,) for c in cmds], "c string")
    got = [r.k for r in df.select(command_class(strip("c")).alias("k")).collect()]
    assert got == ["ls", "not_found", "not_found", "cd", "not_found", "not_found", "exit", "whoami", "pwd"]


def _chunks(spark, rows):
    return spark.createDataFrame(
        [(c, s, T0, b) for c, s, b in rows], "conn_id string, seq bigint, received_at timestamp_ntz, chunk binary"
    )


def test_assembly_small(spark):
    ch = _chunks(spark, [("c", 0, b"l"), ("c", 1, b"s\rpw"), ("c", 2, b"d\r"), ("c", 3, b"who"), ("c", 1, b"s\rpw")])
    got = [(r.n, r.command, r["class"]) for r in commands.assemble_commands(ch).orderBy("n").collect()]
    assert got == [(0, "ls", "ls"), (1, "pwd", "pwd")]
    tails = commands.pending_tails(ch).collect()
    assert [(t.next_n, bytes(t.pending)) for t in tails] == [(2, b"who")]


def test_assembly_multibyte_split_and_invalid(spark):
    # Made-up keystrokes for the test: an 'é' split across two chunks, then an invalid byte.
    ch = _chunks(spark, [("c", 0, b"caf\xc3"), ("c", 1, b"\xa9\r\n"), ("c", 2, b"x\xff\r")])
    got = [r.command for r in commands.assemble_commands(ch).orderBy("n").collect()]
    assert got == ["café", "x�"]


def test_assembly_matches_python(spark, small):
    raw = spark.read.parquet(os.path.join(small, "shell_chunks.parquet"))
    pdf = raw.toPandas().drop_duplicates(["conn_id", "seq"]).sort_values(["conn_id", "seq"])
    exp = set()
    for conn, g in pdf.groupby("conn_id"):
        data = b"".join(bytes(b) for b in g["chunk"])
        parts = data.split(b"\r")
        for n, p in enumerate(parts[:-1]):
            exp.add((conn, n, (p + b"\r").decode("utf-8", "replace").strip()))
    got = {(r.conn_id, r.n, r.command) for r in commands.assemble_commands(raw).collect()}
    assert got == exp
