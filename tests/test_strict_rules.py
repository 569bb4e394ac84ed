"""Odd lines, late files, long commands and exact exports.  All lines are made up for the test."""

import datetime

from pyspark.sql import functions as F

from tests.test_parsing import lines_df
from trapline.operators import normalize
from trapline.operators.events import access_events, json_events
from trapline.plans import exports
from trapline.plans.ingest import PLACE, gathered, ingest_lines, with_location
from trapline.sources import cowrie, logs
from trapline.sources.logs import latest_copies
from trapline.streaming import jobs


def test_only_whole_objects_are_events(spark):
    good = ['{"a": 1}', ' {"a": {"x": 1, "x": 2}, "port": 22}\t', '{"a": 1, "a": 2}', "{}"]
    bad = ['{"a": 1}] trailing text', '{"a": 1}]', '{"a": 1},{"b": 2}', '{"a": 1}, ', '{"a": 1} {"b": 2}', "[1]", "1", '"a"', "null", '{"a": 1', '{"a": 1}}']
    df = lines_df(spark, good + bad)
    assert sorted(r.line_no for r in logs.read_mixed_log(df).collect()) == [1, 2, 3, 4]
    assert {r.value for r in logs.mixed_log_rejects(df).collect()} == set(bad)
    assert sorted(r.line_no for r in cowrie.parse_cowrie(df).collect()) == [1, 2, 3, 4]


def test_repeated_nested_keys_lose_no_numbers(spark):
    lines = ['{"port": 22, "size": "7", "item": {"x": 1, "x": 2}}', '{"port": 1.5, "size": 9, "port": 23}']
    rows = json_events(logs.classify_lines(lines_df(spark, lines))).orderBy("line_no").collect()
    assert [(r.port, r.size) for r in rows] == [(22, None), (23, 9)]
    row = cowrie.parse_cowrie(lines_df(spark, ['{"eventid": "e", "session": 5, "x": {"y": 1, "y": 1}}'])).first()
    assert (row.eventid, row.session) == ("e", None)


def test_times_that_are_no_times_stay_text(spark):
    stamps = ["2026-03-02 10:20:30.123", "2026-03-02", "12:30", ""]
    j = logs.classify_lines(lines_df(spark, [f'{{"timestamp": "{t}"}}' for t in stamps]))
    assert [r.timestamp for r in normalize.normalize_ssh_events(j).orderBy("line_no").collect()] == stamps
    stamps = ["2026-03-02T10:20:30.123456Z", "2026-03-02T10:20:30+00:00", "12:30", "2026-03-02"]
    rows = cowrie.parse_cowrie(lines_df(spark, [f'{{"timestamp": "{t}"}}' for t in stamps])).orderBy("line_no").collect()
    assert [r.ts is not None for r in rows] == [True, True, False, False]


def test_methods_need_a_path(spark):
    messages = ['"GET /x HTTP/1.1" 200 -', "code 400, message Bad request", '"POST / HTTP/1.1" 302 -']
    df = lines_df(spark, [f"192.0.2.1 - - [01/Jan/2024 00:00:07] {m}" for m in messages])
    assert [r.method for r in access_events(logs.classify_lines(df)).orderBy("line_no").collect()] == ["GET", None, "POST"]


def test_exports_come_back_exactly(spark, tmp_path):
    values = [None, "", '""', " a ", 'x,"y"\nz', "\\", '\\"', "\r\n", "NULL", "\\N", "#"]
    df = spark.createDataFrame(list(enumerate(values)), "i int, value string")
    exports.write_csv(df, str(tmp_path / "out"))
    assert {r.i: r.value for r in exports.read_csv(spark, str(tmp_path / "out"), df.schema).collect()} == dict(enumerate(values))


def test_late_files_and_reruns(spark, tmp_path):
    day = lambda d, values: lines_df(spark, values).withColumn("file_path", F.lit(f"007/hp-ssh.log.2024-01-{d}"))
    late, first = day("01", ['{"a": 1}', "no event"]), day("02", ['{"a": 2}', "no event", '{"a": 3}'])
    store = str(tmp_path / "store")
    ingest_lines(first, store)
    got = ingest_lines(first.union(late), store).orderBy("seq").collect()
    assert [(r.sensor, r.day, r.fields["a"]) for r in got] == [("007", datetime.date(2024, 1, d), a) for d, a in ((1, "1"), (2, "2"), (2, "3"))]
    assert len({r.seq for r in got}) == 3
    assert spark.read.parquet(f"{store}/rejects").count() == 2


def _many_lines(spark):
    value = F.when(F.col("id") % 5 == 0, "no event").otherwise('{"a": 1}')
    return spark.range(400).select(
        F.lit("s/hp-ssh.log.2024-01-01").alias("file_path"), (F.col("id") * 1024).alias("line_no"),
        F.lit(datetime.datetime(2024, 1, 2)).cast("timestamp_ntz").alias("shipped_at"), value.alias("value"),
    )


def _stored_files(store):
    return [len(list((store / kind).rglob("part-*.parquet"))) for kind in ("events", "rejects")]


def test_lines_of_a_log_file_are_stored_together(spark, tmp_path):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        assert ingest_lines(_many_lines(spark), str(tmp_path / "store")).count() == 320
    finally:
        spark.conf.unset(coalesce)
    assert _stored_files(tmp_path / "store") == [1, 1]


def test_gathered_lines_are_moved_once(spark):
    plan = latest_copies(gathered(with_location(_many_lines(spark))), PLACE)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_streamed_lines_of_a_log_file_are_stored_together(spark, tmp_path):
    _many_lines(spark).coalesce(1).write.parquet(str(tmp_path / "landing"))
    assert jobs.stream_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "work")).count() == 320
    assert _stored_files(tmp_path / "work" / "store") == [1, 1]


def test_streamed_commands_of_any_length(spark, tmp_path):
    long = "é" * 1_500_000
    data = f"ls\r{long}\rpwd\rrest".encode()
    size = 100_001  # cuts characters in two
    chunks = [("c", i, bytearray(data[i * size : (i + 1) * size])) for i in range(len(data) // size + 1)]
    df = spark.createDataFrame(chunks[::-1], "conn_id string, seq long, chunk binary")
    df.repartition(3).write.parquet(str(tmp_path / "landing"))
    got = jobs.stream_assemble_commands(spark, str(tmp_path / "landing"), str(tmp_path / "work")).orderBy("n").collect()
    assert [r.command for r in got] == ["ls", long, "pwd"]
