"""Password exports among the uploaded files."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A field of a comma-separated record with what ends it; a quoted one may hold commas, line feeds and doubled quotes.
FIELD = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!")((?:(?!\r?\n)[^,])*))(,|\r?\n|\Z)')


def records(text: str) -> Iterator[list[str] | None]:
    """The records of a CSV text in turn; None for one whose quoting is broken, up to the end of its line."""
    at = 0
    while at < len(text):
        start, fields, end = at, [], ","
        while end == ",":
            found = FIELD.match(text, at)
            if not found:
                break
            quoted, plain, end = found.groups()
            fields.append(plain if quoted is None else quoted.replace('""', '"'))
            at = found.end()
        if found:
            yield fields
        else:
            at = text.find("\n", start) + 1 or len(text)
            yield None


def exported_credentials(text: str) -> Iterator[tuple[str, str, str]]:
    """Username, password and website of each record, if the text begins with a record naming the first two."""
    rows = records(text.removeprefix("\ufeff"))
    names = [n.lower() for n in next(rows, None) or []]
    if "username" in names and "password" in names:
        user, password = names.index("username"), names.index("password")
        site = names.index("website") if "website" in names else None
        for row in rows:
            if row and len(row) == len(names):
                yield row[user], row[password], "" if site is None else row[site]


def imported_passwords(files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each username and password in the exports among ``files``, with its files, websites and login ``attempts``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                found = list(exported_credentials(content.as_buffer().to_pybytes().decode("utf-8", "replace")))
                columns = [pa.array(c, pa.string()) for c in zip(*found)] or [pa.array([], pa.string())] * 3
                yield pa.record_batch([pa.array([path] * len(found), pa.string()), *columns], ["path", "username", "password", "website"])

    pair = ["username", "password"]
    found = files.select("path", "content").mapInArrow(read, "path string, username string, password string, website string")
    pairs = found.groupBy(*pair).agg(
        F.count_distinct("path").alias("files"),
        F.array_sort(F.collect_set(F.when(F.col("website") != "", F.col("website")))).alias("websites"),
    )
    tried = attempts.groupBy(*pair).agg(F.count(F.lit(1)).alias("attempts"))
    return pairs.join(tried, pair, "left").fillna(0, ["attempts"])
