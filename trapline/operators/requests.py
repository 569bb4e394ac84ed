"""HTTP requests to the decoy site, put together from the lines they left in the log."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Events of these types, and those that start with ``access_``, are the first of their request.
FIRST_TYPES = ("item_editing", "item_delete", "search")
#: Method, target and status of a request in an access line.
REQUEST = r'(?s)^"(\S+) (.*) HTTP/[^\s"]+" (\d{3})(?: .*)?$'
#: Requests that are handed back to Spark together; most clients make few of a kind.
TOGETHER = 10_000
KEY = ["file_path", "client_ip", "method", "path"]
SCHEMA = "file_path string, line_no long, client_ip string, method string, path string, event_types array<string>, status int"


def _requests(rows: Iterator[tuple]) -> Iterator[list]:
    """The requests of one client, method and path from its events in order."""
    open_: list[list] = []
    for line_no, status, first, event_type in rows:
        access = status >= 0
        if first or not open_:
            open_.append([line_no, [], None])
        if not access:
            open_[-1][1].append(event_type)
        else:
            done = open_.pop()
            done[2] = status
            yield done
    yield from open_


def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The requests of events that are sorted by ``KEY`` and line."""
    columns = [*KEY, "line_no", "status", "first", "event_type"]
    rows = (r for batch in batches for r in batch[columns].itertuples(index=False, name=None))
    found = (
        (file, line, ip, method, path, types, status)
        for (file, ip, method, path), group in groupby(rows, lambda r: r[:4])
        for line, types, status in _requests(r[4:] for r in group)
    )
    while some := list(islice(found, TOGETHER)):
        out = pd.DataFrame(some, columns=["file_path", "line_no", "client_ip", "method", "path", "event_types", "status"])
        yield out.astype({"status": "Int32"})


def web_requests(web: DataFrame) -> DataFrame:
    """One row for each request: its first line, the types of its JSON events, and the status of its access line.

    Events of one file, address, method and path belong together.  The first event of a
    request opens it, others join the latest one open, and an access line closes it.
    An event that lacks one of the four is a request of its own.
    """
    f, access = F.col("fields"), F.col("source") == "access"
    message = f.getItem("message")
    part = lambda i: F.when(message.rlike(REQUEST), F.regexp_extract(message, REQUEST, i))
    event_type = F.col("event_type")
    events = web.select(
        "file_path", "line_no", "client_ip",
        F.when(access, part(1)).otherwise(f.getItem("request_method")).alias("method"),
        F.when(access, F.substring_index(part(2), "?", 1)).otherwise(f.getItem("request_path")).alias("path"),
        F.when(access, part(3).cast("int")).alias("status"),
        access.alias("access"), "event_type",
        F.coalesce(~access & (event_type.isin(*FIRST_TYPES) | event_type.startswith("access_")), F.lit(False)).alias("first"),
    )
    whole = F.col("file_path").isNotNull() & F.col("client_ip").isNotNull() & F.col("method").isNotNull() & F.col("path").isNotNull()
    types = F.when(F.col("access"), F.array().cast("array<string>")).otherwise(F.array("event_type"))
    single = events.filter(~whole).select("file_path", "line_no", "client_ip", "method", "path", types.alias("event_types"), "status")

    together = events.filter(whole).withColumn("status", F.when(F.col("access"), F.col("status")).otherwise(-1))
    together = together.repartition(*KEY).sortWithinPartitions(*KEY, "line_no")
    return together.mapInPandas(joined, SCHEMA).union(single)
