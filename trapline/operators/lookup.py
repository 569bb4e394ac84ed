"""Remote lookups as table jobs: a supplied lookup answers a table of keys.

A lookup takes a one-column DataFrame of distinct keys named ``key`` and
returns ``(key, http_status, body)``; a key without an answer is absent.
Two kinds exist: a stored table of answers (a recorded service or a test
stand-in), joined like any table, and a Python function called from
``mapInPandas`` in batches, whose concurrency is the number of partitions.
Callers write the answers once before use, so a retried task or a second
action never calls the service again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Lookup = Callable[[DataFrame], DataFrame]

ANSWER_SCHEMA = "key string, http_status bigint, body string"


def table_lookup(answers: DataFrame, key_col: str) -> Lookup:
    """A lookup answered from a table ``(key_col, http_status, body)``."""
    a = answers.select(F.col(key_col).alias("key"), "http_status", "body")

    def run(keys: DataFrame) -> DataFrame:
        return keys.join(a, "key", "inner")

    return run


def function_lookup(fetch: Callable[[str], tuple[int, str] | None], partitions: int = 8) -> Lookup:
    """A lookup calling ``fetch(key) -> (http_status, body)`` or None on no answer.

    ``partitions`` bounds how many calls run at once across the cluster.
    """

    def batches(it: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            rows = []
            for k in pdf["key"]:
                try:
                    got = fetch(k)
                except Exception:
                    got = None
                if got is not None:
                    rows.append((k, int(got[0]), got[1]))
            yield pd.DataFrame(rows, columns=["key", "http_status", "body"])

    def run(keys: DataFrame) -> DataFrame:
        return keys.repartition(partitions).mapInPandas(batches, ANSWER_SCHEMA)

    return run
