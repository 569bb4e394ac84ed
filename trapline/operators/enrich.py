"""Cached IP enrichment: the stored cache, lookups of missing addresses, upserts.

The cache holds one JSON object per address.  An entry is valid unless it is
a rate-limit record (integer ``status`` 429); ``{}`` (a failed lookup) and
entries without a country are valid.  Only addresses that are absent or
rate-limited are looked up, each once, and the answers are merged into a new
cache snapshot: a new record replaces the old one whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trapline.functions import jsontext
from trapline.operators.lookup import Lookup
from trapline.sources.logs import once

RATE_LIMITED = 429
# Key dropped from service answers before caching.
DROPPED_ANSWER_KEY = "readme"


def _typed(entry: DataFrame, keys: Iterable[str], text_col: str = "entry") -> DataFrame:
    """Add ``_values`` with the values of ``keys`` alone, so nothing else in an entry can spoil them."""
    return entry.select("*", once(jsontext.keyed_values(F.col(text_col), keys), "_values"))


def entry_columns(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Add ``country`` (string value) and ``status`` (integer value) read from ``entry``."""
    extra = extra or []
    v = F.col("_values")
    return _typed(df, ["country", "status", *extra]).withColumns(
        {
            "country": jsontext.string_value(v, "country"),
            "status": jsontext.integer_value(v, "status"),
            **{k: jsontext.string_value(v, k) for k in extra},
        }
    ).drop("_values")


def read_keyed_json(cache: DataFrame) -> DataFrame:
    """The cache as a dimension: ``ip, country, status, n_keys, info``."""
    t = entry_columns(cache).select("*", once(jsontext.object_fields_array(F.col("entry")), "_fields"))
    info = jsontext.single(F.col("_fields"))
    return t.select("ip", "country", "status", F.size(info).cast("int").alias("n_keys"), info.alias("info"))


def scalar_equals(values: Column, key: str, value) -> Column:
    """Top-level ``key`` equals the JSON scalar ``value`` with the same JSON type.

    ``None`` matches an absent key or a JSON null.
    """
    v = values.getItem(key)
    t = F.schema_of_variant(v)
    if value is None:
        return v.isNull() | (t == "VOID")
    if isinstance(value, bool):
        return (t == "BOOLEAN") & (v.cast("boolean") == F.lit(value))
    if isinstance(value, int):
        return (t == "BIGINT") & (v.cast("bigint") == F.lit(value))
    if isinstance(value, float):
        return (t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL")) & (v.cast("double") == F.lit(value))
    return (t == "STRING") & (v.cast("string") == F.lit(str(value)))


def ips_by_attribute(cache: DataFrame, key: str = "status", value=RATE_LIMITED) -> DataFrame:
    t = _typed(cache, [key])
    return t.filter(F.col("_values").isNotNull() & scalar_equals(F.col("_values"), key, value)).select("ip")


def valid_cache(cache: DataFrame) -> DataFrame:
    """Cache rows that count as valid: not a rate-limit record."""
    t = entry_columns(cache)
    return t.filter(~F.col("status").eqNullSafe(RATE_LIMITED)).select("ip", "entry")


def ips_needing_lookup(addresses: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct non-null ``ip`` values without a valid cache entry."""
    ips = addresses.select("ip").filter(F.col("ip").isNotNull()).distinct()
    return ips.join(valid_cache(cache).select("ip"), "ip", "left_anti")


@F.pandas_udf(StringType())
def _without_dropped_key(bodies: pd.Series) -> pd.Series:
    """JSON objects without ``DROPPED_ANSWER_KEY``, whatever their other values hold."""

    def rest(body: str) -> str:
        return json.dumps({k: v for k, v in json.loads(body).items() if k != DROPPED_ANSWER_KEY}, ensure_ascii=False, separators=(",", ":"))

    return bodies.map(rest, na_action="ignore")


def answer_entry(answers: DataFrame) -> DataFrame:
    """Cache entry text for service answers ``(ip, http_status, body)``.

    200 with a JSON object body gives that object without the dropped key;
    429 gives ``{"status": 429}``; anything else gives ``{}``.
    """
    found = (F.col("http_status") == 200) & F.col("_object").isNotNull()
    parsed = answers.select("*", once(jsontext.object_fields_array(F.col("body")), "_fields")).withColumn("_object", F.get("_fields", F.lit(0)))
    entry = F.when(F.col("http_status") == RATE_LIMITED, F.lit('{"status": 429}')).otherwise(F.lit("{}"))
    return parsed.select("ip", F.coalesce(_without_dropped_key(F.when(found, F.col("body"))), entry).alias("entry"))


def fetch_ip_info(needed: DataFrame, lookup: Lookup) -> DataFrame:
    """``(ip, entry)`` for each needed address, looked up once; no answer gives ``{}``."""
    keys = needed.select(F.col("ip").alias("key")).distinct()
    answered = lookup(keys).withColumnRenamed("key", "ip")
    entries = answer_entry(answered)
    return keys.withColumnRenamed("key", "ip").join(entries, "ip", "left").select(
        "ip", F.coalesce(F.col("entry"), F.lit("{}")).alias("entry")
    )


def upsert_ip_info(cache: DataFrame, new: DataFrame) -> DataFrame:
    """Cache rows with new records replacing old ones whole: ``(ip, entry)``."""
    n = new.select("ip", "entry")
    kept = cache.select("ip", "entry").join(n.select("ip"), "ip", "left_anti")
    return kept.unionByName(n)
