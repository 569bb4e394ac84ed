"""Preparing events for publication: pseudonyms for visitors' addresses, no account data.

A visitor is an address that some event names as its client.  It gets one keyed
hash as its pseudonym, wherever it occurs: in paths, messages, commands and nested
values too.  Texts also hold look-alikes, such as version numbers, so what looks
like an address is joined to the visitors.  An event's own client needs no join.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapline.operators.routing import is_web
from trapline.session import stored

#: What the decoy site logs about its accounts; ``id`` holds a password there.
ACCOUNT_FIELDS = ("email", "username", "password", "confirm_password", "id", "item", "search_results")

_HEX = "[0-9A-Fa-f]"
_GROUP = _HEX + "{1,4}"
_QUAD = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
_IPV6 = (
    f"(?:(?:{_GROUP}:){{7}}{_GROUP}|(?:{_GROUP}:){{6}}{_QUAD}"
    f"|(?:{_GROUP}(?::{_GROUP}){{0,6}})?::(?:(?:{_GROUP}:){{0,6}}(?:{_QUAD}|{_GROUP}))?)"
)
#: What has to hold before and after an address, so that the text does not continue it.
_QUAD_ENDS = (r"(?<![0-9])(?<![0-9]\.)", r"(?![0-9])(?!\.[0-9])")
_IPV6_ENDS = (f"(?<!{_HEX})(?<!{_HEX}:)", f"(?!{_HEX})(?!:{_HEX})")


def _address(text: Column) -> Column:
    """The text in lower case if it is a dotted quad or an IPv6 address, else null."""
    groups = F.size(F.array_remove(F.split(text, ":"), ""))
    ipv6 = text.rlike(rf"\A{_IPV6}\z") & (groups <= F.when(text.contains("::"), 7).otherwise(8))
    return F.when(text.rlike(rf"\A{_QUAD}\z") | ipv6, F.lower(text))


def _look_alikes(text: Column) -> Column:
    """Everything in the text that has the form of an address, overlapping parts included."""
    # Matches are empty and what follows them is captured, so the next may start inside.
    found = lambda form, ends, mark: F.when(
        text.contains(mark), F.regexp_extract_all(text, F.lit(f"{ends[0]}(?=({form}){ends[1]})"), F.lit(1))
    ).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.transform(F.concat(found(_QUAD, _QUAD_ENDS, "."), found(_IPV6, _IPV6_ENDS, ":")), F.lower))


def pseudonym(address: Column, secret: str) -> Column:
    """``visitor-<hash>-<4 or 6>``: the HMAC-SHA256 of the address, cut to 128 bits, and its family."""
    key = secret.encode()
    key = (sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(address, "UTF-8")), 256))), 256)
    # The last digit also keeps the text behind a replaced address from counting as a new one.
    return F.concat(F.lit("visitor-"), F.left(digest, F.lit(32)), F.when(address.contains(":"), "-6").otherwise("-4"))


def _replaced(text: Column, visitors: Column) -> Column:
    """The text with the pseudonyms of ``visitors`` (``address, name``, longest first) in place of their addresses."""

    def replace(text: Column, v: Column) -> Column:
        ipv6, address = v["address"].contains(":"), F.replace(v["address"], F.lit("."), F.lit(r"\."))
        whole = lambda flags, ends: F.concat(F.lit(flags + ends[0]), address, F.lit(ends[1]))
        pattern = F.when(ipv6, whole("(?i)", _IPV6_ENDS)).otherwise(whole("", _QUAD_ENDS))
        return F.when(F.contains(F.lower(text), v["address"]), F.regexp_replace(text, pattern, v["name"])).otherwise(text)

    return F.aggregate(visitors, text, replace)


def shareable_events(events: DataFrame, secret: str) -> DataFrame:
    """``file_path, line_no, client_ip, event_type, timestamp, fields`` of every event, fit to be published.

    The same secret gives the same pseudonyms in every run.  Addresses that are no
    visitor's stay, and so do clients that are no address.
    """
    fields = F.map_filter("fields", lambda k, _: ~(F.coalesce(is_web(), F.lit(False)) & k.isin(*ACCOUNT_FIELDS)))
    rows = events.select("file_path", "line_no", _address(F.col("client_ip")).alias("own"), fields.alias("fields"))
    others = F.array_except(_look_alikes(F.concat_ws("\n", F.map_values("fields"))), F.array("own"))
    rows = stored(rows.withColumn("others", others), "events_with_addresses")

    visitors = rows.select(F.col("own").alias("address")).filter("address is not null").distinct()
    named = rows.filter(F.size("others") > 0)
    key = ["file_path", "line_no"]
    found = named.select(*key, F.explode("others").alias("address")).join(visitors, "address").groupBy(key).agg(F.collect_set("address").alias("found"))
    none = F.array().cast("array<string>")
    rows = rows.filter(F.size("others") == 0).withColumn("found", none).unionByName(named.join(found, key, "left"))

    known = F.array_compact(F.concat(F.array("own"), F.coalesce("found", none)))
    longest_first = F.reverse(F.array_sort(F.transform(known, lambda a: F.struct(F.length(a).alias("length"), a.alias("address")))))
    known = F.transform(longest_first, lambda a: F.struct(a["address"].alias("address"), pseudonym(a["address"], secret).alias("name")))
    rows = rows.withColumn("known", known)
    rows = rows.select(*key, F.transform_values("fields", lambda _, v: _replaced(v, F.col("known"))).alias("fields"))
    return rows.select(*key, *[F.col("fields")[k].alias(k) for k in ("client_ip", "event_type", "timestamp")], "fields")
