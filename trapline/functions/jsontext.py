"""Strict JSON-object parsing with Spark's JSON reader.

A log line counts as a JSON event only if it is exactly one JSON object:
single quotes, scalars, arrays, truncated text and trailing text after the
object are all rejected.  The text is parsed as the first of two elements of an
array.  The second holds a hash of the text, so it is found in its place only
if the text is one whole value: a ``]`` or ``,`` after the object moves or hides it.

Duplicate keys keep the last value, as Python's ``json`` module does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


_END = "end of text"


def _only_element(text: Column, element: str, end: Callable[[Column], Column]) -> Column:
    """An array with the text parsed as ``element``, which is null unless the text is exactly one object."""
    mark = F.xxhash64(text).cast("string")
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), mark, F.lit('"}]')), f"array<{element}>", _STRICT)
    # The lambda names the parsed text, so it is parsed once.
    return F.transform(F.array(both), lambda a: F.when((F.size(a) == 2) & (end(a[1]) == mark), a[0]))


def object_fields_array(text: Column) -> Column:
    """An array of one map, which is null unless the text is exactly one object."""
    return _only_element(text, "map<string,string>", lambda m: m[_END])


def last_wins(m: Column) -> Column:
    """Drop earlier entries of repeated keys, keeping the last, as Python's ``json`` does.

    The JSON reader keeps every entry of a repeated key and lookups find the
    first, so maps with repeats are rebuilt; maps without repeats pass as they are.
    """
    keys = F.map_keys(m)
    n = F.size(keys)
    entries = F.map_entries(m)
    last_only = F.filter(
        entries,
        lambda e, i: (n - F.array_position(F.reverse(keys), e["key"])) == i,
    )
    return F.when(F.size(F.array_distinct(keys)) == n, m).otherwise(F.map_from_entries(last_only))


def single(arr: Column) -> Column:
    """The only element of an array of one (a map, repeated keys resolved), else null."""
    return F.when(F.size(arr) == 1, last_wins(arr.getItem(0)))


def object_fields(text: Column) -> Column:
    """``map<string,string>`` of a text that is exactly one JSON object, else null.

    Strings map to their value, JSON null to null (the key is kept), numbers and
    booleans to their JSON text, nested objects and arrays to compact JSON text.
    """
    return single(object_fields_array(text))


def object_values(text: Column) -> Column:
    """``map<string,variant>`` of a text that is exactly one JSON object, else null.

    Used where the JSON type of a value matters (integer versus string).
    """
    return single(object_values_array(text))


def object_values_array(text: Column) -> Column:
    return _only_element(text, "map<string,variant>", lambda m: F.try_variant_get(m[_END], "$", "string"))


def keyed_values(text: Column, keys: Iterable[str]) -> Column:
    """The values of some keys as a struct of variants, null unless the text is exactly one object.

    Other keys are not parsed, so whatever they hold does no harm.
    """
    columns = ",".join(f"`{k}`: variant" for k in keys)
    return _only_element(text, f"struct<{columns}, `{_END}`: string>", lambda s: s[_END])[0]


def variant_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def string_value(values: Column, key: str) -> Column:
    """The value under ``key`` when it is a JSON string, else null."""
    v = values.getItem(key)
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def integer_value(values: Column, key: str) -> Column:
    """The value under ``key`` when it is a JSON integer that fits in 64 bits, else null."""
    v = values.getItem(key)
    return F.when(F.schema_of_variant(v) == "BIGINT", v.cast("bigint"))
