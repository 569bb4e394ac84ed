"""CSV exports of frequency tables and drill-downs.

Values must come back byte-exact, so the writer keeps leading and trailing
spaces and doubles embedded quotes.  An empty string is written as ``""`` and
null as nothing; read with ``read_csv`` to get the values back.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
# By default the reader turns quoted empty strings into null as well; no written field is just this character.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\x01"}

_UNSAFE = re.compile(r"[^A-Za-z0-9._-]")


def path_segment(value: str) -> str:
    """Percent-encode every character that is not safe in a folder name."""
    return _UNSAFE.sub(lambda m: "".join(f"%{b:02X}" for b in m.group(0).encode("utf-8")), value)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("error").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def write_frequency_csv(ranked: DataFrame, out_dir: str, prefix: str, fields: list[str]) -> list[str]:
    """Write ``value,count`` of each field, in rank order, to ``prefix + 'freq_' + field``."""
    written = []
    for field in fields:
        path = os.path.join(out_dir, f"{prefix}freq_{path_segment(field)}")
        rows = ranked.filter(F.col("field") == field).orderBy("rank").select("value", "count")
        write_csv(rows, path)
        written.append(path)
    return written


def nested_as_json(df: DataFrame) -> DataFrame:
    """Replace map, struct and array columns by their JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.MapType, T.StructType, T.ArrayType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_filtered_csv(rows: DataFrame, out_dir: str, prefix: str, key: str, value: str) -> str:
    path = os.path.join(out_dir, f"{prefix}filtered_{path_segment(key)}-{path_segment(value)}")
    write_csv(nested_as_json(rows), path)
    return path
