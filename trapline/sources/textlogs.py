"""Real log files of the decoys, read in place.

A folder holds ``<sensor>/hp-ssh.log.<day>`` and the like.  Files of any size are
read in parts, so a line's number is not known where it is read.  Each part numbers
its own lines; the numbers of lines in the parts before it, a few rows for each
file, complete them.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trapline.functions.text import decode_utf8
from trapline.session import stored
from trapline.sources import logs


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path, line_no, value`` for each line of the text files in ``folder`` and its subfolders.

    ``folder`` is an absolute path or a URI; a missing one is an error.  Lines end
    at a line feed, a carriage return or both; bytes that are not UTF-8 are replaced.
    As everywhere in Spark, files whose names begin with ``_`` or ``.`` are left out.
    """
    root = urlsplit(folder).path.rstrip("/") + "/"
    if not root.startswith("/"):
        raise ValueError(f"not an absolute path: {folder!r}")
    text = spark.read.option("recursiveFileLookup", "true").text(folder)
    # The rows of a part keep the order of their ids.  They are stored, as another read might deal them out anew.
    rows = stored(
        text.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("id"),
            decode_utf8("value").alias("value"),
        ),
        "log_text",
    )
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("file", "part").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    return rows.join(parts, ["file", "part"]).select(
        F.substring(path, F.locate(root, path) + len(root), F.length(path)).alias("file_path"),
        (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"),
        "value",
    )


def read_log_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The events of all log files in ``folder``, and the lines that are neither blank nor an event."""
    lines = logs.classify_lines(read_lines(spark, folder))
    return logs.events_of(lines), logs.rejects_of(lines)
