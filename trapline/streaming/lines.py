"""What each arriving log line changes, however often and in whatever order its copies arrive.

The stream's state remembers when the current copy of every line was shipped, a hash
of its text and, where kinds are counted, what kind of line it is.  Lines are kept in blocks of neighbours,
so an update reads and writes only the blocks that a batch touches, and never the
lines stored so far.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from trapline.operators.quality import is_late
from trapline.plans.ingest import with_location
from trapline.sources import logs

BLOCK = 1024
KINDS = ("", "blank", "json", "access", "reject")
#: The current copy of a line; ``version`` counts the different texts it had, from 1.
LINE = np.dtype([("shipped", "<i8"), ("text", "<i8"), ("version", "<i4"), ("kind", "<i4")])
CHANGES = (
    "file_path string, line_no long, value string, kind int, version int, old_kind int, old_version int, copies long, late long"
)


def _follow(key, batches, state):
    """One row for each line of the block that arrived, and the block's new state."""
    known = np.frombuffer(state.get[0], LINE).copy() if state.exists else np.zeros(BLOCK, LINE)
    rows = pd.concat(batches)
    line_no, shipped, text, kind, late = (rows[c].to_numpy() for c in ("line_no", "shipped", "text", "kind", "late"))
    order = np.lexsort((shipped, line_no))
    last = np.flatnonzero(np.append(line_no[order][1:] != line_no[order][:-1], True))
    latest, first = order[last], np.append(0, last[:-1] + 1)
    at = line_no[latest] % BLOCK
    old = known[at]
    newer = (old["version"] == 0) | (shipped[latest] > old["shipped"])
    changed = newer & ((old["version"] == 0) | (text[latest] != old["text"]))
    new = old.copy()
    new["shipped"][newer] = shipped[latest][newer]
    new["text"][changed] = text[latest][changed]
    new["kind"][changed] = kind[latest][changed]
    new["version"] += changed
    known[at] = new
    state.update((known.tobytes(),))
    yield pd.DataFrame(
        {
            "file_path": key[0],
            "line_no": line_no[latest],
            "value": np.where(changed, rows["value"].to_numpy()[latest], None),
            "kind": new["kind"],
            "version": new["version"],
            "old_kind": old["kind"],
            "old_version": old["version"],
            "copies": last - first + 1 - (old["version"] == 0),
            "late": np.add.reduceat(late[order], first),
        }
    )


def _followed(lines: DataFrame, value: Column, kind: Column, late: Column) -> DataFrame:
    arrived = lines.select(
        "file_path", "line_no", value.alias("value"), kind.cast("int").alias("kind"), late.cast("long").alias("late"),
        F.unix_micros(F.col("shipped_at").cast("timestamp")).alias("shipped"),
        F.xxhash64("value").alias("text"),
        F.floor(F.col("line_no") / BLOCK).alias("block"),
    )
    changes = arrived.groupBy("file_path", "block").applyInPandasWithState(
        _follow, CHANGES, "lines binary", "append", GroupStateTimeout.NoTimeout
    )
    return with_location(changes)


def line_changes(lines: DataFrame) -> DataFrame:
    """One row for each line with arrivals in a batch of the stream ``lines``.

    ``value`` is its text if that is new or differs from the copy known before, else
    null.  ``version`` is that of the current copy, the copy shipped last;
    ``old_version`` that before the batch, 0 if the line is new.  Nothing is parsed
    here, so a text needs parsing only once, and only if it is new.
    """
    followed = _followed(lines, F.col("value"), F.lit(0), F.lit(0))
    return followed.select("file_path", "line_no", "sensor", "day", "value", "version", "old_version")


def kind_changes(lines: DataFrame) -> DataFrame:
    """The same rows with the kind of each line instead of its text.

    ``kind`` is that of the current copy, ``old_kind`` that before the batch, empty if
    the line is new.  ``copies`` and ``late`` count arrivals beyond the first one and
    late ones.
    """
    kinds = F.array(*map(F.lit, KINDS))
    kind = F.array_position(kinds, F.col("kind")) - 1
    followed = _followed(with_location(logs.classify_lines(lines)), F.lit(None).cast("string"), kind, F.coalesce(is_late(), F.lit(False)))
    named = {c: F.get(kinds, F.col(c)) for c in ("kind", "old_kind")}
    return followed.withColumns(named).select("sensor", "day", "kind", "old_kind", "old_version", "copies", "late")
