"""Text helpers that mirror how the decoys write and strip their log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by Python's str.strip() with no argument: the Unicode
# White_Space characters plus the four separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(col: Column | str) -> Column:
    """Remove leading and trailing whitespace the way the log writers' readers do."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def decode_utf8(col: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def first_segment(col: Column | str) -> Column:
    """First '/'-separated segment of a path."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "/", 1)
