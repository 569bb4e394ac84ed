"""The HTTP access-line format written by the web decoy's server."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Access line: dotted quad, ' - - [', bracketed time, '] ', then the request
# message.  Dot-all, so the message may span line separators.  Octets are
# not range-checked; IPv6 clients do not match.
ACCESS_LINE = r"(?s)^((?:\d{1,3}\.){3}\d{1,3}) - - \[(.*?)\] (.*)$"

# Method: first word of the request (after its opening quote) when a space
# and a path follow it.
ACCESS_METHOD = r'(?s)^"?([^\s"]+) /'
# Status: the three digits after the request's closing quote (the last quote
# followed by a space and a code).
ACCESS_STATUS = r'(?s)^.*" (\d{3})(?: .*)?$'

ACCESS_TIME_FORMAT = "dd/MMM/yyyy HH:mm:ss"


def is_access_line(text: Column) -> Column:
    return text.rlike(ACCESS_LINE)


def access_ip(text: Column) -> Column:
    return F.regexp_extract(text, ACCESS_LINE, 1)


def access_time(text: Column) -> Column:
    return F.regexp_extract(text, ACCESS_LINE, 2)


def access_message(text: Column) -> Column:
    return F.regexp_extract(text, ACCESS_LINE, 3)


def request_method(message: Column) -> Column:
    m = F.regexp_extract(message, ACCESS_METHOD, 1)
    return F.when(m != "", m)


def response_status(message: Column) -> Column:
    m = F.regexp_extract(message, ACCESS_STATUS, 1)
    return F.when(m != "", m.cast("int"))


def access_ts(time_text: Column) -> Column:
    return F.try_to_timestamp(time_text, F.lit(ACCESS_TIME_FORMAT))
