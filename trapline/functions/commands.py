"""Classes of shell commands, as the SSH decoy's fake shell answers them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Commands the fake shell recognises when the stripped text is exactly one of these.
EXACT_COMMANDS = ("exit", "pwd", "ls", "whoami")
# Prefix of the one command recognised with an argument.
CD_PREFIX = "cd "
NOT_FOUND = "not_found"


def command_class(stripped: Column) -> Column:
    """exit, pwd, ls or whoami on an exact match; cd for 'cd <arg>'; otherwise not_found."""
    expr = F.when(stripped.isin(*EXACT_COMMANDS), stripped)
    return expr.when(stripped.startswith(CD_PREFIX), F.lit("cd")).otherwise(F.lit(NOT_FOUND))
