"""Helpers for logins and repo names. Comparisons are exact, with no trimming or case folding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    instr,
    lit,
    nullif,
    substring_index,
    when,
)

# Placeholder that ingest writes for a missing login or repo name.
UNKNOWN = "unknown"


def coalesce_unknown(name: Column) -> Column:
    return coalesce(name, lit(UNKNOWN))


def is_known_name(column: str) -> Column:
    """Check that the login or repo name is neither null nor the `UNKNOWN` placeholder."""
    return col(column) != UNKNOWN


def null_if_unknown(column: str) -> Column:
    """Replace the `UNKNOWN` placeholder with null."""
    return nullif(col(column), lit(UNKNOWN))


def repo_owner(column: str = "repo_name") -> Column:
    """Extract the owner before the first slash of `owner/name`, or null if there is none."""
    return when(instr(column, "/") > 1, substring_index(column, "/", 1))
