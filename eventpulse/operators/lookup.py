"""Null-safe lookups of a small set of keys in a large table."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct

# Up to this many lookup values are pushed down as IN lists; above it, a min/max range is used.
MAX_PUSHDOWN_VALUES = 200

# Parquet skips pages by individual value only for IN lists up to this length.
_VALUES_PER_IN_LIST = 10


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Return the rows of `df` whose `keys` occur in `keys_df`, or the rest if `how` is "anti"."""
    # Joining on a struct is null-safe, unlike joining on plain columns.
    join_key = struct(*keys).alias("_key")
    return (
        df.select("*", join_key)
        .join(keys_df.select(join_key), "_key", how)
        .drop("_key")
    )


def lookup_with_pushdown(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply `filter_by_keys` with Parquet predicate pushdown on the last key, a name column.

    If the files are sorted by that column, only pages that may contain a match are read.
    `keys_df` is read up to three times, so it should be a scan or materialized.
    """
    return filter_by_keys(
        df.filter(_build_pushdown_filter(keys_df, col(keys[-1]))), keys_df, keys
    )


def _build_pushdown_filter(keys_df: DataFrame, key_col: Column) -> Column:
    min_value, max_value, count, has_null = keys_df.agg(
        F.min(key_col), F.max(key_col), F.count(key_col), bool_or(key_col.isNull())
    ).first()
    predicates = [key_col.isNull() if has_null else lit(False)]
    if count > MAX_PUSHDOWN_VALUES:
        predicates.append(key_col.between(min_value, max_value))
    elif count:
        values = [row[0] for row in keys_df.select(key_col).dropna().collect()]
        starts = range(0, count, _VALUES_PER_IN_LIST)
        predicates += (
            key_col.isin(values[start : start + _VALUES_PER_IN_LIST])
            for start in starts
        )
    return reduce(or_, predicates)
