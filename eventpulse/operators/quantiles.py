"""Exact medians of groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, ceil, count, explode, floor, sequence

from eventpulse.operators.running import with_row_number


def exact_median(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Return the median of `value_col` per `key` as `output_col`, ignoring null keys and values.

    Spark's `median` holds all of a group's values in one task's memory. This instead assigns
    distributed row numbers and averages the middle one or two values. `df` is read more than once.
    """
    non_null_df = df.select(key, value_col).dropna()
    midpoint = (count("*") + 1) / 2
    median_positions = (
        non_null_df.groupBy(key)
        .agg(sequence(floor(midpoint), ceil(midpoint)).alias("positions"))
        .select(key, explode("positions").alias("_position"))
    )
    numbered_df = with_row_number(
        non_null_df, "_position", keys=[key], order=[value_col]
    )
    return (
        numbered_df.join(median_positions, [key, "_position"])
        .groupBy(key)
        .agg(avg(value_col).alias(output_col))
    )
