"""Global aggregates whose partial results are too large to merge in a single task."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
)

# With a million input splits, no task merges more than about a thousand partial results.
MERGE_GROUPS = 1_024


class TwoStageAggregate(NamedTuple):
    """A partial aggregate and the final aggregate that merges its results."""

    partial: Column
    final: Callable[[Column], Column]


def value_count(value: Column) -> TwoStageAggregate:
    """Count the non-null values."""
    return TwoStageAggregate(
        count(value), lambda counts: coalesce(F.sum(counts), lit(0))
    )


def frequent_items(value: Column, k: int, num_counters: int) -> TwoStageAggregate:
    """Estimate the `k` most frequent values with a sketch, as an array of (`item`, `count`)."""

    def estimate(sketches: Column) -> Column:
        merged = call_function("approx_top_k_combine", sketches, lit(num_counters))
        return call_function("approx_top_k_estimate", merged, lit(k))

    return TwoStageAggregate(
        call_function("approx_top_k_accumulate", value, lit(num_counters)), estimate
    )


def summarize(
    rows: DataFrame, /, *keys: str, **aggregates: TwoStageAggregate
) -> DataFrame:
    """Compute `aggregates` as one row, or one per value of `keys`. Empty input returns no rows.

    Partial results are merged in two stages. A plain aggregate would send the partial result of
    every input split to a single task.
    """
    bucketed_df = rows.withColumn("_group", spark_partition_id() % MERGE_GROUPS)
    groups = bucketed_df.groupBy("_group", *keys)
    partials = groups.agg(
        *(agg.partial.alias(name) for name, agg in aggregates.items())
    )
    final_exprs = (agg.final(col(name)).alias(name) for name, agg in aggregates.items())
    # Without a grouping key, empty tasks would emit empty sketches, which Spark cannot serialize.
    return (
        partials.groupBy(col("_group") >= 0, *keys)
        .agg(*final_exprs)
        .select(*keys, *aggregates)
    )
