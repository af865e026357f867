"""Running aggregates over ordered groups of any size."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from eventpulse.operators.lineage import materialize
from eventpulse.operators.skew import HotKeys


class RunningAggregate(NamedTuple):
    """An aggregate function and a null-safe function that combines two of its partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


MAX = RunningAggregate(F.max, greatest)
MIN = RunningAggregate(F.min, least)
SUM = RunningAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    agg: RunningAggregate,
    value: Column | str,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add column `name`, aggregating `value` over the group's preceding rows (null for the first).

    A plain window sorts each group in one task. Here hot groups are range-partitioned into
    consecutive slices; each slice is aggregated separately and combined with the total of the
    preceding slices. `rows` is read more than once, so it should be a scan, cached or materialized.
    """
    hot = HotKeys.find(rows, keys) if hot is None else hot
    group_agg = agg.aggregate(value).over(_preceding_rows_window(keys, order))
    if not hot:
        return rows.withColumn(name, group_agg)

    # Range bounds are resampled each time the shuffle runs, so materialize to keep slices stable.
    sliced_df = materialize(
        rows.filter(hot.contain(keys))
        .repartitionByRange(*keys, *order)
        .withColumn("_slice", spark_partition_id())
    )
    slice_keys = [*keys, "_slice"]
    join_key = struct(*slice_keys).alias("_piece")
    # At most one row per hot key plus one per shuffle partition, hence safe to broadcast.
    prefix_totals = (
        sliced_df.groupBy(*slice_keys)
        .agg(agg.aggregate(value).alias("_total"))
        .select(
            join_key,
            agg.aggregate("_total")
            .over(_preceding_rows_window(keys, ["_slice"]))
            .alias(name),
        )
    )
    slice_agg = agg.aggregate(value).over(_preceding_rows_window(slice_keys, order))
    hot_df = (
        sliced_df.select("*", join_key, slice_agg.alias("_within"))
        .join(broadcast(prefix_totals), "_piece")
        .select(*rows.columns, agg.combine(col(name), col("_within")).alias(name))
    )
    return hot_df.unionByName(
        rows.filter(~hot.contain(keys)).withColumn(name, group_agg)
    )


def with_row_number(
    rows: DataFrame,
    name: str,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add column `name` with the 1-based row number within each group."""
    counted_df = with_running_aggregate(
        rows, name, SUM, lit(1), keys=keys, order=order, hot=hot
    )
    return counted_df.withColumn(name, coalesce(name, lit(0)) + 1)


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
