"""Top-k lists and full rankings. Each adds a 1-based rank column named `place`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    negative,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from eventpulse.operators.lineage import materialize

Order = Sequence[Column | str]


def top(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the top `limit` rows. Only each task's local top rows are merged."""
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(rank.alias("place"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group.

    Spark applies the limit in every task before the shuffle, so only a few rows per input
    partition are shuffled for each group, regardless of its size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    non_key_cols = [column for column in df.columns if column not in keys]
    return df.select(*keys, rank.alias("place"), *non_key_cols).filter(
        col("place") <= limit
    )


def rank_all(df: DataFrame, order: Order) -> DataFrame:
    """Assign consecutive ranks to all rows without a single-partition sort.

    After a distributed sort, a row's rank is its position in its partition plus the row counts of
    the preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {
                "_partition": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    cumulative_count = F.sum("_rows").over(Window.orderBy("_partition"))
    # One row per partition, hence safe to broadcast.
    offsets = (
        sorted_df.groupBy("_partition")
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select("_partition", (cumulative_count - col("_last")).alias("_shift"))
    )
    rank = (col("_serial") + col("_shift")).alias("place")
    return sorted_df.join(broadcast(offsets), "_partition").select(rank, *df.columns)


def argmax(column: str, score: Column | str) -> Column:
    """Aggregate to the non-null `column` value with the highest `score`, or the lowest if tied."""
    candidate = struct(negative(score).alias("rank"), col(column).alias("value"))
    return F.min(when(col(column).isNotNull(), candidate))["value"]
