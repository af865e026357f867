"""Grouping by high-cardinality keys, with a bounded number of groups per task.

A plain `groupBy` first partially aggregates a whole input split in memory. That saves little when
nearly every key is unique, and a split of highly compressed files can hold millions of groups.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Session option: target number of rows to aggregate per task.
TASK_ROWS_OPTION = "spark.eventpulse.groupedRowsPerTask"
DEFAULT_TASK_ROWS = 500_000


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], row_count: int, *, ranges: bool = False
) -> DataFrame:
    """Repartition `df` by `keys` into enough partitions for up to `row_count` rows.

    Grouping by the keys then needs no further shuffle. `ranges` selects range partitioning, which
    co-locates adjacent keys at the cost of a sampling pass. If `df` fits in one task, it is
    returned unchanged.
    """
    spark = df.sparkSession
    if fits_one_task(spark, row_count):
        return df
    num_partitions = max(
        ceil(row_count / _get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
    return (
        df.repartitionByRange(num_partitions, *keys)
        if ranges
        else df.repartition(num_partitions, *keys)
    )


def fits_one_task(spark: SparkSession, row_count: int) -> bool:
    return row_count <= _get_rows_per_task(spark)


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_OPTION, str(DEFAULT_TASK_ROWS)))
