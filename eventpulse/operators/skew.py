"""Hot key detection and salted joins for skewed data."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from eventpulse.operators.lineage import materialize_and_measure
from eventpulse.operators.summaries import frequent_items, summarize, value_count

# Session option: a key with fewer rows than this is never worth splitting.
MIN_ROWS_OPTION = "spark.eventpulse.hotKeyMinRows"
DEFAULT_MIN_ROWS = 20_000

MAX_HOT_KEYS = 1_000
MAX_SALTS = 2_048
_COUNTERS_PER_HOT_KEY = 10


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that fill more than half of an average shuffle partition.

    They only affect partitioning: a misclassified key changes the order of the output rows, but
    not their values.
    """

    hashes: tuple[int, ...] = ()

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> "HotKeys":
        """Detect hot keys with a frequent-items sketch, in one scan and without shuffling the rows.

        The scan is skipped if `row_count` is given and is too small for any key to be hot.
        """
        spark = df.sparkSession
        if row_count is not None and row_count < _get_hot_key_min_rows(spark):
            return cls()
        max_keys = _get_max_hot_keys(spark)
        frequent_keys = frequent_items(
            _key_hash(keys), max_keys, max_keys * _COUNTERS_PER_HOT_KEY
        )
        key_stats = summarize(df, rows=value_count(lit(1)), frequent=frequent_keys)
        threshold = greatest(col("rows") / max_keys, lit(_get_hot_key_min_rows(spark)))
        hot_df = key_stats.select("rows", inline("frequent")).filter(
            col("count") >= threshold
        )
        return cls(tuple(row["item"] for row in hot_df.collect()))

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        keys: Sequence[str],
        count_col: str,
        largest: int | None = None,
    ) -> "HotKeys":
        """Detect hot keys from per-key counts, skipping the scan if the `largest` is too small."""
        spark = counts.sparkSession
        if largest is not None and largest < _get_hot_key_min_rows(spark):
            return cls()
        candidates = counts.filter(col(count_col) >= _get_hot_key_min_rows(spark))
        hot_df = candidates.orderBy(desc(count_col)).limit(_get_max_hot_keys(spark))
        return cls(tuple(row[0] for row in hot_df.select(_key_hash(keys)).collect()))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contain(self, keys: Sequence[str]) -> Column:
        return _key_hash(keys).isin(*self.hashes)


class Materialized(NamedTuple):
    """A materialized DataFrame with its row count, hot keys and observed metrics."""

    rows: DataFrame
    size: int
    hot: HotKeys
    measures: dict


def materialize_with_hot_keys(
    df: DataFrame, keys: Sequence[str], **metric_exprs: Column
) -> Materialized:
    """Materialize `df`, observing `metric_exprs` during the write, and find its hot keys."""
    stored_df, metrics = materialize_and_measure(df, size=count("*"), **metric_exprs)
    row_count = metrics.pop("size")
    return Materialized(
        stored_df, row_count, HotKeys.find(stored_df, keys, row_count), metrics
    )


def materialize_with_hot_columns(
    df: DataFrame, columns: Iterable[str]
) -> tuple[DataFrame, dict[str, HotKeys]]:
    """Materialize `df` and find the hot keys of each of `columns` separately."""
    stored_df, metrics = materialize_and_measure(df, size=count("*"))
    return stored_df, {
        column: HotKeys.find(stored_df, [column], metrics["size"]) for column in columns
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed `df` to a `lookup_df` with few rows per key (inner, left, semi or anti).

    Hot keys are salted across many tasks, and only their lookup rows are replicated. The salt is a
    hash of the row and its input partition ID, so exact duplicates are also distributed and task
    retries are deterministic. All other keys join as usual.
    """
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    num_salts = min(4 * _get_shuffle_partitions(df.sparkSession), MAX_SALTS)
    salts_per_key = when(hot_keys.contain(keys), num_salts).otherwise(1)
    salt = pmod(F.hash(spark_partition_id(), *df.columns), salts_per_key)
    salted_df = df.withColumn("_salt", salt)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to its materialized group summary, whose `members` column holds the group size."""
    hot_keys = HotKeys.from_counts(groups, keys, "members")
    return salted_join(df, groups, keys, hot_keys, how)


def _get_hot_key_min_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_ROWS_OPTION, str(DEFAULT_MIN_ROWS)))


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0).cast("bigint")


def _get_max_hot_keys(spark: SparkSession) -> int:
    return min(2 * _get_shuffle_partitions(spark), MAX_HOT_KEYS)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
