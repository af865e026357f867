"""Entry points for running the approximate aggregations on a recorded dataset."""

from pyspark.sql import DataFrame, SparkSession

from eventpulse.operators.lineage import new_work_folder
from eventpulse.sketches import distinct, frequent, lag
from eventpulse.sources.dataset import Dataset


def approx_distinct_repos_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write minute sketches and estimate distinct repos per type by hour, day and all time."""
    table = distinct.minute_sketch_table(
        spark, output_dir or new_work_folder(spark, "sketches")
    )
    distinct.write_minute_sketches(table, Dataset(spark, data_dir).events)
    return distinct.estimate_repos_per_period(table.read())


def approx_repo_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate distinct actors per repo over the trailing seven days."""
    table = distinct.audience_sketch_table(
        spark, output_dir or new_work_folder(spark, "sketches")
    )
    distinct.write_audience_sketches(table, Dataset(spark, data_dir).events)
    return distinct.estimate_trailing_audience(table)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the repos and accounts with at least 0.2% of the events."""
    return frequent.find_heavy_hitters(Dataset(spark, data_dir).events)


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly median and tail latency between event time and arrival time."""
    return lag.hourly_lag_quantiles(Dataset(spark, data_dir).events)
