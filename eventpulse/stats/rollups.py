"""Hourly and daily rollups per event type, for time ranges beyond the dashboard's lookback."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    expr,
    getbit,
    inline,
    lit,
    struct,
    transform,
    when,
)

from eventpulse.functions.clock import (
    DAY,
    HOUR,
    hour_of_day,
    period_index,
    period_start,
)
from eventpulse.operators.events import timed
from eventpulse.operators.lineage import materialize, temporary_steps
from eventpulse.session import run_concurrently
from eventpulse.sources.table import PERIODS, save

_HOURS_PER_DAY = DAY // HOUR

# Maps each measure to the column it is grouped by in the daily pre-aggregation.
_MEASURES = {
    "event_count": "hour",
    "distinct_repos": "repo_name",
    "distinct_actors": "actor_login",
}


def compute_period_stats(events: DataFrame) -> DataFrame:
    """Compute event counts and exact distinct repo and actor counts per period and event type.

    One scan produces both the hourly and daily grain. Each repo or actor is shuffled once per day
    and event type, with a bitmask of the hours it occurs in. Its name is part of the grouping key,
    which avoids skew from the most frequent event type.
    """
    measure_keys = (
        struct(lit(measure).alias("measure"), col(column).cast("string").alias("key"))
        for measure, column in _MEASURES.items()
    )
    daily_keys = (
        timed(events)
        .withColumns(
            {"day": period_index("event_time", DAY), "hour": hour_of_day("event_time")}
        )
        .select("day", "hour", "event_type", inline(array(*measure_keys)))
        .filter(col("key").isNotNull())
        .groupBy("day", "event_type", "measure", "key")
        .agg(
            expr("bit_or(shiftleft(1, int(hour)))").alias("hours"),
            count("*").alias("events"),
        )
    )

    def build_period(grain: str, hour: Column) -> Column:
        start = period_start(col("day") * _HOURS_PER_DAY + hour, HOUR)
        return struct(lit(grain).alias("grain"), start.alias("period_start"))

    def sum_measure(measure: str) -> Column:
        measure_amount = when(col("measure") == measure, col("amount")).otherwise(0)
        return F.sum(measure_amount).alias(measure)

    amount = when(col("measure") == "event_count", F.sum("events")).otherwise(
        count("*")
    )
    hours = F.filter(
        lit(list(range(_HOURS_PER_DAY))), lambda hour: getbit("hours", hour) == 1
    )
    hourly_periods = transform(hours, lambda hour: build_period("hour", hour))
    periods = array_append(hourly_periods, build_period("day", lit(0)))
    return (
        daily_keys.groupBy("day", "event_type", "measure", "hours")
        .agg(amount.alias("amount"))
        .select("event_type", "measure", "amount", inline(periods))
        .groupBy("grain", "period_start", "event_type")
        .agg(*map(sum_measure, _MEASURES))
    )


def write_rollups(events: DataFrame, output_dir: str) -> DataFrame:
    """Write the `by_hour` and `by_day` tables and return their union."""

    def write_rollup(grain: str) -> DataFrame:
        return save(stats.filter(col("grain") == grain), f"{output_dir}/by_{grain}")

    with temporary_steps():
        stats = materialize(compute_period_stats(events))
        return reduce(
            DataFrame.union,
            run_concurrently(events.sparkSession, write_rollup, PERIODS),
        )
