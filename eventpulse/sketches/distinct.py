"""Approximate distinct repo and actor counts over any period, from stored HyperLogLog sketches.

Distinct counts are not additive, but sketches can be merged. Sketches are stored per minute or
day and rolled up to longer periods without rescanning the events. Late events are merged into
the sketches for their event time, and events that are written twice are counted once.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from eventpulse.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    collect_utc_datetime,
    period_index,
    utc_date,
)
from eventpulse.operators.events import filter_attributed_events, timed
from eventpulse.operators.lineage import materialize, temporary_steps
from eventpulse.operators.lookup import filter_by_keys
from eventpulse.settings import utc
from eventpulse.sources.table import Table

# 2 ** 11 registers: about one kilobyte at most, and a standard error of about 2.3%.
SKETCH_BITS = 11


def minute_sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the table of per-minute sketches.

    Late events get a separate row keyed by their arrival date, which keeps reruns idempotent.
    """
    schema = "minute timestamp, event_type string, arrived date, event_count bigint, repos binary"
    keys = ["minute", "event_type", "arrived"]
    return Table(spark, path, schema, keys=keys, time_column="minute")


def write_minute_sketches(table: Table, events: DataFrame) -> int:
    """Upsert a repo sketch per minute and event type. `events` must cover whole arrival days."""
    minute = floor_time("event_time", MINUTE)
    arrival_date = utc_date("received_at")
    updates = (
        timed(events)
        .groupBy(minute.alias("minute"), "event_type", arrival_date.alias("arrived"))
        .agg(count("*").alias("event_count"), _build_sketch("repo_name").alias("repos"))
    )
    return _merge_into(table, updates, event_count=F.max, repos=hll_union_agg)


def estimate_repos_per_period(minute_sketches: DataFrame) -> DataFrame:
    """Roll up event counts and distinct repo estimates per event type by hour, day and all time."""
    grain = (
        when(col("hour").isNotNull(), "hour")
        .when(col("day").isNotNull(), "day")
        .otherwise("all")
    )
    grouping_sets = [["event_type", "hour"], ["event_type", "day"], ["event_type"]]
    return (
        minute_sketches.withColumns(
            {"hour": floor_time("minute", HOUR), "day": floor_time("minute", DAY)}
        )
        .groupingSets(grouping_sets, "event_type", "hour", "day")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_union_agg("repos").alias("repos"),
        )
        .select(
            grain.alias("grain"),
            coalesce("hour", "day").alias("period_start"),
            "event_type",
            "event_count",
            hll_sketch_estimate("repos").alias("distinct_repos"),
        )
    )


def estimate_repos_between(table: Table, since: datetime, until: datetime) -> DataFrame:
    """Count events and estimate distinct repos per event type for minutes in [`since`, `until`)."""
    return (
        table.read(since, until)
        .groupBy("event_type")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("repos")).alias("distinct_repos"),
        )
    )


def audience_sketch_table(spark: SparkSession, path: str) -> Table:
    schema = "day_start timestamp, repo_name string, actors binary"
    return Table(
        spark, path, schema, keys=["day_start", "repo_name"], time_column="day_start"
    )


def write_audience_sketches(table: Table, events: DataFrame) -> int:
    """Merge the actors in `events` into one sketch per repo and day."""
    updates = (
        filter_attributed_events(timed(events))
        .groupBy(floor_time("event_time", DAY).alias("day_start"), "repo_name")
        .agg(_build_sketch("actor_login").alias("actors"))
    )
    return _merge_into(table, updates, actors=hll_union_agg)


def estimate_trailing_audience(
    table: Table, since: datetime | None = None, days: int = 7
) -> DataFrame:
    """Estimate each repo's distinct actors over the trailing `days`, for each day it was active.

    If `since` is set, return only days from then on and read only the sketches their windows need.
    """
    trailing_window = (
        Window.partitionBy("repo_name")
        .orderBy(period_index("day_start", DAY))
        .rangeBetween(1 - days, Window.currentRow)
    )
    estimate = hll_sketch_estimate(hll_union_agg("actors").over(trailing_window))
    sketches = table.read(since and since - (days - 1) * DAY)
    weekly = sketches.withColumn("weekly_actors", estimate)
    if since is not None:
        weekly = weekly.filter(col("day_start") >= utc(since))
    return weekly.select(
        "repo_name", utc_date("day_start").alias("event_date"), "weekly_actors"
    )


def _merge_into(
    table: Table, updates: DataFrame, **agg_funcs: Callable[[str], Column]
) -> int:
    """Upsert `updates`, merging with existing rows of the same key using per-column `agg_funcs`."""
    if not table.is_written():
        return table.append(updates)
    with temporary_steps():
        updates = materialize(updates)
        existing = table.read(
            since=collect_utc_datetime(updates, F.min(table.time_column))
        )
        combined = updates.unionByName(filter_by_keys(existing, updates, table.keys))
        agg_exprs = (
            agg_func(column).alias(column) for column, agg_func in agg_funcs.items()
        )
        return table.upsert(combined.groupBy(*table.keys).agg(*agg_exprs))


def _build_sketch(column: str) -> Column:
    """Build an HLL sketch of the non-null values, hashed first so empty strings are not skipped."""
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), SKETCH_BITS)
