"""Reports for the dashboard panels.

Each takes `counts`: rows with `window_start`, `event_count` and the grouping key. This can be a
stats store table or raw events passed through `events_as_counts`; both give the same result.
Ties are broken by name, nulls first, so the order is deterministic across refreshes.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number

from eventpulse.functions.clock import MINUTE, ceil_datetime, floor_time
from eventpulse.operators.ranking import rank_all, top
from eventpulse.reports.categories import EVENT_TYPES, with_category
from eventpulse.reports.trend import compare_recent_to_prior, trend_order, with_change
from eventpulse.settings import DEFAULT_LIMIT, Lookback


def events_as_counts(events: DataFrame, lookback: Lookback) -> DataFrame:
    """Convert each event in the lookback to a count of 1 in its one-minute window.

    Filters on the raw timestamp, because a predicate on the rounded one would not be pushed down.
    """
    recent = events.filter(col("event_time") >= ceil_datetime(lookback.start, MINUTE))
    return recent.withColumns(
        {"window_start": floor_time("event_time", MINUTE), "event_count": lit(1)}
    )


def total_events(counts: DataFrame, lookback: Lookback) -> DataFrame:
    """Return a single row with the total event count, which is 0 if there are no events."""
    total = coalesce(F.sum("event_count"), lit(0))
    return _within(counts, lookback).agg(total.alias("total_events"))


def event_volume(counts: DataFrame, lookback: Lookback) -> DataFrame:
    """Return event counts per window and event type, ordered by time."""
    return (
        _within(counts, lookback)
        .groupBy("window_start", "event_type")
        .agg(F.sum("event_count").alias("event_count"))
        .orderBy("window_start", "event_type")
    )


def wide_event_volume(
    counts: DataFrame, lookback: Lookback, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Pivot to one row per window, with a column like `push_event` for each of `event_types`."""
    columns = [
        coalesce(f"`{event_type}`", lit(0)).alias(_to_snake_case(event_type))
        for event_type in event_types
    ]
    return (
        _within(counts, lookback)
        .filter(col("event_type").isNotNull())
        .groupBy("window_start")
        .pivot("event_type", list(event_types))
        .sum("event_count")
        .select("window_start", *columns)
    )


def totals_by(counts: DataFrame, key: str, lookback: Lookback) -> DataFrame:
    """Return `total_events` for each value of `key`."""
    return (
        _within(counts, lookback)
        .groupBy(key)
        .agg(F.sum("event_count").alias("total_events"))
    )


def most_active(
    counts: DataFrame, key: str, lookback: Lookback, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """The values of `key` (`event_type`, `repo_name` or `actor_login`) with the most events."""
    return top(totals_by(counts, key, lookback), [desc("total_events"), key], limit)


def category_totals(
    counts: DataFrame,
    categories: DataFrame,
    lookback: Lookback,
    top_types: int | None = None,
) -> DataFrame:
    """Rank categories by event count, using only the `top_types` most frequent types if set."""
    type_totals = totals_by(counts, "event_type", lookback)
    if top_types is not None:
        type_totals = type_totals.orderBy(desc("total_events"), "event_type").limit(
            top_types
        )
    rank = row_number().over(Window.orderBy(desc("total_events"), "category"))
    return (
        with_category(type_totals, categories)
        .groupBy("category")
        .agg(F.sum("total_events").alias("total_events"))
        .select(rank.alias("place"), "*")
    )


def trending(
    counts: DataFrame, lookback: Lookback, limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """Rank repos by activity growth between the lookback's halves. `limit=None` returns all."""
    is_recent = col("window_start") >= lookback.midpoint
    trend_counts = compare_recent_to_prior(
        _within(counts, lookback), is_recent, "repo_name"
    )
    ranked = (
        rank_all(trend_counts, trend_order())
        if limit is None
        else top(trend_counts, trend_order(), limit)
    )
    return with_change(ranked)


def get_newest_repos(
    registry: DataFrame, lookback: Lookback, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the repos with the latest `first_seen_at` within the lookback."""
    recent = registry.filter(col("first_seen_at") >= lookback.start)
    order = [desc("first_seen_at"), "repo_name"]
    return top(recent.select("repo_name", "first_seen_at"), order, limit)


def _within(counts: DataFrame, lookback: Lookback) -> DataFrame:
    return counts.filter(col("window_start") >= lookback.start)


def _to_snake_case(name: str) -> str:
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()
