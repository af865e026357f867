"""Dashboard reports computed in bulk for every lookback duration, quarter hour or day."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from eventpulse.functions.clock import (
    HOUR,
    floor_time,
    period_index,
    period_start,
    utc_date,
)
from eventpulse.operators.events import timed
from eventpulse.operators.lineage import materialize
from eventpulse.operators.ranking import top_per_group
from eventpulse.reports.categories import OTHER, with_category
from eventpulse.reports.trend import compare_recent_to_prior, trend_order, with_change
from eventpulse.settings import (
    DEFAULT_LIMIT,
    DEFAULT_LOOKBACK_MINUTES,
    LONGEST_LOOKBACK_MINUTES,
    LOOKBACK_STEP_MINUTES,
    Lookback,
)
from eventpulse.stats.windows import explode_kinds_and_keys


def rank_top_per_lookback(
    events: DataFrame,
    present: datetime,
    limit: int = DEFAULT_LIMIT,
    step_minutes: int = LOOKBACK_STEP_MINUTES,
    max_minutes: int = LONGEST_LOOKBACK_MINUTES,
) -> DataFrame:
    """Return the top event types, repos and contributors for each lookback slider value.

    A single aggregation computes one count per lookback. Totals never decrease as the lookback
    grows, so those below the shortest lookback's top-N cutoff (nearly all) are not ranked.
    """

    def group_by_stat_key(minutes: int) -> GroupedData:
        recent = events.filter(col("event_time") >= Lookback(present, minutes).start)
        return recent.select("event_time", *explode_kinds_and_keys()).groupBy(
            "stat_kind", "stat_key"
        )

    shortest_top = top_per_group(
        group_by_stat_key(step_minutes).count(), ["stat_kind"], [desc("count")], limit
    )
    # Safe to broadcast: at most one row per stat kind.
    cutoffs = shortest_top.filter(col("place") == limit).select(
        "stat_kind", col("count").alias("bar")
    )
    durations = range(step_minutes, max_minutes + 1, step_minutes)
    totals = [
        struct(
            lit(lookback.minutes).alias("lookback_minutes"),
            count_if(col("event_time") >= lookback.start).alias("total_events"),
        )
        for lookback in (Lookback(present, minutes) for minutes in durations)
    ]
    candidates = (
        group_by_stat_key(max_minutes)
        .agg(array(*totals).alias("totals"))
        .join(broadcast(cutoffs), "stat_kind", "left")
        .select("stat_kind", "stat_key", "bar", inline("totals"))
        .filter(col("total_events") >= coalesce("bar", lit(1)))
        .drop("bar")
    )
    order = [desc("total_events"), "stat_key"]
    return top_per_group(candidates, ["lookback_minutes", "stat_kind"], order, limit)


def trending_over_time(
    events: DataFrame,
    lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return a snapshot of the trending panel at the end of each half lookback (`as_of`).

    Each event counts as recent in the next snapshot and as prior in the one after that.
    """
    half_lookback = timedelta(minutes=lookback_minutes) / 2
    exploded_events = timed(events).select(
        "repo_name",
        period_index("event_time", half_lookback).alias("half"),
        explode(lit([1, 2])).alias("age"),
        lit(1).alias("event_count"),
    )
    as_of = period_start(col("half") + col("age"), half_lookback).alias("as_of")
    trend_counts = compare_recent_to_prior(
        exploded_events, col("age") == 1, as_of, "repo_name"
    )
    return with_change(top_per_group(trend_counts, ["as_of"], trend_order(), limit))


def daily_rank_changes(events: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return each day's top contributors with their previous-day rank and event count.

    The previous rank may be far outside the top N. To avoid ranking every contributor, it is
    computed for the top contributors only, by counting the logins ranked ahead of them.
    """
    daily_counts = materialize(
        timed(events)
        .groupBy(utc_date("event_time").alias("event_date"), "actor_login")
        .agg(count("*").alias("total_events"))
    )
    top_actors = top_per_group(
        daily_counts, ["event_date"], [desc("total_events"), "actor_login"], limit
    )
    previous_day = daily_counts.select(
        date_add("event_date", 1).alias("event_date"),
        struct((-col("total_events")).alias("rank"), "actor_login").alias("standing"),
    )
    # Safe to broadcast: this and `previous_sort_keys` have at most `limit` rows per calendar day.
    top_actor_keys = top_actors.select(
        "event_date", "place", struct("actor_login").alias("who")
    )
    previous_sort_keys = (
        previous_day.withColumn("who", struct("standing.actor_login"))
        .join(broadcast(top_actor_keys), ["event_date", "who"])
        .select("event_date", "place", col("standing").alias("own"))
    )
    previous_ranks = (
        previous_day.join(broadcast(previous_sort_keys), "event_date")
        .filter(col("standing") <= col("own"))
        .groupBy("event_date", "place")
        .agg(
            count("*").alias("previous_place"),
            (-F.max("own.rank")).alias("previous_events"),
        )
    )
    return top_actors.join(previous_ranks, ["event_date", "place"], "left").fillna(
        {"previous_events": 0}
    )


def daily_top_repos_by_category(
    events: DataFrame, categories: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the most active repos per day and category, with their share of the group's events."""
    group_cols = ["event_date", "category"]
    categorized = with_category(timed(events), categories).withColumn(
        "event_date", utc_date("event_time")
    )
    counts = categorized.groupBy(*group_cols, "repo_name").agg(
        count("*").alias("total_events")
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("total_events").alias("all_events"))
    return (
        top_per_group(counts, group_cols, [desc("total_events"), "repo_name"], limit)
        .join(totals, group_cols)
        .withColumn("share", col("total_events") / col("all_events"))
        .drop("all_events")
    )


def hourly_category_shares(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each category's event count and share per non-empty hour, including zero counts."""
    counts_by_type = (
        timed(events)
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"), "event_type")
        .agg(count("*").alias("events"))
    )
    category_names = categories.agg(
        array_union(collect_set("category"), lit([OTHER]))
    ).scalar()
    category_total = F.sum(
        when(col("own") == col("category"), col("events")).otherwise(0)
    )
    return (
        with_category(counts_by_type, categories)
        .select(
            "hour_start",
            "events",
            col("category").alias("own"),
            category_names.alias("names"),
        )
        .withColumn("category", explode("names"))
        .groupBy("hour_start", "category")
        .agg(
            category_total.alias("event_count"),
            (category_total / F.sum("events")).alias("share"),
        )
    )


def daily_registry_growth(registry: DataFrame) -> DataFrame:
    """Count newly seen repos per day, with a running total.

    The unpartitioned window only processes one row per day.
    """
    return (
        registry.groupBy(utc_date("first_seen_at").alias("seen_date"))
        .agg(count("*").alias("new_repos"))
        .withColumn("known_repos", F.sum("new_repos").over(Window.orderBy("seen_date")))
    )
