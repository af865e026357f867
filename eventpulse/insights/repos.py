"""Activity summaries for repos and their owners.

Events can be heavily skewed toward one repo, so each job pre-aggregates by repo and minute, hour,
login or input split before aggregating by repo.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    lit,
    max_by,
    size,
    sqrt,
)

from eventpulse.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    period_index,
    period_start,
    utc_date,
)
from eventpulse.functions.names import null_if_unknown, is_known_name, repo_owner
from eventpulse.operators.events import filter_attributed_events, timed
from eventpulse.operators.ranking import argmax
from eventpulse.reports.categories import CODE, get_category_predicates, with_category


def build_repo_profiles(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Summarize each repo's event count, distinct actors, category breakdown and peak minute.

    Grouping by minute barely reduces the row count, so it is used only to find the peak, and
    single-event minutes are filtered out. If a repo has only those, the earliest is its peak.
    """
    repo_events = timed(events).filter(is_known_name("repo_name"))
    category_filters = {
        f"{name}_events": cond for name, cond in get_category_predicates().items()
    }
    multi_event_minutes = (
        repo_events.groupBy(
            "repo_name", period_index("event_time", MINUTE).alias("minute")
        )
        .agg(F.count("*").alias("events"))
        .filter(col("events") > 1)
    )
    peak_minute = period_start(argmax("minute", "events"), MINUTE)
    first_minute = floor_time(F.min("event_time"), MINUTE)
    # The union fills missing columns with nulls, so each aggregate ignores the other input's rows.
    event_stats = (
        with_category(repo_events, categories)
        .select("repo_name", "event_time", "category")
        .unionByName(multi_event_minutes, allowMissingColumns=True)
        .groupBy("repo_name")
        .agg(
            F.count("event_time").alias("total_events"),
            size(collect_set(utc_date("event_time")))
            .cast("bigint")
            .alias("active_days"),
            F.min("event_time").alias("first_event_at"),
            F.max("event_time").alias("last_event_at"),
            *(count_if(cond).alias(name) for name, cond in category_filters.items()),
            coalesce(peak_minute, first_minute).alias("peak_minute"),
            coalesce(F.max("events"), lit(1)).alias("peak_events"),
        )
    )
    actor_counts = repo_events.groupBy("repo_name").agg(_actors())
    leading_cols = ["repo_name", "total_events", "actors"]
    return event_stats.join(actor_counts, "repo_name").select(
        *leading_cols, *event_stats.drop(*leading_cols).columns
    )


def summarize_owner_activity(events: DataFrame) -> DataFrame:
    """Summarize activity per owning user or organization, including its most active repo."""
    owner_events = (
        timed(events).withColumn("owner_name", repo_owner()).dropna(subset="owner_name")
    )
    event_stats = (
        owner_events.groupBy("owner_name", "repo_name")
        .agg(F.count("*").alias("events"))
        .groupBy("owner_name")
        .agg(
            F.sum("events").alias("total_events"),
            F.count("*").alias("repos"),
            argmax("repo_name", "events").alias("top_repo"),
            (F.max("events") / F.sum("events")).alias("top_repo_share"),
        )
    )
    return event_stats.join(
        owner_events.groupBy("owner_name").agg(_actors()), "owner_name"
    ).select(
        "owner_name", "total_events", "repos", "actors", "top_repo", "top_repo_share"
    )


def detect_activity_spikes(
    events: DataFrame,
    baseline_hours: int = 24,
    min_events: int = 10,
    min_score: int = 4,
) -> DataFrame:
    """Find hours with a z-score of at least `min_score` against the repo's trailing baseline.

    Hours without events count as 0, and the standard deviation has a floor of 1. The threshold
    check uses integer arithmetic so that rounding cannot affect scores exactly on the boundary.
    """
    hourly_counts = (
        timed(events)
        .filter(is_known_name("repo_name"))
        .groupBy("repo_name", period_index("event_time", HOUR).alias("hour"))
        .agg(F.count("*").alias("event_count"))
    )
    window = (
        Window.partitionBy("repo_name")
        .orderBy("hour")
        .rangeBetween(-baseline_hours, -1)
    )
    candidates = hourly_counts.withColumn(
        "baseline", collect_list("event_count").over(window)
    ).filter(col("event_count") >= min_events)

    def square(value: Column) -> Column:
        return value.cast("decimal(18, 0)") * value.cast("decimal(18, 0)")

    baseline_sum = aggregate(
        "baseline", lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    sum_of_squares = aggregate(
        "baseline",
        lit(0).cast("decimal(38, 0)"),
        lambda acc, count: acc + square(count),
    )
    # Scale the deviation from the mean by baseline_hours, and the variance by its square.
    scaled_deviation = col("event_count") * baseline_hours - col("total")
    scaled_variance = greatest(
        sum_of_squares * baseline_hours - square(col("total")), lit(baseline_hours**2)
    )
    return (
        candidates.withColumn("total", baseline_sum)
        .filter(
            (scaled_deviation > 0)
            & (square(scaled_deviation) >= scaled_variance * min_score**2)
        )
        .select(
            "repo_name",
            period_start(col("hour"), HOUR).alias("hour_start"),
            "event_count",
            (col("total") / baseline_hours).alias("baseline_mean"),
            (scaled_deviation / sqrt(scaled_variance)).alias("score"),
        )
    )


def compute_contributor_concentration(
    events: DataFrame, categories: DataFrame
) -> DataFrame:
    """Measure how concentrated each repo's code activity is among its contributors.

    `half_cover` is the minimum number of logins that account for half of the code events.

    Logins with equal event counts are grouped into tiers to avoid sorting them individually. A repo
    with n events has fewer than sqrt(2n) tiers, regardless of its number of contributors.
    """
    tiers = (
        with_category(filter_attributed_events(timed(events)), categories)
        .filter(col("category") == CODE)
        .groupBy("repo_name", "actor_login")
        .agg(F.count("*").alias("each"))
        .groupBy("repo_name", "each")
        .agg(F.count("*").alias("logins"), F.min("actor_login").alias("first_login"))
        .withColumn("events", col("each") * col("logins"))
    )
    running_window = Window.partitionBy("repo_name").orderBy(desc("each"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    higher_tier_events = F.sum("events").over(running_window) - col("events")
    remaining_events = F.sum("events").over(full_window) / 2 - higher_tier_events
    logins_needed = least(
        greatest(ceil(remaining_events / col("each")), lit(0)), "logins"
    )
    return (
        tiers.withColumn("needed", logins_needed)
        .groupBy("repo_name")
        .agg(
            F.sum("events").alias("code_events"),
            F.sum("logins").alias("contributors"),
            max_by("first_login", "each").alias("top_actor"),
            (F.max("each") / F.sum("events")).alias("top_share"),
            F.sum("needed").alias("half_cover"),
        )
    )


def _actors() -> Column:
    return count_distinct(null_if_unknown("actor_login")).alias("actors")
