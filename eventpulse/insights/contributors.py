"""Contributor activity and retention metrics.

Per-login windows run over distinct active days, so even the busiest bot adds only one row per day.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
)

from eventpulse.functions.clock import utc_date
from eventpulse.functions.names import null_if_unknown, is_known_name
from eventpulse.operators.events import timed
from eventpulse.operators.ranking import argmax


def build_contributor_profiles(events: DataFrame) -> DataFrame:
    """Return each login's event and repo counts, main repo and longest daily streak."""
    activity_stats = (
        _filter_known_actors(events)
        .groupBy("actor_login", null_if_unknown("repo_name").alias("repo_name"))
        .agg(count("*").alias("events"))
        .groupBy("actor_login")
        .agg(
            F.sum("events").alias("total_events"),
            count("repo_name").alias("repos"),
            argmax("repo_name", "events").alias("main_repo"),
        )
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_id = date_sub("event_date", row_number().over(_actor_date_window()))
    streak_stats = (
        _get_active_days(events)
        .withColumn("streak", streak_id)
        .groupBy("actor_login", "streak")
        .agg(count("*").alias("days"), F.min("event_date").alias("start"))
        .groupBy("actor_login")
        .agg(
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
            argmax("start", "days").alias("streak_start"),
        )
    )
    return activity_stats.join(streak_stats, "actor_login")


def count_daily_active_contributors(
    events: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Return exact counts of daily active, trailing-window active and new logins per day.

    Each active day is expanded to cover `trailing_days` dates, stopping before the login's next
    active day. Each login then appears at most once per date, which avoids a distinct count.
    """
    days_to_next = datediff(lead("event_date").over(_actor_date_window()), "event_date")
    active_days = _get_active_days(events).select(
        "event_date",
        least(days_to_next, lit(trailing_days)).alias("span"),
        (row_number().over(_actor_date_window()) == 1).alias("is_first"),
    )
    is_active_day = col("age") == 0
    return (
        active_days.withColumn("age", explode(sequence(lit(0), col("span") - 1)))
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            count_if(is_active_day).alias("daily_actors"),
            count("*").alias("weekly_actors"),
            count_if(is_active_day & col("is_first")).alias("new_actors"),
        )
        .filter(col("daily_actors") > 0)
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of logins grouped by first active date."""
    days_later = datediff("event_date", "cohort_date").alias("days_later")
    # Every member is active on day 0, so the maximum active count is the cohort size.
    cohort_size = F.max("active_actors").over(Window.partitionBy("cohort_date"))
    return (
        _get_active_days(events)
        .withColumn(
            "cohort_date", F.min("event_date").over(Window.partitionBy("actor_login"))
        )
        .groupBy("cohort_date", days_later)
        .agg(count("*").alias("active_actors"))
        .select(
            "cohort_date",
            "days_later",
            cohort_size.alias("cohort_size"),
            "active_actors",
        )
        .withColumn("retention", col("active_actors") / col("cohort_size"))
    )


def _filter_known_actors(events: DataFrame) -> DataFrame:
    return timed(events).filter(is_known_name("actor_login"))


def _get_active_days(events: DataFrame) -> DataFrame:
    event_date = utc_date("event_time").alias("event_date")
    return _filter_known_actors(events).select("actor_login", event_date).distinct()


def _actor_date_window() -> WindowSpec:
    return Window.partitionBy("actor_login").orderBy("event_date")
