"""Conversion funnel from star to fork to pull request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from eventpulse.functions.clock import seconds_between
from eventpulse.operators.events import filter_attributed_events, timed
from eventpulse.operators.lineage import materialize
from eventpulse.operators.quantiles import exact_median
from eventpulse.operators.skew import materialize_with_hot_keys, salted_join
from eventpulse.reports.categories import FORK, PULL_REQUEST, STAR

_REPO_ACTOR_KEY = ["repo_name", "actor_login"]


def compute_star_funnel(events: DataFrame) -> DataFrame:
    """Return the login count at each funnel stage and the median conversion time per starred repo.

    The stages are a login's first star, its first fork at or after that star, and its first pull
    request at or after that fork. Conversion time is measured from star to pull request.
    """
    funnel_events = materialize_with_hot_keys(
        filter_attributed_events(timed(events))
        .filter(col("event_type").isin(STAR, FORK, PULL_REQUEST))
        .select(*_REPO_ACTOR_KEY, "event_type", "event_time"),
        _REPO_ACTOR_KEY,
    )

    def filter_by_type(event_type: str) -> DataFrame:
        return funnel_events.rows.filter(col("event_type") == event_type).select(
            *_REPO_ACTOR_KEY, "event_time"
        )

    def compute_next_stage(previous_stage: DataFrame, event_type: str) -> DataFrame:
        return (
            salted_join(
                filter_by_type(event_type),
                previous_stage,
                _REPO_ACTOR_KEY,
                funnel_events.hot,
            )
            .filter(col("event_time") >= col("reached_at"))
            .groupBy(*_REPO_ACTOR_KEY, "starred_at")
            .agg(F.min("event_time").alias("reached_at"))
        )

    def count_actors(stage: DataFrame, output_col: str) -> DataFrame:
        return stage.groupBy("repo_name").agg(count("*").alias(output_col))

    star_stage = (
        filter_by_type(STAR)
        .groupBy(*_REPO_ACTOR_KEY)
        .agg(F.min("event_time").alias("starred_at"))
    )
    fork_stage = materialize(
        compute_next_stage(star_stage.withColumn("reached_at", col("starred_at")), FORK)
    )
    pr_stage = materialize(
        compute_next_stage(fork_stage, PULL_REQUEST).select(
            "repo_name", seconds_between("starred_at", "reached_at").alias("seconds")
        )
    )
    return (
        count_actors(star_stage, "starred")
        .join(count_actors(fork_stage, "forked"), "repo_name", "left")
        .join(count_actors(pr_stage, "pulled"), "repo_name", "left")
        .join(
            exact_median(pr_stage, "repo_name", "seconds", "median_seconds"),
            "repo_name",
            "left",
        )
        .fillna(0, ["forked", "pulled"])
    )
