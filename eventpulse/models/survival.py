"""Predict from a new repo's first day whether it will still be active in the next three days."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    log,
    log1p,
    when,
)

from eventpulse.functions.clock import HOUR, is_weekend, seconds_between
from eventpulse.functions.names import null_if_unknown, is_known_name, repo_owner
from eventpulse.models.classifier import (
    TEST,
    TRAIN,
    TrainingResult,
    load_model,
    score,
    share,
    train_and_score,
)
from eventpulse.operators.events import timed
from eventpulse.operators.lineage import materialize
from eventpulse.operators.skew import HotKeys, salted_join
from eventpulse.reports.categories import FORK, PUSH, STAR
from eventpulse.settings import utc

# Features come from a repo's first OBSERVATION_HOURS. It is labeled as surviving if it has a later
# event within OUTCOME_HOURS of its first one.
OBSERVATION_HOURS = 24
OUTCOME_HOURS = 96


def train_survival_model(
    events: DataFrame,
    registry: DataFrame,
    model_dir: str,
    *,
    train_before: datetime,
    test_from: datetime,
    born_before: datetime,
) -> TrainingResult:
    """Train on repos first seen before `train_before`, and score all seen before `born_before`.

    Repos first seen between `train_before` and `test_from` go into a gap split to prevent leakage:
    training labels must be final by the time the first test repo is scored.
    """
    first_seen = col("first_event_at")
    events_in_range = events.filter(
        col("event_time") < utc(born_before) + OUTCOME_HOURS * HOUR
    )
    early_events = materialize(
        _get_early_events(events_in_range, registry).filter(
            first_seen < utc(born_before)
        )
    )
    labels = early_events.groupBy("repo_name").agg(
        (F.max("age") >= OBSERVATION_HOURS).alias("label")
    )
    split = when(first_seen < utc(train_before), TRAIN).when(
        first_seen >= utc(test_from), TEST
    )
    examples = _build_first_day_features(early_events).withColumn(
        "split", split.otherwise("gap")
    )
    return train_and_score(examples.join(labels, "repo_name"), model_dir)


def score_new_repos(
    events: DataFrame, registry: DataFrame, model_dir: str
) -> DataFrame:
    """Score the unregistered repos in `events` with the saved model."""
    features = _build_first_day_features(_get_early_events(events, registry))
    return score(load_model(events.sparkSession, model_dir), features)


def _get_early_events(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Return events from each unregistered repo's first OUTCOME_HOURS, with its `age` in hours."""
    repo_events = timed(events).filter(is_known_name("repo_name"))
    repo_events = repo_events.select(
        "repo_name", "actor_login", "event_type", "event_time"
    )
    new_repos = (
        repo_events.groupBy("repo_name")
        .agg(F.min("event_time").alias("first_event_at"))
        .join(registry, "repo_name", "anti")
    )
    age = seconds_between("first_event_at", "event_time") / HOUR.total_seconds()
    return (
        salted_join(
            repo_events,
            new_repos,
            ["repo_name"],
            HotKeys.find(repo_events, ["repo_name"]),
        )
        .withColumn("age", age)
        .filter(col("age") < OUTCOME_HOURS)
        .drop("event_time")
    )


def _build_first_day_features(early_events: DataFrame) -> DataFrame:
    event_type = col("event_type")
    age = col("age")
    features = {
        "volume": log(count("*")),
        "audience": log1p(count_distinct(null_if_unknown("actor_login"))),
        "last_seen": F.max(age),
        "came_back": F.max(age) >= 1,
        "active_hours": log(bit_count(bit_or(F.pow(2, floor(age)).cast("bigint")))),
        "pushes": share(event_type == PUSH),
        "creations": share(event_type == "CreateEvent"),
        "began_with_creation": count_if((event_type == "CreateEvent") & (age == 0)) > 0,
        "stars_and_forks": share(event_type.isin(STAR, FORK)),
        "issues": share(event_type.startswith("Issue")),
        "pull_requests": share(event_type.startswith("PullRequest")),
        "by_owner": share(repo_owner() == col("actor_login")),
        "by_bots": share(col("actor_login").endswith("[bot]")),
        "born_on_weekend": is_weekend("first_event_at"),
    }
    return (
        early_events.filter(age < OBSERVATION_HOURS)
        .groupBy("repo_name", "first_event_at")
        .agg(
            array(*(value.cast("double") for value in features.values())).alias(
                "features"
            )
        )
    )
