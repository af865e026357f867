"""Bot detection from account behavior, trained on manually labeled accounts."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    desc,
    hypot,
    lit,
    log,
    log1p,
    sin,
    struct,
    when,
)

from eventpulse.functions.clock import EPOCH, hour_of_day, is_weekend, seconds_between
from eventpulse.functions.names import is_known_name, repo_owner
from eventpulse.models.classifier import (
    TEST,
    TRAIN,
    TrainingResult,
    has_model,
    load_model,
    score,
    share,
    train_and_score,
)
from eventpulse.operators.events import timed
from eventpulse.operators.lineage import materialize
from eventpulse.operators.ranking import top
from eventpulse.operators.skew import HotKeys, salted_join
from eventpulse.reports.categories import FORK, PULL_REQUEST, PUSH, STAR
from eventpulse.reports.panels import events_as_counts, totals_by
from eventpulse.settings import DEFAULT_LIMIT, Lookback, utc

# An unlabeled account is classified as a bot if its score exceeds this threshold.
BOT_THRESHOLD = 0.5


def build_account_features(events: DataFrame) -> DataFrame:
    """Build a `features` array per login from its event volume, event types, repos and timing."""
    event_type = col("event_type")
    hour = hour_of_day("event_time")
    hour_angle = hour * (2 * math.pi / 24)
    features = {
        "volume": log(count("*")),
        "reach": log1p(count_distinct("repo_name")),
        "lifetime": log1p(seconds_between(F.min("event_time"), F.max("event_time"))),
        "pushes": share(event_type == PUSH),
        "pull_requests": share(event_type == PULL_REQUEST),
        "branches_and_tags": share(
            event_type.isin("CreateEvent", "DeleteEvent", "ReleaseEvent")
        ),
        "stars_and_forks": share(event_type.isin(STAR, FORK)),
        "comments": share(event_type.contains("Comment")),
        "reviews": share(event_type.contains("Review")),
        "on_own_repos": share(repo_owner() == col("actor_login")),
        "on_weekends": share(is_weekend("event_time")),
        "hours_of_day": bit_count(bit_or(F.pow(2, hour).cast("bigint"))),
        "daily_rhythm": hypot(avg(sin(hour_angle)), avg(cos(hour_angle))),
        "says_so": col("actor_login").endswith("[bot]"),
    }
    return (
        timed(events)
        .filter(is_known_name("actor_login"))
        .groupBy("actor_login")
        .agg(
            array(*(value.cast("double") for value in features.values())).alias(
                "features"
            )
        )
    )


def get_latest_labels(labels: DataFrame, test_from: datetime) -> DataFrame:
    """Return each login's latest non-null label (true wins ties), split on `labeled_at`."""
    latest = F.max(struct("labeled_at", "is_bot"))
    split = when(latest["labeled_at"] < utc(test_from), TRAIN).otherwise(TEST)
    return (
        labels.filter(col("is_bot").isNotNull())
        .groupBy("actor_login")
        .agg(split.alias("split"), latest["is_bot"].alias("label"))
    )


def train_bot_model(
    events: DataFrame, labels: DataFrame, test_from: datetime, model_dir: str
) -> TrainingResult:
    """Train on the labels assigned before `test_from` and score all accounts."""
    latest_labels = get_latest_labels(labels, test_from)
    examples = build_account_features(events).join(latest_labels, "actor_login", "left")
    return train_and_score(examples.fillna({"split": "unlabeled"}), model_dir)


def score_accounts(events: DataFrame, model_dir: str) -> DataFrame:
    """Score the accounts in `events` with the saved model, without retraining."""
    return score(
        load_model(events.sparkSession, model_dir), build_account_features(events)
    )


def get_top_human_contributors(
    events: DataFrame,
    labels: DataFrame,
    model_dir: str,
    lookback: Lookback,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the top non-bot contributors. Only accounts in the lookback window are scored.

    Manual labels take precedence over the saved model's predictions. If there is no saved model,
    every score defaults to 0.5.
    """
    totals = materialize(
        totals_by(events_as_counts(events, lookback), "actor_login", lookback)
    )
    hot_keys = HotKeys.from_counts(totals, ["actor_login"], "total_events")
    contributor_events = salted_join(events, totals, ["actor_login"], hot_keys, "semi")
    if has_model(events.sparkSession, model_dir):
        scored = score_accounts(contributor_events, model_dir).join(
            totals, "actor_login"
        )
    else:
        scored = totals.filter(is_known_name("actor_login")).withColumn(
            "score", lit(0.5)
        )
    with_labels = scored.join(get_latest_labels(labels, EPOCH), "actor_login", "left")
    humans = with_labels.filter(
        ~coalesce("label", col("score") > BOT_THRESHOLD)
    ).select("actor_login", "total_events", col("score").alias("bot_score"))
    return top(humans, [desc("total_events"), "actor_login"], limit)
