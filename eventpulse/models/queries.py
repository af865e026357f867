"""Run the models on a recorded dataset. The default dates hold out the dataset's last days."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventpulse.models import bots, forecast, recommendations, segments, survival
from eventpulse.models.classifier import has_model
from eventpulse.operators.lineage import new_work_folder, temporary_steps
from eventpulse.settings import DEFAULT_LIMIT, Lookback, utc
from eventpulse.sources.dataset import RECORDED_LOOKBACK, Dataset
from eventpulse.sources.table import save

BOT_LABELS_TEST_FROM = utc("2025-03-16")
FORECAST_DAY = utc("2025-03-19")
RECOMMEND_AT = utc("2025-03-17")
SURVIVAL_TRAIN_BEFORE = utc("2025-03-10")
SURVIVAL_TEST_FROM = utc("2025-03-13")
SURVIVAL_CREATED_BEFORE = utc("2025-03-16")


def bot_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = BOT_LABELS_TEST_FROM,
) -> DataFrame:
    """Train the bot classifier, save the model, and score every account."""
    dataset = Dataset(spark, data_dir)
    model_dir = output_dir or new_work_folder(spark, "bot-model")
    result = bots.train_bot_model(
        dataset.events, dataset.actor_labels, test_from, model_dir
    )
    return result.scored.withColumnRenamed("score", "bot_score")


def top_human_contributors(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = RECORDED_LOOKBACK,
    limit: int = DEFAULT_LIMIT,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the accounts with the most events, excluding labeled and predicted bots.

    Uses the model that `bot_classifier` saved to `model_dir`, and trains one only if none exists.
    """
    dataset = Dataset(spark, data_dir)
    model_dir = model_dir or new_work_folder(spark, "bot-model")
    if not has_model(spark, model_dir):
        with temporary_steps():
            bots.train_bot_model(
                dataset.events, dataset.actor_labels, BOT_LABELS_TEST_FROM, model_dir
            )
    return bots.get_top_human_contributors(
        dataset.events, dataset.actor_labels, model_dir, lookback, limit
    )


def event_volume_forecast(
    spark: SparkSession, data_dir: str, day: datetime = FORECAST_DAY
) -> DataFrame:
    """Return a day's forecast and actual hourly event volume per activity category."""
    dataset = Dataset(spark, data_dir)
    return forecast.forecast_day(dataset.events, dataset.categories, day).hours


def repo_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Cluster repos by their activity mix, and write each segment's centroid and size."""
    dataset = Dataset(spark, data_dir)
    result = segments.segment_repos(dataset.events, dataset.categories, count)
    save(result.centers, output_dir or new_work_folder(spark, "segments"))
    return result.repos


def repo_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_until: datetime = RECOMMEND_AT,
) -> DataFrame:
    """Write ten repo recommendations per contributor, excluding repos they have interacted with."""
    output_dir = output_dir or new_work_folder(spark, "suggestions")
    events = Dataset(spark, data_dir).events
    return recommendations.recommend(events, history_until, output_dir).suggestions


def new_repo_survival(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: datetime = SURVIVAL_TRAIN_BEFORE,
    test_from: datetime = SURVIVAL_TEST_FROM,
    born_before: datetime = SURVIVAL_CREATED_BEFORE,
) -> DataFrame:
    """Train a survival model on new repos' first-day activity, save it, and score the repos."""
    dataset = Dataset(spark, data_dir)
    result = survival.train_survival_model(
        dataset.events,
        dataset.registry,
        output_dir or new_work_folder(spark, "survival-model"),
        train_before=train_before,
        test_from=test_from,
        born_before=born_before,
    )
    return result.scored.withColumnsRenamed(
        {"label": "survived", "score": "survival_score"}
    )
