"""Entry points for running the reports on a recorded dataset."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventpulse.operators.lineage import new_work_folder
from eventpulse.reports import dashboard, history, panels
from eventpulse.reports.categories import EVENT_TYPES, with_category
from eventpulse.settings import DEFAULT_LIMIT, LONGEST_LOOKBACK_MINUTES, Lookback
from eventpulse.sources.dataset import RECORDED_LOOKBACK, RECORDED_PRESENT, Dataset
from eventpulse.stats.registry import (
    extend_registry,
    find_new_repos,
    to_registry_entries,
)
from eventpulse.stats.write_log import get_latest_stats

LONGEST_LOOKBACK = Lookback(RECORDED_PRESENT, LONGEST_LOOKBACK_MINUTES)


def total_event_count(
    spark: SparkSession, data_dir: str, lookback: Lookback = RECORDED_LOOKBACK
) -> DataFrame:
    """Count the events in the lookback, used as the dashboard's liveness indicator."""
    return panels.total_events(_load_counts(spark, data_dir, lookback), lookback)


def event_counts_over_time(
    spark: SparkSession, data_dir: str, lookback: Lookback = RECORDED_LOOKBACK
) -> DataFrame:
    """Count events per minute and event type for the activity chart."""
    return panels.event_volume(_load_counts(spark, data_dir, lookback), lookback)


def event_volume_pivot(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = RECORDED_LOOKBACK,
    event_types: Sequence[str] = EVENT_TYPES,
) -> DataFrame:
    """Pivot the activity chart's counts to one row per minute and one column per event type."""
    return panels.wide_event_volume(
        _load_counts(spark, data_dir, lookback), lookback, event_types
    )


def top_event_types(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = RECORDED_LOOKBACK,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the most frequent event types."""
    return panels.most_active(
        _load_counts(spark, data_dir, lookback), "event_type", lookback, limit
    )


def top_active_repos(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = RECORDED_LOOKBACK,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """The repos with the most events."""
    return panels.most_active(
        _load_counts(spark, data_dir, lookback), "repo_name", lookback, limit
    )


def top_contributors(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = RECORDED_LOOKBACK,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """The accounts with the most events."""
    return panels.most_active(
        _load_counts(spark, data_dir, lookback), "actor_login", lookback, limit
    )


def trending_repos(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = RECORDED_LOOKBACK,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the top repos by growth between the lookback's halves, newly active repos first."""
    return panels.trending(_load_counts(spark, data_dir, lookback), lookback, limit)


def repo_trend_table(
    spark: SparkSession, data_dir: str, lookback: Lookback = LONGEST_LOOKBACK
) -> DataFrame:
    """Return the full trending ranking, for looking up the rank of any active repo."""
    return panels.trending(
        _load_counts(spark, data_dir, lookback), lookback, limit=None
    )


def new_repos(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = RECORDED_LOOKBACK,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the repos with the latest `first_seen_at`."""
    dataset = Dataset(spark, data_dir)
    recent = find_new_repos(
        dataset.registry, to_registry_entries(dataset.events), lookback.start
    )
    return panels.get_newest_repos(recent, lookback, limit)


def activity_by_category(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = RECORDED_LOOKBACK,
    top_types: int | None = 1_000,
) -> DataFrame:
    """Count events of the most frequent types by category: code, discussion, social and other."""
    counts = _load_counts(spark, data_dir, lookback)
    categories = Dataset(spark, data_dir).categories
    return panels.category_totals(counts, categories, lookback, top_types)


def categorize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived event with its activity category."""
    dataset = Dataset(spark, data_dir)
    return with_category(dataset.events.drop("received_at"), dataset.categories)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback: Lookback = RECORDED_LOOKBACK,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Write all eight dashboard panels from the stored stats and the registry."""
    dataset = Dataset(spark, data_dir)
    output = dashboard.panel_table(
        spark, output_dir or new_work_folder(spark, "panels")
    )
    stats = get_latest_stats(dataset.stat_writes)
    dashboard.refresh_dashboard(
        output, stats, dataset.registry, dataset.categories, lookback, limit
    )
    return output.read()


def lookback_sweep(
    spark: SparkSession,
    data_dir: str,
    present: datetime = RECORDED_PRESENT,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the top event types, repos and contributors for each lookback slider value."""
    return history.rank_top_per_lookback(
        Dataset(spark, data_dir).events, present, limit
    )


def trending_history(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return snapshots of the trending panel at 15-minute intervals."""
    return history.trending_over_time(Dataset(spark, data_dir).events, limit=limit)


def contributor_rank_moves(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return each day's top contributors with their previous-day rank."""
    return history.daily_rank_changes(Dataset(spark, data_dir).events, limit)


def top_repos_per_category(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the most active repos per day and activity category."""
    dataset = Dataset(spark, data_dir)
    return history.daily_top_repos_by_category(
        dataset.events, dataset.categories, limit
    )


def category_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity category's share of events per hour."""
    dataset = Dataset(spark, data_dir)
    return history.hourly_category_shares(dataset.events, dataset.categories)


def registry_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly seen repos per day, with the cumulative size of the registry."""
    dataset = Dataset(spark, data_dir)
    return history.daily_registry_growth(
        extend_registry(dataset.registry, to_registry_entries(dataset.events))
    )


def _load_counts(spark: SparkSession, data_dir: str, lookback: Lookback) -> DataFrame:
    return panels.events_as_counts(Dataset(spark, data_dir).events, lookback)
