"""Query entry points that run the repo and contributor insights on a stored dataset."""

from pyspark.sql import DataFrame, SparkSession

from eventpulse.insights import contributors, funnel, overlap, repos
from eventpulse.sources.dataset import Dataset


def repo_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each repo's event count, distinct actors, category breakdown and peak minute."""
    dataset = Dataset(spark, data_dir)
    return repos.build_repo_profiles(dataset.events, dataset.categories)


def owner_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repo activity by the owning user or organization."""
    return repos.summarize_owner_activity(Dataset(spark, data_dir).events)


def repo_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a repo's activity far exceeds its trailing 24-hour baseline."""
    return repos.detect_activity_spikes(Dataset(spark, data_dir).events)


def repo_contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each repo's code activity is among its contributors."""
    dataset = Dataset(spark, data_dir)
    return repos.compute_contributor_concentration(dataset.events, dataset.categories)


def contributor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each contributor's event count, repo count, main repo and longest daily streak."""
    return contributors.build_contributor_profiles(Dataset(spark, data_dir).events)


def active_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, trailing seven-day active and new contributors."""
    return contributors.count_daily_active_contributors(Dataset(spark, data_dir).events)


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each cohort of contributors first seen on the same day."""
    return contributors.retention(Dataset(spark, data_dir).events)


def star_fork_pull_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts per repo that convert from star to fork to pull request."""
    return funnel.compute_star_funnel(Dataset(spark, data_dir).events)


def related_repos(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the most similar repos for each repo, ranked by audience overlap."""
    return overlap.related_repos(Dataset(spark, data_dir).events, limit)


def lockstep_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that repeatedly star the same repos in the same minute, outside bursts."""
    return overlap.find_lockstep_pairs(Dataset(spark, data_dir).events)
