"""Audit queries that run on a recorded dataset."""

from pyspark.sql import DataFrame, SparkSession

from eventpulse.audits import feed, polls, queue, store
from eventpulse.sources.dataset import Dataset
from eventpulse.stats.write_log import get_latest_stats


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly poller health: request outcomes, minimum quota and longest wait for a page."""
    return polls.compute_hourly_health(Dataset(spark, data_dir).polls)


def mark_skipped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that ingest skipped because they first appeared below the high-water mark."""
    return polls.find_events_skipped_by_high_water_mark(Dataset(spark, data_dir).polls)


def poll_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that do not overlap the poller's earlier ones, a sign that it polls too slowly."""
    return polls.find_coverage_gaps(Dataset(spark, data_dir).polls)


def poll_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each poller's events that reached the queue, and those no other poller fetched."""
    dataset = Dataset(spark, data_dir)
    return polls.audit_delivery_by_poller(dataset.polls, dataset.messages)


def queue_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-minute queue partition skew caused by keying on event type."""
    return queue.compute_partition_load(Dataset(spark, data_dir).messages)


def message_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in queue messages to detect producer schema drift."""
    return queue.compute_field_usage(Dataset(spark, data_dir).messages)


def repeated_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events delivered more than once and whether the duplicates conflict."""
    return feed.find_duplicate_deliveries(Dataset(spark, data_dir).events)


def repo_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renamed repos from events redelivered under a new name."""
    return feed.detect_repo_renames(Dataset(spark, data_dir).events)


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repos and accounts whose counts are split across case or whitespace variants."""
    return feed.find_spelling_variants(Dataset(spark, data_dir).events)


def watermark_loss_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived events that each candidate watermark delay would drop as late."""
    return feed.count_late_events_by_delay(Dataset(spark, data_dir).events)


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the feed for each event type."""
    return feed.find_feed_gaps(Dataset(spark, data_dir).events)


def stats_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-minute totals across the three independently written stats tables."""
    return store.compute_totals_by_kind(
        get_latest_stats(Dataset(spark, data_dir).stat_writes)
    )


def overwritten_counts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored counts that a restarted or overlapping run overwrote with a lower value."""
    return store.find_overwritten_counts(Dataset(spark, data_dir).stat_writes)


def faulty_store_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that were written to the store twice, or to only some of its tables."""
    return store.find_faulty_batches(Dataset(spark, data_dir).stat_writes)
