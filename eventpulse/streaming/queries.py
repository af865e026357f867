"""Streaming jobs that run over a recorded dataset until all input is consumed.

Each job writes its tables and checkpoints under `output_dir` and returns its output.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventpulse.functions.clock import period_index
from eventpulse.ingest.messages import decode
from eventpulse.ingest.pages import EVENT_FIELDS
from eventpulse.operators.lineage import new_work_folder
from eventpulse.settings import (
    BACKLOG_SETTINGS,
    DEFAULT_LOOKBACK_MINUTES,
    StreamSettings,
    utc,
)
from eventpulse.sources import schemas
from eventpulse.sources.dataset import Dataset
from eventpulse.sources.queue import FolderQueue, stream_parquet
from eventpulse.stats.registry import earliest
from eventpulse.stats.store import StatsStore
from eventpulse.stats.windows import ACTOR, EVENT_TYPE, KINDS, REPO
from eventpulse.streaming import counts, dedupe
from eventpulse.streaming.alerts import DEFAULT_THRESHOLD, RateAlerts
from eventpulse.streaming.forks import ForkMatcher
from eventpulse.streaming.ingest import start_ingest
from eventpulse.streaming.replay import IMMEDIATE_TRIGGER_SETTINGS, Replay
from eventpulse.streaming.runner import BatchReport, await_all, log_report
from eventpulse.streaming.sessions import SessionizationJob
from eventpulse.streaming.trending import LiveTrending

# Timestamps in the recorded dataset: a midway stop and the first trigger after the last message.
STOPPED_AT = utc("2025-03-20 10:30")
LAST_TRIGGER_AT = utc("2025-03-20 12:05:30")
HOURLY_PUBLISH_TIMES = (utc("2025-03-20 10:00"), utc("2025-03-20 11:00"))

# A watermark delay larger than the full range of valid message timestamps.
UNBOUNDED_LATENESS = "3700000 days"


def stream_ingest_polls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Publish new events as polls arrive, tracking each poller's high-water mark across batches."""
    path, progress_dir = _get_table_and_progress_paths(spark, output_dir, "queue")
    polls = Dataset(spark, data_dir).polls
    replay = Replay.in_equal_parts(polls, "poll_seq", batches, progress_dir)
    poll_stream = stream_parquet(spark, replay.path, schemas.POLLS)
    queue = FolderQueue(spark, path)
    replay.feed(
        start_ingest(poll_stream, queue, progress_dir, IMMEDIATE_TRIGGER_SETTINGS)
    )
    published_df = queue.read(
        "poller_id bigint, poll_seq bigint, page_pos int, msg_value binary"
    )
    return decode(published_df).select(
        "poller_id", "poll_seq", "page_pos", *EVENT_FIELDS
    )


def stream_stats_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = BACKLOG_SETTINGS,
) -> DataFrame:
    """Incrementally update the event type, repo and actor stats and the first-seen registry."""
    store, progress_dir = _get_store_and_progress_dir(spark, output_dir)
    queue = Dataset(spark, data_dir).queue
    await_all(*counts.start_all_stats(queue, store, progress_dir, settings))
    return store.read_all().drop("distinct_repo_count")


def stream_write_ledger(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = HOURLY_PUBLISH_TIMES,
    lateness: str = UNBOUNDED_LATENESS,
) -> DataFrame:
    """Return per-batch write metrics: rows actually inserted or modified, and new repos.

    The queue is replayed in batches split at the timestamps in `cuts`. The last batch is then
    written again to simulate a retry after a crash, which must be a no-op.
    """
    store, progress_dir = _get_store_and_progress_dir(spark, None)
    dataset = Dataset(spark, data_dir)
    store.registry.insert_missing(earliest(dataset.registry))
    cutoff_flags = ((col("enqueued_at") >= utc(cutoff)).cast("int") for cutoff in cuts)
    replay = Replay(dataset.messages, sum(cutoff_flags, lit(1)), progress_dir)
    last_send_no = len(cuts) + 1
    send_numbers = range(1, last_send_no + 2)
    reports = {
        (n, kind): BatchReport(kind, n, offered=0)
        for n in send_numbers
        for kind in KINDS
    }

    def record_report(report: BatchReport, send_no: int | None = None) -> None:
        log_report(report)
        reports[send_no or replay.delivered_numbers()[-1], report.output] = report

    queue = FolderQueue(spark, replay.path)
    settings = replace(IMMEDIATE_TRIGGER_SETTINGS, lateness=lateness)
    replay.feed(
        *counts.start_all_stats(
            queue, store, progress_dir, settings, report=record_report
        )
    )
    for kind in KINDS:
        if (last_report := reports[last_send_no, kind]).offered:
            batch_df, _ = store.tables[kind].last_write()
            record_report(
                *counts.store_batch(store, batch_df, last_report.batch_id, [kind]),
                last_send_no + 1,
            )

    rows = [
        (*key, r.offered, r.inserted, r.modified, r.new_repos)
        for key, r in reports.items()
    ]
    metrics_schema = (
        "offered bigint, inserted bigint, modified bigint, new_repos bigint"
    )
    return spark.createDataFrame(
        rows, f"send_no int, stat_kind string, {metrics_schema}"
    )


def stream_event_type_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-minute event counts and approximate distinct repo counts by event type."""
    store, progress_dir = _get_store_and_progress_dir(spark, output_dir)
    queue = Dataset(spark, data_dir).queue
    await_all(
        counts.start_stats(
            queue, store, progress_dir, BACKLOG_SETTINGS, kinds=[EVENT_TYPE]
        )
    )
    return store.read(EVENT_TYPE)


def stream_repo_stats_and_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_clock: datetime = LAST_TRIGGER_AT,
) -> DataFrame:
    """Maintain per-minute repo counts and register new repos without updating existing entries."""
    store, progress_dir = _get_store_and_progress_dir(spark, output_dir)
    dataset = Dataset(spark, data_dir)
    store.registry.insert_missing(earliest(dataset.registry))
    query = counts.start_stats(
        dataset.queue,
        store,
        progress_dir,
        BACKLOG_SETTINGS,
        kinds=[REPO],
        clock=lambda: batch_clock,
    )
    await_all(query)
    registry = store.registry.read().withColumnRenamed("repo_name", "registered")
    join_condition = col("repo_name").eqNullSafe(col("registered"))
    return store.read(REPO).join(registry, join_condition).drop("registered")


def stream_actor_stats_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stopped_at: datetime = STOPPED_AT,
) -> DataFrame:
    """Maintain per-minute actor counts across a restart, resuming only windows still open."""
    store, progress_dir = _get_store_and_progress_dir(spark, output_dir)
    is_after_stop = col("enqueued_at") >= utc(stopped_at)
    replay = Replay(
        Dataset(spark, data_dir).messages, is_after_stop.cast("int"), progress_dir
    )
    queue = FolderQueue(spark, replay.path)
    replay.feed_with_restarts(
        lambda: counts.start_stats(
            queue, store, progress_dir, BACKLOG_SETTINGS, kinds=[ACTOR]
        )
    )
    return store.read(ACTOR)


def stream_restart_lost_checkpoint(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stopped_at: datetime = STOPPED_AT,
    downtime: timedelta = timedelta(seconds=20),
) -> DataFrame:
    """Restart from the latest offset without a checkpoint; new counts overwrite earlier ones."""
    output_dir = output_dir or new_work_folder(spark, "restart")
    table = counts.run_count_table(spark, f"{output_dir}/event_type_stats")
    queue = Dataset(spark, data_dir).queue
    queues_by_run = {
        1: replace(queue, until=stopped_at),
        2: replace(queue, since=stopped_at + downtime),
    }
    for run, run_queue in queues_by_run.items():
        progress_dir = f"{output_dir}/progress-{run}"
        await_all(
            counts.start_numbered_run(
                run_queue, table, progress_dir, run, BACKLOG_SETTINGS
            )
        )
    return table.read().drop("window_end")


def stream_late_cutoff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_length: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Count events per repo across micro-batches, dropping late events for closed windows."""
    path, progress_dir = _get_table_and_progress_paths(spark, output_dir, "repo_counts")
    messages = Dataset(spark, data_dir).messages
    replay = Replay(messages, period_index("enqueued_at", batch_length), progress_dir)
    table = counts.count_table(spark, path, "repo_name")
    queue = FolderQueue(spark, replay.path)
    replay.feed(
        counts.start_repo_counts(queue, table, progress_dir, IMMEDIATE_TRIGGER_SETTINGS)
    )
    return table.read().drop("window_end")


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate queued events by event ID."""
    path, progress_dir = _get_table_and_progress_paths(spark, output_dir, "events")
    await_all(
        dedupe.start_dedupe(
            Dataset(spark, data_dir).queue, path, progress_dir, BACKLOG_SETTINGS
        )
    )
    return dedupe.read_unique_events(spark, path)


def stream_sliding_repo_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-repo event counts over a 30-minute window that slides every five minutes."""
    path, progress_dir = _get_table_and_progress_paths(spark, output_dir, "totals")
    table = counts.count_table(spark, path, "repo_name")
    queue = Dataset(spark, data_dir).queue
    settings = replace(BACKLOG_SETTINGS, window=f"{DEFAULT_LOOKBACK_MINUTES} minutes")
    await_all(
        counts.start_repo_counts(
            queue, table, progress_dir, settings, slide="5 minutes"
        )
    )
    return table.read()


def stream_category_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-minute event counts by activity category."""
    path, progress_dir = _get_table_and_progress_paths(spark, output_dir, "categories")
    dataset = Dataset(spark, data_dir)
    table = counts.count_table(spark, path, "category")
    query = counts.start_category_stats(
        dataset.queue, dataset.categories, table, progress_dir, BACKLOG_SETTINGS
    )
    await_all(query)
    return table.read()


def stream_trending_repos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Refresh the trending table after each micro-batch, as of the latest enqueue time."""
    job = LiveTrending(
        spark, *_get_table_and_progress_paths(spark, output_dir, "trending")
    )
    messages = Dataset(spark, data_dir).messages
    replay = Replay.in_equal_parts(messages, "enqueued_at", batches, job.progress_dir)
    replay.feed(job.start(FolderQueue(spark, replay.path), IMMEDIATE_TRIGGER_SETTINGS))
    return job.read()


def stream_contributor_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each contributor's events and return both closed and open sessions."""
    job = SessionizationJob(
        spark, *_get_table_and_progress_paths(spark, output_dir, "sessions")
    )
    await_all(job.start(Dataset(spark, data_dir).queue, BACKLOG_SETTINGS))
    return job.read()


def stream_fork_to_pull_request(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match forks with the pull request that follows within an hour."""
    job = ForkMatcher(
        spark, *_get_table_and_progress_paths(spark, output_dir, "matches")
    )
    await_all(job.start(Dataset(spark, data_dir).queue, BACKLOG_SETTINGS))
    return job.read()


def stream_actor_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Emit one alert per episode in which an actor's event rate is at or above `threshold`."""
    job = RateAlerts(spark, *_get_table_and_progress_paths(spark, output_dir, "alerts"))
    await_all(job.start(Dataset(spark, data_dir).queue, BACKLOG_SETTINGS, threshold))
    return job.read()


def _get_table_and_progress_paths(
    spark: SparkSession, output_dir: str | None, table_name: str
) -> tuple[str, str]:
    output_dir = output_dir or new_work_folder(spark, table_name)
    return f"{output_dir}/{table_name}", f"{output_dir}/progress"


def _get_store_and_progress_dir(
    spark: SparkSession, output_dir: str | None
) -> tuple[StatsStore, str]:
    path, progress_dir = _get_table_and_progress_paths(spark, output_dir, "store")
    return StatsStore(spark, path), progress_dir
