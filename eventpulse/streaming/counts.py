"""Streaming queries that maintain windowed counts in keyed tables.

Spark partially aggregates before the shuffle, so a hot key produces one row per task. Open windows
are held in checkpointed state, and each micro-batch upserts only the rows that changed. Rows hold
totals rather than increments, so replaying a batch is idempotent.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct, window
from pyspark.sql.streaming import StreamingQuery

from eventpulse.reports.categories import with_category
from eventpulse.settings import StreamSettings, utc, wall_clock
from eventpulse.sources.queue import Queue
from eventpulse.sources.table import Table
from eventpulse.sources.versions import WriteMode
from eventpulse.stats.store import StatsStore
from eventpulse.stats.windows import (
    ACTOR,
    EVENT_TYPE,
    REPO,
    window_bounds,
    count_by_window,
)
from eventpulse.streaming.runner import (
    BatchReport,
    Reporter,
    all_or_none,
    log_report,
    start_updates,
)
from eventpulse.streaming.watermark import parse_event_stream, real_times


def start_all_stats(
    queue: Queue,
    store: StatsStore,
    progress_dir: str,
    settings: StreamSettings = StreamSettings(),
    *,
    report: Reporter = log_report,
) -> list[StreamingQuery]:
    """Start the queries that maintain all three stats tables and the registry.

    Event types use a separate query. In a shared query, each of the far more numerous repo and
    actor rows would add an empty 400-byte sketch to the shuffle and the state store.
    """
    with all_or_none() as queries:
        for name, kinds in {"types": [EVENT_TYPE], "names": [REPO, ACTOR]}.items():
            query_dir = f"{progress_dir}/{name}"
            queries.append(
                start_stats(queue, store, query_dir, settings, kinds, report=report)
            )
    return queries


def start_stats(
    queue: Queue,
    store: StatsStore,
    progress_dir: str,
    settings: StreamSettings,
    kinds: Sequence[str],
    *,
    clock: Callable[[], datetime] = wall_clock,
    report: Reporter = log_report,
) -> StreamingQuery:
    """Start a query that maintains the tables for `kinds`, plus the registry if repos are included.

    The kinds share one query, so the queue is read and decoded once, and they fail and resume
    together. `clock` supplies the first-seen timestamp for each batch's new repos.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for batch_report in store_batch(store, batch, batch_id, kinds, clock):
            report(batch_report)

    events = parse_event_stream(queue, settings, settings.window)
    counts = count_by_window(events, kinds, settings.window, estimate_repos=True)
    return start_updates(
        real_times(counts, settings.window), write_batch, progress_dir, settings
    )


def store_batch(
    store: StatsStore,
    batch: DataFrame,
    batch_id: int,
    kinds: Sequence[str],
    clock: Callable[[], datetime] = wall_clock,
) -> list[BatchReport]:
    """Upsert stats rows, register new repos, and return a report for each kind's table."""
    reports = []
    for kind, num_upserted in store.write(batch, WriteMode.UPSERT, kinds).items():
        change_counts = _count_last_write_changes(store.tables[kind], num_upserted)
        new_repos = (
            _register_repos_from_last_write(store, clock())
            if kind == REPO and num_upserted
            else 0
        )
        reports.append(
            BatchReport(kind, batch_id, num_upserted, *change_counts, new_repos)
        )
    return reports


def count_table(spark: SparkSession, path: str, key: str, *extra_columns: str) -> Table:
    """Return a table of event counts per window and `key`."""
    columns = f"window_start timestamp, window_end timestamp, {key} string, event_count bigint"
    schema = ", ".join([columns, *extra_columns])
    keys = ["window_start", key]
    return Table(
        spark, path, schema, keys=keys, time_column="window_start", period="hour"
    )


def run_count_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for `start_numbered_run`."""
    return count_table(spark, path, "event_type", "last_run int")


def start_numbered_run(
    queue: Queue,
    table: Table,
    progress_dir: str,
    run_number: int,
    settings: StreamSettings = StreamSettings(),
    *,
    report: Reporter = log_report,
) -> StreamingQuery:
    """Count events per window and event type, tagging each written row with `run_number`.

    A run that starts without a checkpoint counts from zero and overwrites existing counts. The
    run number identifies the affected windows so they can be recounted.
    """

    def select_keys(events: DataFrame) -> DataFrame:
        return events.select(
            "event_time", "event_type", lit(run_number).alias("last_run")
        )

    return _start_count_stream(
        queue, select_keys, table, progress_dir, settings, report
    )


def start_repo_counts(
    queue: Queue,
    table: Table,
    progress_dir: str,
    settings: StreamSettings = StreamSettings(),
    *,
    slide: str | None = None,
    report: Reporter = log_report,
) -> StreamingQuery:
    """Maintain event counts per window and repo. Pass a `slide` interval for sliding windows."""

    def select_keys(events: DataFrame) -> DataFrame:
        return events.select("event_time", "repo_name")

    return _start_count_stream(
        queue, select_keys, table, progress_dir, settings, report, slide
    )


def start_category_stats(
    queue: Queue,
    categories: DataFrame,
    table: Table,
    progress_dir: str,
    settings: StreamSettings = StreamSettings(),
    *,
    report: Reporter = log_report,
) -> StreamingQuery:
    """Maintain event counts per window and activity category."""

    def select_keys(events: DataFrame) -> DataFrame:
        return with_category(events, categories).select("event_time", "category")

    return _start_count_stream(
        queue, select_keys, table, progress_dir, settings, report
    )


def _count_last_write_changes(table: Table, num_upserted: int) -> tuple[int, int]:
    """Return the (inserted, changed) row counts for the table's last upsert."""
    if not num_upserted:
        return 0, 0
    upserted, previous = table.last_write()
    if previous is None:
        return num_upserted, 0
    key = struct(*table.keys).alias("key")
    values = struct(*upserted.drop(*table.keys).columns)
    old_values = previous.select(key, values.alias("old"))
    matched = upserted.select(key, values.alias("new")).join(old_values, "key")
    num_matched, num_changed = matched.agg(
        count("*"), count_if(col("new") != col("old"))
    ).first()
    return num_upserted - num_matched, num_changed


def _register_repos_from_last_write(store: StatsStore, seen_at: datetime) -> int:
    """Register new repos, reading them back from the repo table to avoid recomputing the batch."""
    upserted, _ = store.tables[REPO].last_write()
    repos = upserted.selectExpr("stat_key AS repo_name").distinct()
    return store.registry.insert_missing(
        repos.withColumn("first_seen_at", lit(utc(seen_at)))
    )


def _start_count_stream(
    queue: Queue,
    select_keys: Callable[[DataFrame], DataFrame],
    table: Table,
    progress_dir: str,
    settings: StreamSettings,
    report: Reporter,
    slide: str | None = None,
) -> StreamingQuery:
    """Start a windowed count, grouped by the columns `select_keys` returns besides `event_time`."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        num_upserted = table.upsert(batch)
        change_counts = _count_last_write_changes(table, num_upserted)
        report(BatchReport(table.root.path, batch_id, num_upserted, *change_counts))

    slide_duration = slide or settings.window
    events = select_keys(parse_event_stream(queue, settings, slide_duration))
    group_keys = events.drop("event_time").columns
    counts = (
        events.groupBy(window("event_time", settings.window, slide), *group_keys)
        .agg(count("*").alias("event_count"))
        .select(*window_bounds(), *group_keys, "event_count")
    )
    return start_updates(
        real_times(counts, slide_duration), write_batch, progress_dir, settings
    )
