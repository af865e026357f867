"""Stats jobs that run against a recorded dataset."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, struct, when

from eventpulse.functions.clock import utc_date
from eventpulse.ingest.messages import decode_timestamped_events
from eventpulse.operators.lineage import materialize, new_work_folder
from eventpulse.reports.panels import most_active
from eventpulse.settings import DEFAULT_WINDOW, LONGEST_LOOKBACK_MINUTES, Lookback, utc
from eventpulse.sources.dataset import RECORDED_LOOKBACK, RECORDED_PRESENT, Dataset
from eventpulse.sources.versions import WriteMode
from eventpulse.stats import registry, rollups, upkeep, write_log
from eventpulse.stats.store import StatsStore
from eventpulse.stats.windows import (
    ACTOR,
    EVENT_TYPE,
    KEY_COLUMNS,
    REPO,
    STAT_KEY,
    select_stats_by_kind,
    count_by_window,
)

# Arrival time range of each nightly run. The last one is repeated to simulate a scheduler retry.
NIGHTLY_ARRIVAL_RANGES = (
    (None, utc("2025-03-19")),
    (utc("2025-03-19"), utc("2025-03-20")),
    (utc("2025-03-20"), None),
    (utc("2025-03-20"), None),
)


def stats_by_event_type(
    spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW
) -> DataFrame:
    """Count events and distinct repos per window and event type over the full archive."""
    return select_stats_by_kind(
        count_by_window(Dataset(spark, data_dir).events, [EVENT_TYPE], window),
        EVENT_TYPE,
    )


def stats_by_repo(
    spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW
) -> DataFrame:
    """Count events per window and repo over the full archive."""
    return select_stats_by_kind(
        count_by_window(Dataset(spark, data_dir).events, [REPO], window), REPO
    )


def stats_by_actor(
    spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW
) -> DataFrame:
    """Count events per window and actor login over the full archive."""
    return select_stats_by_kind(
        count_by_window(Dataset(spark, data_dir).events, [ACTOR], window), ACTOR
    )


def backfill_minute_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: str = DEFAULT_WINDOW,
) -> DataFrame:
    """Backfill the three stats tables, partitioned by day, from the event archive."""
    store = StatsStore(
        spark, output_dir or new_work_folder(spark, "store"), period="day"
    )
    upkeep.backfill(store, Dataset(spark, data_dir).events, window)
    return store.read_all()


def nightly_stats_catch_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: Sequence[
        tuple[datetime | None, datetime | None]
    ] = NIGHTLY_ARRIVAL_RANGES,
) -> DataFrame:
    """Merge each night's new events into the stats store and return daily totals after each run."""
    store = StatsStore(
        spark, output_dir or new_work_folder(spark, "store"), period="day"
    )
    run_summaries, last_snapshot = [], None
    for run_no, (since, until) in enumerate(arrivals, start=1):
        upkeep.backfill_stats(store, Dataset(spark, data_dir).events, since, until)
        snapshot = store.read_all()
        # Data files are immutable, so reuse the previous summary if the file list is unchanged.
        if last_snapshot is None or not snapshot.sameSemantics(last_snapshot):
            last_snapshot = snapshot
            daily_totals = materialize(_summarize_stats_by_day(snapshot))
        run_summaries.append(daily_totals.withColumn("run_no", lit(run_no)))

    run_window = Window.partitionBy("stat_kind", "event_date").orderBy("run_no")
    delta = col("stored_events") - lag("stored_events", default=0).over(run_window)
    key_columns = ["run_no", "stat_kind", "event_date"]
    return reduce(DataFrame.union, run_summaries).select(
        *key_columns,
        "stored_rows",
        "stored_events",
        delta.alias("added_events"),
        "repo_minutes"
    )


def stats_drill_down(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback: Lookback = RECORDED_LOOKBACK,
) -> DataFrame:
    """Return the full stored history of the dashboard's most active repos and actors."""
    store = StatsStore(spark, output_dir or new_work_folder(spark, "store"))
    store.write(
        write_log.get_latest_stats(Dataset(spark, data_dir).stat_writes),
        WriteMode.REPLACE,
    )

    def get_top_key_history(kind: str) -> DataFrame:
        top_keys = most_active(
            store.read(kind, lookback.start), KEY_COLUMNS[kind], lookback
        )
        return store.history(
            kind, [row[KEY_COLUMNS[kind]] for row in top_keys.collect()]
        )

    histories = get_top_key_history(REPO).union(get_top_key_history(ACTOR))
    return histories.select(
        "stat_kind", "stat_key", "window_start", "window_end", "event_count"
    )


def resolve_latest_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the upsert log into the three stats tables, keeping the latest row per key."""
    store = StatsStore(spark, output_dir or new_work_folder(spark, "store"))
    latest_stats = write_log.get_latest_stats(Dataset(spark, data_dir).stat_writes)
    store.write(latest_stats, WriteMode.REPLACE)
    return store.read_all().select(*latest_stats.columns)


def upsert_write_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return write metrics and the number of newly seen repos for each logged batch."""
    dataset = Dataset(spark, data_dir)
    return write_log.compute_write_counters(dataset.stat_writes, dataset.registry)


def first_seen_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the archive's repos into the first-seen registry without overwriting existing rows."""
    dataset = Dataset(spark, data_dir)
    table = registry.registry_table(
        spark, output_dir or new_work_folder(spark, "registry")
    )
    table.insert_missing(registry.earliest(dataset.registry))
    registry.register_repos(table, dataset.events)
    existing_repos = dataset.registry.select(
        struct("repo_name").alias("known")
    ).distinct()
    joined = table.read().join(
        existing_repos, struct("repo_name") == col("known"), "left"
    )
    return joined.select(
        "repo_name", "first_seen_at", col("known").isNull().alias("is_new")
    )


def registry_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: DataFrame | None = None,
    since: datetime = Lookback(RECORDED_PRESENT, LONGEST_LOOKBACK_MINUTES).start,
) -> DataFrame:
    """Return first-seen timestamps for `names` and for repos first seen at or after `since`.

    `names` defaults to the repos with stats in the dashboard's lookback window.
    """
    dataset = Dataset(spark, data_dir)
    table = registry.registry_table(
        spark, output_dir or new_work_folder(spark, "registry")
    )
    table.insert_missing(registry.earliest(dataset.registry))
    if names is None:
        recent_writes = dataset.stat_writes.filter(
            col("window_start") >= RECORDED_LOOKBACK.start
        )
        names = select_stats_by_kind(recent_writes, REPO)
    results = {
        "by_name": registry.lookup_first_seen(table, names),
        "by_first_sight": table.read(since),
    }
    tagged = (
        df.select(lit(lookup).alias("lookup"), "*") for lookup, df in results.items()
    )
    return reduce(DataFrame.union, tagged)


def merge_recount_into_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the stats stored by previous runs with a batch recount of the queue."""
    dataset = Dataset(spark, data_dir)
    store = StatsStore(spark, output_dir or new_work_folder(spark, "store"))
    if not any(table.is_written() for table in store.tables.values()):
        store.write(write_log.get_latest_stats(dataset.stat_writes), WriteMode.APPEND)
    return upkeep.merge_recount(
        store, decode_timestamped_events(dataset.messages)
    ).outcomes


def downsample_old_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    present: datetime = RECORDED_PRESENT,
) -> DataFrame:
    """Write a store with minute stats older than the longest lookback downsampled to hourly."""
    store = StatsStore(spark, output_dir or new_work_folder(spark, "store"))
    latest_stats = write_log.get_latest_stats(Dataset(spark, data_dir).stat_writes)
    cutoff = Lookback(present, LONGEST_LOOKBACK_MINUTES).start
    store.write(upkeep.downsample_to_hours(latest_stats, cutoff), WriteMode.REPLACE)
    grain = when(upkeep.is_in_downsample_range(cutoff), "hour").otherwise("minute")
    return store.read_all().select(*STAT_KEY, grain.alias("grain"), "event_count")


def hourly_daily_rollups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly and daily rollups per event type, with exact distinct repo and actor counts."""
    output_dir = output_dir or new_work_folder(spark, "rollups")
    return rollups.write_rollups(Dataset(spark, data_dir).events, output_dir)


def _summarize_stats_by_day(stats: DataFrame) -> DataFrame:
    return stats.groupBy("stat_kind", utc_date("window_start").alias("event_date")).agg(
        count("*").alias("stored_rows"),
        F.sum("event_count").alias("stored_events"),
        F.sum("distinct_repo_count").alias("repo_minutes"),
    )
