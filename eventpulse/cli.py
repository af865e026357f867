"""Run the jobs from the command line. Paths may be on any file system that Spark can access."""

import argparse
import logging
import signal
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventpulse.catalog import get_docstring_summary, discover_queries
from eventpulse.ingest.messages import decode_timestamped_events
from eventpulse.operators.lineage import temporary_steps
from eventpulse.plans.end_to_end import start_live_pipeline
from eventpulse.reports.categories import default_categories
from eventpulse.reports.dashboard import panel_table, refresh_dashboard
from eventpulse.session import build_session
from eventpulse.settings import (
    DEFAULT_LIMIT,
    DEFAULT_LOOKBACK_MINUTES,
    LONGEST_LOOKBACK_MINUTES,
    Lookback,
    StreamSettings,
    utc,
    wall_clock,
)
from eventpulse.sources import schemas
from eventpulse.sources.queue import open_queue, stream_parquet
from eventpulse.sources.table import PERIODS
from eventpulse.stats import upkeep
from eventpulse.stats.registry import register_repos
from eventpulse.stats.store import StatsStore
from eventpulse.streaming.counts import start_all_stats
from eventpulse.streaming.ingest import start_ingest
from eventpulse.streaming.runner import await_all

log = logging.getLogger(__name__)

_OPTIONS = {
    "name": {"help": "the query; see the command 'list'"},
    "--data": {"required": True, "help": "folder of the recorded tables"},
    "--polls": {
        "required": True,
        "help": "folder in which the pollers' Parquet files land",
    },
    "--events": {"required": True, "help": "Parquet files of archived events"},
    "--queue": {"required": True, "help": "kafka://host:port/topic, or a folder"},
    "--store": {"required": True, "help": "folder of the stats store"},
    "--progress": {
        "required": True,
        "help": "folder in which the stream saves its progress",
    },
    "--panels": {
        "required": True,
        "help": "folder of the table that the dashboard reads",
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it, some rows are shown"
    },
    "--categories": {
        "help": "Parquet table of event types and categories; default: built in"
    },
    "--period": {
        "choices": list(PERIODS),
        "default": "hour",
        "help": "how the store is split",
    },
    "--window": {"default": StreamSettings.window, "help": "default: %(default)s"},
    "--lateness": {"default": StreamSettings.lateness, "help": "default: %(default)s"},
    "--trigger": {"default": StreamSettings.trigger, "help": "default: %(default)s"},
    "--once": {"action": "store_true", "help": "work off what is waiting, then stop"},
    "--from-end": {
        "action": "store_true",
        "help": "on the very first start, skip the backlog",
    },
    "--present": {"type": utc, "help": "ISO 8601 time; default: now"},
    "--since": {"type": utc, "help": "ISO 8601 time at which the job's range starts"},
    "--until": {"type": utc, "help": "ISO 8601 time before which the job's range ends"},
    "--lookback": {
        "type": int,
        "default": DEFAULT_LOOKBACK_MINUTES,
        "help": "in minutes",
    },
    "--every": {
        "type": float,
        "metavar": "SECONDS",
        "help": "refresh again after this pause",
    },
    "--limit": {"type": int, "default": DEFAULT_LIMIT, "help": "rows per ranking"},
}


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish new events from incoming poll files to the queue."""
    settings = StreamSettings(trigger=None if args.once else args.trigger)
    queue = open_queue(spark, args.queue)
    await_all(
        start_ingest(_read_poll_stream(spark, args), queue, args.progress, settings)
    )


def stats(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the stats tables and the first-seen registry up to date from the queue."""
    settings = StreamSettings(
        args.window, args.lateness, None if args.once else args.trigger
    )
    queue = open_queue(spark, args.queue)
    if args.from_end:
        queue = queue.from_end(args.progress)
    await_all(
        *start_all_stats(queue, _open_stats_store(spark, args), args.progress, settings)
    )


def live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingest and stats concurrently until one of them fails."""
    settings = StreamSettings(args.window, args.lateness, args.trigger)
    queue = open_queue(spark, args.queue)
    store = _open_stats_store(spark, args)
    await_all(
        *start_live_pipeline(
            _read_poll_stream(spark, args), queue, store, args.progress, settings
        )
    )


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh all dashboard panels from the store, once or periodically."""
    store = _open_stats_store(spark, args)
    panels = panel_table(spark, args.panels)
    if args.categories:
        categories = spark.read.schema(schemas.CATEGORIES).parquet(args.categories)
    else:
        categories = default_categories(spark)
    while True:
        lookback = Lookback(args.present or wall_clock(), args.lookback)
        recent_stats = store.read_all(lookback.start)
        new_repos = store.registry.read(lookback.start)
        refresh_dashboard(
            panels, recent_stats, new_repos, categories, lookback, args.limit
        )
        if args.every is None:
            return
        time.sleep(args.every)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild stats for an event-time range from archived events, and register their repos."""
    store = _open_stats_store(spark, args)
    events = _events(spark, args)
    upkeep.backfill(store, events, args.window, args.since, args.until)
    register_repos(store.registry, events)


def nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge archived events from an arrival-time range into the store, including late events."""
    upkeep.backfill_stats(
        _open_stats_store(spark, args),
        _events(spark, args),
        args.since,
        args.until,
        args.window,
    )


def recount(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute counts from the queue and repair the store, skipping downsampled hours."""
    store = _open_stats_store(spark, args)
    events = decode_timestamped_events(open_queue(spark, args.queue).read())
    lower_bounds = (args.since, upkeep.get_downsampled_until(store, args.window))
    upkeep.merge_recount(
        store, events, args.window, max(filter(None, lower_bounds), default=None)
    )


def downsample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll up per-minute stats older than the dashboard's maximum lookback into hourly stats."""
    max_lookback = Lookback(args.present or wall_clock(), LONGEST_LOOKBACK_MINUTES)
    upkeep.downsample(_open_stats_store(spark, args), max_lookback.start, args.since)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the store and list unreferenced directories."""
    store = _open_stats_store(spark, args)
    log.info("compacted %d rows", store.compact())
    for folder in store.unused_folders():
        print(folder)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a recorded dataset."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


_STORE_OPTIONS = ("--store", "--period")
_WINDOW_OPTIONS = ("--window", "--lateness", "--trigger")
_REPORT_OPTIONS = ("--categories", "--present", "--lookback", "--limit")
_COMMANDS = {
    ingest: ("--polls", "--queue", "--progress", "--trigger", "--once"),
    stats: (
        "--queue",
        *_STORE_OPTIONS,
        "--progress",
        *_WINDOW_OPTIONS,
        "--once",
        "--from-end",
    ),
    live: ("--polls", "--queue", *_STORE_OPTIONS, "--progress", *_WINDOW_OPTIONS),
    dashboard: (*_STORE_OPTIONS, "--panels", *_REPORT_OPTIONS, "--every"),
    backfill: ("--events", *_STORE_OPTIONS, "--window", "--since", "--until"),
    nightly: ("--events", *_STORE_OPTIONS, "--window", "--since", "--until"),
    recount: ("--queue", *_STORE_OPTIONS, "--window", "--since"),
    downsample: (*_STORE_OPTIONS, "--present", "--since"),
    compact: _STORE_OPTIONS,
    query: ("name", "--data", "--output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="eventpulse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    for job, options in _COMMANDS.items():
        command = commands.add_parser(
            job.__name__,
            help=get_docstring_summary(job),
            description=get_docstring_summary(job),
        )
        command.set_defaults(job=job)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
    commands.add_parser(
        "list", help="List the queries that run on a recorded data set."
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:32} {get_docstring_summary(function)}")
        return
    if args.command == "query" and args.name not in discover_queries():
        parser.error(
            f"there is no query {args.name!r}; 'eventpulse list' names them all"
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("eventpulse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    # PySpark's SIGINT handler breaks the interrupted call before streams can shut down gracefully.
    signal.signal(signal.SIGINT, signal.default_int_handler)
    try:
        with temporary_steps():
            args.job(spark, args)
    except KeyboardInterrupt:
        parser.exit(128 + signal.SIGINT, "interrupted\n")


def _read_poll_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return stream_parquet(spark, args.polls, schemas.POLLS)


def _events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(schemas.EVENTS).parquet(args.events)


def _open_stats_store(spark: SparkSession, args: argparse.Namespace) -> StatsStore:
    return StatsStore(spark, args.store, args.period)
