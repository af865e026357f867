"""One-off and continuous pipelines from landed polls via the queue and stats store to a report."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventpulse.ingest.publish import publish_new_events
from eventpulse.reports.panels import trending
from eventpulse.settings import (
    BACKLOG_SETTINGS,
    DEFAULT_LIMIT,
    Lookback,
    StreamSettings,
)
from eventpulse.sources.queue import FolderQueue, Queue
from eventpulse.stats.store import StatsStore
from eventpulse.stats.windows import REPO
from eventpulse.streaming.counts import start_all_stats, start_stats
from eventpulse.streaming.ingest import start_ingest
from eventpulse.streaming.runner import all_or_none, await_all


def trending_from_polls(
    polls: DataFrame, output_dir: str, lookback: Lookback, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Run ingest, repo stats and the trending report in order, resuming from saved progress."""
    queue = FolderQueue(polls.sparkSession, f"{output_dir}/queue")
    store = StatsStore(polls.sparkSession, f"{output_dir}/store")
    publish_new_events(polls, queue, f"{output_dir}/progress")
    await_all(
        start_stats(
            queue, store, f"{output_dir}/progress", BACKLOG_SETTINGS, kinds=[REPO]
        )
    )
    return trending(store.read(REPO, since=lookback.start), lookback, limit)


def start_live_pipeline(
    polls: DataFrame,
    queue: Queue,
    store: StatsStore,
    checkpoint_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> list[StreamingQuery]:
    """Start the ingest stream on a stream of `polls`, along with the downstream stats streams.

    On their first run, the stats streams start from the queue's latest offsets. These are recorded
    before ingest starts, so old messages are skipped but none published by this run are missed.
    """
    if settings.trigger is None:
        raise ValueError("a live run needs a trigger interval")
    stats_checkpoint = f"{checkpoint_dir}/stats"
    queue_from_latest = queue.from_end(stats_checkpoint)
    await_all(
        *start_all_stats(
            queue_from_latest, store, stats_checkpoint, replace(settings, trigger=None)
        )
    )

    with all_or_none() as streams:
        streams.append(start_ingest(polls, queue, f"{checkpoint_dir}/ingest", settings))
        streams.extend(
            start_all_stats(queue_from_latest, store, stats_checkpoint, settings)
        )
    return streams
