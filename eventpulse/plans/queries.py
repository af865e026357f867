"""End-to-end pipelines that run on a recorded dataset."""

import logging

from pyspark.sql import DataFrame, SparkSession

from eventpulse.operators.lineage import new_work_folder
from eventpulse.plans.end_to_end import start_live_pipeline, trending_from_polls
from eventpulse.settings import DEFAULT_LIMIT, Lookback, StreamSettings
from eventpulse.sources.dataset import RECORDED_LOOKBACK, Dataset
from eventpulse.sources.queue import FolderQueue, open_queue
from eventpulse.stats.store import StatsStore
from eventpulse.streaming.replay import IMMEDIATE_TRIGGER_SETTINGS
from eventpulse.streaming.runner import await_caught_up, stopping

log = logging.getLogger(__name__)

# Session option: URL of the live topic, as kafka://host:port,host:port/topic.
BROKER_OPTION = "spark.eventpulse.broker"


def polls_to_trending(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback: Lookback = RECORDED_LOOKBACK,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Compute trending repos from raw polls, via the queue and the stored per-minute stats."""
    output_dir = output_dir or new_work_folder(spark, "end-to-end")
    return trending_from_polls(
        Dataset(spark, data_dir).polls, output_dir, lookback, limit
    )


def stream_live_broker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ingest and stats concurrently through the broker and return the stored stats.

    The topic configured in `spark.eventpulse.broker` is read every 30 seconds. If the option is
    unset, this falls back to a folder queue and runs micro-batches back to back.
    """
    output_dir = output_dir or new_work_folder(spark, "live")
    if broker := spark.conf.get(BROKER_OPTION, None):
        queue = open_queue(spark, broker)
        settings = StreamSettings()
    else:
        log.warning(
            "%s is not set: a folder queue stands in for the broker", BROKER_OPTION
        )
        queue = FolderQueue(spark, f"{output_dir}/queue")
        settings = IMMEDIATE_TRIGGER_SETTINGS

    store = StatsStore(spark, f"{output_dir}/store")
    polls = Dataset(spark, data_dir).poll_stream
    streams = start_live_pipeline(
        polls, queue, store, f"{output_dir}/progress", settings
    )
    with stopping(streams):
        for stream in streams:
            await_caught_up(stream)
    return store.read_all().drop("distinct_repo_count")
