"""Deduplicate events by ID, since retries and multiple pollers publish duplicates."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from eventpulse.ingest.messages import decode_timestamped_events
from eventpulse.settings import StreamSettings
from eventpulse.sources.queue import Queue
from eventpulse.streaming.runner import NO_IDLE_BATCHES, start_appends
from eventpulse.streaming.watermark import real_times, with_watermark

_SCHEMA = "event_id string, event_type string, actor_login string, repo_name string, event_time timestamp"


def start_dedupe(
    queue: Queue,
    path: str,
    progress_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Start a query that appends deduplicated events to the table at `path`.

    Each ID is retained in state, across restarts, for the allowed lateness past its event time.
    """
    events = decode_timestamped_events(queue.subscribe(), "enqueued_at").drop(
        "created_at"
    )
    events = _deduplicate_within_batches(events.filter(col("event_id").isNotNull()))
    deduplicated = with_watermark(
        events, settings.lateness
    ).dropDuplicatesWithinWatermark(["event_id"])
    return start_appends(
        real_times(deduplicated), path, progress_dir, settings, NO_IDLE_BATCHES
    )


def read_unique_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path)


def _deduplicate_within_batches(events: DataFrame) -> DataFrame:
    """Keep only the latest record per event ID within each Arrow batch.

    Spark's streaming deduplication has no map-side step before its shuffle. Without this, a
    producer stuck resending one event would cause skew, with every duplicate going to one task.
    """

    def keep_latest_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by([("event_time", "descending")])
            ids = sorted_batch["event_id"]
            yield sorted_batch.take(pc.index_in(pc.unique(ids), value_set=ids))

    return events.mapInArrow(keep_latest_records, events.schema)
