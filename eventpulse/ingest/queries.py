"""Entry points for running the ingest jobs on a recorded dataset."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, octet_length, when

from eventpulse.ingest import archive, messages, pages, publish, quarantine
from eventpulse.operators.lineage import materialize, new_work_folder, temporary_steps
from eventpulse.operators.skew import join_groups
from eventpulse.settings import utc
from eventpulse.sources.dataset import Dataset
from eventpulse.sources.queue import FolderQueue

# Start times of the scheduled runs. None means the run starts after all recorded polls have landed.
INGEST_SCHEDULE = (utc("2025-03-20 11:00"), utc("2025-03-20 11:56"), None, None)


def ingest_polls_to_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each poll's new events, oldest first and keyed by event type.

    Rerunning with the same `output_dir` resumes after the polls already processed.
    """
    queue = FolderQueue(spark, output_dir or new_work_folder(spark, "queue"))
    publish.publish_new_events(
        Dataset(spark, data_dir).polls, queue, f"{queue.path}/_progress"
    )
    metadata_schema = (
        "poller_id bigint, publish_no bigint, poll_seq bigint, event_id string"
    )
    return _read_published_as_text(queue, metadata_schema)


def scheduled_ingest_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Sequence[datetime | None] = INGEST_SCHEDULE,
) -> DataFrame:
    """Run batch ingest on a schedule and return each poller's progress after each run."""
    output_dir = output_dir or new_work_folder(spark, "scheduled")
    queue = FolderQueue(spark, f"{output_dir}/queue")
    progress_dir = f"{output_dir}/progress"
    polls = Dataset(spark, data_dir).polls
    snapshots = []
    for run_no, start_time in enumerate(schedule, start=1):
        with temporary_steps():
            landed_polls = (
                polls if start_time is None else _filter_polls_before(polls, start_time)
            )
            publish.publish_new_events(landed_polls, queue, progress_dir)
        run_metadata = {
            "run_no": lit(run_no),
            "queue_size": lit(queue.read().count()).cast("bigint"),
        }
        snapshots.append(
            publish.get_position_table(spark, progress_dir)
            .read()
            .withColumns(run_metadata)
        )

    run_window = Window.partitionBy("poller_id").orderBy("run_no")
    return reduce(DataFrame.union, snapshots).select(
        "run_no",
        "poller_id",
        (col("polls") - lag("polls", default=0).over(run_window)).alias("new_polls"),
        (col("published") - lag("published", default=0).over(run_window)).alias(
            "published"
        ),
        "last_poll_seq",
        "mark",
        "queue_size",
    )


def normalize_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every page into event rows, numbered in replay order."""
    return pages.flatten_pages(Dataset(spark, data_dir).polls)


def poll_high_water_marks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the per-poll high-water marks used to resume incremental extraction."""
    output_dir = output_dir or new_work_folder(spark, "marks")
    return publish.write_high_water_marks(Dataset(spark, data_dir).polls, output_dir)


def encode_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the event archive into a queue."""
    queue = FolderQueue(spark, output_dir or new_work_folder(spark, "queue"))
    queue.publish(messages.encode_archive(Dataset(spark, data_dir).events))
    return _read_published_as_text(queue, "event_id string, created_at string")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every queue message into typed columns, which are null for malformed messages."""
    decoded = messages.decode(Dataset(spark, data_dir).messages)
    return decoded.select("partition_no", "msg_offset", *messages.DECODED_COLUMNS)


def quarantine_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the queue into clean and quarantined messages, and return the latter with a reason."""
    output_dir = output_dir or new_work_folder(spark, "screened")
    result = quarantine.validate_and_route_messages(
        Dataset(spark, data_dir).messages, output_dir
    )
    value_bytes = octet_length("msg_value").cast("bigint").alias("value_bytes")
    return result.quarantined.select(
        "partition_no", "msg_offset", "reason", value_bytes
    )


def archive_queue_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge collected events and queue messages into an archive deduplicated by event id."""
    dataset = Dataset(spark, data_dir)
    table = archive.get_archive_table(
        spark, output_dir or new_work_folder(spark, "archive")
    )
    archive.merge_into_archive(table, dataset.messages, dataset.events)
    return table.read()


def _filter_polls_before(polls: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep each poller's polls up to its last one before `cutoff`, since polls land in order."""
    seq_before_cutoff = when(col("polled_at") < utc(cutoff), col("poll_seq"))
    poller_stats = polls.groupBy("poller_id").agg(
        count("*").alias("members"), F.max(seq_before_cutoff).alias("last_landed")
    )
    polls_with_stats = join_groups(polls, materialize(poller_stats), ["poller_id"])
    return polls_with_stats.filter("poll_seq <= last_landed").select(*polls.columns)


def _read_published_as_text(queue: FolderQueue, metadata_schema: str) -> DataFrame:
    published = queue.read(f"{metadata_schema}, msg_key binary, msg_value binary")
    return published.withColumns(
        {name: col(name).cast("string") for name in ("msg_key", "msg_value")}
    )
