"""The raw event archive, deduplicated by event id."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventpulse.ingest.messages import decode
from eventpulse.operators.ranking import top_per_group
from eventpulse.sources import schemas
from eventpulse.sources.table import Table

log = logging.getLogger(__name__)

# Deduplication priority: archived records before queue records, then the earliest received.
# The remaining columns are tie-breakers that make the result deterministic.
_DEDUP_ORDER = [
    "origin",
    "received_at",
    "partition_no",
    "msg_offset",
    "event_time",
    "event_type",
    "actor_login",
    "repo_name",
]


def get_archive_table(spark: SparkSession, path: str) -> Table:
    """Return the archive table, partitioned by arrival date because event time can be null."""
    schema = f"{schemas.EVENTS}, origin string"
    return Table(spark, path, schema, keys=["event_id"], time_column="received_at")


def deduplicate_deliveries(
    messages: DataFrame, events: DataFrame | None = None
) -> DataFrame:
    """Return one record per event id across queue `messages` and previously collected `events`."""
    deliveries = decode(messages).select(
        "event_id",
        "event_type",
        "actor_login",
        "repo_name",
        "event_time",
        col("enqueued_at").alias("received_at"),
        lit("queue").alias("origin"),
        "partition_no",
        "msg_offset",
    )
    if events is not None:
        archived_events = events.withColumn("origin", lit("archive"))
        deliveries = deliveries.unionByName(archived_events, allowMissingColumns=True)
    deliveries_with_id = deliveries.filter(col("event_id").isNotNull())
    deduplicated = top_per_group(deliveries_with_id, ["event_id"], _DEDUP_ORDER, 1)
    return deduplicated.drop("place", "partition_no", "msg_offset")


def merge_into_archive(
    archive: Table, messages: DataFrame, events: DataFrame | None = None
) -> int:
    """Insert events with new ids and return the inserted count. Existing rows are never updated."""
    inserted_count = archive.insert_missing(deduplicate_deliveries(messages, events))
    log.info("archived %d events", inserted_count)
    return inserted_count
