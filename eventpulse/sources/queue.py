"""Message queue between ingestion and the streaming jobs, backed by Kafka or Parquet files."""

import logging
import re
from bisect import bisect_left
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Protocol
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
)

from eventpulse.operators.lineage import cached
from eventpulse.settings import utc, wall_clock
from eventpulse.sources import schemas
from eventpulse.sources.files import Folder

log = logging.getLogger(__name__)

_HEADER_SCHEMA = "struct<key: string, value: binary>"


class Queue(Protocol):
    def publish(self, messages: DataFrame, batch_name: str | None = None) -> int:
        """Publish each row's `msg_key` and `msg_value` as bytes and return the message count."""

    def subscribe(self) -> DataFrame:
        """Return a streaming DataFrame of messages with the `schemas.MESSAGES` schema."""

    def read(self) -> DataFrame:
        """Return all retained messages as a batch DataFrame with the `schemas.MESSAGES` schema."""

    def from_end(self, checkpoint_dir: str) -> "Queue":
        """Return a queue whose consumer skips existing messages on its first start."""


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files at or under `path`."""
    if not Folder(spark, path).exists():
        log.warning("there is nothing to read at %s yet", path)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a single file unless its path is a glob pattern, hence the braces.
    parent, slash, name = re.sub(
        r"([*?\[\]{},\\])", r"\\\1", path.rstrip("/")
    ).rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


@dataclass(frozen=True)
class FolderQueue:
    """A Parquet-backed queue, optionally filtered to messages enqueued in [`since`, `until`)."""

    spark: SparkSession
    path: str
    since: datetime | None = None
    until: datetime | None = None
    files_per_batch: int | None = None

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> int:
        """Write the messages to one subfolder, which acts as a new queue partition.

        Publishing is atomic and idempotent per batch name: an existing batch is not written
        again. Offsets follow row order. Extra columns are stored in the files so that a message
        can be traced to its source.
        """
        root = Folder(self.spark, self.path)
        batch_name = batch_name or f"batch-{uuid4().hex}"
        if (root / batch_name).exists():
            return 0
        records = messages.withColumns(
            {
                "msg_offset": monotonically_increasing_id(),
                "partition_no": lit(self._new_partition()),
                "enqueued_at": lit(wall_clock()),
                "msg_key": col("msg_key").cast("binary"),
                "msg_value": col("msg_value").cast("binary"),
            }
        )
        observation = Observation()
        with root.staging() as staging_dir:
            staging_dir.write_parquet(
                records.observe(observation, count("*").alias("rows"))
            )
            if observation.get["rows"]:
                staging_dir.move_to(root / batch_name)
        return observation.get["rows"]

    def subscribe(self) -> DataFrame:
        stream = stream_parquet(
            self.spark, self.path, schemas.MESSAGES, self.files_per_batch
        )
        return self._in_range(stream)

    def read(self, schema: str = schemas.MESSAGES) -> DataFrame:
        """Batch-read all messages. A wider `schema` exposes extra columns stored by `publish`."""
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        paths = [self.path] if Folder(self.spark, self.path).exists() else []
        return self._in_range(reader.parquet(*paths))

    def from_end(self, checkpoint_dir: str) -> "FolderQueue":
        Folder(self.spark, self.path).create()
        checkpoint = Folder(self.spark, checkpoint_dir)
        if checkpoint.read_text("joined_at") is None:
            checkpoint.write_text("joined_at", wall_clock().isoformat())
        return replace(self, since=utc(checkpoint.read_text("joined_at")))

    def _new_partition(self) -> int:
        """Allocate the next partition number, using binary search to avoid listing the queue."""
        markers_dir = Folder(self.spark, self.path) / "_partitions"

        def is_available(partition_no: int) -> bool:
            return not (markers_dir / str(partition_no)).exists()

        upper_bound = next(filter(is_available, (2**power - 1 for power in range(32))))
        partition_no = bisect_left(range(upper_bound), True, key=is_available)
        markers_dir.write_text(str(partition_no), "")
        return partition_no

    def _in_range(self, messages: DataFrame) -> DataFrame:
        if self.since is not None:
            messages = messages.filter(col("enqueued_at") >= utc(self.since))
        if self.until is not None:
            messages = messages.filter(col("enqueued_at") < utc(self.until))
        return messages


@dataclass(frozen=True)
class KafkaQueue:
    """A Kafka-backed queue. Requires Spark's `spark-sql-kafka-0-10` package on the classpath.

    The Kafka sink has at-least-once delivery, and tasks write in parallel. Extra columns, such as a
    poller's sequence number, are therefore sent as headers so that consumers can restore the order.
    """

    spark: SparkSession
    brokers: str
    topic: str
    starting_offsets: str = "earliest"
    connector: str = "kafka"

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> int:
        """Publish messages and count them from a cache, as not all connectors support `observe`."""
        with cached(self._to_records(messages)) as records:
            records.write.format(self.connector).save(
                mode="append", **self._write_options()
            )
            return records.count()

    def subscribe(self) -> DataFrame:
        reader = self.spark.readStream.format(self.connector).options(
            **self._read_options()
        )
        return self._from_records(reader.load())

    def read(self) -> DataFrame:
        options = replace(self, starting_offsets="earliest")._read_options()
        return self._from_records(
            self.spark.read.format(self.connector).load(**options)
        )

    def from_end(self, checkpoint_dir: str) -> "KafkaQueue":
        return replace(self, starting_offsets="latest")

    def _write_options(self) -> dict[str, str]:
        """Return producer options: acks from all in-sync replicas, five retries, 50 ms linger."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.topic,
            "kafka.acks": "all",
            "kafka.retries": "5",
            "kafka.linger.ms": "50",
        }

    def _read_options(self) -> dict[str, str]:
        """Return consumer options. `minPartitions` mitigates the skew from keying by event type."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }

    @staticmethod
    def _to_records(messages: DataFrame) -> DataFrame:
        headers = (
            struct(lit(name), col(name).cast("string").cast("binary"))
            for name in messages.drop("msg_key", "msg_value").columns
        )
        return messages.select(
            col("msg_key").cast("binary").alias("key"),
            col("msg_value").cast("binary").alias("value"),
            array(*(h.cast(_HEADER_SCHEMA) for h in headers))
            .cast(f"array<{_HEADER_SCHEMA}>")
            .alias("headers"),
        )

    @staticmethod
    def _from_records(records: DataFrame) -> DataFrame:
        return records.select(
            col("offset").alias("msg_offset"),
            col("partition").alias("partition_no"),
            col("timestamp").alias("enqueued_at"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )


def open_queue(spark: SparkSession, location: str) -> Queue:
    """Return a `KafkaQueue` for `kafka://host:port,host:port/topic`, otherwise a `FolderQueue`."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderQueue(spark, location)
    if not (url.netloc and (topic := url.path.strip("/"))):
        raise ValueError(f"expected kafka://host:port/topic, got {location!r}")
    return KafkaQueue(spark, url.netloc, topic)
