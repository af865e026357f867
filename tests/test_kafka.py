"""Tests for KafkaQueue, using a fake connector that stores its topic in a local directory."""

import pickle
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from eventpulse.settings import BACKLOG_SETTINGS, wall_clock
from eventpulse.sources.queue import KafkaQueue, open_queue
from eventpulse.stats.store import StatsStore
from eventpulse.stats.windows import REPO
from eventpulse.streaming.counts import start_stats
from eventpulse.streaming.ingest import start_ingest
from eventpulse.streaming.runner import await_all
from tests.duck import to_sorted_rows
from tests.rows import message, make_poll_from_ids

KAFKA_URI = "kafka://one.invalid:9092,two.invalid:9092/activity"


def connector(topic_dir: Path) -> type[DataSource]:
    """Build a fake Kafka data source.

    The classes are defined locally so they are pickled by value for Spark's Python workers.
    """

    def read_records() -> list[tuple]:
        records = [
            row
            for file in sorted(topic_dir.iterdir())
            for row in pickle.loads(file.read_bytes())
        ]
        return [(*row, 0, offset) for offset, row in enumerate(records)]

    class FakeKafkaWriter(DataSourceWriter):
        sent_at = wall_clock()

        def write(self, rows):
            records = [
                (row.key, row.value, dict(row.headers), self.sent_at) for row in rows
            ]
            (topic_dir / str(time.time_ns())).write_bytes(pickle.dumps(records))
            return WriterCommitMessage()

    class FakeKafkaReader(DataSourceReader):
        def read(self, partition):
            return iter(read_records())

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, starting_offsets: str):
            self.start = starting_offsets

        def initialOffset(self):
            return {"next": len(read_records()) if self.start == "latest" else 0}

        def read(self, start):
            return iter(read_records()[start["next"] :]), {"next": len(read_records())}

        def readBetweenOffsets(self, start, end):
            return iter(read_records()[start["next"] : end["next"]])

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "made-up-kafka"

        def schema(self):
            metadata_ddl = "timestamp timestamp, partition int, offset bigint"
            return (
                f"key binary, value binary, headers map<string, binary>, {metadata_ddl}"
            )

        def writer(self, schema, overwrite):
            assert (self.options["kafka.acks"], self.options["kafka.retries"]) == (
                "all",
                "5",
            )
            return FakeKafkaWriter()

        def reader(self, schema):
            assert self.options["startingOffsets"] == "earliest"
            return FakeKafkaReader()

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.options["startingOffsets"])

    return FakeKafkaDataSource


@pytest.fixture
def queue(spark, tmp_path_factory):
    spark.dataSource.register(connector(tmp_path_factory.mktemp("topic")))
    return replace(open_queue(spark, KAFKA_URI), connector="made-up-kafka")


def test_open_queue_parses_brokers_and_topic_from_uri(spark):
    expected = KafkaQueue(spark, "one.invalid:9092,two.invalid:9092", "activity")
    assert open_queue(spark, KAFKA_URI) == expected
    with pytest.raises(ValueError, match="kafka://"):
        open_queue(spark, "kafka://one.invalid:9092")


def test_messages_round_trip(queue, odd):
    messages_df = odd.messages
    payload_cols = ["msg_key", "msg_value"]
    assert queue.publish(messages_df) == messages_df.count()
    assert queue.read().dtypes == messages_df.dtypes
    assert to_sorted_rows(queue.read().select(payload_cols)) == to_sorted_rows(
        messages_df.select(payload_cols)
    )


def test_stats_from_latest_offset_count_only_new_events(queue, record, tmp_path):
    data = record(
        messages=[message("11:50", repo="from/backlog")],
        polls=[make_poll_from_ids(2, 1)],
    )
    store = StatsStore(queue.spark, f"{tmp_path}/store")

    def run_stats():
        checkpoint_dir = f"{tmp_path}/stats"
        await_all(
            start_stats(
                queue.from_end(checkpoint_dir),
                store,
                checkpoint_dir,
                BACKLOG_SETTINGS,
                [REPO],
            )
        )

    queue.publish(data.messages)
    run_stats()
    await_all(
        start_ingest(data.poll_stream, queue, f"{tmp_path}/ingest", BACKLOG_SETTINGS)
    )
    run_stats()
    assert to_sorted_rows(store.read(REPO).select("repo_name", "event_count")) == [
        ("acme/api", 2)
    ]
    records_df = queue.spark.read.format(queue.connector).load(
        startingOffsets="earliest"
    )
    headers_df = records_df.selectExpr(
        "headers.event_id", "headers.publish_no"
    ).dropna()
    assert to_sorted_rows(headers_df) == [(b"1", b"1"), (b"2", b"2")]
