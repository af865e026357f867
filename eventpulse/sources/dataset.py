"""Reader for a recorded dataset: a directory with one Parquet file or subdirectory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventpulse.settings import Lookback, utc
from eventpulse.sources import schemas
from eventpulse.sources.files import Folder
from eventpulse.sources.queue import FolderQueue, stream_parquet

# Default reference time ("now") for queries on a recorded dataset.
RECORDED_PRESENT = utc("2025-03-20 12:00")
RECORDED_LOOKBACK = Lookback(RECORDED_PRESENT)


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    @property
    def events(self) -> DataFrame:
        return self._read("activity_events", schemas.EVENTS)

    @property
    def messages(self) -> DataFrame:
        return self._read("queue_messages", schemas.MESSAGES)

    @property
    def polls(self) -> DataFrame:
        return self._read("api_polls", schemas.POLLS)

    @property
    def stat_writes(self) -> DataFrame:
        return self._read("stat_writes", schemas.STAT_WRITES)

    @property
    def registry(self) -> DataFrame:
        return self._read("repo_registry", schemas.REGISTRY)

    @property
    def actor_labels(self) -> DataFrame:
        return self._read("actor_labels", schemas.ACTOR_LABELS)

    @property
    def categories(self) -> DataFrame:
        return self._read("event_categories", schemas.CATEGORIES)

    @property
    def queue(self) -> FolderQueue:
        """The messages as a queue that streams can subscribe to."""
        return FolderQueue(self.spark, self._existing_path("queue_messages"))

    @property
    def poll_stream(self) -> DataFrame:
        return stream_parquet(
            self.spark, self._existing_path("api_polls"), schemas.POLLS
        )

    def _existing_path(self, table: str) -> str:
        """Return the table's path, raising `FileNotFoundError` if it does not exist.

        Without this check, a stream would treat a missing table as empty and wait for files.
        """
        if not Folder(self.spark, self.path(table)).exists():
            raise FileNotFoundError(f"the recording has no table at {self.path(table)}")
        return self.path(table)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
