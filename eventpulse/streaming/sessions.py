"""Sessionize contributor events based on an inactivity gap."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window
from pyspark.sql.streaming import StreamingQuery

from eventpulse.functions.names import is_known_name
from eventpulse.reports.categories import PUSH
from eventpulse.settings import StreamSettings
from eventpulse.sources.files import Folder
from eventpulse.sources.queue import Queue
from eventpulse.streaming.runner import checkpoint_path, start_appends
from eventpulse.streaming.watermark import parse_event_stream, real_times

_SCHEMA = (
    "actor_login string, session_start timestamp, session_end timestamp, event_count bigint,"
    " push_events bigint"
)

# Merge sessions within each partition first, so a hot key such as a bot only shuffles a few
# partial sessions.
_LOCAL_MERGE_OPTIONS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


@dataclass(frozen=True)
class SessionizationJob:
    """Streaming job that writes each session to the table at `path` once, after it closes."""

    spark: SparkSession
    path: str
    progress_dir: str

    def start(
        self,
        queue: Queue,
        settings: StreamSettings = StreamSettings(),
        gap: str = "30 minutes",
    ) -> StreamingQuery:
        """Start the query. An actor's session ends after more than `gap` of inactivity."""
        sessions = (
            parse_event_stream(queue, settings)
            .filter(is_known_name("actor_login"))
            .groupBy(session_window("event_time", gap), "actor_login")
            .agg(
                F.min("event_time").alias("session_start"),
                F.max("event_time").alias("session_end"),
                count("*").alias("event_count"),
                F.sum(col("event_type").eqNullSafe(PUSH).cast("int")).alias(
                    "push_events"
                ),
            )
            .drop("session_window")
            .transform(real_times)
        )
        return start_appends(
            sessions, self.path, self.progress_dir, settings, _LOCAL_MERGE_OPTIONS
        )

    def closed(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def still_open(self) -> DataFrame:
        """Read the open sessions from Spark's state data source."""
        checkpoint = Folder(self.spark, checkpoint_path(self.progress_dir))
        if not (checkpoint / "commits").names():
            return self.closed().limit(0)
        state_df = (
            self.spark.read.format("statestore").load(checkpoint.path).select("value.*")
        )
        return real_times(state_df.drop("session_window").toDF(*self.closed().columns))

    def read(self) -> DataFrame:
        """Return closed and open sessions, which are consistent when no batch is in progress."""
        return self.closed().union(self.still_open())
