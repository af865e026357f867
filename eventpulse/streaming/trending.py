"""A live leaderboard of trending repos, computed as of the latest enqueue time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from eventpulse.functions.clock import EPOCH, MINUTE, floor_time, collect_utc_datetime
from eventpulse.ingest.messages import decode
from eventpulse.operators.lineage import cached
from eventpulse.reports.panels import trending
from eventpulse.reports.trend import is_new
from eventpulse.settings import (
    DEFAULT_LIMIT,
    DEFAULT_LOOKBACK_MINUTES,
    Lookback,
    StreamSettings,
    utc,
)
from eventpulse.sources.queue import Queue
from eventpulse.sources.table import Table
from eventpulse.streaming.runner import start_updates

_MINUTE_COUNTS_SCHEMA = "window_start timestamp, repo_name string, event_count bigint"
_LEADERBOARD_SCHEMA = (
    "place int, as_of timestamp, repo_name string, recent_events bigint, prior_events bigint,"
    " is_new boolean"
)


class LiveTrending:
    """Overwrite the table at `path` with the trending repos after every micro-batch.

    The as-of time is the latest enqueue time, truncated to the minute. State expires based on that
    time rather than a watermark, so a late event is counted as long as its minute is within the
    lookback window. Per-minute counts are stored in a table next to the checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        progress_dir: str,
        lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES,
        limit: int = DEFAULT_LIMIT,
    ):
        self.board = Table(spark, path, _LEADERBOARD_SCHEMA)
        self.minutes = Table(spark, f"{progress_dir}/minutes", _MINUTE_COUNTS_SCHEMA)
        self.progress_dir = progress_dir
        self.lookback_minutes = lookback_minutes
        self.limit = limit

    def start(
        self, queue: Queue, settings: StreamSettings = StreamSettings()
    ) -> StreamingQuery:
        # Don't filter out invalid messages yet: they still advance the as-of time.
        messages = decode(queue.subscribe()).select(
            floor_time("event_time", MINUTE).alias("window_start"),
            "repo_name",
            "enqueued_at",
        )
        return start_updates(messages, self.write_batch, self.progress_dir, settings)

    def read(self) -> DataFrame:
        return self.board.read()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.minutes.note().get("batch_id") != batch_id:
            self._add_to_minutes(batch_df, batch_id)
        as_of = utc(self.minutes.note()["as_of"])
        top_repos = trending(self.minutes.read(), self._lookback(as_of), self.limit)
        self.board.replace(
            top_repos.withColumns({"as_of": lit(as_of), "is_new": is_new()})
        )

    def _add_to_minutes(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch to the per-minute counts.

        This is not idempotent, so the batch ID is committed with the counts to detect retries.
        """
        with cached(batch_df):
            as_of = (
                collect_utc_datetime(batch_df, floor_time(F.max("enqueued_at"), MINUTE))
                or EPOCH
            )
            as_of = max(as_of, utc(self.minutes.note().get("as_of", as_of)))
            counts = (
                batch_df.select(
                    "window_start", "repo_name", lit(1).alias("event_count")
                )
                .union(self.minutes.read())
                .filter(col("window_start") >= self._lookback(as_of).start)
                .groupBy("window_start", "repo_name")
                .agg(F.sum("event_count").alias("event_count"))
            )
            self.minutes.replace(
                counts, note={"batch_id": batch_id, "as_of": as_of.isoformat()}
            )

    def _lookback(self, as_of: datetime) -> Lookback:
        return Lookback(as_of, self.lookback_minutes)
