"""Rate alerts: one per episode of consecutive high-activity (hot) minutes for an account."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, window
from pyspark.sql.streaming import StreamingQuery

from eventpulse.functions.clock import (
    MINUTE,
    collect_micros,
    micros_to_datetime,
    period_index,
    micros_to_timestamp,
)
from eventpulse.functions.names import is_known_name
from eventpulse.operators.lineage import cached
from eventpulse.settings import StreamSettings
from eventpulse.sources.queue import Queue
from eventpulse.sources.table import Table
from eventpulse.stats.windows import window_bounds
from eventpulse.streaming.counts import count_table
from eventpulse.streaming.runner import start_updates
from eventpulse.streaming.watermark import parse_event_stream, real_times

DEFAULT_THRESHOLD = 20

_ALERT_KEYS = ["actor_login", "episode_start"]
_ALERT_SCHEMA = (
    "actor_login string, episode_start timestamp, episode_end timestamp, event_count bigint,"
    " peak_events bigint, withdrawn boolean"
)


def find_episodes(hot_minutes: DataFrame) -> DataFrame:
    """Group each login's consecutive hot minutes into episodes (gaps and islands)."""
    row_number = F.row_number().over(
        Window.partitionBy("actor_login").orderBy("window_start")
    )
    return (
        hot_minutes.withColumn("run", period_index("window_start", MINUTE) - row_number)
        .groupBy("actor_login", "run")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.sum("event_count").alias("event_count"),
            F.max("event_count").alias("peak_events"),
        )
        .drop("run")
    )


class RateAlerts:
    """Maintains the alert table at `path`. Alerts fire immediately and update as episodes extend.

    Late events can make the minute before an episode hot, which moves its start earlier or merges
    it with the previous episode. The superseded row is marked as withdrawn in the same write.
    """

    def __init__(self, spark: SparkSession, path: str, progress_dir: str):
        self.alerts = Table(
            spark, path, _ALERT_SCHEMA, keys=_ALERT_KEYS, time_column="episode_start"
        )
        self.hot_minutes = count_table(
            spark, f"{progress_dir}/hot_minutes", "actor_login"
        )
        self.progress_dir = progress_dir

    def start(
        self,
        queue: Queue,
        settings: StreamSettings = StreamSettings(),
        threshold: int = DEFAULT_THRESHOLD,
    ) -> StreamingQuery:
        """Start the alert query. A minute is hot for a login with at least `threshold` events."""
        hot_minutes = (
            parse_event_stream(queue, settings)
            .filter(is_known_name("actor_login"))
            .groupBy(window("event_time", "1 minute"), "actor_login")
            .agg(count("*").alias("event_count"))
            .filter(col("event_count") >= threshold)
            .select(*window_bounds(), "actor_login", "event_count")
        )
        return start_updates(
            real_times(hot_minutes), self.write_batch, self.progress_dir, settings
        )

    def read(self) -> DataFrame:
        return self.alerts.read().filter(~col("withdrawn")).drop("withdrawn")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the batch's hot minutes and recompute affected episodes from the stored minutes."""
        with cached(batch):
            min_start_micros = collect_micros(batch, F.min("window_start"))
            if min_start_micros is None:
                return
            self.hot_minutes.upsert(batch)

            logins = batch.select("actor_login").distinct()
            is_affected = col("episode_end") >= micros_to_timestamp(min_start_micros)
            existing = (
                self.read().filter(is_affected).join(logins, "actor_login", "semi")
            )
            first_start = least(
                F.min("episode_start"), micros_to_timestamp(min_start_micros)
            )
            since = micros_to_datetime(collect_micros(existing, first_start))
            minutes = self.hot_minutes.read(since).join(logins, "actor_login", "semi")
            current = (
                find_episodes(minutes)
                .filter(is_affected)
                .withColumn("withdrawn", lit(False))
            )
            superseded = existing.join(current, _ALERT_KEYS, "anti").withColumn(
                "withdrawn", lit(True)
            )
            self.alerts.upsert(current.unionByName(superseded))
