"""Match each fork to the pull request that follows it."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, when
from pyspark.sql.streaming import StreamingQuery

from eventpulse.functions.clock import (
    HOUR,
    collect_micros,
    seconds_between,
    micros_to_timestamp,
)
from eventpulse.operators.events import filter_attributed_events
from eventpulse.operators.lineage import cached
from eventpulse.operators.running import MIN, with_running_aggregate
from eventpulse.reports.categories import FORK, PULL_REQUEST
from eventpulse.settings import StreamSettings
from eventpulse.sources.queue import Queue
from eventpulse.sources.table import Table
from eventpulse.streaming.runner import start_updates
from eventpulse.streaming.watermark import parse_event_stream, real_times

_JOIN_KEYS = ["actor_login", "repo_name"]
_EVENT_SCHEMA = (
    "actor_login string, repo_name string, event_type string, event_time timestamp"
)
_MATCH_SCHEMA = (
    "actor_login string, repo_name string, forked_at timestamp, pulled_at timestamp"
)


def match_forks(events: DataFrame, within: timedelta = HOUR) -> DataFrame:
    """Match each fork to the earliest pull request for its login and repo, 0 to `within` later.

    A running minimum of pull request times in descending time order needs only one sort. A range
    join would produce every fork and pull request pair for a high-volume bot.
    """
    is_fork = col("event_type") == FORK
    pr_time = when(col("event_type") == PULL_REQUEST, col("event_time"))
    latest_first = [desc("event_time"), is_fork.asc()]
    return (
        with_running_aggregate(
            events, "pulled_at", MIN, pr_time, keys=_JOIN_KEYS, order=latest_first
        )
        .filter(
            is_fork
            & (seconds_between("event_time", "pulled_at") <= within.total_seconds())
        )
        .select(*_JOIN_KEYS, col("event_time").alias("forked_at"), "pulled_at")
        .distinct()
    )


class ForkMatcher:
    """Maintains the match table at `path`, regardless of event arrival order.

    Forks and pull requests that can still match are buffered in a table next to the checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        progress_dir: str,
        within: timedelta = HOUR,
    ):
        keys = [*_JOIN_KEYS, "forked_at"]
        self.matches = Table(
            spark, path, _MATCH_SCHEMA, keys=keys, time_column="forked_at"
        )
        self.recent = Table(spark, f"{progress_dir}/recent", _EVENT_SCHEMA)
        self.progress_dir = progress_dir
        self.within = within

    def start(
        self, queue: Queue, settings: StreamSettings = StreamSettings()
    ) -> StreamingQuery:
        # The count aggregation drops late events and collapses duplicates before the shuffle.
        events = (
            filter_attributed_events(parse_event_stream(queue, settings))
            .filter(col("event_type").isin(FORK, PULL_REQUEST))
            .groupBy(*self.recent.schema.names)
            .count()
        )
        write_batch = partial(self.write_batch, lateness=settings.lateness)
        return start_updates(
            real_times(events), write_batch, self.progress_dir, settings
        )

    def read(self) -> DataFrame:
        return self.matches.read()

    def write_batch(self, batch: DataFrame, batch_id: int, lateness: str) -> None:
        with cached(batch):
            watermark = collect_micros(
                batch, F.max("event_time") - expr(f"interval {lateness}")
            )
            if watermark is None or self.recent.note().get("batch_id") == batch_id:
                return
            events = batch.select(*self.recent.schema.names).union(self.recent.read())
            self.matches.upsert(match_forks(events, self.within))
            age_seconds = seconds_between("event_time", micros_to_timestamp(watermark))
            unexpired_events = events.filter(age_seconds <= self.within.total_seconds())
            self.recent.replace(unexpired_events, note={"batch_id": batch_id})
