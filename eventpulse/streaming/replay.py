"""Replay a recorded table as a stream of micro-batches in arrival order.

Use this to backtest a job or a watermark delay against recorded data.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from eventpulse.session import SMALL_SPLIT_OPTIONS, configured
from eventpulse.settings import StreamSettings
from eventpulse.sources.files import Folder
from eventpulse.streaming.runner import await_all, await_caught_up, stopping

# During replay, trigger the next micro-batch as soon as data is available.
IMMEDIATE_TRIGGER_SETTINGS = StreamSettings(trigger="0 seconds")


class Replay:
    """Partition `rows` by the integer `batch_number` and deliver the batches to `path` in order.

    Each batch is a directory whose file count scales with its size, allowing parallel reads. If
    batches already exist under `base_dir`, the replay resumes where the previous one stopped.
    """

    def __init__(self, rows: DataFrame, batch_number: Column, base_dir: str):
        root = Folder(rows.sparkSession, base_dir) / "replay"
        self._waiting = root / "waiting"
        self._delivered = root / "delivered"
        self._delivered.create()
        if not self._waiting.exists():
            batched_df = rows.withColumn("batch", batch_number)
            with root.staging() as staging_dir:
                staging_dir.write_parquet(batched_df, ["batch"])
                staging_dir.move_to(self._waiting)

    @classmethod
    def in_equal_parts(
        cls, rows: DataFrame, order_col: str, num_batches: int, base_dir: str
    ) -> "Replay":
        """Split `rows` into `num_batches` batches of similar size by ascending `order_col`."""
        quantiles = [i / num_batches for i in range(1, num_batches)]
        cutoffs = (
            rows.agg(
                percentile_approx(col(order_col).cast("bigint"), quantiles)
            ).first()[0]
            or []
        )
        cutoff_flags = (
            (col(order_col).cast("bigint") > cutoff).cast("int") for cutoff in cutoffs
        )
        return cls(rows, sum(cutoff_flags, lit(0)), base_dir)

    @property
    def path(self) -> str:
        return self._delivered.path

    def delivered_numbers(self) -> list[int]:
        """Return the sorted numbers of the batches delivered so far, omitting empty batches."""
        return sorted(
            int(name.removeprefix("batch=")) for name in self._delivered.names()
        )

    def feed(self, *queries: StreamingQuery) -> None:
        """Deliver each batch once `queries` have processed the previous one, then stop them."""
        with stopping(queries), configured(self._delivered.spark, SMALL_SPLIT_OPTIONS):
            while True:
                for query in queries:
                    await_caught_up(query)
                if not self._deliver_next():
                    return

    def feed_with_restarts(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Restart the query for each batch. The query must terminate once it has caught up."""
        with configured(self._delivered.spark, SMALL_SPLIT_OPTIONS):
            if self._delivered.names():
                await_all(start_query())
            while self._deliver_next():
                await_all(start_query())

    def _deliver_next(self) -> bool:
        """Move the next batch to `path`. Return False if no batches remain."""
        pending_batches = self._waiting.names()
        if pending_batches:
            next_batch = min(
                pending_batches, key=lambda name: int(name.removeprefix("batch="))
            )
            (self._waiting / next_batch).move_to(self._delivered / next_batch)
        return bool(pending_batches)
