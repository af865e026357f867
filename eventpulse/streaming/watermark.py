"""Event-time watermarking and late-data warnings for streaming queries.

Spark's watermark starts at the Unix epoch and treats timestamps at or before it as late, even in
the first batch. Epoch zero is a common bad value, so timestamps in streaming state are shifted
forward by about two thousand years, and `real_times` shifts them back.
"""

import logging
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from eventpulse.ingest.messages import decode_timestamped_events
from eventpulse.settings import DEFAULT_WINDOW, StreamSettings
from eventpulse.sources.queue import Queue

log = logging.getLogger(__name__)

# Large enough to shift year 0, the earliest valid message timestamp, past the Unix epoch.
_TIME_SHIFT_MICROS = 720_000 * 86_400 * 1_000_000

_ARRIVALS_OBSERVATION = "arrivals"

_last_logged_timestamps: WeakKeyDictionary[StreamingQuery, str] = WeakKeyDictionary()


def parse_event_stream(
    queue: Queue, settings: StreamSettings, step: str = DEFAULT_WINDOW
) -> DataFrame:
    """Decode events and apply `with_watermark`, skipping messages without a valid timestamp."""
    return with_watermark(
        decode_timestamped_events(queue.subscribe(), "enqueued_at"),
        settings.lateness,
        step,
    )


def with_watermark(
    events: DataFrame, lateness: str, step: str = DEFAULT_WINDOW
) -> DataFrame:
    """Shift the timestamps in `events` forward and apply a watermark.

    The shift is a multiple of `step`, so windows of that interval stay aligned.
    """
    latest_arrival = unix_millis(F.max("enqueued_at")).alias("latest")
    observed_df = _shift_timestamps(events, _aligned_shift_micros(step)).observe(
        _ARRIVALS_OBSERVATION, latest_arrival
    )
    return observed_df.drop("enqueued_at").withWatermark("event_time", lateness)


def real_times(rows: DataFrame, step: str = DEFAULT_WINDOW) -> DataFrame:
    """Undo the shift applied by `with_watermark` on all timestamp columns."""
    return _shift_timestamps(rows, -_aligned_shift_micros(step))


def log_lateness(query: StreamingQuery) -> None:
    """Warn about new batches that dropped late rows or whose watermark was ahead of the queue.

    Only batches since the last call are checked. Pre-aggregated events count as one dropped row.
    A single far-future event advances the watermark permanently; to recover, restart the query
    with a fresh progress directory and recompute the stored counts.
    """
    last_logged_at = _last_logged_timestamps.get(query, "")
    last_progress = query.lastProgress
    if last_progress is None or last_progress.timestamp <= last_logged_at:
        return
    for progress in query.recentProgress:
        if progress.timestamp <= last_logged_at:
            continue
        _last_logged_timestamps[query] = progress.timestamp
        log_prefix = f"stream {query.id}, batch {progress.batchId}"
        if num_dropped := sum(
            op.numRowsDroppedByWatermark for op in progress.stateOperators
        ):
            log.warning("%s: dropped %d late rows", log_prefix, num_dropped)
        if (metrics := progress.observedMetrics.get(_ARRIVALS_OBSERVATION)) and metrics[
            "latest"
        ] is not None:
            # Use NumPy because a watermark can exceed year 9999, the limit of Python's datetime.
            watermark = np.datetime64(progress.eventTime["watermark"].strip("+Z"), "ms")
            if (ahead_ms := int(watermark.astype(np.int64)) - metrics["latest"]) > 0:
                log.warning(
                    "%s: the watermark is %d s ahead of the queue",
                    log_prefix,
                    ahead_ms // 1_000,
                )


def _aligned_shift_micros(step: str) -> Column:
    step_micros = unix_micros(timestamp_micros(lit(0)) + expr(f"interval {step}"))
    return _TIME_SHIFT_MICROS + pmod(lit(-_TIME_SHIFT_MICROS), step_micros)


def _shift_timestamps(rows: DataFrame, micros: Column) -> DataFrame:
    timestamp_cols = (name for name, dtype in rows.dtypes if dtype == "timestamp")
    return rows.withColumns(
        {c: timestamp_micros(unix_micros(c) + micros) for c in timestamp_cols}
    )
