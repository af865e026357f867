"""Batch jobs that backfill, repair and downsample the stats store."""

import logging
from datetime import datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from eventpulse.functions.clock import (
    DAY,
    HOUR,
    ceil_datetime,
    floor_datetime,
    floor_time,
    collect_utc_datetime,
    period_index,
    period_start,
)
from eventpulse.operators.grouping import repartition_by_size
from eventpulse.operators.lineage import (
    materialize,
    materialize_and_measure,
    temporary_steps,
)
from eventpulse.session import run_concurrently
from eventpulse.settings import DEFAULT_WINDOW, utc
from eventpulse.sources.table import PERIODS
from eventpulse.sources.versions import WriteMode
from eventpulse.stats.store import StatsStore
from eventpulse.stats.windows import (
    EVENT_TYPE,
    KEY_COLUMNS,
    KINDS,
    STAT_KEY,
    window_bounds,
    count_by_window,
)

log = logging.getLogger(__name__)

# Maximum number of day ranges in a scan filter. Any further days are merged into the oldest range.
_MAX_DAY_RANGES = 50


class RepairResult(NamedTuple):
    """Per-key outcomes of a recount, with the number of rows inserted and changed."""

    outcomes: DataFrame
    inserted: int
    changed: int


def backfill(
    store: StatsStore,
    events: DataFrame,
    window: str = DEFAULT_WINDOW,
    since: datetime | None = None,
    until: datetime | None = None,
) -> dict[str, int]:
    """Recompute whole time partitions of the store from archived `events`, including late events.

    With `since` or `until`, overwrite the partitions that overlap that event-time range.
    Otherwise, overwrite every partition present in `events`, unless its stored event count is
    higher: a day's arrivals include a few late events, which must not overwrite earlier days.
    Use `backfill_stats` to merge such arrivals. Each kind scans only the columns it needs.
    """
    period = PERIODS[store.period]
    if since is not None:
        events = events.filter(col("event_time") >= floor_datetime(since, period))
    if until is not None:
        window_duration = expr(f"interval {window}")
        events = events.filter(
            col("event_time") < lit(ceil_datetime(until, period)) + window_duration
        )
    num_events = events.count()

    def rebuild_table(kind: str) -> int:
        table = store.tables[kind]
        counts = count_by_window(events, [kind], window, size=num_events)
        if since is not None:
            counts = counts.filter(col("window_start") >= floor_datetime(since, period))
        if until is not None:
            counts = counts.filter(col("window_start") < ceil_datetime(until, period))
        with temporary_steps():
            if since is None and until is None and table.is_written():
                counts = _drop_incomplete_periods(materialize(counts), store, kind)
            return table.replace_periods(counts)

    rows_written = dict(zip(KINDS, run_concurrently(store.spark, rebuild_table, KINDS)))
    log.info("backfill wrote %s", rows_written)
    return rows_written


def backfill_stats(
    store: StatsStore,
    archive: DataFrame,
    since: datetime | None = None,
    until: datetime | None = None,
    window: str = DEFAULT_WINDOW,
) -> dict[str, int]:
    """Merge events received in [`since`, `until`) into the store, regardless of lateness.

    Only the affected windows are recomputed, from all events in `archive` received before `until`,
    and only rows whose count increased are upserted. Rerunning an arrival range, even an old one,
    therefore writes nothing. Downsampled hours are skipped.
    """
    received = (
        archive if until is None else archive.filter(col("received_at") < utc(until))
    )
    new_events = (
        received if since is None else received.filter(col("received_at") >= utc(since))
    )
    window_start = F.window("event_time", window)["start"].alias("window_start")
    with temporary_steps():
        affected_windows, metrics = materialize_and_measure(
            new_events.select(window_start).groupBy("window_start").count(),
            events=F.sum("count"),
        )
        day_ranges = _get_day_ranges(affected_windows, window)
        day_filter = _within(day_ranges, "window_start")
        downsampled = store.read(EVENT_TYPE).filter(
            day_filter & _is_longer_than(window)
        )
        hour = floor_time("window_start", HOUR).alias("hour")
        affected_windows = affected_windows.select("*", hour).join(
            downsampled.select(hour), "hour", "anti"
        )
        affected_windows = materialize(affected_windows.select("window_start"))

        events = received.filter(_within(day_ranges, "event_time")).select(
            "*", window_start
        )
        stored = store.read_all().filter(day_filter)
        type_stats = store.written_rows(kinds=[EVENT_TYPE]).filter(day_filter)
        events, stored, type_stats = (
            df.join(affected_windows, "window_start", "semi")
            for df in (events, stored, type_stats)
        )
        # A few late events require scanning whole days, so materialize once for all kinds.
        # Without `since` this saves nothing: all events are new and were already counted above.
        if since is not None:
            events, metrics = materialize_and_measure(
                events.select("event_time", *KEY_COLUMNS.values()), events=count("*")
            )
        num_events = metrics["events"] or 0
        recount = count_by_window(events, KINDS, window, size=num_events)
        # The event count bounds each kind's row count. Get the stored total from the smallest table.
        num_stored_events = type_stats.agg(F.sum("event_count")).first()[0] or 0
        compared = compare_recount(
            stored, recount, len(KINDS) * (num_events + num_stored_events)
        )
        increased_counts = compared.filter("event_count > coalesce(old_count, 0)")
        rows_written = store.write(increased_counts, WriteMode.UPSERT, KINDS)
    log.info("catching up wrote %s", rows_written)
    return rows_written


def compare_recount(
    stored: DataFrame, recount: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Return one row per key in either input, with `old_count`, the merged count and an `outcome`.

    Both inputs are counted first to size the shuffle, unless `max_rows` gives an upper bound.
    """
    old_counts = stored.select(*STAT_KEY, col("event_count").alias("old_count"))
    combined = recount.unionByName(old_counts, allowMissingColumns=True)
    # Range partitioning limits each task to a few periods, so an upsert writes few files.
    combined = repartition_by_size(
        combined,
        STAT_KEY,
        combined.count() if max_rows is None else max_rows,
        ranges=True,
    )
    merged = combined.groupBy(*STAT_KEY).agg(
        *(F.max(name).alias(name) for name in combined.columns if name not in STAT_KEY)
    )
    outcome = (
        when(col("old_count").isNull(), "inserted")
        .when(col("event_count").isNull(), "kept")
        .when(col("event_count") == col("old_count"), "unchanged")
        .otherwise("changed")
    )
    return merged.withColumns(
        {"outcome": outcome, "event_count": coalesce("event_count", "old_count")}
    )


def merge_recount(
    store: StatsStore,
    events: DataFrame,
    window: str = DEFAULT_WINDOW,
    since: datetime | None = None,
) -> RepairResult:
    """Recount `events` and upsert the counts that are missing or incorrect in the store.

    Windows that start before `since` are neither read nor repaired. Use this when queue
    retention has already removed some events from the oldest windows.
    """
    outcome = col("outcome")
    with temporary_steps() as retain:
        # Each kind scans the events, so materialize them to decode queue messages only once.
        events = materialize(events.select("event_time", *KEY_COLUMNS.values()))
        num_events = events.count()
        recount = count_by_window(events, KINDS, window, size=num_events)
        if since is not None:
            recount = recount.filter(col("window_start") >= utc(since))
        max_rows = store.written_rows(since).count() + len(KINDS) * num_events
        outcomes, counts = materialize_and_measure(
            compare_recount(store.read_all(since), recount, max_rows),
            inserted=count_if(outcome == "inserted"),
            changed=count_if(outcome == "changed"),
        )
        retain(outcomes)
    store.write(
        outcomes.filter(outcome.isin("inserted", "changed")), WriteMode.UPSERT, KINDS
    )
    log.info("recount inserted %(inserted)d rows and changed %(changed)d", counts)
    return RepairResult(
        outcomes.select(*STAT_KEY, "old_count", "event_count", "outcome"), **counts
    )


def get_downsampled_until(
    store: StatsStore, window: str = DEFAULT_WINDOW
) -> datetime | None:
    """Return the end of the last downsampled hour. Recounting before it would double-count."""
    return collect_utc_datetime(
        store.read(EVENT_TYPE).filter(_is_longer_than(window)), F.max("window_end")
    )


def is_in_downsample_range(before: datetime) -> Column:
    """Return whether a stats row falls in an hour that ends at or before `before`."""
    return col("window_start") < floor_datetime(before, HOUR)


def downsample_to_hours(stats: DataFrame, before: datetime) -> DataFrame:
    """Roll up stats to one row per key and hour, for hours that have ended by `before`.

    Distinct counts are not additive, so `distinct_repo_count` is null when several rows are merged.
    """
    hourly_stats = (
        stats.filter(is_in_downsample_range(before))
        .groupBy("stat_kind", F.window("window_start", "1 hour"), "stat_key")
        .agg(
            F.sum("event_count").alias("event_count"),
            when(count("*") == 1, F.max("distinct_repo_count")).alias(
                "distinct_repo_count"
            ),
        )
        .select(
            "stat_kind",
            *window_bounds(),
            "stat_key",
            "event_count",
            "distinct_repo_count",
        )
    )
    return stats.filter(~is_in_downsample_range(before)).unionByName(hourly_stats)


def downsample(
    store: StatsStore, before: datetime, since: datetime | None = None
) -> None:
    """Downsample old minute stats to hours in place, skipping periods earlier than `since`."""
    period = PERIODS[store.period]
    old_stats = store.read_all(
        since and floor_datetime(since, period), ceil_datetime(before, period)
    )
    log.info(
        "downsampled to %s",
        store.write(downsample_to_hours(old_stats, before), WriteMode.REPLACE_PERIODS),
    )


def _drop_incomplete_periods(
    counts: DataFrame, store: StatsStore, kind: str
) -> DataFrame:
    """Drop the periods for which `counts` has fewer events than the store."""
    duration = PERIODS[store.period]
    period = period_index("window_start", duration).alias("period")
    stored = store.read(
        kind,
        since=collect_utc_datetime(counts, floor_time(F.min("window_start"), duration)),
    )
    deltas = counts.select(period, "event_count", lit(True).alias("is_offered")).union(
        stored.select(period, -col("event_count"), lit(False))
    )
    is_incomplete = bool_or("is_offered") & (F.sum("event_count") < 0)
    incomplete_periods, metrics = materialize_and_measure(
        deltas.groupBy("period")
        .agg(is_incomplete.alias("is_thinner"))
        .filter("is_thinner"),
        periods=count("*"),
    )
    if metrics["periods"]:
        message = "left %d periods of the %s stats alone: the input has only some of their events"
        log.warning(message, metrics["periods"], kind)
    return counts.select("*", period).join(incomplete_periods, "period", "anti")


def _get_day_ranges(windows: DataFrame, window: str) -> list[list[int]]:
    """Return inclusive day ranges covering `windows`. Collects at most one row per calendar day."""
    end = (
        col("window_start")
        + expr(f"interval {window}")
        - expr("interval 1 microsecond")
    )
    days = explode(sequence(period_index("window_start", DAY), period_index(end, DAY)))
    ranges: list[list[int]] = []
    for (day,) in sorted(windows.select(days).distinct().collect(), reverse=True):
        if ranges and (ranges[-1][0] == day + 1 or len(ranges) == _MAX_DAY_RANGES):
            ranges[-1][0] = day
        else:
            ranges.append([day, day])
    return ranges


def _within(day_ranges: list[list[int]], time_column: str) -> Column:
    def day_start(day: int) -> Column:
        return period_start(lit(day).cast("bigint"), DAY)

    predicates = (
        (col(time_column) >= day_start(a)) & (col(time_column) < day_start(b + 1))
        for a, b in day_ranges
    )
    return reduce(or_, predicates, lit(False))


def _is_longer_than(window: str) -> Column:
    return col("window_end") > col("window_start") + expr(f"interval {window}")
