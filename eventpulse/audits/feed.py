"""Feed quality audits: duplicate deliveries, inconsistent names, late events and gaps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnull,
    lag,
    lit,
    lower,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
)

from eventpulse.functions.clock import MINUTE, period_index, period_start
from eventpulse.functions.names import is_known_name
from eventpulse.operators.events import timed
from eventpulse.operators.lineage import materialize
from eventpulse.operators.ranking import argmax
from eventpulse.operators.skew import join_groups
from eventpulse.stats.windows import ACTOR, REPO, explode_kinds_and_keys

CANDIDATE_WATERMARK_DELAYS = (0, 1, 2, 5, 10, 30, 60, 120)


def find_duplicate_deliveries(events: DataFrame) -> DataFrame:
    """Return event ids delivered more than once, with their count of distinct `versions`."""
    content_cols = ["event_type", "actor_login", "repo_name", "event_time"]
    duplicates = materialize(_find_duplicate_ids(events, content_cols))
    conflicts = materialize(duplicates.filter("differs").select("event_id", "members"))
    versions = (
        join_groups(events, conflicts, ["event_id"], "semi")
        .groupBy("event_id")
        .agg(count_distinct(struct(*content_cols)).alias("versions"))
    )
    return duplicates.join(versions, "event_id", "left").select(
        "event_id",
        col("members").alias("deliveries"),
        coalesce("versions", lit(1)).alias("versions"),
        "first_received_at",
        "last_received_at",
    )


def detect_repo_renames(events: DataFrame) -> DataFrame:
    """Detect renames from events whose first and last deliveries have different repo names.

    Reports treat the new name as a new repo and show it as newly seen and trending. Names are
    trimmed before comparison here, and empty names are ignored.
    """
    named_events = events.select(
        "event_id", "received_at", trim("repo_name").alias("repo_name")
    )
    named_events = named_events.filter(
        is_known_name("repo_name") & (col("repo_name") != "")
    )
    conflicts = materialize(
        _find_duplicate_ids(named_events, ["repo_name"]).filter("differs")
    )
    return (
        join_groups(named_events, conflicts, ["event_id"], "semi")
        .groupBy("event_id")
        .agg(
            F.min(struct("received_at", "repo_name")).alias("old"),
            F.max(struct("received_at", "repo_name")).alias("new"),
        )
        .filter("old.repo_name <> new.repo_name AND old.received_at < new.received_at")
        .groupBy(
            col("old.repo_name").alias("old_name"),
            col("new.repo_name").alias("new_name"),
        )
        .agg(count("*").alias("events"), F.min("new.received_at").alias("noticed_at"))
    )


def find_spelling_variants(events: DataFrame) -> DataFrame:
    """Find repo names and logins with variants that differ only in case or surrounding spaces.

    Stats are keyed by exact spelling, so the main spelling's count excludes the events of the
    other variants (`stray_events`).
    """
    return (
        events.select(*explode_kinds_and_keys([REPO, ACTOR]))
        .filter(is_known_name("stat_key"))
        .groupBy("stat_kind", "stat_key")
        .agg(count("*").alias("events"))
        .groupBy("stat_kind", lower(trim("stat_key")).alias("plain_name"))
        .agg(
            count("*").alias("spellings"),
            argmax("stat_key", "events").alias("main_spelling"),
            F.sum("events").alias("total_events"),
            (F.sum("events") - F.max("events")).alias("stray_events"),
        )
        .filter(col("spellings") > 1)
    )


def count_late_events_by_delay(
    events: DataFrame,
    delay_minutes: Sequence[int] = CANDIDATE_WATERMARK_DELAYS,
    trigger: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Count the events a stream would have dropped as late for each candidate watermark delay.

    Events arrive in one micro-batch per `trigger` interval. An event is dropped if its minute ends
    at or before the watermark: the max event time of all earlier batches (`front`) minus the delay.
    The running max uses one row per batch, so it scales with the time range, not the event volume.
    """
    batch = period_index("received_at", trigger).alias("batch")
    minute = period_index("event_time", MINUTE).alias("minute")
    counts = materialize(
        timed(events).groupBy(batch, minute).agg(count("*").alias("events"))
    )
    earlier_batches = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    running_max = (
        counts.groupBy("batch")
        .agg(F.max("minute").alias("latest"))
        .select("batch", F.max("latest").over(earlier_batches).alias("front"))
    )

    def count_events_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("events"))), lit(0))

    delay_metrics = [
        struct(
            lit(delay).alias("delay_minutes"),
            count_events_if(lit(True)).alias("total_events"),
            count_events_if(col("minute") + 1 <= col("front") - delay).alias(
                "late_events"
            ),
        )
        for delay in delay_minutes
    ]
    return (
        counts.join(running_max, "batch")
        .agg(array(*delay_metrics).alias("losses"))
        .select(inline("losses"))
        .withColumn("late_share", try_divide("late_events", "total_events"))
    )


def find_feed_gaps(events: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Find gaps of at least `min_minutes` clock minutes with no events, per event type.

    The window function runs over each type's distinct minutes rather than its individual events.
    """
    active_minutes = (
        events.dropna(subset=["event_type", "event_time"])
        .select("event_type", period_index("event_time", MINUTE).alias("minute"))
        .distinct()
    )
    gap_start = (
        lag("minute").over(Window.partitionBy("event_type").orderBy("minute")) + 1
    )
    return (
        active_minutes.withColumn("first_silent", gap_start)
        .select(
            "event_type",
            period_start(col("first_silent"), MINUTE).alias("silent_from"),
            period_start(col("minute"), MINUTE).alias("silent_until"),
            (col("minute") - col("first_silent")).alias("silent_minutes"),
        )
        .filter(col("silent_minutes") >= min_minutes)
    )


def _find_duplicate_ids(events: DataFrame, content_cols: Sequence[str]) -> DataFrame:
    """Return duplicate event ids, with `differs` flagging conflicting values in `content_cols`.

    Nearly all ids are unique, so only a content hash is shuffled to find the duplicates.
    """
    # xxhash64 skips nulls, so add null flags to detect a value moving between columns.
    content_hash = xxhash64(*content_cols, *map(isnull, content_cols))
    return (
        events.filter(col("event_id").isNotNull())
        .withColumn("digest", content_hash)
        .groupBy("event_id")
        .agg(
            count("*").alias("members"),
            (F.min("digest") != F.max("digest")).alias("differs"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(col("members") > 1)
    )
