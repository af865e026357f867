"""Event counts per tumbling window, by event type, by repo and by actor."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from eventpulse.operators.grouping import repartition_by_size
from eventpulse.settings import DEFAULT_WINDOW

EVENT_TYPE = "event_type"
REPO = "repo"
ACTOR = "actor"

# Maps each stat kind to the event column used as its grouping key.
KEY_COLUMNS = {EVENT_TYPE: "event_type", REPO: "repo_name", ACTOR: "actor_login"}
KINDS = tuple(KEY_COLUMNS)

STAT_KEY = ["stat_kind", "window_start", "stat_key"]


def explode_kinds_and_keys(kinds: Sequence[str] = KINDS) -> list[Column]:
    """Return columns that explode an event into one (`stat_kind`, `stat_key`) row per kind."""
    pairs = [
        [lit(kind).alias("stat_kind"), col(KEY_COLUMNS[kind]).alias("stat_key")]
        for kind in kinds
    ]
    return pairs[0] if len(pairs) == 1 else [inline(array(*map(struct, pairs)))]


def count_by_window(
    events: DataFrame,
    kinds: Sequence[str],
    window: str = DEFAULT_WINDOW,
    *,
    estimate_repos: bool = False,
    size: int | None = None,
) -> DataFrame:
    """Aggregate batch or streaming events into windowed stats (`schemas.STATS`).

    Events with a null `event_time` are dropped, and null keys form their own group. Event type rows
    also include a distinct repo count, which is exact unless `estimate_repos` selects a fixed-size
    sketch (required for streaming). Exact batch aggregations size their shuffle by the number of
    events, which costs an extra scan unless it is passed as `size`.
    """
    if not (estimate_repos or events.isStreaming):
        size = events.count() if size is None else size
        counts_by_kind = (
            _compute_exact_counts(events, kind, window, size) for kind in kinds
        )
        return reduce(DataFrame.union, counts_by_kind)
    distinct_repos = lit(None).cast("bigint")
    if EVENT_TYPE in kinds:
        is_type_row = col("stat_kind") == EVENT_TYPE
        count_distinct_fn = approx_count_distinct if estimate_repos else count_distinct
        type_row_repo = when(is_type_row, col("repo_name"))
        distinct_repos = when(is_type_row, count_distinct_fn(type_row_repo))
    return (
        events.select("event_time", "repo_name", *explode_kinds_and_keys(kinds))
        .groupBy(F.window("event_time", window), "stat_kind", "stat_key")
        .agg(
            count("*").alias("event_count"), distinct_repos.alias("distinct_repo_count")
        )
        .select(
            "stat_kind",
            *window_bounds(),
            "stat_key",
            "event_count",
            "distinct_repo_count",
        )
    )


def window_bounds() -> list[Column]:
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def select_stats_by_kind(stats: DataFrame, kind: str) -> DataFrame:
    """Select the stats of one kind, renaming `stat_key` to its key column, such as `repo_name`."""
    return stats.filter(col("stat_kind") == kind).select(
        "window_start",
        "window_end",
        col("stat_key").alias(KEY_COLUMNS[kind]),
        "event_count",
        *(["distinct_repo_count"] if kind == EVENT_TYPE else []),
    )


def _compute_exact_counts(
    events: DataFrame, kind: str, window: str, size: int
) -> DataFrame:
    """Compute exact stats for one kind. Event types are also partitioned by repo to avoid skew."""
    group_keys = ["window_start", "stat_key"]
    repo_columns = ["repo_name"] if kind == EVENT_TYPE else []
    distinct_repos = (
        count_distinct(*repo_columns) if repo_columns else lit(None).cast("bigint")
    )
    keyed_events = events.select(
        F.window("event_time", window)["start"].alias("window_start"),
        col(KEY_COLUMNS[kind]).alias("stat_key"),
        *repo_columns,
    )
    return (
        repartition_by_size(keyed_events, [*group_keys, *repo_columns], size)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("event_count"), distinct_repos.alias("distinct_repo_count")
        )
        .select("*", lit(kind).alias("stat_kind"), F.window("window_start", window))
        .select(
            "stat_kind",
            *window_bounds(),
            "stat_key",
            "event_count",
            "distinct_repo_count",
        )
    )
