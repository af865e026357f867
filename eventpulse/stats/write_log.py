"""Replay an upsert log (`schemas.STAT_WRITES`) with last-write-wins semantics per key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, lit, struct, when

from eventpulse.operators.ranking import top_per_group
from eventpulse.operators.running import MAX, with_running_aggregate
from eventpulse.stats.windows import REPO, STAT_KEY

# Batch IDs reset on every run, so order by write timestamp first.
WRITE_ORDER = ["written_at", "batch_id", "write_id"]
_VALUE_COLUMNS = ["window_end", "event_count", "distinct_repo_count"]
_BATCH_KEYS = ["run_id", "batch_id", "stat_kind"]


def get_latest_stats(writes: DataFrame) -> DataFrame:
    """Return the latest write for each key. Counts are overwritten, never summed."""
    latest = top_per_group(
        writes, STAT_KEY, [desc(column) for column in WRITE_ORDER], 1
    )
    return latest.select(*STAT_KEY, *_VALUE_COLUMNS)


def compute_write_counters(writes: DataFrame, registry: DataFrame) -> DataFrame:
    """Count inserted, changed and unchanged rows, and new repos, per batch and kind."""
    values = struct(*_VALUE_COLUMNS)
    with_previous = with_running_aggregate(
        writes,
        "previous",
        MAX,
        struct(*WRITE_ORDER, values.alias("values")),
        keys=STAT_KEY,
        order=WRITE_ORDER,
    )
    outcome = (
        when(col("previous").isNull(), "inserted")
        .when(values == col("previous.values"), "unchanged")
        .otherwise("changed")
    )
    outcomes = with_previous.select(*_BATCH_KEYS, outcome.alias("outcome")).union(
        _get_first_repo_writes(writes, registry).select(*_BATCH_KEYS, lit("new_repos"))
    )
    counts = {
        name: count_if(col("outcome") == name).alias(name)
        for name in ("inserted", "changed", "unchanged", "new_repos")
    }
    rows_written = count_if(col("outcome").isin("inserted", "changed")).alias(
        "rows_written"
    )
    return outcomes.groupBy(*_BATCH_KEYS).agg(
        counts["inserted"],
        counts["changed"],
        counts["unchanged"],
        rows_written,
        counts["new_repos"],
    )


def _get_first_repo_writes(writes: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the earliest write for each repo that is not in the registry."""
    first_writes = top_per_group(
        writes.filter(col("stat_kind") == REPO), ["stat_key"], WRITE_ORDER, 1
    )
    return first_writes.join(
        registry, col("stat_key").eqNullSafe(col("repo_name")), "anti"
    )
