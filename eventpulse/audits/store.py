"""Consistency checks for the stats store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    greatest,
    least,
    struct,
    when,
)

from eventpulse.stats.windows import ACTOR, EVENT_TYPE, KINDS, REPO, STAT_KEY
from eventpulse.stats.write_log import WRITE_ORDER


def compute_totals_by_kind(stats: DataFrame) -> DataFrame:
    """Reconcile window totals across the three tables, which should each count every event once."""
    total_cols = {EVENT_TYPE: "type_total", REPO: "repo_total", ACTOR: "actor_total"}
    totals = [
        F.sum(when(col("stat_kind") == kind, col("event_count")).otherwise(0)).alias(
            name
        )
        for kind, name in total_cols.items()
    ]
    totals_match = least(*total_cols.values()) == greatest(*total_cols.values())
    return stats.groupBy("window_start").agg(*totals).withColumn("agrees", totals_match)


def find_overwritten_counts(writes: DataFrame) -> DataFrame:
    """Find keys whose latest count is below an earlier one, e.g. after a run restarts from zero."""
    last_write = F.max(struct(*WRITE_ORDER, "event_count", "run_id"))
    first_peak = F.min(
        struct((-col("event_count")).alias("rank"), *WRITE_ORDER, "run_id")
    )
    return (
        writes.groupBy(*STAT_KEY)
        .agg(
            last_write["event_count"].alias("stored_count"),
            F.max("event_count").alias("peak_count"),
            last_write["run_id"].alias("last_run_id"),
            first_peak["run_id"].alias("peak_run_id"),
            count("*").alias("writes"),
        )
        .filter(col("stored_count") < col("peak_count"))
    )


def find_faulty_batches(writes: DataFrame) -> DataFrame:
    """Find batches that wrote to only some of the three tables, or wrote a key more than once.

    Every event updates a row in each table, so `missing_kinds` identifies lost writes.
    """
    per_kind = writes.groupBy("run_id", "batch_id", "stat_kind").agg(
        F.min("written_at").alias("written_at"),
        (count("*") - count_distinct(struct("window_start", "stat_key"))).alias(
            "repeats"
        ),
    )
    missing_kinds = (when(~bool_or(col("stat_kind") == kind), kind) for kind in KINDS)
    return (
        per_kind.groupBy("run_id", "batch_id")
        .agg(
            F.min("written_at").alias("first_written_at"),
            concat_ws(",", *missing_kinds).alias("missing_kinds"),
            F.sum("repeats").alias("repeated_writes"),
        )
        .filter((col("missing_kinds") != "") | (col("repeated_writes") > 0))
    )
