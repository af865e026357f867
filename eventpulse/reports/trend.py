"""Trend metrics that compare a repo's event counts in the recent and prior halves of a lookback."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, concat, lit, try_divide, when


def compare_recent_to_prior(
    counts: DataFrame, is_recent: Column, *keys: Column | str
) -> DataFrame:
    """Return `recent_events` and `prior_events` for each key with at least one recent event."""
    event_count = col("event_count")
    return (
        counts.groupBy(*keys)
        .agg(
            F.sum(when(is_recent, event_count)).alias("recent_events"),
            F.sum(when(is_recent, 0).otherwise(event_count)).alias("prior_events"),
        )
        .filter(col("recent_events").isNotNull())
    )


def is_new() -> Column:
    return col("prior_events") == 0


def growth() -> Column:
    return col("recent_events") - col("prior_events")


def trend_order() -> list[Column]:
    """Return the sort order: newly active repos first, then by growth, with ties broken by name."""
    return [is_new().desc(), growth().desc(), col("repo_name").asc()]


def with_change(trends: DataFrame) -> DataFrame:
    """Add a `change` column: "new", or the signed percent change such as "+6.2%".

    `format_number` applies half-even rounding to the double's exact value. `round`, `bround` and
    `format_string` use its shortest decimal representation and give different results on some ties.
    """
    percent = try_divide(growth(), col("prior_events")) * 100
    formatted = call_function("format_number", percent, lit("+0.0;-0.0"))
    change = when(is_new(), "new").otherwise(concat(formatted, lit("%")))
    return trends.withColumn("change", change)
