"""Metrics for event arrival lag, which limits the dashboard's data freshness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx

from eventpulse.functions.clock import HOUR, floor_time, seconds_between
from eventpulse.operators.events import timed

PERCENTILES = (50, 90, 99)


def hourly_lag_quantiles(events: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Return approximate lag percentiles and the exact maximum, in seconds, per arrival hour.

    Each percentile's rank error is at most 1 / `accuracy` of the hour's rows.
    """
    lag = seconds_between("event_time", "received_at")
    quantiles = percentile_approx(
        lag, [percent / 100 for percent in PERCENTILES], accuracy
    )
    return (
        timed(events)
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("event_count"),
            *(
                quantiles[i].alias(f"p{percent}_seconds")
                for i, percent in enumerate(PERCENTILES)
            ),
            F.max(lag).alias("max_seconds"),
        )
    )
