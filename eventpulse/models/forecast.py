"""Forecast a day's hourly event volume per category."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from eventpulse.functions.clock import (
    DAY,
    HOUR,
    floor_datetime,
    hour_of_day,
    is_weekend,
    period_index,
    period_start,
)
from eventpulse.operators.lineage import materialize_and_measure
from eventpulse.reports.history import hourly_category_shares

log = logging.getLogger(__name__)

# The flat baseline forecast is the mean hourly volume over this many preceding days.
BASELINE_DAYS = 13

# Historical hours are weighted by hour-of-day distance from the target hour, by whether the day
# type (weekday or weekend) matches, and by exponential time decay.
_NEIGHBOR_HOUR_WEIGHT = 0.5
_OTHER_DAY_TYPE_WEIGHT = 0.02
_HALF_LIFE_DAYS = 7


class Forecast(NamedTuple):
    """Hourly forecasts, with the total absolute errors of the model and the flat baseline."""

    hours: DataFrame
    error: float
    flat_error: float


def forecast_day(events: DataFrame, categories: DataFrame, day: datetime) -> Forecast:
    """Compute `forecast_events` and `actual_events` for each hour of `day` and known category.

    The forecast is a weighted mean of comparable hours before `day`. Hours with no events in any
    category are treated as feed outages and excluded.
    """
    day = floor_datetime(day, DAY)
    hourly = hourly_category_shares(
        events.filter(col("event_time") < day + DAY), categories
    )

    # Pair each observed hour with each of the 24 target hours.
    target_hour_index = period_index(lit(day), HOUR) + col("hour")
    age_hours = period_index(lit(day), HOUR) - period_index("hour_start", HOUR)
    is_past = age_hours > 0
    offset = pmod(hour_of_day("hour_start") - col("hour"), 24)
    is_same_day_type = is_weekend("hour_start") == is_weekend(lit(day))
    weight = (
        when(offset == 0, 1.0).when(offset.isin(1, 23), _NEIGHBOR_HOUR_WEIGHT)
        * when(is_same_day_type, 1.0).otherwise(_OTHER_DAY_TYPE_WEIGHT)
        * when(is_past, F.pow(0.5, age_hours / (24 * _HALF_LIFE_DAYS)))
    )

    def sum_events_if(condition: Column) -> Column:
        return F.sum(when(condition, col("event_count")).otherwise(0))

    weighted_mean = try_divide(F.sum(weight * col("event_count")), F.sum(weight))
    forecasts = (
        hourly.withColumn("hour", explode(sequence(lit(0), lit(23))))
        .groupBy(period_start(target_hour_index, HOUR).alias("target"), "category")
        .agg(
            sum_events_if(~is_past & (offset == 0)).alias("actual_events"),
            coalesce(weighted_mean, lit(0.0)).alias("forecast_events"),
            (
                sum_events_if(age_hours.between(1, 24 * BASELINE_DAYS))
                / (24 * BASELINE_DAYS)
            ).alias("flat"),
            sum_events_if(is_past).alias("past_events"),
        )
        .filter(col("past_events") > 0)
        .withColumnRenamed("target", "hour_start")
    )
    forecasts, errors = materialize_and_measure(
        forecasts,
        error=_absolute_error("forecast_events"),
        flat_error=_absolute_error("flat"),
    )
    log.info("forecast error %(error).0f; flat forecast error %(flat_error).0f", errors)
    return Forecast(forecasts.drop("flat", "past_events"), **errors)


def _absolute_error(forecast_col: str) -> Column:
    return coalesce(F.sum(F.abs(col(forecast_col) - col("actual_events"))), lit(0.0))
