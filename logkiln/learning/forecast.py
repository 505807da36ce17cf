"""Forecast a week of hourly requests as the product of trend, weekday factor and hourly profile.

Requests are aggregated to hourly counts in one pass. Later steps process only one row per hour of
each day with traffic, so unpartitioned windows are safe. The full history is used, with weights
that decay with age.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    lit,
    percentile,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from logkiln.functions.clock import EPOCH, HOUR, event_hour, time_bucket_start

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 7 * _HOURS_PER_DAY
# A day below this share of the median daily traffic is treated as partially logged.
_COMPLETE_DAY_SHARE = 0.5
# An empty hour is treated as an outage if it usually has at least this many requests.
_OUTAGE_MIN_EXPECTED_REQUESTS = 8
# Days of history at which the trend gets half weight. Its weight grows with more history.
_TREND_HALF_WEIGHT_DAYS = 7
# Age at which an observation gets half weight.
_WEIGHT_HALF_LIFE_DAYS = 56


def forecast_week(requests: DataFrame, cut_off: dt.date) -> DataFrame:
    """Return forecast, actual and previous-week request counts for the 168 hours from ``cut_off``.

    Only requests before the cut-off influence the forecast.
    """
    start_hour = (cut_off - EPOCH).days * _HOURS_PER_DAY
    hourly_df = _hourly_counts(
        requests, start_hour - _HOURS_PER_WEEK, start_hour + _HOURS_PER_WEEK
    )
    hourly_df = hourly_df.withColumns(
        {
            "day": floor((col("hour") - start_hour) / _HOURS_PER_DAY),
            "hour_of_day": pmod("hour", _HOURS_PER_DAY),
            "last_week_requests": lag("requests", _HOURS_PER_WEEK).over(
                Window.orderBy("hour")
            ),
        }
    )
    return (
        _with_forecast(_with_usable_history(hourly_df))
        .filter(col("day") >= 0)
        .select(
            time_bucket_start(col("hour"), HOUR).alias("hour_start"),
            col("requests").alias("actual_requests"),
            "last_week_requests",
            "forecast_requests",
        )
    )


def _hourly_counts(requests: DataFrame, start: int, end: int) -> DataFrame:
    """Count requests per hour before ``end``.

    Missing hours are zero-filled from ``start`` onwards, and on earlier days that have requests.
    """
    before_end = requests.filter(
        col("ts") < time_bucket_start(lit(end).cast("bigint"), HOUR)
    )
    calendar = requests.sparkSession.range(start, end, numPartitions=1)
    counts = (
        before_end.groupBy(event_hour()).count().union(calendar.select("id", lit(0)))
    )
    midnight = col("hour") - pmod("hour", _HOURS_PER_DAY)
    count_or_zero = when(col("each") == col("hour"), col("count")).otherwise(0)
    return (
        counts.withColumn(
            "each", explode(sequence(midnight, midnight + _HOURS_PER_DAY - 1))
        )
        .groupBy("each")
        .agg(F.sum(count_or_zero))
        .toDF("hour", "requests")
    )


def _aggregate_over_window(aggregate: Column, *keys: Column | str) -> Column:
    """Aggregate over the whole window partition, in time order for deterministic results."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return aggregate.over(
        Window.partitionBy(*keys).orderBy("hour").rowsBetween(*full_frame)
    )


def _age_weighted_mean(value: Column, *keys: Column | str) -> Column:
    """Return the age-weighted mean of the non-null values in each window partition."""
    weight = when(value.isNotNull(), col("weight"))
    return try_divide(
        _aggregate_over_window(F.sum(weight * value), *keys),
        _aggregate_over_window(F.sum(weight), *keys),
    )


def _with_usable_history(hourly_df: DataFrame) -> DataFrame:
    """Add ``seen``: the historical hourly count, or null for outages and partially loaded days."""
    observed = col("seen")
    day_total = col("day_total")
    frequency = ceil(col("weight") * zeroifnull(observed))
    return (
        hourly_df.withColumn("seen", when(col("day") < 0, col("requests")))
        .withColumn("weight", 1 / (1 + (col("day") / _WEIGHT_HALF_LIFE_DAYS) ** 2))
        .withColumn("day_total", _aggregate_over_window(F.sum(observed), "day"))
        # Weight the median by request count so that nearly empty days don't lower it.
        .withColumn(
            "usual_day", _aggregate_over_window(percentile(day_total, 0.5, frequency))
        )
        .withColumn(
            "seen", when(day_total >= _COMPLETE_DAY_SHARE * col("usual_day"), observed)
        )
        .withColumn("usual_hour", _age_weighted_mean(observed, "hour_of_day"))
        .withColumn(
            "seen",
            when(
                (observed > 0) | (col("usual_hour") < _OUTAGE_MIN_EXPECTED_REQUESTS),
                observed,
            ),
        )
    )


def _with_forecast(hourly_df: DataFrame) -> DataFrame:
    """Fit the hourly profile, weekday factor and trend in turn, each on the remaining residuals."""
    observed = col("seen")
    day = col("day")
    expected = col("expected")
    weekday = pmod(day, 7)

    def when_observed(value: Column) -> Column:
        return when(observed.isNotNull(), value)

    weekday_factor = try_divide(
        _age_weighted_mean(observed, weekday),
        _age_weighted_mean(when_observed(expected), weekday),
    )
    observed_days = _aggregate_over_window(count(observed)) / _HOURS_PER_DAY
    trend_weight = observed_days**2 / (observed_days**2 + _TREND_HALF_WEIGHT_DAYS**2)
    residual = try_divide(observed, expected) - 1
    centred_day = col("days_on")
    day_variance = _age_weighted_mean(when(residual.isNotNull(), centred_day**2))
    slope = trend_weight * try_divide(
        _age_weighted_mean(residual * centred_day), day_variance
    )
    return (
        hourly_df.withColumn(
            "expected", zeroifnull(_age_weighted_mean(observed, "hour_of_day"))
        )
        .withColumn("expected", expected * coalesce(weekday_factor, lit(1.0)))
        # Centre time on each weekday's mean, since the weekday factor already captures that level.
        .withColumn(
            "days_on",
            day - coalesce(_age_weighted_mean(when_observed(day), weekday), day),
        )
        .withColumn("trend", 1 + zeroifnull(slope) * centred_day)
        .withColumn("forecast_requests", greatest(expected * col("trend"), lit(0.0)))
    )
