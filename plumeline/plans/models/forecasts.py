"""Predictive models trained on data before a cutoff and applied to data from the cutoff onward.

Concentrations are modelled on a log scale, where changes are relative. Lag features use windows
over hourly or daily means that end before the current row.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expm1,
    lit,
    log,
    log1p,
    median,
    pmod,
    sort_array,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from plumeline.functions.numbers import clamp
from plumeline.functions.times import (
    epoch_hour,
    hour_start,
    to_timestamp_column,
    utc_day,
)
from plumeline.operators.readings import (
    POLLUTANTS,
    SERIES_KEY,
    concentrations,
    hourly_means,
    series_readings,
    join_unit_attributes,
)
from plumeline.operators.regression import (
    fit_median_regression,
    fit_logistic_regression,
)
from plumeline.plans.air.means import hourly_pollutants
from plumeline.workspace import checkpoint_df

# Clip hourly log changes to this bound: larger ones are spikes, not part of the daily cycle.
_TYPICAL_CHANGE = 0.4
# Pseudo-count of zero observations that shrinks small-sample averages towards 0.
_PRIOR_CASES = 2
# Clip values to within this factor of the limit; more extreme values add no information.
_FAR_FROM_LIMIT = 20.0
_EVENING_HOUR = 18
_MAX_EXPONENT = 700.0


def next_hour_forecast(
    measurements: DataFrame, units: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict each location's hourly pm25 mean from its earlier hours.

    The model adjusts the previous hour's value using the last few hours (to correct for spikes),
    the last 24 hours, and the typical change at the same hour on earlier days.
    """
    readings = concentrations(measurements, units, parameter="pm25")
    features_df = checkpoint_df(
        _with_lag_features(hourly_means(readings, ["location"], "concentration"))
    )
    features = [
        col(x) for x in ("two_hours_ago", "three_hours_ago", "last_day", "usual_change")
    ]
    median_of_three = sort_array(array(lit(0.0), "two_hours_ago", "three_hours_ago"))[1]
    is_training = hour_start(col("hour")) < to_timestamp_column(cutoff)
    predicted_change = fit_median_regression(
        features_df.filter(is_training), col("change"), [*features, median_of_three]
    )
    return features_df.filter(~is_training).select(
        "location",
        hour_start(col("hour")).alias("hour_start"),
        col("mean").alias("actual"),
        "previous",
        _log_to_concentration(log1p("previous") + predicted_change).alias("predicted"),
    )


def forecast_errors(forecast: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute errors of the forecast and the previous-hour baseline."""
    errors = (
        avg(F.abs(col(x) - col("actual"))).alias(x) for x in ("predicted", "previous")
    )
    return forecast.agg(*errors).first().asDict()


def exceedance_risk(
    measurements: DataFrame, units: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the probability that a series' daily mean exceeds its limit, using prior days.

    Levels are normalized by the limit, so one model covers all pollutants and units.
    """
    with_limits = join_unit_attributes(
        series_readings(measurements), units, "daily_limit"
    )
    limit = col("daily_limit")
    log_ratio = log(
        clamp(try_divide("value", limit), 1 / _FAR_FROM_LIMIT, _FAR_FROM_LIMIT)
    )
    is_evening = pmod(epoch_hour("ts"), lit(24)) >= _EVENING_HOUR
    daily = (
        with_limits.filter(limit.isNotNull())
        .groupBy(*SERIES_KEY, utc_day("ts").alias("reading_day"))
        .agg(
            (avg("value") > F.max(limit)).alias("exceeded"),
            avg(log_ratio).alias("level"),
            coalesce(avg(when(is_evening, log_ratio)), avg(log_ratio)).alias("evening"),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(unix_date("reading_day"))
    previous_day = series_window.rangeBetween(-1, -1)
    previous_week = series_window.rangeBetween(-7, -1)
    exceeded = col("exceeded").cast("double")
    features = {
        "level_yesterday": avg("level").over(previous_day),
        "evening_yesterday": avg("evening").over(previous_day),
        "exceeded_yesterday": avg(exceeded).over(previous_day),
        "level_week": avg("level").over(previous_week),
        "exceeded_week": avg(exceeded).over(previous_week),
    }
    features_df = checkpoint_df(
        daily.withColumns(features).dropna(subset="level_yesterday")
    )
    is_training = col("reading_day") < cutoff
    probability = fit_logistic_regression(
        features_df.filter(is_training), exceeded, [col(x) for x in features]
    )
    return features_df.filter(~is_training).select(
        *SERIES_KEY, "reading_day", "exceeded", probability.alias("probability")
    )


def pm25_from_other_pollutants(
    measurements: DataFrame, units: DataFrame, cutoff: datetime
) -> DataFrame:
    """Estimate hourly pm25 wherever pm10 is available.

    The model predicts the fine fraction of pm10 from whichever other pollutants are available.
    Locations with pm25 in the training period also get an offset based on their median residual.
    """
    hourly = checkpoint_df(hourly_pollutants(measurements, units).dropna(subset="pm10"))
    log_pm10 = log1p("pm10")
    features = [log_pm10]
    for pollutant in POLLUTANTS:
        if pollutant not in ("pm25", "pm10"):
            features += [
                zeroifnull(log1p(pollutant) - log_pm10),
                col(pollutant).isNull().cast("double"),
            ]

    is_training = col("hour_start") < to_timestamp_column(cutoff)
    train_df = hourly.filter(is_training & col("pm25").isNotNull())
    log_ratio = log1p("pm25") - log_pm10
    predicted = fit_median_regression(train_df, log_ratio, features)
    shrinkage_factor = count("*") / (count("*") + _PRIOR_CASES)
    # A location has one row per hour here, so the in-memory median is safe.
    offsets = train_df.groupBy("location").agg(
        (median(log_ratio - predicted) * shrinkage_factor).alias("offset")
    )
    estimate = _log_to_concentration(log_pm10 + predicted + zeroifnull(col("offset")))
    return (
        hourly.filter(~is_training)
        .join(offsets, "location", "left")
        .select(
            "location",
            "hour_start",
            "pm10",
            col("pm25").alias("actual"),
            estimate.alias("estimate"),
        )
    )


def _with_lag_features(hourly: DataFrame) -> DataFrame:
    """Add the hourly log `change` and lag features, dropping rows with no `previous` hour.

    Lagged levels are relative to the previous hour and default to 0 when missing.
    """
    location_window = Window.partitionBy("location").orderBy("hour")
    log_mean = log1p("mean")
    log_previous = log1p("previous")

    def relative_lag_mean(max_lag: int, min_lag: int) -> Column:
        lag_window = location_window.rangeBetween(-max_lag, -min_lag)
        return zeroifnull(avg(log_mean).over(lag_window) - log_previous)

    same_hour_window = (
        Window.partitionBy("location", pmod("hour", lit(24)))
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    change_sum = F.sum(clamp(col("change"), -_TYPICAL_CHANGE, _TYPICAL_CHANGE))
    usual_change = change_sum.over(same_hour_window) / (
        count("*").over(same_hour_window) + _PRIOR_CASES
    )
    return (
        hourly.withColumn(
            "previous", F.max("mean").over(location_window.rangeBetween(-1, -1))
        )
        .withColumns(
            {
                "change": log_mean - log_previous,
                "two_hours_ago": relative_lag_mean(2, 2),
                "three_hours_ago": relative_lag_mean(3, 3),
                "last_day": relative_lag_mean(24, 1),
            }
        )
        .dropna(subset="previous")
        .withColumn("usual_change", zeroifnull(usual_change))
    )


def _log_to_concentration(log_value: Column) -> Column:
    """Invert the log1p transform, clamping so the result is finite and non-negative."""
    return expm1(clamp(log_value, 0.0, _MAX_EXPONENT))
