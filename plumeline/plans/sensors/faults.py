"""Sensor fault detection: outages, stuck values, spikes and drift."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expm1,
    floor,
    greatest,
    lead,
    least,
    log1p,
    median,
    regr_r2,
    regr_slope,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from plumeline.functions.times import (
    DAY,
    to_timestamp_column,
    seconds_between,
    add_duration,
    time_bucket_index,
)
from plumeline.operators.joins import materialise_lookup, split_off_large_groups
from plumeline.operators.ordered import collapse_runs
from plumeline.operators.quantiles import exact_quantiles, histogram, order_statistics
from plumeline.operators.readings import (
    SERIES_KEY,
    concentrations,
    filter_keyed_readings,
    has_valid_city,
    series_readings,
)
from plumeline.session import tasks_sized_for
from plumeline.workspace import checkpoint_df

# Scales the median absolute deviation of normally distributed values to their standard deviation.
_MAD_TO_SIGMA = 1.4826
_CITY_DAY_KEY = ["country", "city", "parameter", "day"]
_SENSOR_KEY = ["country", "city", "location", "parameter"]


def reporting_outages(
    measurements: DataFrame,
    as_of: datetime,
    gap_threshold: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Return reporting gaps longer than `gap_threshold` per location and pollutant, up to `as_of`.

    Ongoing outages have a null `resumed_at`.
    """
    key = ["location", "parameter"]
    # No outage fits inside a bucket of width `gap_threshold`, so only each bucket's first and last
    # timestamps are needed.
    buckets = (
        filter_keyed_readings(measurements)
        .filter(col("ts") < to_timestamp_column(as_of))
        .groupBy(*key, time_bucket_index("ts", gap_threshold))
        .agg(F.min("ts").alias("first"), F.max("ts").alias("silent_from"))
    )
    resumed_at = lead("first").over(Window.partitionBy(*key).orderBy("first"))
    gap_end = coalesce("resumed_at", to_timestamp_column(as_of))
    return (
        buckets.select(*key, "silent_from", resumed_at.alias("resumed_at"))
        .withColumn("silent_seconds", seconds_between("silent_from", gap_end))
        .filter(col("silent_seconds") > gap_threshold.total_seconds())
    )


def stuck_runs(
    measurements: DataFrame,
    min_duration: timedelta = timedelta(hours=6),
    max_gap: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Return runs of equal values lasting at least `min_duration`, with no gap over `max_gap`."""
    with tasks_sized_for(measurements):
        runs = collapse_runs(
            series_readings(measurements),
            SERIES_KEY,
            "ts",
            same=["value"],
            adjacent=lambda previous_ts, ts: ts <= add_duration(previous_ts, max_gap),
            keep=col("last") >= add_duration(col("first"), min_duration),
        )
    return runs.select(
        *SERIES_KEY,
        col("first").alias("run_start"),
        col("last").alias("run_end"),
        col("length").alias("readings"),
        "value",
    )


def spike_outliers(
    measurements: DataFrame,
    threshold: float = 5.0,
    min_readings: int = 24,
    task_rows: int = 100_000,
) -> DataFrame:
    """Return readings more than `threshold` robust standard deviations from their series' median.

    Medians are exact. Series with more than `task_rows` readings are ranked across multiple tasks.
    """
    readings = checkpoint_df(series_readings(measurements))
    small_series, large_series = split_off_large_groups(
        readings, SERIES_KEY, F.count("*") > task_rows
    )
    with_mad = _with_mad_windowed(small_series)
    if large_series is not None:
        with_mad = with_mad.unionByName(_with_mad_distributed(large_series))
    z_score = try_divide(_deviation_from_median(), _MAD_TO_SIGMA * col("mad"))
    return (
        with_mad.filter(col("rows_total") >= min_readings)
        .select(*SERIES_KEY, "ts", "value", "series_median", z_score.alias("score"))
        .filter(F.abs("score") > threshold)
    )


def sensor_drift(
    measurements: DataFrame,
    units: DataFrame,
    min_days: int = 4,
    min_drift: float = 0.005,
    min_t_score: float = 5.0,
) -> DataFrame:
    """Estimate the drift rate per location and pollutant, relative to its peers in the same city.

    Weather affects all of a city's locations alike, so the trend is fitted to the gap between a
    location's daily level and the peer median, which is robust to one faulty sensor. Levels are
    mean log concentrations. `drift_per_day` is the relative change; `t_score` is its t-statistic,
    or null for a perfect fit.

    `drifting` is true when both reach their thresholds. With only two locations, drift cannot be
    attributed to either, so the flag uses only days with three or more locations and is null if
    there are fewer than `min_days` such days.
    """
    daily_levels = checkpoint_df(
        concentrations(measurements, units, "country", "city")
        .filter(has_valid_city())
        .withColumn("day", time_bucket_index("ts", DAY))
        .groupBy(*_CITY_DAY_KEY, "location")
        .agg(avg(log1p("concentration")).alias("level"))
    )
    drift, t_score = _fit_trend(col("gap"))
    attributable_gap = when(col("rows_total") >= 3, col("gap"))
    attributable_drift, attributable_t_score = _fit_trend(attributable_gap)
    is_significant = attributable_t_score.isNull() | (
        F.abs(attributable_t_score) >= min_t_score
    )
    is_drifting = when(
        F.count(attributable_gap) >= min_days,
        is_significant & (F.abs(attributable_drift) >= min_drift),
    )
    return (
        _with_peer_median_gap(_remove_persistent_bias(daily_levels))
        .groupBy(*_SENSOR_KEY)
        .agg(
            F.count("*").alias("days"),
            drift.alias("drift_per_day"),
            t_score.alias("t_score"),
            is_drifting.alias("drifting"),
        )
        .filter(col("days") >= min_days)
    )


def _remove_persistent_bias(daily_levels: DataFrame) -> DataFrame:
    """Subtract each sensor's mean bias so that one drifting past its peers shifts no median."""
    city_means = daily_levels.groupBy(*_CITY_DAY_KEY).agg(
        avg("level").alias("city_level")
    )
    bias = avg(col("level") - col("city_level")).over(Window.partitionBy(*_SENSOR_KEY))
    return checkpoint_df(
        daily_levels.join(city_means, _CITY_DAY_KEY).withColumn(
            "level", col("level") - bias
        )
    )


def _with_peer_median_gap(daily_levels: DataFrame) -> DataFrame:
    """Add `gap`, the signed distance from the leave-one-out median.

    With an even number of peers, it is the distance from the range between their two middle values.
    """
    level, count = col("level"), col("rows_total")
    ranks = {f"middle_{step}": floor(count / 2) - 1 + step for step in range(3)}
    middle_values = order_statistics(
        histogram(daily_levels, _CITY_DAY_KEY, level), _CITY_DAY_KEY, ranks
    )
    first, second, third = map(col, ranks)
    lower = when(level > first, first).otherwise(second)
    upper = when(count % 2 == 0, lower).when(level > second, second).otherwise(third)
    gap = level - least(greatest(level, lower), upper)
    return daily_levels.join(middle_values.filter(count > 1), _CITY_DAY_KEY).withColumn(
        "gap", gap
    )


def _fit_trend(gap: Column) -> tuple[Column, Column]:
    slope = regr_slope(gap, "day")
    r_squared = regr_r2(gap, "day")
    t_score = signum(slope) * sqrt(
        try_divide((F.count(gap) - 2) * r_squared, 1 - r_squared)
    )
    return expm1(slope), when(
        (r_squared < 1 - 1e-9) & (stddev_pop(gap) > 1e-9), t_score
    )


def _deviation_from_median() -> Column:
    return col("value") - col("series_median")


def _with_mad_windowed(readings: DataFrame) -> DataFrame:
    window = Window.partitionBy(*SERIES_KEY)
    return readings.withColumns(
        {
            "rows_total": F.count("*").over(window),
            "series_median": median("value").over(window),
        }
    ).withColumn("mad", median(F.abs(_deviation_from_median())).over(window))


def _with_mad_distributed(readings: DataFrame) -> DataFrame:
    series_key = list(SERIES_KEY)
    key_with_median = [*SERIES_KEY, "series_median"]
    value_counts = checkpoint_df(histogram(readings, series_key, col("value")))
    medians = exact_quantiles(value_counts, series_key, {"series_median": 0.5})
    with_medians = value_counts.join(materialise_lookup(medians), series_key)
    deviations = histogram(
        with_medians, key_with_median, F.abs(_deviation_from_median()), col("weight")
    )
    return readings.join(
        materialise_lookup(exact_quantiles(deviations, key_with_median, {"mad": 0.5})),
        series_key,
    )
