"""Linear trends and pairwise correlations of hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    inline,
    regr_r2,
    regr_slope,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from plumeline.functions.numbers import has_variation
from plumeline.operators.readings import (
    SERIES_KEY,
    concentrations,
    hourly_means,
    series_readings,
)


def series_trend(measurements: DataFrame, min_hours: int = 48) -> DataFrame:
    """Fit a least-squares regression line to the hourly means of each series."""
    mean, day = col("mean"), col("hour") / 24
    return (
        hourly_means(series_readings(measurements), SERIES_KEY, "value")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("hours"),
            avg(mean).alias("mean_value"),
            when(has_variation(mean), regr_slope(mean, day))
            .otherwise(0.0)
            .alias("slope_per_day"),
            when(has_variation(mean), regr_r2(mean, day)).alias("r_squared"),
        )
        .filter(col("hours") >= min_hours)
    )


def pollutant_correlation(
    measurements: DataFrame, units: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation per location and pollutant pair over their shared hours."""
    readings = concentrations(measurements, units)
    # Each `mix` array has at most one entry per pollutant in the units table, so it is small
    # enough to explode into pairs, which avoids a self-join.
    pairs = (
        hourly_means(readings, ["location", "parameter"], "concentration")
        .groupBy("hour", "location")
        .agg(collect_list(struct("parameter", "mean")).alias("mix"))
        .select("location", "mix", inline("mix").alias("parameter_a", "a"))
        .select("location", "parameter_a", "a", inline("mix").alias("parameter_b", "b"))
        .filter(col("parameter_a") < col("parameter_b"))
    )
    correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        pairs.groupBy("location", "parameter_a", "parameter_b")
        .agg(
            count("*").alias("hours"),
            when(has_variation("a") & has_variation("b"), correlation).alias(
                "correlation"
            ),
        )
        .filter(col("hours") >= min_hours)
    )
