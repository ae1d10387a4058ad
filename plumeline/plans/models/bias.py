"""Estimate each location's persistent bias, controlling for its city's hourly level.

Within a city, log(1 + pm25) is fitted as `b[location] + c[hour]` by least squares, with an L2
penalty on `b`. The optimal `c` is the hourly mean of `y - b`. Substituting it gives one linear
equation per location:

    (hours + 1) * b  -  sum over its hours of the hour's mean b  =  sum of (y - the hour's mean y)

All cities are solved together by the conjugate gradient method. Each iteration is a few joins and
aggregations, so no task has to hold a whole city. Converged cities drop out of later iterations.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log1p,
    try_divide,
    zeroifnull,
)

from plumeline.functions.numbers import is_finite
from plumeline.operators.readings import concentrations, hourly_means
from plumeline.workspace import materialize_parquet

_CITY_KEY = ["country", "city"]
_LOCATION_KEY = [*_CITY_KEY, "location"]


def location_biases(
    measurements: DataFrame, units: DataFrame, tolerance: float = 0.002
) -> DataFrame:
    """Return each location's hour count and multiplicative `bias_factor` relative to its city.

    `tolerance` bounds the relative error of the factors. Hours whose mean overflows are excluded.
    """
    readings = concentrations(measurements, units, *_CITY_KEY, parameter="pm25").dropna(
        subset=_CITY_KEY
    )
    hourly = hourly_means(readings, _LOCATION_KEY, "concentration").filter(
        is_finite(col("mean"))
    )
    biases = _solve_conjugate_gradient(
        materialize_parquet(
            hourly.select(*_LOCATION_KEY, "hour", log1p("mean").alias("y"))
        ),
        tolerance,
    )
    return biases.select(*_LOCATION_KEY, "hours", exp("b").alias("bias_factor"))


def _sum_hourly_residuals(df: DataFrame, column: str) -> DataFrame:
    """Count each location's hours and sum the deviations of `column` from the hourly city mean."""
    city_means = df.groupBy(*_CITY_KEY, "hour").agg(avg(column).alias("hour_mean"))
    return (
        df.join(city_means, [*_CITY_KEY, "hour"])
        .groupBy(*_LOCATION_KEY)
        .agg(
            count("*").alias("hours"),
            F.sum(col(column) - col("hour_mean")).alias("excess"),
        )
    )


def _solve_conjugate_gradient(log_levels: DataFrame, tolerance: float) -> DataFrame:
    """Solve for `b` by conjugate gradient, preconditioned by `hours` + 1, with per-city step sizes.

    The matrix is diagonally dominant by 1 in every row, so the error in each `b` is bounded by the
    largest absolute residual.
    """
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    preconditioner = col("hours") + 1
    state = materialize_parquet(
        _sum_hourly_residuals(log_levels, "y")
        .withColumnRenamed("excess", "residual")
        .withColumns({"b": lit(0.0), "direction": residual / preconditioner})
    )
    converged_dfs = []
    while True:
        hourly_directions = log_levels.drop("y").join(
            state.select(*_LOCATION_KEY, "direction"), _LOCATION_KEY
        )
        with_matvec = materialize_parquet(
            state.join(
                _sum_hourly_residuals(hourly_directions, "direction").drop("hours"),
                _LOCATION_KEY,
            ).withColumn("image", direction + col("excess"))
        )
        residual_norm_sq = F.sum(residual * residual / preconditioner)
        step_sizes = with_matvec.groupBy(*_CITY_KEY).agg(
            residual_norm_sq.alias("size"),
            zeroifnull(try_divide(residual_norm_sq, F.sum(direction * matvec))).alias(
                "step"
            ),
        )
        step_size = col("step")
        updated = with_matvec.join(step_sizes, _CITY_KEY).withColumns(
            {
                "b": col("b") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        betas = updated.groupBy(*_CITY_KEY).agg(
            zeroifnull(try_divide(residual_norm_sq, F.max("size"))).alias("turn"),
            (F.max(F.abs(residual)) <= tolerance).alias("is_solved"),
        )
        with_next_direction = updated.join(betas, _CITY_KEY).withColumn(
            "direction", residual / preconditioner + col("turn") * direction
        )
        next_state = materialize_parquet(
            with_next_direction.select(*state.columns, "is_solved")
        )
        converged_dfs.append(next_state.filter("is_solved"))
        state = next_state.filter("NOT is_solved").drop("is_solved")
        if state.isEmpty():
            return functools.reduce(DataFrame.union, converged_dfs)
