"""Source apportionment by positive matrix factorization (Paatero and Tapper, 1994).

A city's hourly pollutant concentrations are modelled as the sum of a few sources. Each has a fixed
pollutant *profile* and an hourly *strength*, both non-negative. Spark aggregates the readings to
one row per city and hour, so even the largest city is a small matrix, and the cities are
factorized in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from plumeline.functions.times import hour_start
from plumeline.operators.readings import (
    POLLUTANTS,
    concentrations,
    hourly_means,
    has_valid_city,
)
from plumeline.session import shuffle_partitions
from plumeline.workspace import ship_package

_CITY_KEY = ["country", "city"]
_OUTPUT_SCHEMA = (
    "country string, city string, hour long, source int, marker string, strength double, "
    f"share double, {', '.join(f'{name} double' for name in POLLUTANTS)}, "
    "fit_error double, converged boolean"
)
# Uncertainty is proportional to the value plus this fraction of the pollutant's city mean.
_NOISE_FLOOR = 0.5
# A small L2 penalty regularizes strengths and profiles that the data leaves underdetermined.
_RIDGE = 1e-3
_EPSILON = 1e-12


def city_pollutant_means(measurements: DataFrame, units: DataFrame) -> DataFrame:
    """Return each pollutant's mean across locations, per city and epoch hour."""
    readings = concentrations(measurements, units, *_CITY_KEY)
    valid_readings = readings.where(
        has_valid_city() & col("parameter").isin(*POLLUTANTS)
    )
    return (
        hourly_means(
            valid_readings, [*_CITY_KEY, "location", "parameter"], "concentration"
        )
        .groupBy(*_CITY_KEY, "hour")
        .agg(
            *(
                avg(when(col("parameter") == x, col("mean"))).alias(x)
                for x in POLLUTANTS
            )
        )
    )


def apportion_sources(
    city_means: DataFrame,
    max_sources: int = 3,
    tolerance: float = 1e-7,
    max_sweeps: int = 100_000,
) -> DataFrame:
    """Factorize each city's hourly means into up to `max_sources` sources.

    The source count is capped at the city's pollutant count minus one, with a minimum of one.

    Returns one row per city, hour and `source`, numbered from largest to smallest. The pollutant
    columns hold the source's profile: its mean contribution in micrograms per cubic metre.
    Multiplying by `strength`, whose mean is 1, gives its contribution in that hour. `share` is its
    fraction of the hourly total, with each pollutant normalized by its city mean. `marker` is the
    pollutant it explains the largest fraction of, such as no2 for traffic or so2 for heating.
    `fit_error` is the city's relative mean absolute error.

    The fit is deterministic. It has `converged` once a sweep's relative loss reduction is within
    `tolerance`. A fit that has not converged after `max_sweeps` is returned as is.
    """
    ship_package(city_means.sparkSession)
    # The data is small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    cities = city_means.repartition(
        shuffle_partitions(city_means.sparkSession), *_CITY_KEY
    ).groupBy(*_CITY_KEY)
    result = cities.applyInPandas(
        lambda city_pdf: _apportion_city(city_pdf, max_sources, tolerance, max_sweeps),
        _OUTPUT_SCHEMA,
    )
    timestamped = result.withColumn("hour", hour_start(col("hour")))
    return timestamped.withColumnRenamed("hour", "hour_start")


def _init_strengths(values: np.ndarray, rank: int) -> np.ndarray:
    """Initialize strengths by greedily selecting the pollutant with the largest residual."""
    imputed = np.nan_to_num(values, nan=1.0)
    residuals = np.log1p(imputed)
    selected_indices = []
    for _ in range(rank):
        selected_indices.append((residuals**2).sum(axis=0).round(6).argmax())
        tracer = residuals[:, selected_indices[-1]].copy()
        residuals -= np.outer(tracer, tracer @ residuals / (tracer @ tracer + _EPSILON))
    return imputed[:, selected_indices]


def _update_factor(
    factor: np.ndarray,
    fixed_factor: np.ndarray,
    observed: np.ndarray,
    weights: np.ndarray,
    ridge: float,
) -> None:
    """Update each column of `factor` in place to its optimal non-negative value."""
    for source in range(factor.shape[1]):
        factor[:, source] = 0
        numerator = (weights * (observed - factor @ fixed_factor.T)) @ fixed_factor[
            :, source
        ]
        factor[:, source] = np.maximum(numerator, 0) / (
            weights @ fixed_factor[:, source] ** 2 + ridge
        )


def _factorize(
    values: np.ndarray, rank: int, tolerance: float, max_sweeps: int
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return (strengths, profiles, converged) by coordinate descent, treating NaN as missing."""
    observed = np.nan_to_num(values)
    n_hours = len(values)
    weights = ~np.isnan(values) / (observed + _NOISE_FLOOR) ** 2
    strengths = _init_strengths(values, rank)
    profiles = np.full((values.shape[1], rank), 1 / rank)
    loss, converged = np.inf, False
    for _ in range(max_sweeps):
        _update_factor(profiles, strengths, observed.T, weights.T, _RIDGE * n_hours)
        _update_factor(strengths, profiles, observed, weights, _RIDGE)
        # Rescale so both factors of a source contribute equally to the penalty, which minimizes it.
        squared_norms = (strengths**2).sum(axis=0) + _EPSILON, n_hours * (
            profiles**2
        ).sum(axis=0) + _EPSILON
        scale = (squared_norms[1] / squared_norms[0]) ** 0.25
        strengths = strengths * scale
        profiles = profiles / scale
        weighted_sse = (weights * (observed - strengths @ profiles.T) ** 2).sum()
        previous_loss = loss
        loss = weighted_sse + 2 * _RIDGE * (strengths**2).sum()
        if converged := bool(previous_loss - loss <= tolerance * loss):
            break
    mean_strength = strengths.mean(axis=0) + _EPSILON
    strengths = strengths / mean_strength
    profiles = (profiles * mean_strength).T
    descending_order = np.argsort(-profiles.sum(axis=1))
    return strengths[:, descending_order], profiles[descending_order], converged


def _apportion_city(
    city_pdf: pd.DataFrame, max_sources: int, tolerance: float, max_sweeps: int
) -> pd.DataFrame:
    city_pdf = city_pdf.sort_values("hour", ignore_index=True)
    measured = city_pdf[list(POLLUTANTS)].dropna(axis="columns", how="all")
    means = measured.mean().to_numpy() + _EPSILON
    normalized = measured.to_numpy() / means
    rank = max(1, min(max_sources, measured.shape[1] - 1))
    strengths, profiles, converged = _factorize(normalized, rank, tolerance, max_sweeps)

    contributions = strengths * profiles.sum(axis=1)
    source_profiles = pd.DataFrame(profiles * means, columns=measured.columns).reindex(
        columns=POLLUTANTS
    )
    source_profiles["marker"] = measured.columns[profiles.argmax(axis=1)]
    hourly_sources = city_pdf.loc[
        city_pdf.index.repeat(rank), [*_CITY_KEY, "hour"]
    ].assign(
        source=np.tile(np.arange(rank), len(city_pdf)),
        strength=strengths.ravel(),
        share=(
            contributions / (contributions.sum(axis=1, keepdims=True) + _EPSILON)
        ).ravel(),
        fit_error=np.nanmean(np.abs(normalized - strengths @ profiles)),
        converged=converged,
    )
    return hourly_sources.join(source_profiles, on="source")
