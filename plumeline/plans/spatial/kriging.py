"""Kriging interpolation of daily concentrations, with uncertainty estimates.

A variogram per pollutant models how same-day levels diverge with distance. Each place is then
estimated by ordinary kriging from the nearest stations that reported the pollutant that day.
Levels are log(1 + concentration), and a *station* groups all locations that share a position.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_from_unix_date,
    explode,
    expm1,
    floor,
    from_json,
    greatest,
    lit,
    log1p,
    log2,
    min_by,
    struct,
    transform,
    unix_date,
    var_pop,
    xxhash64,
)

from plumeline.functions.geo import (
    EARTH_RADIUS_KM,
    NEIGHBOUR_POSITION_COLUMNS,
    POSITION_COLUMNS,
    distance_km,
    is_null_island,
    has_valid_coordinates,
)
from plumeline.functions.times import utc_day
from plumeline.operators.joins import materialise_lookup
from plumeline.operators.readings import concentrations, latest_location_positions
from plumeline.operators.tiles import (
    find_k_nearest,
    find_nearest_candidates,
    build_tiles,
    to_unit_vectors,
)
from plumeline.workspace import ship_package, materialize_parquet

_DAY = "reading_day"
_MAP_KEY = ["parameter", _DAY]
# Sizes, in degrees, of the grid cells within which station pairs are sampled.
_SCALES = (1 / 32, 1 / 8, 1 / 2, 2.0, 8.0, 32.0, 128.0)
# Z-score for a two-sided 90% interval.
_Z_SCORE_90 = 1.645
# Keeps the kriging system non-singular when stations nearly coincide or all levels are equal.
_MIN_NUGGET = 1e-6


class Variogram(NamedTuple):
    """Exponential variogram model: semivariance = nugget + sill * (1 - exp(-d / range))."""

    nugget: float
    sill: float
    range_km: float

    def at(self, distances_km: np.ndarray) -> np.ndarray:
        """Return the semivariance between two distinct stations at the given distances."""
        return self.nugget - self.sill * np.expm1(-distances_km / self.range_km)


def station_levels(measurements: DataFrame, units: DataFrame) -> DataFrame:
    """Compute the `level` for each station, pollutant and day."""
    positions = latest_location_positions(measurements).where(~is_null_island())
    return materialize_parquet(
        concentrations(measurements, units)
        .groupBy("location", "parameter", utc_day("ts").alias(_DAY))
        .agg(avg("concentration").alias("mean"))
        .join(positions, "location")
        .groupBy(*_MAP_KEY, *POSITION_COLUMNS)
        .agg(avg(log1p("mean")).alias("level"))
    )


def empirical_variogram(levels: DataFrame) -> DataFrame:
    """Compute `pairs`, `distance_km` and `semivariance` per pollutant and log2 distance bin.

    At each scale, every station is paired with one station from its cell, resampled each day.
    This covers all distances while keeping the number of pairs linear in the number of stations.
    """
    cell_key = [*_MAP_KEY, "scale", "row", "column"]
    gridded = levels.withColumn("scale", explode(lit(list(_SCALES)))).withColumns(
        {
            "row": floor(col("latitude") / col("scale")),
            "column": floor(col("longitude") / col("scale")),
        }
    )
    station = struct(
        *(
            col(name).alias(alias)
            for name, alias in zip(POSITION_COLUMNS, NEIGHBOUR_POSITION_COLUMNS)
        ),
        col("level").alias("near_level"),
    )
    sampled = gridded.groupBy(*cell_key).agg(
        min_by(station, xxhash64(*cell_key, *POSITION_COLUMNS)).alias("drawn")
    )
    return (
        gridded.join(materialise_lookup(sampled.select(*cell_key, "drawn.*")), cell_key)
        .withColumn("distance_km", distance_km())
        .where(col("distance_km") > 0)
        .groupBy(
            "parameter", floor(log2(1 + col("distance_km"))).alias("distance_class")
        )
        .agg(
            F.count("*").alias("pairs"),
            avg("distance_km").alias("distance_km"),
            avg((col("level") - col("near_level")) ** 2 / 2).alias("semivariance"),
        )
    )


def fit_variograms(levels: DataFrame) -> dict[str, Variogram]:
    """Fit an exponential variogram to each pollutant's distance bins (about 15 per pollutant)."""
    bins = empirical_variogram(levels).collect()
    variances = levels.groupBy("parameter").agg(var_pop("level")).collect()
    variograms = {}
    for name, variance in variances:
        pollutant_bins = [
            (x.distance_km, x.semivariance, x.pairs)
            for x in bins
            if x.parameter == name
        ]
        variograms[name] = (
            _fit_variogram(pollutant_bins)
            if pollutant_bins
            else Variogram(max(variance, _MIN_NUGGET), 0, 1)
        )
    return variograms


def _fit_variogram(bins: list[tuple[float, float, int]]) -> Variogram:
    distance, observed, pair_counts = np.array(sorted(bins)).T
    weight = np.sqrt(pair_counts) / (observed + 0.1 * observed.mean() + _MIN_NUGGET)

    def fit_for_range(range_km: float) -> Variogram:
        design_matrix = np.column_stack(
            [np.ones_like(distance), -np.expm1(-distance / range_km)]
        )
        nugget, sill = np.linalg.lstsq(
            design_matrix * weight[:, None], observed * weight
        )[0]
        if sill < 0:
            nugget = np.average(observed, weights=weight**2)
            sill = 0.0
        return Variogram(max(float(nugget), _MIN_NUGGET), float(sill), float(range_km))

    candidates = map(fit_for_range, np.geomspace(1, 10_000, 41))
    return min(
        candidates,
        key=lambda fit: np.linalg.norm(weight * (fit.at(distance) - observed)),
    )


def krige(
    places: DataFrame,
    levels: DataFrame,
    variograms: Mapping[str, Variogram],
    stations: int = 8,
    tile_size: int = 1024,
) -> DataFrame:
    """Estimate each place's `concentration` for every pollutant and day that has station levels.

    The estimate is a median, and `lower` and `upper` bound the 90% prediction interval for a new
    station there. `stations` counts the nearest stations used; `nearest_km` is the least distance.

    Tiles of up to about `tile_size` adjacent places share one station search, which does not affect
    the result. Output rows are generated in the final stage and are never shuffled.
    """
    ship_package(places.sparkSession)
    tiles = build_tiles(
        places.where(has_valid_coordinates()).select("place_id", *POSITION_COLUMNS),
        tile_size,
    )
    observations = levels.select(*_MAP_KEY, *POSITION_COLUMNS, "level")
    tile_candidates = find_nearest_candidates(
        tiles, _collect_map_keys(levels), observations, stations, by=_MAP_KEY
    )

    def estimate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parameter, day, points, candidates in zip(*batch.columns):
                variogram = variograms[parameter.as_py()]
                yield pa.record_batch(
                    {
                        "place_id": points.values.field("place_id"),
                        "parameter": pa.repeat(parameter, len(points)),
                        _DAY: pa.repeat(day, len(points)),
                        **_estimate_tile(
                            points.values, candidates.values, variogram, stations
                        ),
                    }
                )

    schema = (
        f"place_id {dict(places.dtypes)['place_id']}, parameter string, {_DAY} date, "
        "level double, deviation double, stations int, nearest_km double"
    )
    level = col("level")
    margin = _Z_SCORE_90 * col("deviation")
    log_estimates = {
        "concentration": level,
        "lower": level - margin,
        "upper": level + margin,
    }
    return tile_candidates.mapInArrow(estimate_batches, schema).select(
        "place_id",
        *_MAP_KEY,
        *(
            expm1(greatest(x, lit(0.0))).alias(name)
            for name, x in log_estimates.items()
        ),
        "stations",
        "nearest_km",
    )


def _collect_map_keys(levels: DataFrame) -> Column:
    """Collect the distinct (pollutant, day) keys into an array; the date range bounds its size."""
    key_rows = (
        levels.select("parameter", unix_date(_DAY).alias(_DAY)).distinct().collect()
    )
    keys_json = json.dumps([row.asDict() for row in key_rows])
    keys = from_json(lit(keys_json), f"array<struct<parameter:string,{_DAY}:int>>")
    return transform(keys, lambda x: x.withField(_DAY, date_from_unix_date(x[_DAY])))


def _estimate_tile(
    places: pa.StructArray,
    candidates: pa.StructArray,
    variogram: Variogram,
    stations: int,
) -> dict[str, pa.Array]:
    """Compute estimates for one tile's places for a single pollutant and day, in input order."""
    positions = _fields_to_numpy(candidates, *POSITION_COLUMNS)
    levels = _fields_to_numpy(candidates, "level")[:, 0]
    place_idx, neighbour_idx, distance = find_k_nearest(
        _fields_to_numpy(places, *POSITION_COLUMNS), positions, stations
    )
    counts = np.bincount(place_idx)
    points = to_unit_vectors(positions)
    starts = np.cumsum(counts) - counts
    estimates = np.empty((2, len(places)))
    for count in np.unique(counts):
        mask = counts == count
        pair_idx = starts[mask, None] + np.arange(count)
        station_idx = neighbour_idx[pair_idx]
        estimates[:, mask] = _solve_kriging_systems(
            points[station_idx], distance[pair_idx], levels[station_idx], variogram
        )
    return {
        "level": pa.array(estimates[0], from_pandas=True),
        "deviation": pa.array(estimates[1], from_pandas=True),
        "stations": pa.array(counts, pa.int32()),
        "nearest_km": pa.array(np.minimum.reduceat(distance, starts)),
    }


def _fields_to_numpy(rows: pa.StructArray, *names: str) -> np.ndarray:
    return np.column_stack(
        [rows.field(name).to_numpy(zero_copy_only=False) for name in names]
    )


def _solve_kriging_systems(
    points: np.ndarray, distance: np.ndarray, level: np.ndarray, variogram: Variogram
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for the level and standard deviation at a batch of places with equal station counts."""
    pairwise_km = EARTH_RADIUS_KM * np.arccos(
        np.clip(points @ points.transpose(0, 2, 1), -1, 1)
    )

    # The last equation constrains the weights to sum to 1.
    n_places, n_stations = level.shape
    lhs = np.ones((n_places, n_stations + 1, n_stations + 1))
    lhs[:, :n_stations, :n_stations] = variogram.at(pairwise_km)
    lhs[:, range(n_stations + 1), range(n_stations + 1)] = 0
    rhs = np.column_stack([variogram.at(distance), np.ones(n_places)])
    weights = np.linalg.solve(lhs, rhs[..., None])[..., 0]
    variance = np.maximum((weights * rhs).sum(axis=1), 0)
    return (weights[:, :n_stations] * level).sum(axis=1), np.sqrt(variance)
