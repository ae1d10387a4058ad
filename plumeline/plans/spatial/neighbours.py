"""Nearest-neighbour and radius searches that relate places and locations to nearby locations.

Any number of locations may share a position, so all jobs search over distinct positions and
join the locations back afterwards.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    try_divide,
    when,
)

from plumeline.functions.geo import (
    NEIGHBOUR_POSITION_COLUMNS,
    POSITION_COLUMNS,
    arc_km_to_chord,
    is_null_island,
    has_valid_coordinates,
    unit_vector,
)
from plumeline.functions.times import utc_day
from plumeline.operators.components import with_component
from plumeline.operators.joins import materialise_lookup
from plumeline.operators.nearest import distance_sort_key, find_nearest_neighbours
from plumeline.operators.neighbourhoods import neighbourhood_histograms
from plumeline.operators.proximity import join_within_distance
from plumeline.operators.quantiles import order_statistics
from plumeline.operators.readings import concentrations, latest_location_positions
from plumeline.workspace import checkpoint_df

# Three 21-bit cube indices are packed into one bigint, which supports link distances down to 11 m.
_CUBES_PER_AXIS = 1 << 21


def nearest_locations(
    places: DataFrame, measurements: DataFrame, k: int = 3
) -> DataFrame:
    """Find each place's `k` nearest locations, with no distance limit. Ties are broken by name."""
    valid_places = places.filter(has_valid_coordinates()).select(
        "place_id", *POSITION_COLUMNS
    )
    # When locations share a position, only the first `k` by name can be among the nearest.
    candidates = checkpoint_df(
        _top_k_per_position(
            latest_location_positions(measurements), k, "location"
        ).drop("nearness")
    )
    neighbours = find_nearest_neighbours(valid_places, candidates, k).join(
        candidates.withColumnsRenamed(
            dict(zip(POSITION_COLUMNS, NEIGHBOUR_POSITION_COLUMNS))
        ),
        list(NEIGHBOUR_POSITION_COLUMNS),
    )
    ranked = valid_places.join(
        _top_k_per_position(neighbours, k, distance_sort_key(), "location"),
        list(POSITION_COLUMNS),
    )
    return ranked.select("place_id", "nearness", "location", "distance_km")


def place_exposure(
    places: DataFrame,
    measurements: DataFrame,
    units: DataFrame,
    radius_km: float = 25.0,
) -> DataFrame:
    """Estimate each place's pm25 level and exposure (level times population).

    The level averages the locations within `radius_km`, weighted by inverse squared distance.
    """
    levels = checkpoint_df(
        concentrations(measurements, units, parameter="pm25")
        .groupBy("location")
        .agg(avg("concentration").alias("level"))
        .join(latest_location_positions(measurements), "location")
        .groupBy(*POSITION_COLUMNS)
        .agg(count("*").alias("count"), F.sum("level").alias("total"))
    )
    weight = 1 / greatest("distance_km", lit(1.0)) ** 2
    estimates = (
        join_within_distance(
            places.filter(has_valid_coordinates()).select(*POSITION_COLUMNS).distinct(),
            levels,
            radius_km,
        )
        .groupBy(*POSITION_COLUMNS)
        .agg(
            F.sum("count").alias("locations"),
            (F.sum(weight * col("total")) / F.sum(weight * col("count"))).alias("pm25"),
        )
    )
    return places.join(estimates, list(POSITION_COLUMNS), "left").select(
        "place_id",
        coalesce("locations", lit(0)).alias("locations"),
        "pm25",
        (col("pm25") * col("population")).alias("exposure"),
    )


def neighbour_deviation(
    measurements: DataFrame,
    units: DataFrame,
    radius_km: float = 25.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Compare each location's daily pm25 mean with the exact median of other nearby locations.

    The neighbourhood is ranked once per position and day, including all locations at that
    position. Leaving one of them out shifts the median by at most one rank.
    """
    daily_means = checkpoint_df(
        concentrations(measurements, units, parameter="pm25")
        .groupBy("location", utc_day("ts").alias("reading_day"))
        .agg(avg("concentration").alias("own_mean"))
        .join(latest_location_positions(measurements), "location")
    )
    position_day_key = [*POSITION_COLUMNS, "reading_day"]
    daily_values = daily_means.withColumnRenamed("own_mean", "value")
    n_neighbours = col("rows_total") - 1
    low = floor((n_neighbours - 1) / 2)
    high = floor(n_neighbours / 2)
    order_stats = order_statistics(
        neighbourhood_histograms(daily_values, ["reading_day"], radius_km),
        position_day_key,
        {"low": low, "after_low": low + 1, "high": high, "after_high": high + 1},
    )

    def leave_one_out_value(rank: str) -> Column:
        value = col(rank)
        return when(value < col("own_mean"), value).otherwise(col(f"after_{rank}"))

    median = (leave_one_out_value("low") + leave_one_out_value("high")) / 2
    return daily_means.join(
        order_stats.filter(n_neighbours >= min_neighbours), position_day_key
    ).select(
        "location",
        "reading_day",
        "own_mean",
        n_neighbours.alias("neighbours"),
        median.alias("neighbour_median"),
        try_divide("own_mean", median).alias("ratio"),
    )


def colocated_groups(measurements: DataFrame, link_km: float = 0.2) -> DataFrame:
    """Group locations into sites by single-linkage clustering, with links of at most `link_km`.

    Position (0, 0) is a common placeholder and is excluded. Space is divided into cubes small
    enough that all positions within a cube are linked. Two cubes are linked if a position in one
    has its nearest neighbour in the other within `link_km`, which avoids enumerating all pairs.
    """
    cube_side = arc_km_to_chord(link_km) / math.sqrt(3) * (1 - 1e-9)
    if 2 / cube_side + 6 > _CUBES_PER_AXIS:
        raise ValueError(f"links of {link_km} km are too short for the grid")
    cube_id = _cube_id(*(floor(axis / cube_side) for axis in unit_vector().values()))
    locations = checkpoint_df(
        latest_location_positions(measurements)
        .filter(~is_null_island())
        .withColumn("node", cube_id)
    )
    positions = locations.select(col("node").alias("b"), *POSITION_COLUMNS).distinct()

    # Links span at most two cubes per axis and are undirected, so half of the offsets suffice.
    offsets = [
        _cube_id(*d) for d in itertools.product(range(-2, 3), repeat=3) if d > (0, 0, 0)
    ]
    cubes = positions.select("b").distinct()
    nearby_cubes = (
        cubes.select(col("b").alias("a"), explode(lit(offsets)).alias("step"))
        .select("a", (col("a") + col("step")).alias("b"))
        .join(cubes, "b", "left_semi")
    )
    query_points = positions.withColumnRenamed("b", "a").join(
        materialise_lookup(nearby_cubes), "a"
    )
    links = find_nearest_neighbours(query_points, positions, k=1, by=["b"]).filter(
        col("distance_km") <= link_km
    )

    members = with_component(
        locations, links.select(cube_id.alias("a"), "b").distinct()
    )
    sites = members.groupBy("component").agg(
        F.min("location").alias("site"), count("*").alias("site_size")
    )
    return members.join(sites, "component").select("location", "site", "site_size")


def _cube_id(x: Column | int, y: Column | int, z: Column | int) -> Column | int:
    """Pack cube indices into a linear id, so adding an offset's id gives that neighbour's id."""
    return (x * _CUBES_PER_AXIS + y) * _CUBES_PER_AXIS + z


def _top_k_per_position(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Keep the top `k` rows per position, ranked as `nearness`. Tasks prune before shuffling."""
    rank = row_number().over(Window.partitionBy(*POSITION_COLUMNS).orderBy(*order_by))
    return df.withColumn("nearness", rank).filter(col("nearness") <= k)
