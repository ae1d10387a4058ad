"""Coordinates and distances on a spherical Earth."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0

# Coordinate columns for a point and its neighbour in a pair.
POSITION_COLUMNS = ("latitude", "longitude")
NEIGHBOUR_POSITION_COLUMNS = ("near_latitude", "near_longitude")


def has_valid_coordinates() -> Column:
    """Check that `latitude` and `longitude` are both non-null and in range. Never returns null."""
    in_range = col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    return col("latitude").isNotNull() & col("longitude").isNotNull() & in_range


def is_null_island() -> Column:
    """Check for (0, 0), which producers send as a placeholder for an unknown position."""
    return (col("latitude") == 0) & (col("longitude") == 0)


def distance_km() -> Column:
    """Return the haversine (great-circle) distance between a point and its neighbour."""
    latitude, longitude = (col(name) for name in POSITION_COLUMNS)
    near_latitude, near_longitude = (col(name) for name in NEIGHBOUR_POSITION_COLUMNS)
    sin_half_dlat = sin(radians(near_latitude - latitude) / 2)
    sin_half_dlon = sin(radians(near_longitude - longitude) / 2)
    cos_lat_product = cos(radians(latitude)) * cos(radians(near_latitude))
    return chord_to_arc_km(
        2
        * sqrt(
            sin_half_dlat * sin_half_dlat
            + cos_lat_product * sin_half_dlon * sin_half_dlon
        )
    )


def unit_vector() -> dict[str, Column]:
    """Convert the position to Cartesian coordinates `x, y, z` on the unit sphere.

    Euclidean distance between these points gives the same ordering as great-circle distance,
    with no special cases at the poles or the antimeridian.
    """
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }


def vector_length(components: Sequence[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(sum(component * component for component in components))


def chord_to_arc_km(chord_length: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in kilometres."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord_length / 2, lit(1.0)))


def arc_km_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
