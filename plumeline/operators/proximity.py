"""Spatial join of positions within a given distance of each other.

Positions are bucketed into a 3D grid of cubes, so the join is an equi-join with no special cases
at the poles or the antimeridian. Callers should pre-aggregate rows that share a position, and
aggregate immediately after the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from plumeline.functions.geo import (
    NEIGHBOUR_POSITION_COLUMNS,
    POSITION_COLUMNS,
    chord_to_arc_km,
    arc_km_to_chord,
    unit_vector,
    vector_length,
)
from plumeline.operators.joins import materialise_lookup
from plumeline.session import shuffle_partitions

_POINT = ["_x", "_y", "_z"]
_NEAR_POINT = ["_near_x", "_near_y", "_near_z"]
_CUBE = ["_cube_x", "_cube_y", "_cube_z"]


def join_within_distance(
    left: DataFrame, right: DataFrame, radius_km: float, rows_per_bucket: int = 2_000
) -> DataFrame:
    """Join each row of `left` to the rows of `right` at most `radius_km` away.

    Both inputs must have a valid `latitude` and `longitude` and no other column in common. Both are
    read twice. The coordinates of `right` are renamed to `near_latitude` and `near_longitude`, and
    `distance_km` is added.

    To handle skew, each side of a dense cube is salted into buckets of about `rows_per_bucket`
    rows, and the bucket pairs are distributed across tasks.
    """
    chord_radius = arc_km_to_chord(radius_km) * (1 + 1e-9)
    probes = left.withColumns(dict(zip(_POINT, unit_vector().values())))
    targets = right.withColumns(dict(zip(_NEAR_POINT, unit_vector().values())))
    for cube_column, left_coord, right_coord in zip(
        _CUBE, map(col, _POINT), map(col, _NEAR_POINT)
    ):
        targets = targets.withColumn(
            cube_column, _cube_index(right_coord, chord_radius)
        )
        cube_range = sequence(
            _cube_index(left_coord - chord_radius, chord_radius),
            _cube_index(left_coord + chord_radius, chord_radius),
        )
        probes = probes.withColumn(cube_column, explode(cube_range))

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*_CUBE).agg(ceil(count("*") / rows_per_bucket).alias(name))

    bucket_counts = materialise_lookup(
        count_buckets(probes, "_down").join(count_buckets(targets, "_across"), _CUBE)
    )
    join_keys = [*_CUBE, "_down", "_across"]

    def add_salt(df: DataFrame, salt_column: str, other_salt_column: str) -> DataFrame:
        # Hash each row into one salt bucket and replicate it for every bucket of the other side.
        # The data is small but CPU-heavy, so fix the partition count to prevent AQE coalescing.
        return (
            df.join(bucket_counts, _CUBE)
            .withColumn(salt_column, pmod(xxhash64(*df.columns), col(salt_column)))
            .withColumn(
                other_salt_column, explode(sequence(lit(0), col(other_salt_column) - 1))
            )
            .repartition(shuffle_partitions(df.sparkSession), *join_keys)
        )

    salted_targets = add_salt(targets, "_across", "_down").withColumnsRenamed(
        dict(zip(POSITION_COLUMNS, NEIGHBOUR_POSITION_COLUMNS))
    )
    # Trigonometry runs once per row; the distance filter needs only arithmetic per pair.
    chord_length = vector_length(
        [
            col(left_name) - col(right_name)
            for left_name, right_name in zip(_POINT, _NEAR_POINT)
        ]
    )
    return (
        add_salt(probes, "_down", "_across")
        .join(salted_targets.hint("merge"), join_keys)
        .filter(chord_length <= arc_km_to_chord(radius_km))
        .withColumn("distance_km", chord_to_arc_km(chord_length))
        .drop(*join_keys, *_POINT, *_NEAR_POINT)
    )


def _cube_index(coordinate: Column, chord_radius: float) -> Column:
    """Return the cube index on one axis. Cubes are twice the radius wide, so a search spans two."""
    return floor(coordinate / (2 * chord_radius))
