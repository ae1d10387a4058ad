"""Histograms for neighbourhood medians, without enumerating all pairs in dense areas.

Nearby positions have almost the same neighbours, so they are first grouped into a *patch*. A value
is *certain* if it is within the radius of the whole patch, and *uncertain* if it may be within the
radius of only part of it. Uncertain values can shift the median rank by at most half their count,
so certain values further from the median only need to be counted. The few remaining rows are
propagated to successively smaller patches, and finally to the individual positions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    hypot,
    lit,
    when,
    zeroifnull,
)

from plumeline.functions.geo import (
    EARTH_RADIUS_KM,
    NEIGHBOUR_POSITION_COLUMNS,
    POSITION_COLUMNS,
    distance_km,
)
from plumeline.operators.joins import materialise_lookup
from plumeline.operators.ordered import with_running_aggregates
from plumeline.operators.proximity import join_within_distance
from plumeline.operators.quantiles import histogram
from plumeline.workspace import checkpoint_df, materialize_parquet

# Values stay exact for this many ranks on either side of the median.
EXACT_RANKS = 3

_KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
_TOLERANCE_KM = 1e-6
_PATCH_LEVELS = 5


def neighbourhood_histograms(
    df: DataFrame, by: Sequence[str], radius_km: float, density_threshold: int = 64
) -> DataFrame:
    """Build a histogram of the finite `value`s within `radius_km`, per position and `by` key.

    Counts and values near the median are exact; other values may be replaced with infinities.
    A patch size is used only if some patch would hold more than `density_threshold` positions.
    """
    keys = [*POSITION_COLUMNS, *by]
    positions = checkpoint_df(df.select(*POSITION_COLUMNS).distinct())
    counts = histogram(df, keys, col("value"))
    patch_sizes = _find_dense_patch_sizes(positions, radius_km, density_threshold)
    if not patch_sizes:
        neighbours = join_within_distance(positions, counts, radius_km)
    else:
        search_radius_km = radius_km + patch_sizes[0] * _KM_PER_DEGREE
        neighbours = join_within_distance(
            _summarise_patches(positions, patch_sizes[0]), counts, search_radius_km
        ).drop("distance_km")
        finer_levels = [
            *(_summarise_patches(positions, size) for size in patch_sizes[1:]),
            positions,
        ]
        for size, children in zip(patch_sizes, finer_levels):
            pruned = _collapse_tails(
                _prune_by_radius(neighbours, keys, radius_km), keys
            )
            child_lookup = materialise_lookup(children.withColumn("patch", _cell(size)))
            neighbours = (
                pruned.withColumn("patch", _cell(size))
                .drop(*POSITION_COLUMNS)
                .join(child_lookup, "patch")
            )
        neighbours = neighbours.filter(
            _is_certainly_in_radius() | (distance_km() <= radius_km)
        )
    return histogram(neighbours, keys, col("value"), col("weight"))


def _cell(size: float | Column) -> Column:
    return array(*(floor(col(name) / size) for name in POSITION_COLUMNS))


def _is_certainly_in_radius() -> Column:
    """Check for a null neighbour position, which marks a value known to be within the radius."""
    return col("near_latitude").isNull()


def _find_dense_patch_sizes(
    positions: DataFrame, radius_km: float, density_threshold: int
) -> list[float]:
    """Return the sizes in degrees that yield a dense patch, largest first. Grids nest exactly."""
    max_size = 2.0 ** math.floor(math.log2(radius_km / _KM_PER_DEGREE / 3))
    sizes = lit([max_size / 4**level for level in range(_PATCH_LEVELS)])
    cells = (
        positions.withColumn("size", explode(sizes))
        .groupBy("size", _cell(col("size")))
        .count()
    )
    dense_sizes = (
        cells.filter(col("count") > density_threshold).select("size").distinct()
    )
    return sorted((row["size"] for row in dense_sizes.collect()), reverse=True)


def _summarise_patches(positions: DataFrame, size: float) -> DataFrame:
    """Return the centre and bounding radius (`spread_km`) of the positions in each cell."""
    centre = (
        ((F.min(name) + F.max(name)) / 2).alias(name) for name in POSITION_COLUMNS
    )
    diagonal = hypot(*(F.max(name) - F.min(name) for name in POSITION_COLUMNS))
    patch_radius = (diagonal / 2 * _KM_PER_DEGREE + _TOLERANCE_KM).alias("spread_km")
    return (
        positions.groupBy(_cell(size))
        .agg(*centre, patch_radius)
        .select(*POSITION_COLUMNS, "spread_km")
    )


def _prune_by_radius(
    neighbours: DataFrame, keys: list[str], radius_km: float
) -> DataFrame:
    """Drop values out of range of the whole patch; mark those in range of all of it as certain."""
    patch_radius = col("spread_km")
    is_uncertain = distance_km() > radius_km - patch_radius
    candidates = neighbours.filter(
        _is_certainly_in_radius() | (distance_km() <= radius_km + patch_radius)
    )
    marked = candidates.withColumns(
        {name: when(is_uncertain, col(name)) for name in NEIGHBOUR_POSITION_COLUMNS}
    )
    return materialize_parquet(
        histogram(
            marked, [*keys, *NEIGHBOUR_POSITION_COLUMNS], col("value"), col("weight")
        )
    )


def _collapse_tails(neighbours: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse values marked certain that cannot be near the median into -inf and +inf buckets."""
    uncertain = neighbours.filter(~_is_certainly_in_radius())
    uncertain_counts = uncertain.groupBy(*keys).agg(F.sum("weight").alias("doubts"))
    ranked = with_running_aggregates(
        neighbours.filter(_is_certainly_in_radius()),
        keys,
        ["value"],
        weight=col("weight"),
    )
    median_offset = col("rows_before") - col("rows_total") / 2
    margin = zeroifnull("doubts") / 2 + EXACT_RANKS
    collapsed_value = (
        when(median_offset + col("weight") < -margin, -math.inf)
        .when(median_offset > margin, math.inf)
        .otherwise(col("value"))
    )
    certain = histogram(
        ranked.join(uncertain_counts, keys, "left"),
        keys,
        collapsed_value,
        col("weight"),
    )
    return certain.unionByName(uncertain, allowMissingColumns=True)
