"""Exact k-nearest-neighbour search for points that are queried repeatedly, such as once a day.

Searching every group of targets for every point would shuffle far more data than the result holds.
Instead, nearby points are grouped into *tiles*, and Spark searches once per tile and group. By the
triangle inequality, extending the k-nearest search radius of a tile's centre by twice the tile's
radius covers the nearest targets of all its points. The final selection among these *candidates*
runs locally in the task that consumes it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from plumeline.functions.geo import (
    EARTH_RADIUS_KM,
    NEIGHBOUR_POSITION_COLUMNS,
    POSITION_COLUMNS,
    distance_km,
)
from plumeline.operators.joins import materialise_lookup
from plumeline.operators.nearest import (
    assign_leaves,
    find_nearest_neighbours,
    find_candidate_cells,
)
from plumeline.session import estimate_partition_count
from plumeline.workspace import materialize_parquet

_LEAF_SIZE = 32
# Together these set a tile's candidate limit, above which a per-point search is cheaper.
CANDIDATES_PER_TILE = 1024
CANDIDATES_PER_POINT = 32
# Salting spreads a tile's groups over up to this many tasks. Its points are replicated to each.
_NUM_SALT_BUCKETS = 16
_SEARCHES_PER_TASK = 10_000
_POSITIONS_PER_TASK = 2_000_000
_COMPARISONS_PER_BATCH = 2**18
# Prevents cosine rounding error from dropping a candidate tied with the k-th nearest.
_EPSILON = 1e-12


def build_tiles(points: DataFrame, size: int) -> DataFrame:
    """Group nearby points into tiles of up to about `size` points each.

    Each row has a `tile` ID, its centre position, `radius` in radians, `size` and `points`.
    """
    cells = assign_leaves(points.select(*POSITION_COLUMNS), [], size, bits=1)
    points_with_cell = materialize_parquet(
        points.join(cells.hint("merge"), list(POSITION_COLUMNS))
    )
    # Spatial splits cannot separate points at the same position, so split oversized cells by hash.
    split_counts = points_with_cell.groupBy("cell").agg(
        ceil(count("*") / size).alias("parts")
    )
    tile_window = Window.partitionBy("cell", "part")
    return materialize_parquet(
        points_with_cell.join(materialise_lookup(split_counts), "cell")
        .withColumn("part", pmod(xxhash64(*points.columns), "parts"))
        .withColumns(
            {
                centre_name: avg(name).over(tile_window)
                for name, centre_name in zip(
                    POSITION_COLUMNS, NEIGHBOUR_POSITION_COLUMNS
                )
            }
        )
        .groupBy("cell", "part")
        .agg(
            *(
                F.min(centre_name).alias(name)
                for name, centre_name in zip(
                    POSITION_COLUMNS, NEIGHBOUR_POSITION_COLUMNS
                )
            ),
            (F.max(distance_km()) / EARTH_RADIUS_KM).alias("radius"),
            count("*").alias("size"),
            collect_list(struct(*points.columns)).alias("points"),
        )
        .select(
            monotonically_increasing_id().alias("tile"),
            *POSITION_COLUMNS,
            "radius",
            "size",
            "points",
        )
    )


def find_nearest_candidates(
    tiles: DataFrame, groups: Column, targets: DataFrame, k: int, by: Sequence[str]
) -> DataFrame:
    """Return `points` and their nearest-neighbour `candidates` for each tile and group.

    The candidates include every point's `k` nearest targets. `groups` is an array of structs with
    the fields in `by`. Targets must be unique by position within each group.
    """
    spark, by = tiles.sparkSession, list(by)
    queries = tiles.select("tile", *POSITION_COLUMNS, "radius", "size", inline(groups))
    num_partitions = estimate_partition_count(
        spark, queries.count(), _SEARCHES_PER_TASK
    )
    candidate_cells, leaves = find_candidate_cells(
        queries, targets, k, by, _LEAF_SIZE, num_partitions, 2 * col("radius")
    )
    max_candidates = CANDIDATES_PER_TILE + CANDIDATES_PER_POINT * col("size")
    candidate_cells = materialize_parquet(
        candidate_cells.groupBy("lot", *queries.columns)
        .agg(collect_list("cell").alias("cells"), F.sum("count").alias("count"))
        .select(
            "tile",
            *by,
            "size",
            "cells",
            "count",
            (col("count") > max_candidates).alias("crowded"),
        )
    )
    num_positions, any_over_limit = candidate_cells.agg(
        zeroifnull(F.sum(col("size") + least("count", max_candidates))),
        bool_or("crowded"),
    ).first()

    candidates_agg = collect_list(struct(*targets.drop(*by).columns)).alias(
        "candidates"
    )
    targets_by_cell = (
        targets.join(leaves.hint("merge"), [*by, *POSITION_COLUMNS])
        .groupBy(*by, "cell")
        .agg(candidates_agg)
    )
    candidates = (
        candidate_cells.filter(~col("crowded"))
        .select("tile", *by, explode("cells").alias("cell"))
        .join(targets_by_cell.hint("merge"), [*by, "cell"])
        .drop("cell")
    )
    if any_over_limit:
        over_limit_tiles = candidate_cells.filter("crowded").join(
            tiles.hint("merge"), "tile"
        )
        nearest_targets = _prune_candidates(over_limit_tiles, targets, k, by)
        candidates = candidates.unionByName(
            nearest_targets.groupBy("tile", *by).agg(candidates_agg)
        )

    num_partitions = estimate_partition_count(spark, num_positions, _POSITIONS_PER_TASK)
    salted_key = ["tile", "lane"]
    replicated_tiles = tiles.select(
        "tile", "points", explode(lit(list(range(_NUM_SALT_BUCKETS)))).alias("lane")
    )
    return (
        candidates.withColumn("lane", pmod(F.hash(*by), lit(_NUM_SALT_BUCKETS)))
        .repartition(num_partitions, *salted_key)
        .groupBy(*salted_key, *by)
        .agg(flatten(collect_list("candidates")).alias("candidates"))
        .join(
            replicated_tiles.repartition(num_partitions, *salted_key).hint("merge"),
            salted_key,
        )
        .select(*by, "points", "candidates")
    )


def find_k_nearest(
    points: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each point's `k` nearest candidates, including ties as in `find_nearest_neighbours`.

    Both arrays have (latitude, longitude) rows. Returns point indices, candidate indices and
    distances in kilometres, sorted by point and distance.
    """
    k = min(k, len(candidates))
    point_vectors = to_unit_vectors(points)
    candidate_vectors = to_unit_vectors(candidates).T
    batch_size = max(_COMPARISONS_PER_BATCH // len(candidates), 1)
    pair_indices = []
    for start in range(0, len(points), batch_size):
        cosines = point_vectors[start : start + batch_size] @ candidate_vectors
        min_cosine = np.partition(cosines, -k, axis=1)[:, [-k]] - _EPSILON
        pair_indices.append(
            start * len(candidates) + np.flatnonzero(cosines >= min_cosine)
        )
    point_idx, candidate_idx = np.divmod(np.concatenate(pair_indices), len(candidates))

    distances_km = _haversine_km(points[point_idx], candidates[candidate_idx])
    rounded = np.rint(distances_km * 1e9)
    order = np.lexsort((rounded, point_idx))
    kth_idx = order[np.searchsorted(point_idx, np.arange(len(points))) + k - 1]
    selected_idx = order[rounded[order] <= rounded[kth_idx][point_idx]]
    return (
        point_idx[selected_idx],
        candidate_idx[selected_idx],
        distances_km[selected_idx],
    )


def to_unit_vectors(positions: np.ndarray) -> np.ndarray:
    """Convert (latitude, longitude) rows to 3D unit vectors."""
    lat, lon = np.radians(positions).T
    cos_lat = np.cos(lat)
    return np.column_stack([cos_lat * np.cos(lon), cos_lat * np.sin(lon), np.sin(lat)])


def _prune_candidates(
    tiles: DataFrame, targets: DataFrame, k: int, by: list[str]
) -> DataFrame:
    """Return only the targets among the `k` nearest of at least one point, per `tile` and group."""
    query_points = (
        tiles.select("tile", *by, inline("points"))
        .select("tile", *by, *POSITION_COLUMNS)
        .distinct()
    )
    return (
        find_nearest_neighbours(query_points, targets, k, by, leaf_size=2 * k)
        .join(query_points.hint("merge"), [*by, *POSITION_COLUMNS])
        .select(
            "tile",
            *by,
            *(
                col(neighbour_name).alias(name)
                for name, neighbour_name in zip(
                    POSITION_COLUMNS, NEIGHBOUR_POSITION_COLUMNS
                )
            ),
        )
        .distinct()
        .join(targets.hint("merge"), [*by, *POSITION_COLUMNS])
    )


def _haversine_km(origins: np.ndarray, destinations: np.ndarray) -> np.ndarray:
    """Compute row-wise haversine distances, which are more precise than cosines at short range."""
    sin_half_dlat, sin_half_dlon = np.sin(np.radians(destinations - origins) / 2).T
    cos_lat_product = np.cos(np.radians(origins[:, 0])) * np.cos(
        np.radians(destinations[:, 0])
    )
    half_chord = np.sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(half_chord, 1))
