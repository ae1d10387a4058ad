"""Exact k-nearest-neighbour search on the globe, at any distance, without a cross join.

Targets are indexed in a hierarchical grid, with each cell subdivided 8 by 8 until it holds only a
few. Every cell stores its target count and 3D bounding box. All queries traverse the tree together,
with one join per level. After each level, a query prunes the cells that lie entirely beyond the
upper bound on its k-th neighbour's distance. A dense cluster therefore costs a distant query a few
cells per level rather than one comparison per target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    when,
    xxhash64,
)

from plumeline.functions.geo import (
    NEIGHBOUR_POSITION_COLUMNS,
    POSITION_COLUMNS,
    distance_km,
    unit_vector,
    vector_length,
)
from plumeline.operators.frames import with_once
from plumeline.operators.joins import (
    prepare_lookup,
    broadcast_if_small,
    materialise_lookup,
    total_bytes,
)
from plumeline.session import shuffle_partitions
from plumeline.workspace import checkpoint_df

# Each level adds three bits to a cell's row and column; the deepest level has 4 cm cells.
_BITS_PER_LEVEL = 3
_LEVELS = 10
_ROOT_CELL = 1
_AXES = ("x", "y", "z")
_DIAMETER = 2.0
# Stops rounding error from pruning a cell that ties with the bound. In Earth radii (about 6 mm).
_DISTANCE_TOLERANCE = 1e-9


def find_nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    by: Sequence[str] = (),
    leaf_size: int = 32,
) -> DataFrame:
    """Find the `k` nearest distinct target positions, plus ties, per distinct query position.

    Both inputs need `latitude`, `longitude` and the non-null join keys in `by`. The result adds
    `near_latitude`, `near_longitude` and `distance_km`.
    """
    by = list(by)
    query_cols = [*by, *POSITION_COLUMNS]
    distinct_queries = queries.select(*query_cols).distinct()
    num_partitions = shuffle_partitions(queries.sparkSession)
    frontier, leaves = find_candidate_cells(
        distinct_queries, targets, k, by, leaf_size, num_partitions, margin=lit(0.0)
    )
    target_lookup = prepare_lookup(
        leaves.drop("depth").withColumnsRenamed(
            dict(zip(POSITION_COLUMNS, NEIGHBOUR_POSITION_COLUMNS))
        )
    )
    rank = F.rank().over(
        Window.partitionBy("lot", *query_cols).orderBy(distance_sort_key())
    )
    return (
        frontier.join(target_lookup, [*by, "cell"])
        .select(
            "lot",
            *query_cols,
            *NEIGHBOUR_POSITION_COLUMNS,
            distance_km().alias("distance_km"),
        )
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
        .drop("lot", "rank")
    )


def find_candidate_cells(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    by: list[str],
    leaf_size: int,
    num_partitions: int,
    margin: Column,
) -> tuple[DataFrame, DataFrame]:
    """Return every candidate `cell` for each query, and the leaf cell of each target position.

    The cells cover all targets up to `margin` beyond the `k`-th nearest, by chord distance on the
    unit sphere. Non-root cells include their target `count`. Rows in `queries` must be distinct.
    """
    leaves = checkpoint_df(
        assign_leaves(
            checkpoint_df(targets.select(*by, *POSITION_COLUMNS).distinct()),
            by,
            leaf_size,
        )
    )
    cells = checkpoint_df(_build_cell_tree(leaves, by))
    level_sizes = cells.groupBy("level").agg(total_bytes(cells)).collect()

    # Partition once by an integer key, so queries are not reshuffled while levels are broadcast.
    query_cols = queries.columns
    frontier = (
        queries.withColumn("lot", xxhash64(*query_cols))
        .repartition(num_partitions, "lot")
        .withColumns(unit_vector())
        .withColumns({"count": lit(0), "closest": lit(0.0)})
        .withColumns({"farthest": lit(_DIAMETER), "bound": lit(_DIAMETER)})
        # A plain literal for the root would be constant-folded, leaving a join without keys.
        .transform(with_once, "cell", lit(_ROOT_CELL).cast("long"))
    )
    for level, size in sorted(level_sizes):
        children = broadcast_if_small(
            cells.filter(col("level") == level).drop("level"), size
        )
        frontier = _expand_and_prune_frontier(
            frontier, children, query_cols, by, k, margin
        )
    return frontier, leaves


def distance_sort_key() -> Column:
    """Quantise `distance_km` for sorting, so equal distances tie despite floating-point error."""
    return rint(col("distance_km") * 1e9)


def _cell_id(level: Column, bits: int = _BITS_PER_LEVEL) -> Column:
    """Return the id of a position's cell at `level`. A leading 1 bit encodes the level."""
    grid_size = call_function("shiftleft", lit(1).cast("long"), level * bits)
    row = floor((col("latitude") + 90) / 360 * grid_size)
    column = least(floor((col("longitude") + 180) / 360 * grid_size), grid_size - 1)
    return (grid_size + row) * grid_size + column


def assign_leaves(
    positions: DataFrame, by: list[str], leaf_size: int, bits: int = _BITS_PER_LEVEL
) -> DataFrame:
    """Assign each position its `cell` at the shallowest `depth` that needs no further splitting.

    Each split halves a cell's sides `bits` times.
    """
    level = col("level")
    max_depth = _LEVELS * _BITS_PER_LEVEL // bits
    position_cells = positions.withColumn(
        "level", explode(sequence(lit(0), lit(max_depth)))
    )
    position_cells = position_cells.withColumn("cell", _cell_id(level, bits))
    counts = position_cells.filter(level < max_depth).groupBy(*by, "cell").count()
    cells_to_split = materialise_lookup(counts.filter(col("count") > leaf_size))
    return (
        position_cells.join(cells_to_split, [*by, "cell"], "left_anti")
        .groupBy(*by, *POSITION_COLUMNS)
        .agg(F.min(level).alias("depth"), F.min("cell").alias("cell"))
    )


def _build_cell_tree(leaves: DataFrame, by: list[str]) -> DataFrame:
    """Return each non-root cell as a `child`, with its parent `cell`, count and bounding box."""
    level = col("level")
    return (
        leaves.filter(col("depth") > 0)
        .withColumn("level", explode(sequence(lit(1), "depth")))
        .withColumns({"cell": _cell_id(level - 1), "child": _cell_id(level)})
        .withColumns(unit_vector())
        .groupBy(*by, "level", "cell", "child")
        .agg(
            count("*").alias("count"),
            *(F.min(axis).alias(f"{axis}_min") for axis in _AXES),
            *(F.max(axis).alias(f"{axis}_max") for axis in _AXES),
        )
    )


def _expand_and_prune_frontier(
    frontier: DataFrame,
    children: DataFrame,
    query_cols: list[str],
    by: list[str],
    k: int,
    margin: Column,
) -> DataFrame:
    """Expand each query's non-leaf cells into their children and prune cells beyond its bound."""
    below = [col(f"{axis}_min") - col(axis) for axis in _AXES]
    above = [col(axis) - col(f"{axis}_max") for axis in _AXES]
    child_exprs = {
        "cell": col("child"),
        "count": col("child_count"),
        "closest": vector_length(
            [greatest(b, a, lit(0.0)) for b, a in zip(below, above)]
        ),
        "farthest": vector_length([least(b, a) for b, a in zip(below, above)]),
    }
    is_leaf = col("child").isNull()
    within_bound = col("closest") <= col("bound") + margin + _DISTANCE_TOLERANCE
    expanded = (
        frontier.join(
            children.withColumnRenamed("count", "child_count"), [*by, "cell"], "left"
        )
        .withColumns(
            {
                name: when(is_leaf, col(name)).otherwise(expr)
                for name, expr in child_exprs.items()
            }
        )
        .select(*frontier.columns)
        .filter(within_bound)
    )
    distance_window = Window.partitionBy("lot", *query_cols).orderBy("farthest")
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    kth_distance_bound = F.min(when(col("sure") >= k, col("farthest"))).over(
        full_window
    )
    return (
        expanded.withColumn("sure", F.sum("count").over(running_window))
        .withColumn("bound", least("bound", kth_distance_bound))
        .filter(within_bound)
        .drop("sure")
    )
