"""Find all remaining edges in buckets not resolved by comparison with a single representative.

Most such buckets hold unrelated documents that share boilerplate. A cross-group edge requires many
shingles that also occur in another group, so a linear-time count of those shingles prunes these
documents. The remaining candidates are verified in tiles of bounded size. A bucket's largest group
is never compared with itself, and each tile returns a spanning forest instead of all similar pairs.
"""

from __future__ import annotations

from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from plumeline.llm.arrays import index_in
from plumeline.llm.parcels import (
    OWNERSHIP_DTYPE,
    SHUFFLE_BLOCK_SCHEMA,
    ShuffleChannel,
    build_ownership_records,
    dealt_by,
    merge_ownership_records,
    partition_count,
    get_receiver_id,
)
from plumeline.operators.components import min_connected_nodes
from plumeline.workspace import materialize_parquet

Sizes = TypeVar("Sizes", Column, np.ndarray)

CHUNK_SHINGLES = 500_000
# Approximate number of shingles on each side of a tile. Small sets count as `_MIN_WEIGHT`.
BLOCK_SHINGLES = 200_000
_MIN_WEIGHT = 400
_SHINGLES_PER_BATCH = 2048


def is_similar(overlap: Sizes, size_a: Sizes, size_b: Sizes, percent: int) -> Sizes:
    """Check whether Jaccard similarity meets the `percent` threshold, using integer arithmetic."""
    return (100 + percent) * overlap >= percent * (size_a + size_b)


def find_cross_group_edges(
    members: DataFrame, groups: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame | None:
    """Return edges (`a`, `b`) connecting groups with similar members in a bucket, or None if empty.

    `members` has `bucket`, `node`, `n_shingles` and `smallest`, the bucket's minimum set size.
    `groups` maps each node to its `component`, and `shingle_sets` maps it to its `shingles`.
    """
    bucket_nodes = materialize_parquet(
        members.join(groups.select("node", "component"), "node")
    )
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    mixed_buckets = materialize_parquet(
        bucket_nodes.groupBy("bucket").agg(is_mixed).filter("is_mixed")
    )
    if mixed_buckets.isEmpty():
        return None
    bucket_nodes = materialize_parquet(
        bucket_nodes.join(mixed_buckets, "bucket", "left_semi")
    )

    max_overlap = col("n_contested")
    size = col("n_shingles")
    best_match_size = greatest(max_overlap, "smallest")
    candidates = bucket_nodes.join(
        _count_cross_group_shingles(bucket_nodes, shingle_sets), "node"
    )
    candidates = materialize_parquet(
        candidates.filter(is_similar(max_overlap, size, best_match_size, percent))
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, percent)

    tiles = (
        _replicate_to_tiles(candidates)
        .join(shingle_sets, "node")
        .groupBy("bucket", "low", "high")
    )
    edges = materialize_parquet(
        tiles.applyInArrow(verify_tile, "a long, b long").distinct()
    )
    return None if edges.isEmpty() else edges


def _count_cross_group_shingles(crowd: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Count the shingles of each `node` that also occur in another group, as `n_contested`."""
    nodes = materialize_parquet(
        crowd.select("node", "component", "n_shingles").distinct()
    )
    total_shingles = nodes.agg(F.sum("n_shingles")).first()[0]
    n_partitions = partition_count(crowd.sparkSession, total_shingles, CHUNK_SHINGLES)
    request_channel, response_channel = (
        ShuffleChannel.between(dtype, n_partitions, n_partitions)
        for dtype in (OWNERSHIP_DTYPE, OWNERSHIP_DTYPE["key"])
    )

    def emit_ownership_records(chunk: pa.Table) -> pa.Table:
        shingles, row = _flatten_shingle_sets(chunk)
        records, _ = merge_ownership_records(
            build_ownership_records(shingles, chunk["component"].to_numpy()[row])
        )
        return request_channel.pack(
            chunk["chunk"][0].as_py(), records["key"] % n_partitions, records
        )

    def find_shared_shingles(shuffle_blocks: pa.Table) -> pa.Table:
        chunk_ids, records = request_channel.unpack(shuffle_blocks)
        merged, merged_idx = merge_ownership_records(records)
        is_shared = merged["contested"][merged_idx]
        return response_channel.pack(
            get_receiver_id(shuffle_blocks),
            chunk_ids[is_shared],
            records["key"][is_shared],
        )

    def count_shared_shingles(chunk: pa.Table, shuffle_blocks: pa.Table) -> pa.Table:
        shingles, row = _flatten_shingle_sets(chunk)
        is_shared = index_in(shingles, response_channel.unpack(shuffle_blocks)[1]) >= 0
        counts = np.bincount(row[is_shared], minlength=len(chunk))
        return pa.table({"node": chunk["node"], "n_contested": counts})

    node_shingles = nodes.join(shingle_sets, "node").withColumn(
        "chunk", pmod(F.hash("node"), lit(n_partitions))
    )
    chunks = dealt_by(node_shingles, "chunk", n_partitions)
    requests = request_channel.deliver(
        chunks.applyInArrow(emit_ownership_records, SHUFFLE_BLOCK_SCHEMA)
    )
    responses = response_channel.deliver(
        requests.applyInArrow(find_shared_shingles, SHUFFLE_BLOCK_SCHEMA)
    )
    return chunks.cogroup(responses).applyInArrow(
        count_shared_shingles, "node long, n_contested long"
    )


def _replicate_to_tiles(crowd: DataFrame) -> DataFrame:
    """Replicate each member to every tile (`low`, `high`) that includes its `block`.

    A bucket's largest group is assigned to the last blocks, and its other groups to the first.
    """
    weight = F.sum(greatest("n_shingles", lit(_MIN_WEIGHT))).alias("weight")
    group_weights = crowd.groupBy("bucket", "component").agg(weight)
    layouts = group_weights.groupBy("bucket").agg(
        max_by("component", "weight").alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / BLOCK_SHINGLES).alias(
            "first_blocks"
        ),
        ceil(F.max("weight") / BLOCK_SHINGLES).alias("last_blocks"),
    )
    n_first = col("first_blocks")
    n_last = col("last_blocks")
    in_largest = col("component") == col("largest")
    node_hash = xxhash64("node")
    block = when(in_largest, n_first + pmod(node_hash, n_last)).otherwise(
        pmod(node_hash, n_first)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest, n_first).otherwise(n_first + n_last) - 1
    )
    replicated = crowd.join(
        materialize_parquet(layouts.filter(n_first > 0)), "bucket"
    ).select(
        "bucket",
        "node",
        "component",
        block.alias("block"),
        explode(paired_blocks).alias("partner"),
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return replicated.withColumns(tile_keys).drop("partner")


def _find_spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Compare a tile's two blocks, merge similar groups by union-find, and return edges to roots."""
    shingles, row = _flatten_shingle_sets(tile)
    block = tile["block"].to_numpy()
    sizes = np.bincount(row, minlength=len(tile))
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    overlaps = _intersection_sizes(shingles, row, left, right)
    left_idx, right_idx = np.nonzero(
        is_similar(overlaps, sizes[left, None], sizes[right], percent)
    )
    groups, group_idx = np.unique(tile["component"].to_numpy(), return_inverse=True)
    roots = groups[
        min_connected_nodes(
            group_idx[left[left_idx]], group_idx[right[right_idx]], len(groups)
        )
    ]
    return pa.table({"a": groups[groups != roots], "b": roots[groups != roots]})


def _intersection_sizes(
    shingles: np.ndarray, row: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets indexed by `left` and `right`."""
    _, shingle_idx, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_repeated = counts[shingle_idx] > 1
    batch_ids, column = np.divmod(
        (np.cumsum(counts > 1) - 1)[shingle_idx[is_repeated]], _SHINGLES_PER_BATCH
    )
    n_rows, row = row[-1] + 1, row[is_repeated]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((n_rows, column[in_batch].max() + 1), np.float32)
        incidence[row[in_batch], column[in_batch]] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _flatten_shingle_sets(shingle_sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingles and the source row index of each."""
    shingle_lists = shingle_sets["shingles"].combine_chunks()
    return (
        shingle_lists.flatten().to_numpy().view(np.uint64),
        shingle_lists.value_parent_indices().to_numpy(),
    )
