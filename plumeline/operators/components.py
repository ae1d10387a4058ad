"""Distributed connected components by iterative graph contraction.

In each iteration, every node merges into the neighbour with the lowest random rank, which shrinks
the graph by a constant factor regardless of topology (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Each task first contracts its own edges locally, so most of
a component usually collapses in a single iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from plumeline.workspace import checkpoint_df, ship_package, materialize_parquet


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` id for each `node`. `edges` has endpoints `a` and `b`; all ids are bigint.

    Each component is labelled with the id of an arbitrary member node.
    """
    ship_package(nodes.sparkSession)
    merges: list[DataFrame] = []
    while True:
        star_edges = checkpoint_df(
            _with_endpoint_ranks(edges, len(merges)).mapInPandas(
                _build_local_stars, "a long, b long"
            )
        )
        merges.append(checkpoint_df(_find_merge_targets(star_edges, len(merges))))
        edges = materialize_parquet(_contract_edges(star_edges, merges[-1]))
        if edges.isEmpty():
            break

    # Resolve merges in reverse order, since later iterations cover fewer nodes.
    labels = merges.pop()
    while merges:
        labels = _relabel_nodes(merges.pop(), "target", labels)
    return _relabel_nodes(
        nodes.withColumn("component", col("node")), "component", labels
    )


def min_connected_nodes(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map nodes 0 to `num_nodes` - 1 to the lowest id in their component, given edges `(a, b)`."""
    root = np.arange(num_nodes)
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _random_rank(node_col: str, seed: int) -> Column:
    """Rank nodes pseudorandomly. The hash is a bijection on one bigint, so there are no ties."""
    return xxhash64(lit(seed), node_col)


def _with_endpoint_ranks(edges: DataFrame, seed: int) -> DataFrame:
    return edges.select(
        "a",
        "b",
        *(_random_rank(endpoint, seed).alias(f"rank_{endpoint}") for endpoint in "ab"),
    )


def _build_local_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rewrite each edge batch as star graphs centred on each component's lowest-ranked node."""
    for batch in batches:
        ranks = np.concatenate([batch["rank_a"], batch["rank_b"]])
        _, first_index, endpoints = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        ids = np.concatenate([batch["a"], batch["b"]])[first_index]
        centres = ids[
            min_connected_nodes(
                endpoints[: len(batch)], endpoints[len(batch) :], len(ids)
            )
        ]
        yield pd.DataFrame({"a": ids, "b": centres})[ids != centres]


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """For each `node`, find the lowest-ranked `target` among itself and its neighbours."""
    # In a star edge `b` has the lower rank, so it is the edge's best candidate for both endpoints.
    candidates = edges.select(explode(array("a", "b")).alias("node"), "b")
    return candidates.groupBy("node").agg(
        min_by("b", _random_rank("b", seed)).alias("target")
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    relabelled = _relabel_nodes(_relabel_nodes(edges, "a", merges), "b", merges).where(
        "a != b"
    )
    return relabelled.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace the ids in `column` with their merge targets, leaving unmatched ids unchanged."""
    targets = merges.select(col("node").alias(column), col("target").alias("_target"))
    joined = df.join(targets, column, "left")
    return joined.withColumn(column, coalesce("_target", column)).select(*df.columns)
