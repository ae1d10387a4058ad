"""Group near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

1. Deduplicate identical shingle sets into one *node*, so exact copies add no further work.
2. Assign nodes to the same *bucket* if their signatures match in a band.
3. Verify each bucket member against a *pivot* member and compute connected components over the
   resulting edges. This resolves most buckets, however large, with one comparison per member.
4. Resolve buckets that still span multiple components with exact comparisons (`crowded_buckets`).
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    first,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    size,
    struct,
    when,
)

from plumeline.llm.arrays import to_list_array
from plumeline.llm.columns import row_key, unique_column_name, with_text_fields
from plumeline.llm.crowded_buckets import is_similar, find_cross_group_edges
from plumeline.llm.superminhash import band_keys, shingle_sets, compute_signatures
from plumeline.llm.words import Texts
from plumeline.operators.components import with_component
from plumeline.operators.joins import prepare_lookup
from plumeline.workspace import materialize_parquet


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. `percent` is the minimum Jaccard similarity of word shingles.

    A pair with similarity s shares no band with probability of about (1 - s^band_rows)^bands. With
    the defaults, that is one in 20 million at the threshold, and lower above it.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and the percentage from 1 to 100")


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the connected component, and that document is kept. Every
    edge is verified on the full sets of 64-bit shingle hashes. Null and wordless texts have no
    shingles or edges. Rows with a null id have no edges, get a null component and are kept. Rows
    that share an id are evaluated independently on their text. Other columns are not read.
    """
    return _assign_duplicate_groups(docs, config).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by `group_near_duplicates`, with all their columns.

    Rows with the same id and text are deduplicated, and only those rows are aggregated. The rest
    are anti-joined against a list of keys, which avoids shuffling text if it can be broadcast.
    """
    key_col = unique_column_name(docs, "row_key")
    key_counts = (
        _assign_duplicate_groups(docs, config)
        .groupBy(col("row_key").alias(key_col), "kept")
        .count()
    )
    flagged_keys = materialize_parquet(key_counts.filter("NOT kept OR count > 1"))
    keyed = docs.withColumn(key_col, row_key())
    deduplicated = keyed.join(
        prepare_lookup(flagged_keys.select(key_col)), key_col, "left_anti"
    )
    duplicate_keys = flagged_keys.filter("kept").select(key_col)
    if not duplicate_keys.isEmpty():
        # Grouping by the join key would prevent AQE from splitting skewed partitions.
        duplicate_rows = keyed.join(
            prepare_lookup(duplicate_keys), key_col, "left_semi"
        )
        deduplicated = deduplicated.union(
            duplicate_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(key_col)


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select("doc_id", "text", row_key().alias("row_key"))
    signatures = materialize_parquet(_with_signatures(texts, config).drop("text"))
    nodes = materialize_parquet(_deduplicate_shingle_sets(signatures))
    members = materialize_parquet(_bucket_members(nodes))

    candidates = members.select(
        explode(array("node", "pivot")).alias("node")
    ).distinct()
    candidates = materialize_parquet(
        nodes.join(candidates, "node").select("node", "doc_id", "row_key")
    )
    sets = materialize_parquet(_candidate_shingle_sets(texts, candidates, config))
    pivot_edges = materialize_parquet(_find_pivot_edges(members, sets, config.percent))
    groups = materialize_parquet(
        with_component(candidates.select("node", "doc_id"), pivot_edges)
    )
    cross_group_edges = find_cross_group_edges(
        members.filter("members > 2"), groups, sets, config.percent
    )

    min_ids = nodes.join(
        _min_ids_per_group(groups, cross_group_edges), "node", "left"
    ).select("digest", coalesce("least_id", "doc_id").alias("least_id"))
    component_id = when(col("doc_id").isNotNull(), coalesce("least_id", "doc_id"))
    return signatures.join(min_ids, "digest", "left").select(
        "row_key",
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _with_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def hash_batch(batch: Texts) -> dict:
        shingles, bounds = shingle_sets(batch, config.shingle_words)
        signature_length = config.bands * config.band_rows
        keys = band_keys(
            compute_signatures(shingles, bounds, signature_length), config.bands
        )
        sets = np.split(shingles, bounds[1:-1])
        return {
            "n_shingles": np.diff(bounds),
            "digest": [
                hashlib.sha256(shingle_set).digest()[:16] for shingle_set in sets
            ],
            "buckets": to_list_array(
                keys.ravel(), np.arange(len(keys) + 1) * config.bands
            ),
        }

    return with_text_fields(
        texts, "n_shingles long, digest binary, buckets array<long>", hash_batch
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return the lowest-id document per shingle set. `node` ids are stable once materialized."""
    first_doc = F.min(struct("doc_id", "row_key", "n_shingles", "buckets")).alias(
        "first"
    )
    eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = eligible.groupBy("digest").agg(first_doc)
    return representatives.select(
        "digest", "first.*", monotonically_increasing_id().alias("node")
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the non-pivot members of each bucket.

    The pivot is the smallest set, since it has the fewest shingles beyond those the members share.
    Ties are broken consistently across buckets so they produce the same candidate pairs.
    """
    memberships = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    pivots = memberships.groupBy("bucket").agg(
        min_by("node", shiftleft("n_shingles", 32) + F.hash("node")).alias("pivot"),
        F.min("n_shingles").alias("smallest"),
        count("*").alias("members"),
    )
    # AQE can split a skewed bucket in this join only if the aggregation is materialized first.
    return memberships.join(
        materialize_parquet(pivots.filter("members > 1")), "bucket"
    ).filter("node != pivot")


def _candidate_shingle_sets(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute full shingle sets for nodes that share a bucket. Other sets are never stored."""

    def compute_shingles(batch: Texts) -> dict:
        shingles, bounds = shingle_sets(batch, config.shingle_words)
        return {"shingles": to_list_array(shingles.view(np.int64), bounds)}

    candidate_texts = texts.join(
        prepare_lookup(candidates.select("row_key", "node")), "row_key"
    )
    node_texts = candidate_texts.groupBy("node").agg(first("text").alias("text"))
    return with_text_fields(node_texts, "shingles array<long>", compute_shingles).drop(
        "text"
    )


def _find_pivot_edges(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    size_filtered = members.filter(100 * col("smallest") >= percent * col("n_shingles"))
    pairs = size_filtered.select(
        col("node").alias("a"), col("pivot").alias("b")
    ).distinct()
    joined = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    intersection_size, size_a, size_b = (
        size(shingles).cast("long")
        for shingles in (array_intersect("set_a", "set_b"), "set_a", "set_b")
    )
    return joined.filter(is_similar(intersection_size, size_a, size_b, percent)).select(
        "a", "b"
    )


def _min_ids_per_group(
    groups: DataFrame, cross_group_edges: DataFrame | None
) -> DataFrame:
    """Merge groups along `cross_group_edges` and return each `node` with its group's `least_id`."""
    if cross_group_edges is not None:
        group_nodes = groups.withColumnsRenamed({"node": "member", "component": "node"})
        merged = with_component(group_nodes, cross_group_edges)
        groups = materialize_parquet(
            merged.select(col("member").alias("node"), "doc_id", "component")
        )
    min_ids = materialize_parquet(
        groups.groupBy("component").agg(F.min("doc_id").alias("least_id"))
    )
    return groups.join(min_ids, "component").select("node", "least_id")
