"""Test SuperMinHash against its definition and near-duplicate groups against an all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from plumeline.llm import crowded_buckets, parcels
from plumeline.llm.arrays import offsets, random_from_seeds
from plumeline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from plumeline.llm.superminhash import compute_signatures
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lowered,
    prose,
    table,
    with_conflicting_columns,
    words_of,
)


def shingles(text, size):
    words = words_of(lowered(text))
    return {
        tuple(words[n : n + size])
        for n in range(max(1, len(words) - size + 1))
        if words
    }


def min_label_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def similar_pairs(shingle_sets):
    pairs = itertools.combinations(shingle_sets.items(), 2)
    return [
        (a, b) for (a, x), (b, y) in pairs if x and 100 * len(x & y) >= 80 * len(x | y)
    ]


def reference_signature(elements, n_slots):
    signature = [2**64 - 1] * n_slots
    for element in elements:
        permutation = list(range(n_slots))
        for rank in range(n_slots):
            random_bits = int(random_from_seeds(np.array([element]), rank)[0])
            swap_index = rank + ((random_bits >> 40) * (n_slots - rank) >> 24)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 40 | random_bits % 2**40
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    bounds = offsets([1, 0, 3, 20, 150])
    elements = random_from_seeds(np.arange(bounds[-1], dtype=np.uint64))
    expected = [
        reference_signature(doc_elements, 16)
        for doc_elements in np.split(elements, bounds[1:-1])
    ]
    assert compute_signatures(elements, bounds, 16).tolist() == expected


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = random_from_seeds(np.arange(2000 * 40, dtype=np.uint64)).reshape(2000, 40)
    bounds = offsets([30] * 2000)
    signatures = [
        compute_signatures(x.ravel(), bounds, 64)
        for x in (unions[:, :30], unions[:, 10:])
    ]
    estimates = (signatures[0] == signatures[1]).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.6 * 0.25 / 64


def test_groups_match_all_pairs_comparison(spark, as_on_a_cluster):
    rng = random.Random(3)
    texts = (
        [prose(seed, 60) for seed in range(20)]
        + [prose(0, 60).upper()] * 30
        + 2 * EDGE_CASE_TEXTS
    )
    # Add a chain of small edits, then texts sharing a passage with similarities on both sides of the threshold.
    edited_words = prose(50, 120).split()
    for step in range(25):
        edited_words[rng.randrange(120)] = f"edit{step}"
        texts.append(" ".join(edited_words))
    texts += [
        f"{prose(60, 50)} {prose(100 + n % 20, rng.randint(3, 40))}" for n in range(80)
    ]
    rows = list(zip(rng.sample(range(-99, 999), len(texts)), texts))

    result = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=4)
    ).collect()
    shingle_sets = {doc_id: shingles(text, 4) for doc_id, text in rows}
    labels = min_label_components(shingle_sets, similar_pairs(shingle_sets))
    assert sorted(result) == sorted(
        (n, len(shingle_sets[n]), labels[n], labels[n] == n) for n in shingle_sets
    )


@pytest.mark.parametrize("by_depots", [False, True])
def test_skewed_bucket_preserves_connectivity_across_tiles(
    spark, monkeypatch, by_depots
):
    if by_depots:
        monkeypatch.setattr(parcels, "MOST_DIRECT_RECEIVERS", 1)
    monkeypatch.setattr(crowded_buckets, "BLOCK_SHINGLES", 2000)
    rng = random.Random(5)
    shingle_sets = {
        n: {*range(30), *rng.sample(range(100, 125), 12)} for n in range(60)
    }
    shingle_sets |= {
        n: {*range(30), *range(50 * n, 50 * n + 20)} for n in range(60, 70)
    }
    labels = {n: 0 if n < 12 else n for n in shingle_sets}
    bucket_members = [
        (1, n, len(shingle_set), 42) for n, shingle_set in shingle_sets.items()
    ]
    edges = crowded_buckets.find_cross_group_edges(
        table(
            spark,
            bucket_members,
            "bucket long, node long, n_shingles long, smallest long",
        ),
        table(spark, labels.items(), "node long, component long"),
        table(
            spark,
            zip(shingle_sets, map(list, shingle_sets.values())),
            "node long, shingles array<long>",
        ),
        percent=80,
    )
    expected = min_label_components(
        labels.values(),
        [(labels[a], labels[b]) for a, b in similar_pairs(shingle_sets)],
    )
    assert min_label_components(labels.values(), edges.collect()) == expected


def test_deduplication_uses_inclusive_threshold_and_handles_edge_cases(spark):
    words = [f"w{n}" for n in range(104)]
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:84], words[21:])
    )
    rows = [
        (1, full_text),
        (1, full_text),
        (2, at_threshold),
        (3, below_threshold),
        (None, full_text),
        (2, "own text"),
    ]
    rows += [(4, None), (5, None), (6, prose(1, 100_000)), (7, prose(1, 99_000))]
    docs = with_conflicting_columns(documents(spark, rows), "row_key", "kept", "node")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [rows[0], *rows[3:9]]
    )


def test_deduplication_does_not_shuffle_retained_texts(spark, capsys):
    deduplicated = drop_near_duplicates(
        documents(spark, [(n, prose(n % 3, 30)) for n in range(9)])
    )
    deduplicated.explain()
    assert " Exchange " not in capsys.readouterr().out
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 1, 2]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0
