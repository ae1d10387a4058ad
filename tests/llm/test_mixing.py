"""Test source mixing against hand-computed targets."""

from __future__ import annotations

from collections import Counter

import pytest

from plumeline.llm.mixing import cyclic_weights, mix_sources, sample_mix
from tests.llm.corpora import table, with_conflicting_columns

DOCS = "doc_id long, source string, size long, quality double"
WEIGHTS = "source string, weight int"


def test_weights_cycle_by_code_point_with_null_last(spark, as_on_a_cluster):
    sources = ["", "B", "a", "a1", "é", "\uffff", "😀", None]
    docs = table(spark, [(source,) for source in 2 * sources[::-1]], "source string")
    assert dict(cyclic_weights(docs, (5, 2, 1)).collect()) == dict(
        zip(sources, 3 * [5, 2, 1])
    )


def test_redistributes_excess_budget_and_allocates_full_epochs_first(
    spark, as_on_a_cluster
):
    sizes = {"a": 100, "b": 300, None: 600, "c": 1000}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    docs = table(
        spark, [(n, x, 5 + n % 2 * 10, 1.0) for n, x in enumerate(sources)], DOCS
    )
    weights = table(
        spark, [("a", 10), ("b", 3), (None, 2), ("c", 2), ("c", 1), ("z", 9)], WEIGHTS
    )
    # Budget of 3,000: "a" is capped first, "b" after redistribution, and the rest split 2,200.
    targets = {"a": 200, "b": 600, None: 880, "c": 1320}

    def collect_mix(df):
        mix = mix_sources(
            df, weights, docs.size, docs.quality, budget_share=1.5, max_epochs=2
        )
        return mix.collect()

    rows = collect_mix(docs)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= 7.5
        assert {row.copies for row in source_rows} == (
            {2} if source in ("a", "b") else {1, 2}
        )
    assert Counter(collect_mix(docs.repartition(3))) == Counter(rows)


def test_sampling_is_weighted_by_quality(spark):
    docs = table(
        spark, [(n, "a", 1, (1.0, 4.0, None)[n % 3]) for n in range(30_000)], DOCS
    )
    weights = table(spark, [("a", 1)], WEIGHTS)
    mix = sample_mix(docs, weights, docs.size, docs.quality, budget_share=0.04)
    counts_by_quality = Counter(row.quality for row in mix.collect())
    assert (counts_by_quality.total(), counts_by_quality[None]) == (1200, 0)
    assert 3.2 < counts_by_quality[4.0] / counts_by_quality[1.0] < 4.6


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a", 4, 1.0),
        (1, "a", 4, 1.0),
        (None, "a", None, 0.0),
        (2, "unlisted", 8, 1.0),
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, (3, "e", 0, 1.0)], DOCS), "copies", "key", "row"
    )
    weights = table(spark, [("a", 1), ("e", 1)], WEIGHTS)
    mix = sample_mix(
        docs, weights, docs.size, docs.quality, budget_share=5, max_epochs=2
    )
    assert mix.columns == docs.columns
    assert Counter((x.doc_id, x.copies) for x in mix.collect()) == {
        (1, "own"): 4,
        (None, "own"): 2,
    }
