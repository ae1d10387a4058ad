"""Test the toxicity classifier on held-out texts."""

from __future__ import annotations

from collections import Counter

import pytest

from plumeline.llm.toxicity import _ngram_counts, fit_toxicity, ngram_hashes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

# Made-up words that stand in for real insults.
INSULTS = ["zworp", "glaxhead", "quiffjek"]


def make_text(doc_id):
    words = prose(doc_id, 40 + doc_id % 150).split()
    if doc_id % 4 == 0:
        words[10::50] = [INSULTS[doc_id % 3]] * len(words[10::50])
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [*((n, make_text(n)) for n in range(240)), (241, None), (0, make_text(0))],
    )
    labels = table(
        spark, [(n, int(n % 4 == 0)) for n in range(242)], "doc_id long, label int"
    )
    return fit_toxicity(with_conflicting_columns(docs, "label", "found"), labels)


def test_ngram_counts_are_exact_and_use_partial_aggregation(spark):
    rows = [(make_text(n), int(n % 4 == 0)) for n in range(20)]
    counts = _ngram_counts(table(spark, rows, "text string, label int").repartition(3))
    assert "partial_sum" in counts._jdf.queryExecution().executedPlan().toString()
    expected = Counter(
        (x, label) for text, label in rows for x in set(ngram_hashes(text.encode()))
    )
    assert sorted(counts.collect()) == sorted(
        {(x, expected[x, 0], expected[x, 1]) for x, _ in expected}
    )


def test_classifies_held_out_texts(spark, model):
    scored = model.score(
        documents(spark, [(n, make_text(n)) for n in range(1000, 1200)])
    )
    assert all((row.score >= 0.7) == (row.doc_id % 4 == 0) for row in scored.collect())


def test_detects_insults_in_long_texts_and_inflected_forms(spark, model):
    long_text = prose(7, 200_000)
    texts = [
        long_text,
        f"{long_text} {' '.join(INSULTS * 2)}",
        f"{prose(8, 30)} GLAXHEADS",
    ]
    scored = by_id(model.score(documents(spark, enumerate(texts))))
    assert [scored[n].score >= 0.7 for n in range(3)] == [False, True, True]


def test_edge_case_rows_get_low_scores(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in 2 * EDGE_CASE_TEXTS]), "score"
    )
    scores = [row.score for row in model.score(docs).collect()]
    assert scores == 2 * scores[: len(EDGE_CASE_TEXTS)] and scores[0] == scores[1]
    assert all(0 <= score < 0.3 for score in scores)


@pytest.mark.parametrize("label, least, most", [(None, 0.5, 0.5), (1, 0.9, 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, label, least, most):
    docs = documents(spark, [(n, make_text(n)) for n in range(5)])
    model = fit_toxicity(
        docs, table(spark, [(1, label), (2, label)], "doc_id long, label int")
    )
    (score,) = {row.score for row in model.score(docs).collect()}
    assert least <= score <= most
