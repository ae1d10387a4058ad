"""Test text statistics against a Python reference and both quality models on texts of known quality."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from plumeline.llm.rule_ensemble import fit_rule_ensemble
from plumeline.llm.statistics import with_statistics
from plumeline.llm.training import labelled_sample
from plumeline.llm.weak_supervision import fit_label_model, vote
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    junk,
    prose,
    table,
    with_conflicting_columns,
    words_of,
)

MIXED_QUALITY_DOCS = [
    (n, (junk if n % 5 == 0 else prose)(n, 60 + n)) for n in range(300)
]


def make_labels_df(spark, rows):
    return table(spark, rows, "doc_id long, label int")


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({start + k for start in repeat_starts for k in range(3)}),
        "n_distinct_words": len(set(words)),
        "n_commonest_word": max(Counter(words).values(), default=0),
        "n_echoes": sum(a == b for a, b in zip(words, words[1:])),
        "n_stops": sum(word.endswith(".") for word in words),
    }


def test_statistics_match_python_reference(spark, as_on_a_cluster):
    rng = random.Random(2)
    fragments = ["a ", "b ", "a b\n", "é.", "😀", "<#>", "\n", "\r\n", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, prose(1, 200_000)]
    for doc_id, row in by_id(
        with_statistics(documents(spark, enumerate(texts)))
    ).items():
        expected = reference_counts(texts[doc_id])
        assert {name: row[name] for name in expected} == expected


def test_sample_is_bounded_and_excludes_ambiguous_labels(spark):
    docs = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    invalid_labels = [(3, 0), (3, 1), (4, None), (None, 1), (9, 1)]
    labels = make_labels_df(spark, [(1, 1), (1, 1), (2, 0), *invalid_labels])
    assert sorted(labelled_sample(docs, labels, 9).collect()) == [
        (1, 1, "a"),
        (2, 0, None),
    ]
    assert labelled_sample(docs, labels, 1).count() == 1


def test_small_rule_ensemble_classifies_held_out_documents(spark):
    rows = [
        *MIXED_QUALITY_DOCS,
        MIXED_QUALITY_DOCS[1],
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "label", "n_words", "row"
    )
    model = fit_rule_ensemble(
        docs, make_labels_df(spark, [(n, int(n % 5 > 0)) for n in range(200)])
    )
    assert 0 < len(model.weights) <= 12
    assert " if " in str(model)

    scored = model.score(docs).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert all(
        (x.score > 0.5) == (x.doc_id % 5 > 0) for x in scored if x.doc_id is not None
    )
    accepted = model.accepted(docs.filter("doc_id < 6"), 0.3)
    assert accepted.columns == docs.columns
    assert sorted(x.doc_id for x in accepted.collect() if x.score == "own") == [
        1,
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize(
    "label, least, most", [(None, 0.5, 0.5), (0, 0, 0.1), (1, 0.9, 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, label, least, most):
    docs = documents(spark, MIXED_QUALITY_DOCS[:10])
    model = fit_rule_ensemble(
        docs, make_labels_df(spark, [(n, label) for n in range(10)])
    )
    (score,) = {row.score for row in model.score(docs).collect()}
    assert least <= score <= most


def test_accuracies_are_recovered_without_labels(spark):
    rng = random.Random(4)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.7, "d": 0.6}

    def simulate_votes(true_label):
        predictions = (
            true_label == (rng.random() < accuracy) for accuracy in accuracies.values()
        )
        return tuple(
            prediction if rng.random() < 0.8 else None for prediction in predictions
        )

    schema = ", ".join(f"{name} boolean" for name in accuracies)
    rules = {name: vote(col(name), ~col(name)) for name in accuracies}
    model = fit_label_model(
        table(spark, [simulate_votes(n % 2) for n in range(20_000)], schema), rules
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    votes_df = table(
        spark, [(True, None, False, False), (None, None, None, None)], schema
    )
    conflicting_row, abstained_row = model.judge(votes_df).collect()
    assert conflicting_row.kept and abstained_row.quality == 0.5


def test_label_model_keeps_prose_despite_one_negative_vote(spark):
    text_with_prices = " ".join(
        w if n % 8 else "$5" for n, w in enumerate(prose(1, 200).split())
    )
    docs = documents(
        spark, [*MIXED_QUALITY_DOCS, (1001, text_with_prices), (1005, None), (1010, "")]
    )
    statistics = with_statistics(
        with_conflicting_columns(docs, "quality", "kept", "pattern", "count")
    )
    predictions = by_id(fit_label_model(statistics).judge(statistics))
    assert predictions[1001].symbols_per_word > 0.1
    assert all(row.kept == (doc_id % 5 > 0) for doc_id, row in predictions.items())
