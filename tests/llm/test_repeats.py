"""Test repeated passage removal against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plumeline.llm import parcels, repeats
from plumeline.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
    words_of,
)


def brute_force(rows, size):
    def extract_ngrams(text):
        words = words_of(text)
        return [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda x: -x[0]
    ):
        min_doc_ids.update(dict.fromkeys(extract_ngrams(text), doc_id))
    for doc_id, text in rows:
        ngrams = [] if doc_id is None else extract_ngrams(text)
        removed = {
            n + k
            for n, ngram in enumerate(ngrams)
            if min_doc_ids[ngram] < doc_id
            for k in range(size)
        }
        remaining_words = tuple(
            word
            for position, word in enumerate(words_of(text))
            if position not in removed
        )
        yield doc_id, len(words_of(text)), len(removed), remaining_words


@pytest.mark.parametrize(
    "window, alphabet, by_depots",
    [(13, "ab", False), (13, "ab", True), (6, "abcA", False), (1, "abc", False)],
)
def test_removed_words_match_brute_force(
    spark, as_on_a_cluster, monkeypatch, window, alphabet, by_depots
):
    if by_depots:
        monkeypatch.setattr(parcels, "MOST_DIRECT_RECEIVERS", 1)
    rng = random.Random(window)
    texts = [" ".join(rng.choices(alphabet, k=rng.randint(0, 70))) for _ in range(90)]
    rows = list(zip(rng.sample(range(-50, 500), 106), texts + 2 * EDGE_CASE_TEXTS))
    rows += [rows[0], (rows[1][0], rows[2][1]), (None, rows[3][1]), (None, rows[3][1])]
    result = remove_repeats(
        documents(spark, rows), window, chunk_bytes=10_000
    ).collect()
    actual = Counter(
        (x.doc_id, x.n_words, x.n_removed, tuple(words_of(x.text))) for x in result
    )
    assert actual == Counter(brute_force(rows, window))
    assert 0 < sum(row.n_removed for row in result) < sum(row.n_words for row in result)


def test_detects_full_windows_at_any_offset_and_ignores_shorter_matches(spark):
    source_words = prose(1, 150_000).split()
    rows = [(0, " ".join(source_words))]
    for offset in range(14):
        rows.append(
            (
                100 + offset,
                f"u{offset}\n{' '.join(source_words[-300 + 15 * offset :][:13])}  end",
            )
        )
        rows.append(
            (
                200 + offset,
                f"v{offset} {' '.join(source_words[15 * offset :][:12])} end",
            )
        )
    docs = with_conflicting_columns(
        documents(spark, [*rows, (1, None)]), "chunk", "row", "n_words"
    )
    result = by_id(remove_repeats(docs, 13))
    assert (result[0].text, result[0].n_words, result[1].text) == (
        rows[0][1],
        150_000,
        None,
    )
    assert result[0].chunk == result[0].row == result[0]["odd.name"] == "own"
    for offset in range(14):
        matched = result[100 + offset]
        unmatched = result[200 + offset]
        assert (matched.text, matched.removed, unmatched.removed) == (
            f"u{offset}\n  end",
            [(1, 14)],
            [],
        )


def test_heavily_duplicated_rows_do_not_skew_chunks(spark, monkeypatch):
    max_chunk_sizes = []

    def spy_on_partitioning(df, column, count):
        max_chunk_sizes.append(
            df.groupBy(column).count().agg(F.max("count")).first()[0]
        )
        return parcels.dealt_by(df, column, count)

    monkeypatch.setattr(repeats, "dealt_by", spy_on_partitioning)
    duplicated_text = f"{prose(1, 20)} {prose(2, 20)}"
    rows = [
        (1, prose(1, 20)),
        (9, prose(2, 20)),
        *[(5, duplicated_text), (None, None)] * 2000,
    ]
    indexed_rows = [(*row, n) for n, row in enumerate(rows)]
    docs = table(spark, indexed_rows, "doc_id long, text string, key long")
    result = remove_repeats(docs, 13, chunk_bytes=50_000).collect()
    actual = {
        x.key: (x.doc_id, x.n_words, x.n_removed, tuple(words_of(x.text)))
        for x in result
    }
    assert actual == dict(enumerate(brute_force(rows, 13))) and len(result) == len(rows)
    assert max(max_chunk_sizes) <= 4


def test_texts_are_shuffled_once(spark):
    result = remove_repeats(documents(spark, [(1, prose(1, 80)), (2, prose(1, 80))]))
    assert by_id(result)[2].removed == [(0, 80)]
    plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert plan.count("ReusedExchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
