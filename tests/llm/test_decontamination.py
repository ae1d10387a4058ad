"""Test the suffix automaton and decontamination against brute-force references."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumeline.llm.decontamination import ContaminationThresholds, decontaminate
from plumeline.llm.suffix_automaton import SuffixAutomaton
from plumeline.llm.window_sieve import WindowBloomFilter
from plumeline.llm.words import Texts, Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    lowered,
    prose,
    table,
    with_conflicting_columns,
)

TOKENS = st.lists(st.integers(0, 2), max_size=12).map(bytes)


def make_items_df(spark, rows):
    return table(spark, rows, "item_id long, text string")


def normalize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def brute_force(text, items, limits):
    words = normalize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, normalize_words(item)) for item_id, item in items):
        size = limits.window(len(item))
        windows = [
            item[start : start + size] for start in range(len(item) - size + 1) if item
        ]
        for start in range(len(words)):
            if words[start : start + size] in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    remaining_words = [
        word for position, word in enumerate(words) if position not in hit_positions
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        remaining_words,
    )


@settings(deadline=None)
@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_automaton_tracks_the_longest_match(sequences, stream):
    automaton = SuffixAutomaton(sequences)
    assert len(automaton.edges) <= 2 * sum(map(len, sequences)) + 1
    for end, (_, match_length) in enumerate(automaton.stream(stream), 1):
        suffix_lengths = (
            n
            for n in range(end + 1)
            if any(stream[end - n : end] in s for s in sequences)
        )
        assert match_length == max(suffix_lengths, default=0)


@pytest.mark.parametrize(
    "limits, shard_bytes",
    [
        (ContaminationThresholds(5), 10**6),
        (ContaminationThresholds(6, item_coverage=0.7), 100),
    ],
)
def test_hits_match_brute_force(spark, as_on_a_cluster, limits, shard_bytes):
    rng = random.Random(1)

    def make_text(n_words):
        return " ".join(rng.choices(["a", "B,", "(b)", "É", "é", "7"], k=n_words))

    items = [(n, make_text(rng.randint(3, 12))) for n in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (None, "7 7 7"),
        (22, "ONE"),
        items[0],
        (1, "two"),
    ]
    texts = [make_text(rng.randint(0, 60)) for _ in range(160)] + EDGE_CASE_TEXTS
    docs = documents(spark, enumerate(texts))
    rows = by_id(decontaminate(docs, make_items_df(spark, items), limits, shard_bytes))
    assert 20 < sum(row.n_hit > 0 for row in rows.values()) < len(texts)
    for doc_id, original in enumerate(texts):
        row = rows[doc_id]
        actual = row.n_words, row.n_hit, row.item_ids, normalize_words(row.text)
        assert actual == brute_force(original, items, limits)
        assert row.n_hit or row.text == original


def test_trims_leak_from_long_text_and_rejects_fully_contaminated_documents(spark):
    item, long_text = prose(1, 25), prose(2, 200_001)
    rows = [(1, f"{long_text} {item}"), (None, item), (None, item)]
    docs = with_conflicting_columns(
        documents(spark, rows), "fields", "left_over", "n_hit"
    )
    trimmed, *copies = decontaminate(docs, make_items_df(spark, [(9, item)])).collect()
    assert (trimmed.text, trimmed.n_hit, trimmed.longest_match) == (
        f"{long_text} ",
        25,
        25,
    )
    assert (trimmed.hits, trimmed.item_ids, trimmed.rejected) == (
        [(200_001, 200_026)],
        ["9"],
        False,
    )
    assert trimmed.fields == trimmed.left_over == trimmed["odd.name"] == "own"
    assert [copy.rejected for copy in copies] == [True, True]


@pytest.mark.parametrize("size_bytes, most_false", [(1, 200), (4000, 2)])
def test_bloom_filter_has_no_false_negatives_at_any_size(size_bytes, most_false):
    def tokenize(texts):
        return Words(Texts([text and text.encode() for text in texts]))

    items = [prose(n, 30).split() for n in range(20)]
    bloom_filter = WindowBloomFilter(size_bytes)
    bloom_filter.add(
        tokenize([*map(" ".join, items), "just two", None]),
        np.array(20 * [10] + [2, 0]),
    )
    bloom_filter.add(tokenize([]), np.empty(0, np.int64))
    leaks = [
        f"{prose(99, 50)} {' '.join(item[n : n + 10])}" for n, item in enumerate(items)
    ]
    assert bloom_filter.passes(tokenize([*leaks, "and just two more"])).all()
    assert (
        bloom_filter.passes(tokenize(prose(n, 100) for n in range(100, 300))).sum()
        <= most_false
    )
    assert not bloom_filter.passes(tokenize([None, "", "just", "two"])).any()


def test_documents_are_scanned_twice_with_many_shards(spark):
    items = [(n, prose(n, 30)) for n in range(12)]
    rows = [
        (n, prose(100 + n, 40) + (f" {items[n][1]}" if n < 12 else ""))
        for n in range(60)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, rows).mapInArrow(count_rows, "doc_id long, text string")
    result = by_id(decontaminate(docs, make_items_df(spark, items), shard_bytes=400))
    assert [result[n].item_ids for n in range(60)] == [
        [str(n)] * (n < 12) for n in range(60)
    ]
    assert rows_read.value == 2 * len(rows)


@pytest.mark.parametrize("count, words", [(300, 30), (1, 9000)])
def test_multiple_shards_are_indexed_on_executors(spark, monkeypatch, count, words):
    # These patches apply only to the driver process, not to the Python workers.
    monkeypatch.delattr(SuffixAutomaton, "_extend")
    monkeypatch.delattr(WindowBloomFilter, "add")
    items = [(n, prose(n, words)) for n in range(count)]
    docs = documents(spark, [*items, (-1, "nothing of the kind")])
    result = decontaminate(
        docs, make_items_df(spark, items), shard_bytes=15_000
    ).collect()
    expected = {n: (words, [str(n)]) for n in range(count)} | {-1: (0, [])}
    assert {row.doc_id: (row.n_hit, row.item_ids) for row in result} == expected


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(documents(spark, []), make_items_df(spark, [(1, "a")])).count()
        == 0
    )
    assert (
        decontaminate(documents(spark, [(1, "a")]), make_items_df(spark, []))
        .first()
        .n_hit
        == 0
    )
