"""Tests for page request planning and response parsing, using synthetic feed responses."""

from __future__ import annotations

import json
from collections import Counter
from datetime import UTC, datetime

from plumeline.operators import pages
from plumeline.sources.feed import FeedQuery
from tests.samples import JSON_INJECTIONS, START, make_df, page_body

ENDPOINT = "https://feed.example/v1"


def create_feed_pages_df(spark, bodies):
    rows = [(1, page, 1, START, 200, body) for page, body in enumerate(bodies, 1)]
    return make_df(spark, "feed_pages", rows)


def test_requests_include_partial_last_page(spark):
    expected = {None: 1, -5: 1, 0: 1, 10_000: 1, 10_001: 2, 20_000: 2, 25_000: 3}
    expected[250_000_001] = 25_001
    runs = [
        (i, ENDPOINT, "raw", START, None, record_count)
        for i, record_count in enumerate(expected)
    ]
    requests_df = pages.page_requests(make_df(spark, "ingest_runs", runs))
    assert sorted(requests_df.select("run_id", "page").collect()) == [
        (run_id, page)
        for run_id, page_count in enumerate(expected.values())
        for page in range(1, page_count + 1)
    ]


def test_planned_urls_match_live_source_urls(spark):
    as_of = datetime(2024, 1, 31, 0, 0, 0, 900_000, UTC)
    runs = [(1, ENDPOINT, "typed", as_of, 50, 1), (2, ENDPOINT, "raw", as_of, 0, 1)]
    requests_df = pages.page_requests(make_df(spark, "ingest_runs", runs)).orderBy(
        "run_id"
    )
    cutoff = datetime(2024, 1, 30, 23, tzinfo=UTC)
    feed_queries = [
        FeedQuery(ENDPOINT, cutoff, 50),
        FeedQuery(ENDPOINT, cutoff, has_geo=False),
    ]
    expected = [
        f"{ENDPOINT}?limit=50&page=1&has_geo=true&date_from=2024-01-30T23:00:00",
        f"{ENDPOINT}?limit=10000&page=1&date_from=2024-01-30T23:00:00",
    ]
    assert [row.url for row in requests_df.collect()] == expected
    assert [query.url(1) for query in feed_queries] == expected


def test_fetch_counts_are_null_for_malformed_envelopes_or_fields(spark):
    expected = {
        page_body([{}, None, 3], 12): (12, 3),
        page_body([], "12"): (12, 0),
        page_body([], 12.5): (None, 0),
        page_body([], ">12"): (None, 0),
        page_body(None, 12): (12, None),
        page_body({"a": 1}, 12): (12, None),
        page_body("[1]", 12): (12, None),
        '{"meta": [], "results": [1]}': (None, 1),
        '{"Meta": {"found": 1}, "Results": [1]}': (None, None),
        page_body([{}], 12)[:-1]: (None, None),
        page_body([{}], 12) + "<!-- -->": (None, None),
        **{page_body([{}], 12) + suffix: (None, None) for suffix in JSON_INJECTIONS},
        None: (None, None),
    }
    counts_df = pages.fetch_counts(create_feed_pages_df(spark, expected)).orderBy(
        "page"
    )
    assert counts_df.select("found", "fetched").collect() == list(expected.values())


def test_unnest_preserves_all_element_types_as_json(spark):
    nested = {"z": [1, {"b": None}], "a": 'say "{hi}"\\', "big": 2**70}
    page_results = [
        [nested, None, 17, "17", "", True, [], 'é"\n'],
        [json.dumps(nested), nested],
        [],
    ]
    valid_pages_df = pages.good_pages(
        create_feed_pages_df(spark, [page_body(results, 1) for results in page_results])
    )
    rows = pages.page_unnest(valid_pages_df).orderBy("page", "pos").collect()
    assert [
        (row.page, row.pos, row.record and json.loads(row.record)) for row in rows
    ] == [
        (page, pos, element)
        for page, results in enumerate(page_results, 1)
        for pos, element in enumerate(results)
    ]


def test_uses_only_latest_attempt_even_if_it_failed(spark):
    valid_body = page_body([{}], 1)
    attempts = [
        (1, 1, 1, START, 200, valid_body),
        (1, 1, 2, START, 500, valid_body),
        (1, 2, 1, START, 500, None),
    ]
    attempts += [(1, 2, 3, START, 206, valid_body)] * 2
    fetch_log_df = make_df(spark, "feed_pages", attempts)
    assert Counter(row.page for row in pages.good_pages(fetch_log_df).collect()) == {
        2: 1
    }
    assert pages.good_pages(fetch_log_df, only_200=True).isEmpty()
