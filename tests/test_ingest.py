"""Tests for feed-to-topic ingestion. Feeds are mocked, so no test opens a network connection."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
from collections import Counter
from urllib.parse import parse_qs, urlsplit

import pytest
from plumeline.operators.messages import decode_messages
from plumeline.plans.feed import queries
from plumeline.plans.feed.audit import page_refetch_plan
from plumeline.plans.feed.fetch import fetch_runs, refetch_pages
from plumeline.plans.feed.landing import scan_recorded_runs
from plumeline.sources.feed import LiveFeed, PagedFeedSource
from plumeline.sources.web import Fetcher, Get, http_get
from tests.comparing import sql_rows
from tests.samples import START, at, make_df, page_body, record

ENDPOINT = "https://feed.example/v1"


def make_mock_get(responses_by_page: dict[int, list[tuple]]) -> Get:
    """Build a mock HTTP GET that returns each page's responses in order, then repeats the last."""
    request_counts = Counter()

    def get(url, timeout):
        request_counts[url] += 1
        return responses_by_page[int(parse_qs(urlsplit(url).query)["page"][0])][
            : request_counts[url]
        ][-1]

    return get


def make_mock_feed(spark, responses_by_page: dict[int, list[tuple]]) -> LiveFeed:
    class MockFeedSource(PagedFeedSource):
        get = staticmethod(make_mock_get(responses_by_page))

    return LiveFeed(spark, ENDPOINT, {"pause": "0", "connections": "2"}, MockFeedSource)


def normalize_json(text: str | None) -> str:
    return json.dumps(text and json.loads(text, parse_int=float), sort_keys=True)


def test_live_scan_retries_and_returns_all_pages_including_failures(spark):
    ok = (200, page_body([], "9"))
    responses_by_page = {
        1: [(429, ""), ok],
        2: [(None, None), ok],
        3: [(503, "")],
        4: [(404, "")],
        5: [ok],
    }
    fetch_log_df = make_mock_feed(spark, responses_by_page).scan(START, limit=2)
    assert sorted(fetch_log_df.select("page", "attempt", "status").collect()) == [
        (1, 1, 429),
        (1, 2, 200),
        (2, 1, None),
        (2, 2, 200),
        *((3, attempt, 503) for attempt in (1, 2, 3)),
        (4, 1, 404),
        (5, 1, 200),
    ]


def test_fetches_multiple_runs_and_refetches_failed_pages(spark):
    runs = [
        (1, ENDPOINT, "typed", START, 2, None),
        (2, f"{ENDPOINT}b", "raw", START, 9, None),
    ]
    runs = make_df(spark, "ingest_runs", runs)
    ok = (200, page_body([], 5))
    flaky_fetcher = Fetcher(
        make_mock_get({1: [ok], 2: [(500, "")], 3: [(429, ""), ok]}),
        attempts=2,
        pause=0,
    )
    fetch_log_df = fetch_runs(runs, flaky_fetcher)
    assert sorted(
        fetch_log_df.select("run_id", "page", "attempt", "status").collect()
    ) == [
        (1, 1, 1, 200),
        (1, 2, 1, 500),
        (1, 2, 2, 500),
        (1, 3, 1, 429),
        (1, 3, 2, 200),
        (2, 1, 1, 200),
    ]
    refetched_df = refetch_pages(runs, fetch_log_df, Fetcher(make_mock_get({2: [ok]})))
    assert refetched_df.select("run_id", "page", "attempt").collect() == [(1, 2, 3)]
    assert page_refetch_plan(runs, fetch_log_df.unionByName(refetched_df)).isEmpty()


def test_http_get_returns_status_on_http_error_and_none_on_timeout(monkeypatch):
    errors = [
        urllib.error.HTTPError(ENDPOINT, 503, "", {}, io.BytesIO(b"busy")),
        TimeoutError(),
    ]

    def mock_urlopen(url, timeout):
        raise errors.pop(0)

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    assert [http_get(ENDPOINT, 1), http_get(ENDPOINT, 1)] == [
        (503, "busy"),
        (None, None),
    ]
    with pytest.raises(ValueError, match="not a web address"):
        http_get("file:///made/up", 1)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_landed_and_encoded_records_match_source_page_elements(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT run_id, page, pos, is_object, location, parameter, date_utc, text
        FROM json_records WHERE source = 'page' ORDER BY ALL"""
    elements = (row.values() for row in sql_rows(sql, data_dir))
    expected = [(*fields, normalize_json(text)) for *fields, text in elements]
    landed_rows = sorted(queries.page_unnest(spark, data_dir).collect())
    assert [(*row[:-1], normalize_json(row.record)) for row in landed_rows] == expected
    encoded_rows = sorted(queries.raw_encode(spark, data_dir).collect())
    assert [(row.keyless, normalize_json(row.message)) for row in encoded_rows] == [
        (True, row[-1]) for row in expected
    ]
