"""Data source for the paginated feed, fetched live over HTTP or replayed from recorded pages.

Scanning either kind returns the page log of one run:
`page, attempt, fetched_at, status, body`, including failed requests.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from plumeline.functions.times import HOUR, to_timestamp_column, window_cutoff, to_utc
from plumeline.operators.pages import (
    DEFAULT_PAGE_LIMIT,
    PAGE_KEY,
    TYPED,
    page_limit,
    page_summaries,
    with_run_sizes,
)
from plumeline.sources.web import Answer, Fetcher, Get, http_get
from plumeline.workspace import checkpoint_df, ship_package

_FETCHER_OPTIONS = {
    "connections": int,
    "attempts": int,
    "pause": float,
    "timeout": float,
}


@dataclass(frozen=True)
class FeedQuery:
    """Feed request parameters for one ingest run."""

    endpoint: str
    date_from: datetime
    limit: int = DEFAULT_PAGE_LIMIT
    has_geo: bool = True

    def __post_init__(self) -> None:
        if self.limit < 1:
            raise ValueError(f"limit must be positive, not {self.limit}")

    def url(self, page: int) -> str:
        """Build the URL for a 1-based page number."""
        geo_option = "&has_geo=true" if self.has_geo else ""
        cutoff = f"{to_utc(self.date_from):%Y-%m-%dT%H:%M:%S}"
        return f"{self.endpoint}?limit={self.limit}&page={page}{geo_option}&date_from={cutoff}"


class Feed(Protocol):
    """Interface that a feed must implement to be used in an ingest run."""

    endpoint: str

    def scan(
        self, date_from: datetime, limit: int = DEFAULT_PAGE_LIMIT, has_geo: bool = True
    ) -> DataFrame:
        """Return the page log of one run."""


class PagedFeedSource(DataSource):
    """`spark.read.format("paged_feed")`: fetch all pages of one run in parallel.

    Options: `endpoint`, `date_from` (ISO 8601), `limit`, `has_geo`, and the numeric settings of a
    `Fetcher`. Override `get` to add authentication.
    """

    get: Get = staticmethod(http_get)

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return "page int, attempt int, fetched_at timestamp, status int, body string"

    def reader(self, schema) -> DataSourceReader:
        return _PageReader(self.options, self.get)


@dataclass(frozen=True)
class LiveFeed:
    """A feed fetched over HTTP. `options` are passed to `PagedFeedSource`."""

    spark: SparkSession
    endpoint: str
    options: Mapping[str, str] = field(default_factory=dict)
    source: type[PagedFeedSource] = PagedFeedSource

    def scan(
        self, date_from: datetime, limit: int = DEFAULT_PAGE_LIMIT, has_geo: bool = True
    ) -> DataFrame:
        """Eagerly fetch all pages and checkpoint the responses, as they are not reproducible."""
        ship_package(self.spark)
        self.spark.dataSource.register(self.source)
        reader = self.spark.read.format(self.source.name()).options(**self.options)
        page_log = reader.load(
            endpoint=self.endpoint,
            date_from=date_from.isoformat(),
            limit=limit,
            has_geo=has_geo,
        )
        return checkpoint_df(page_log)


class Replay(NamedTuple):
    """Recorded runs with sizes from their first pages, and the responses live scans would get."""

    runs: DataFrame
    log: DataFrame


def replay(runs: DataFrame, page_log: DataFrame) -> Replay:
    """Replay any number of runs from a page log instead of calling their endpoints."""
    sized_runs = checkpoint_df(
        with_run_sizes(runs, page_summaries(page_log.filter(col("page") == 1)))
    )
    logged_pages = page_log.select(*PAGE_KEY).join(
        sized_runs.select("run_id", "n_pages"), "run_id"
    )
    requested_pages = logged_pages.filter(
        col("page").between(1, greatest("n_pages", lit(1)))
    )
    # Shuffling bodies by page spreads a large run across tasks; later steps reuse the partitioning.
    return Replay(
        sized_runs,
        page_log.join(requested_pages.hint("merge"), list(PAGE_KEY), "left_semi"),
    )


@dataclass(frozen=True)
class RecordedFeed:
    """A feed that replays an endpoint's recorded runs and page log."""

    endpoint: str
    runs: DataFrame
    log: DataFrame
    lookback: timedelta = HOUR

    def scan(
        self, date_from: datetime, limit: int = DEFAULT_PAGE_LIMIT, has_geo: bool = True
    ) -> DataFrame:
        """Replay the latest run with the same request parameters; empty if none matches."""
        matching_runs = self.runs.filter(
            (col("endpoint") == self.endpoint)
            & (
                window_cutoff(col("as_of"), self.lookback)
                == to_timestamp_column(date_from)
            )
            & (page_limit() == limit)
            & ((col("profile") == TYPED) == has_geo)
        )
        run_id = matching_runs.agg(F.max("run_id")).first()[0]
        run_filter = col("run_id") == run_id
        return replay(
            self.runs.filter(run_filter), self.log.filter(run_filter)
        ).log.drop("run_id")


@dataclass
class _PagePartition(InputPartition):
    """The pages for one task to fetch, plus any prefetched responses to emit first."""

    pages: range
    answers: tuple[Answer, ...] = ()


class _PageReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str], get: Get) -> None:
        self._query = FeedQuery(
            options["endpoint"],
            datetime.fromisoformat(options["date_from"]),
            int(options.get("limit", DEFAULT_PAGE_LIMIT)),
            options.get("has_geo", "true").lower() == "true",
        )
        settings = {
            k: parse(options[k])
            for k, parse in _FETCHER_OPTIONS.items()
            if k in options
        }
        self._fetcher = Fetcher(get, **settings)

    def partitions(self) -> list[_PagePartition]:
        first_page_responses = tuple(self._fetch(1))
        last_page = -(-_advertised_total(first_page_responses[-1]) // self._query.limit)
        remaining_pages = range(2, last_page + 1)
        n_tasks = min(self._fetcher.connections, len(remaining_pages))
        return [
            _PagePartition(range(0), first_page_responses),
            *(_PagePartition(remaining_pages[i::n_tasks]) for i in range(n_tasks)),
        ]

    def read(self, partition: _PagePartition) -> Iterator[Answer]:
        yield from partition.answers
        for page in partition.pages:
            yield from self._fetch(page)

    def _fetch(self, page: int) -> Iterator[Answer]:
        return self._fetcher.answers(self._query.url(page), page)


def _advertised_total(response: Answer) -> int:
    """Return the first page's `meta.found`, or 0 if unavailable so no more pages are requested."""
    if response.status is None or not 200 <= response.status <= 299:
        return 0
    try:
        found = str(json.loads(response.body)["meta"]["found"])
    except (ValueError, TypeError, KeyError):
        return 0
    return int(found) if re.fullmatch(r"\s*\+?[0-9]+\s*", found) else 0
