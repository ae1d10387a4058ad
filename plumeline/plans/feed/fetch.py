"""Fetch runs from multiple live feeds in parallel into the page log read by all other jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from plumeline.functions.times import HOUR
from plumeline.operators.pages import (
    PAGE_KEY,
    explode_pages,
    page_summaries,
    page_url,
    with_run_sizes,
)
from plumeline.plans.feed.audit import page_refetch_plan
from plumeline.sources.web import Fetcher


def fetch_runs(
    runs: DataFrame, fetcher: Fetcher, lookback: timedelta = HOUR
) -> DataFrame:
    """Fetch each run's first page, then the remaining pages it reports, and return the page log."""
    one = lit(1)
    first_pages = _fetch(
        runs.withColumns({"page": one, "attempt": one}), fetcher, lookback
    )
    multi_page_runs = with_run_sizes(runs, page_summaries(first_pages)).filter(
        col("n_pages") > 1
    )
    remaining_pages = (
        explode_pages(multi_page_runs)
        .filter(col("page") > 1)
        .withColumn("attempt", one)
    )
    return first_pages.unionByName(_fetch(remaining_pages, fetcher, lookback))


def refetch_pages(
    runs: DataFrame, page_log: DataFrame, fetcher: Fetcher, lookback: timedelta = HOUR
) -> DataFrame:
    """Retry missing and unusable pages. The caller should append the result to `page_log`."""
    retry_pages = page_refetch_plan(runs, page_log).withColumnRenamed(
        "next_attempt", "attempt"
    )
    return _fetch(retry_pages.join(runs, "run_id"), fetcher, lookback)


def _fetch(pages: DataFrame, fetcher: Fetcher, lookback: timedelta) -> DataFrame:
    url = page_url(lookback).alias("url")
    return fetcher.fetch(pages.select("endpoint", *PAGE_KEY, "attempt", url))
