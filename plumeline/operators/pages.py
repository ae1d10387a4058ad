"""API pagination: building page requests, selecting the latest attempts and decoding responses.

A *page log* has one row per request: `run_id, page, attempt, fetched_at, status, body`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    coalesce,
    col,
    exists,
    format_string,
    from_json,
    lit,
    posexplode,
    posexplode_outer,
    when,
    zip_with,
)

from plumeline.functions import json_text
from plumeline.functions.times import HOUR, format_utc, window_cutoff
from plumeline.operators.frames import explode_range, last_per_key, with_once

# A typed run loads the eight known fields of geolocated records; a raw run loads everything.
TYPED = "typed"
RAW = "raw"

DEFAULT_PAGE_LIMIT = 10_000
PAGE_KEY = ("run_id", "page")
# Page numbers are 32-bit integers. A total that needs more pages indicates a broken feed.
MAX_PAGES = 2**31 - 1
TOO_MANY_PAGES = "too_many_pages"

_ENVELOPE_SCHEMA = "struct<meta:map<string,string>,results:array<string>>"


def page_limit() -> Column:
    """Return a run's page size: its `page_limit` if positive, otherwise the default."""
    return when(col("page_limit") > 0, col("page_limit")).otherwise(DEFAULT_PAGE_LIMIT)


def page_count(total_records: Column) -> Column:
    """Return the number of pages needed for `total_records`, rounded up and at least 1."""
    return when(
        total_records > 0, call_function("div", total_records - 1, page_limit()) + 1
    ).otherwise(1)


def explode_pages(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per `page`, from 1 to `n_pages`.

    A run with no pages or more than `MAX_PAGES` gets only page 1, so it can still be reported.
    """
    last_page = when(col("n_pages").between(1, MAX_PAGES), col("n_pages")).otherwise(1)
    pages = explode_range(runs, "page", lit(1), last_page, spread=True)
    return pages.withColumn("page", col("page").cast("int"))


def page_url(lookback: timedelta = HOUR) -> Column:
    """Build the request URL for a run's `page`. Only typed runs add the `has_geo` filter."""
    geo_option = when(col("profile") == TYPED, "&has_geo=true").otherwise("")
    parts = ["endpoint", page_limit(), "page", geo_option, _date_from(lookback)]
    return format_string("%s?limit=%d&page=%d%s&date_from=%s", *parts)


def page_requests(runs: DataFrame, lookback: timedelta = HOUR) -> DataFrame:
    """Build each run's page requests from the record total reported when the run was planned."""
    pages = explode_pages(runs.withColumn("n_pages", page_count(col("found"))))
    requests = pages.withColumns(
        {"date_from": _date_from(lookback), "url": page_url(lookback)}
    )
    return requests.select(*PAGE_KEY, "n_pages", "date_from", "url")


def latest_page_attempts(page_log: DataFrame) -> DataFrame:
    """Deduplicate the page log to one row per page, keeping the latest attempt."""
    return last_per_key(page_log, PAGE_KEY, ["attempt"])


def is_success_status(only_200: bool | Column = False) -> Column:
    """Return whether `status` is a success: exactly 200 if `only_200` is true, else any 2xx."""
    status = col("status")
    return when(lit(only_200), status == 200).otherwise(status.between(200, 299))


def is_raw_run() -> Column:
    """Return whether the row belongs to a raw run, which accepts only status 200."""
    return col("profile") == RAW


def page_status_filter(pages: DataFrame, only_200: bool | Column = False) -> DataFrame:
    """Keep the pages with a success status."""
    return pages.filter(is_success_status(only_200))


def envelope_decode(pages: DataFrame) -> DataFrame:
    """Replace `body` with `meta`, `found`, `results` (JSON strings) and their count, `fetched`.

    All are null unless the body is one complete JSON object. `found` is null unless it is an
    integer, quoted or not; `results` and `fetched` are null unless `results` is an array.
    """
    envelope = json_text.unwrap_json_object(col("_frame"))
    parsed = with_once(
        pages, "_frame", json_text.parse_wrapped_json(col("body"), _ENVELOPE_SCHEMA)
    )
    parsed = parsed.withColumns(
        {"meta": envelope["meta"], "results": envelope["results"]}
    )
    return parsed.withColumns(
        {
            "results": _results_as_json(col("body"), col("results")),
            "found": col("meta")["found"].try_cast("long"),
            "fetched": array_size("results"),
        }
    ).drop("_frame", "body")


def good_pages(page_log: DataFrame, only_200: bool | Column = False) -> DataFrame:
    """Decode the pages whose latest attempt succeeded and contains a results array."""
    return decode_valid_pages(latest_page_attempts(page_log), only_200)


def decode_valid_pages(pages: DataFrame, only_200: bool | Column = False) -> DataFrame:
    """Decode successful responses that contain a results array, and drop the rest."""
    return envelope_decode(page_status_filter(pages, only_200)).filter(
        col("fetched").isNotNull()
    )


def page_unnest(envelopes: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode `results` into one row per `record`, with its zero-based position `pos`.

    With `keep_empty`, a page without records keeps one row with a null `pos`.
    """
    explode = posexplode_outer if keep_empty else posexplode
    passthrough_columns = [name for name in envelopes.columns if name != "results"]
    # For a bare column, Catalyst infers a non-empty filter that would recompute the array.
    results = coalesce("results", array())
    return envelopes.select(
        *passthrough_columns, explode(results).alias("pos", "record")
    )


def decode_latest_pages(page_log: DataFrame) -> DataFrame:
    """Decode each page's latest attempt; `found`, `results` and `fetched` are null unless 2xx."""
    return envelope_decode(latest_page_attempts(_nullify_error_bodies(page_log))).drop(
        "meta"
    )


def page_summaries(page_log: DataFrame) -> DataFrame:
    """Return the same rows as `decode_latest_pages`, without `results`.

    Bodies are reduced to `found` and `fetched` before deduplication, so they are never shuffled.
    """
    return latest_page_attempts(
        envelope_decode(_nullify_error_bodies(page_log)).drop("meta", "results")
    )


def is_valid_page() -> Column:
    """Return whether a decoded page has a results array and a status that its run accepts."""
    return is_success_status(is_raw_run()) & col("fetched").isNotNull()


def page_failure_reason() -> Column:
    """Return the failure reason for a page summary, or null if its run can use the page."""
    return (
        when(col("attempt").isNull(), "never_fetched")
        .when(col("status").isNull(), "no_response")
        .when(~is_success_status(is_raw_run()), "bad_status")
        .when(col("fetched").isNull(), "bad_body")
        .when((col("page") == 1) & col("found").isNull(), "no_total")
    )


def with_run_sizes(runs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add `found` and `n_pages` from each run's first page, or `failure` if that page failed."""
    has_total = page_failure_reason().isNull()
    return (
        runs.drop("found")
        .join(summaries.filter(col("page") == 1), "run_id", "left")
        .select(
            *runs.drop("found").columns,
            page_failure_reason().alias("failure"),
            when(has_total, col("found")).alias("found"),
            when(has_total, page_count(col("found"))).otherwise(0).alias("n_pages"),
        )
    )


def fail_oversized_runs(sized_runs: DataFrame) -> DataFrame:
    """Mark runs with more than `MAX_PAGES` pages as failed and set their `n_pages` to 0."""
    is_oversized = col("n_pages") > MAX_PAGES
    return sized_runs.withColumns(
        {
            "failure": when(is_oversized, TOO_MANY_PAGES).otherwise(col("failure")),
            "n_pages": when(is_oversized, 0).otherwise(col("n_pages")),
        }
    )


def failed_runs(sized_runs: DataFrame) -> DataFrame:
    """Return the runs whose first page failed, with the failure reason."""
    failed = sized_runs.filter(col("failure").isNotNull())
    return failed.select("run_id", "endpoint", "as_of", "failure")


def fetch_counts(page_log: DataFrame) -> DataFrame:
    """Return the reported and fetched record counts for each page whose latest status is 200."""
    successful_pages = page_status_filter(page_summaries(page_log), only_200=True)
    return successful_pages.select(*PAGE_KEY, "found", "fetched")


def _nullify_error_bodies(page_log: DataFrame) -> DataFrame:
    body = when(is_success_status(), col("body")).alias("body")
    return page_log.select(*PAGE_KEY, "attempt", "status", body)


def _date_from(lookback: timedelta) -> Column:
    return format_utc(window_cutoff(col("as_of"), lookback))


def _results_as_json(body: Column, results: Column) -> Column:
    """Restore the quotes that string elements lose when `results` is parsed as `array<string>`.

    This needs a second parse, so it runs only on the few pages that may contain string elements:
    those with an element that does not start with a brace, or with a string that does.
    """
    marker = json_text.STRING_MARKER
    may_contain_strings = (
        exists(results, lambda text: ~text.startswith("{"))
        | body.contains('"{')
        | body.contains('"\\u007')
    )
    marked = from_json(json_text.mark_strings(body), f"{marker}results array<string>")

    def requote(text: Column, marked_text: Column) -> Column:
        return when(
            marked_text.startswith(marker), json_text.quote_json_string(text)
        ).otherwise(text)

    requoted = zip_with(results, marked[f"{marker}results"], requote)
    return when(may_contain_strings, requoted).otherwise(results)
