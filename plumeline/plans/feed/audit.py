"""Page log audits: run reconciliation, missing data and feed health."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    octet_length,
    struct,
    when,
)

from plumeline.functions import times
from plumeline.functions.times import HOUR
from plumeline.operators import pages
from plumeline.operators.frames import with_once
from plumeline.operators.joins import prepare_lookup
from plumeline.operators.pages import PAGE_KEY, RAW, TYPED, page_failure_reason
from plumeline.operators.readings import (
    READING_KEY,
    filter_keyed_readings,
    has_reading_key,
    with_event_time,
)
from plumeline.operators.records import parse_records
from plumeline.plans.feed.ingest import OUTCOMES, RunPlan, record_outcome
from plumeline.workspace import checkpoint_df

_FEED_KEY = ("endpoint", "profile")
_READING_FIELDS = ("location", "parameter", "date")


def run_reconciliation(
    runs: DataFrame, log: DataFrame, lookback: timedelta = HOUR
) -> DataFrame:
    """Count each run's pages, and its records by outcome: rejected, filtered or publishable."""
    plan = RunPlan(runs, log)
    records = pages.page_unnest(plan.good_pages(), keep_empty=True)
    parsed = parse_records(records, "record", ("date", "coordinates", "value"))
    outcome = when(pages.is_raw_run(), record_outcome(RAW, lookback)).otherwise(
        record_outcome(TYPED, lookback)
    )
    counts = (
        with_once(parsed, "outcome", when(col("pos").isNotNull(), outcome))
        .groupBy("run_id")
        .agg(
            count_if(_is_page_representative()).alias("pages_good"),
            count("pos").alias("received"),
            *(count_if(col("outcome") == name).alias(name) for name in OUTCOMES),
        )
    )
    expected = plan.runs.select(
        "run_id", "found", col("n_pages").alias("pages_expected")
    )
    return expected.join(counts, "run_id", "left").fillna(0, counts.columns)


def page_refetch_plan(runs: DataFrame, log: DataFrame) -> DataFrame:
    """List each run's expected pages that have no usable response, with the failure reason.

    If the first page failed, the page count comes from the total reported at planning time. A run
    that exceeds `MAX_PAGES` is reported on its first page as `too_many_pages`.
    """
    summaries = checkpoint_df(pages.page_summaries(log))
    total_records = coalesce(
        when(page_failure_reason().isNull(), col("found")), col("planned")
    )
    page_counts = (
        runs.withColumnRenamed("found", "planned")
        .join(summaries.filter(col("page") == 1), "run_id", "left")
        .select("run_id", "profile", pages.page_count(total_records).alias("n_pages"))
    )
    page_limit_reason = when(col("n_pages") > pages.MAX_PAGES, pages.TOO_MANY_PAGES)
    return (
        pages.explode_pages(page_counts)
        .join(summaries, list(PAGE_KEY), "left")
        .select(
            *PAGE_KEY,
            coalesce(page_failure_reason(), page_limit_reason).alias("reason"),
            col("status").alias("last_status"),
            (coalesce("attempt", lit(0)) + 1).alias("next_attempt"),
        )
        .filter(col("reason").isNotNull())
    )


def paging_drift(log: DataFrame) -> DataFrame:
    """Check runs with multiple valid pages for a changed total or duplicates across pages."""
    records = pages.page_unnest(
        pages.good_pages(log.drop("fetched_at")), keep_empty=True
    )
    # Keep records without a reading key, as they may be the only rows for their page.
    per_reading = (
        with_event_time(parse_records(records, "record", _READING_FIELDS))
        .groupBy("run_id", *READING_KEY)
        .agg(
            count_if(_is_page_representative()).alias("pages"),
            F.min("found").alias("found_min"),
            F.max("found").alias("found_max"),
            (F.min("page") < F.max("page")).alias("repeated"),
        )
    )
    per_run = per_reading.groupBy("run_id").agg(
        F.sum("pages").alias("pages"),
        F.min("found_min").alias("found_min"),
        F.max("found_max").alias("found_max"),
        count_if(has_reading_key()).alias("readings"),
        count_if(has_reading_key() & col("repeated")).alias("repeated_readings"),
    )
    total_changed = ~col("found_min").eqNullSafe(col("found_max"))
    return per_run.filter(col("pages") >= 2).withColumn(
        "drifted", total_changed | (col("repeated_readings") > 0)
    )


def run_overlap(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Count the readings in each run that an earlier run of the same feed already fetched.

    Each reading is attributed to its earliest run, which avoids comparing runs pairwise.
    """
    records = pages.page_unnest(pages.good_pages(log.drop("fetched_at")))
    fetched = filter_keyed_readings(parse_records(records, "record", _READING_FIELDS))
    enriched = fetched.join(
        prepare_lookup(runs.select("run_id", "as_of", *_FEED_KEY)), "run_id"
    )
    readings = pages.page_status_filter(enriched, only_200=pages.is_raw_run())
    # Aggregate each reading at two levels in one pass: per run, and per feed (null scope).
    scopes = array(col("run_id"), lit(None))
    earliest_runs = (
        readings.withColumn("scope", explode(scopes))
        .groupBy(*READING_KEY, *_FEED_KEY, "scope")
        .agg(F.min(struct("as_of", "run_id"))["run_id"].alias("run_id"))
    )
    counts = earliest_runs.groupBy("run_id").agg(
        count("scope").alias("readings"),
        count_if(col("scope").isNull()).alias("first_seen"),
    )
    seen_before = (col("readings") - col("first_seen")).alias("seen_before")
    return (
        runs.select("run_id")
        .join(counts, "run_id", "left")
        .fillna(0)
        .select("run_id", "readings", seen_before, "first_seen")
    )


def run_coverage_gaps(
    runs: DataFrame, log: DataFrame, lookback: timedelta = HOUR
) -> DataFrame:
    """Find the time ranges per feed not covered by any run with an accepted first page."""
    first_pages = pages.latest_page_attempts(
        log.filter(col("page") == 1).select(*PAGE_KEY, "attempt", "status")
    )
    accepted_runs = pages.page_status_filter(
        runs.join(first_pages, "run_id"), pages.is_raw_run()
    )
    # Runs that start in the same lookback-sized bucket overlap, so merge them into one interval.
    intervals = accepted_runs.groupBy(
        *_FEED_KEY, times.time_bucket_index("as_of", lookback)
    ).agg(
        times.window_cutoff(F.min("as_of"), lookback).alias("gap_end"),
        F.max("as_of").alias("covered_to"),
    )
    gap_start = lag("covered_to").over(
        Window.partitionBy(*_FEED_KEY).orderBy("covered_to")
    )
    return (
        intervals.select(*_FEED_KEY, gap_start.alias("gap_start"), "gap_end")
        .withColumn("gap_seconds", times.seconds_between("gap_start", "gap_end"))
        .filter(col("gap_seconds") > 0)
    )


def feed_health_hourly(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Count requests by status category, retries and response bytes per endpoint and hour."""
    status = col("status")
    status_category = (
        when(status.isNull(), "no_response")
        .when(pages.is_success_status(), "succeeded")
        .when(status == 429, "throttled")
        .when(status.between(500, 599), "server_errors")
        .otherwise("other_status")
    )
    requests = log.select(
        *PAGE_KEY,
        "attempt",
        status_category.alias("kind"),
        times.hour_start(times.epoch_hour("fetched_at")).alias("hour_start"),
        coalesce(octet_length("body"), lit(0)).alias("body_bytes"),
    ).distinct()
    categories = (
        "succeeded",
        "throttled",
        "server_errors",
        "no_response",
        "other_status",
    )
    return (
        requests.join(prepare_lookup(runs.select("run_id", "endpoint")), "run_id")
        .groupBy("endpoint", "hour_start")
        .agg(
            count("*").alias("requests"),
            *(count_if(col("kind") == name).alias(name) for name in categories),
            count_if(col("attempt") > 1).alias("retries"),
            F.sum("body_bytes").alias("body_bytes"),
        )
    )


def _is_page_representative() -> Column:
    """Return a predicate that matches exactly one row per unnested page."""
    return coalesce("pos", lit(0)) == 0
