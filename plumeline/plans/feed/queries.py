"""Feed queries over the recorded runs and pages in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, map_keys, sort_array

from plumeline.functions.numbers import lenient_number
from plumeline.operators import messages, pages
from plumeline.operators.joins import prepare_lookup
from plumeline.operators.pages import PAGE_KEY, RAW, TYPED
from plumeline.operators.readings import SERIES_KEY
from plumeline.operators.records import measured_at, parse_records, flatten_maps
from plumeline.plans.feed import audit, landing
from plumeline.plans.feed.backlog import Backlog
from plumeline.schemas import ORIGIN_COLUMNS
from plumeline.sources.tables import read_recording, read_table
from plumeline.sources.topics import FolderTopic
from plumeline.sources.versioned import VersionedTable
from plumeline.workspace import scratch_folder

_READING_FIELDS = ("location", "parameter", "date")


def page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's page requests with their cutoff and URL."""
    return pages.page_requests(read_table(spark, data_dir, "ingest_runs"))


def feed_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages, including failed ones, of runs whose first page gives a page count."""
    failures_table = VersionedTable(spark, scratch_folder(spark, "failed-runs"))
    return landing.scan_recorded_runs(*read_recording(spark, data_dir), failures_table)


def page_status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged responses whose HTTP status is accepted by their run's profile."""
    runs, page_log = read_recording(spark, data_dir)
    responses = page_log.join(
        prepare_lookup(runs.select("run_id", "profile")), "run_id"
    )
    accepted = pages.page_status_filter(responses, only_200=pages.is_raw_run())
    return accepted.select(*PAGE_KEY, "attempt", "profile", "status")


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the envelope of each page's latest response, regardless of status."""
    envelopes = pages.envelope_decode(
        pages.latest_page_attempts(read_table(spark, data_dir, "feed_pages"))
    )
    meta_keys = array_join(sort_array(map_keys("meta")), ",")
    return envelopes.select(
        *PAGE_KEY, "status", meta_keys.alias("meta_keys"), "found", "fetched"
    )


def fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported and fetched record counts for each page."""
    return pages.fetch_counts(read_table(spark, data_dir, "feed_pages"))


def page_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the landing table of all records from valid pages."""
    table = VersionedTable(spark, scratch_folder(spark, "landing"))
    landing.land_records(read_table(spark, data_dir, "feed_pages"), table)
    return table.read()


def raw_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each record from a valid page as a raw message."""
    records = pages.page_unnest(
        pages.good_pages(read_table(spark, data_dir, "feed_pages"))
    )
    encoded = messages.raw_encode(records, keep=ORIGIN_COLUMNS)
    has_null_key = col("key").isNull().alias("keyless")
    return messages.payload_to_text(
        encoded, "message", keep=[*ORIGIN_COLUMNS, has_null_key]
    )


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish half the raw runs, stop, resume, and return the topic's messages with origins."""
    runs, page_log = read_recording(spark, data_dir)
    folder = scratch_folder(spark, "backlog")
    topic = FolderTopic(spark, f"{folder}/topic")
    Backlog(topic, f"{folder}/state").work_off(
        runs, page_log, _half_raw_run_count(runs), max_loads=1
    )
    Backlog(topic, f"{folder}/state").work_off(runs, page_log)
    published = messages.parse_payloads(
        topic.read(), _READING_FIELDS, keep=["origin.*"]
    )
    return flatten_maps(published).select(
        *ORIGIN_COLUMNS, "location", "parameter", "date_utc"
    )


def ingest_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw runs in two batches with deduplication and return the topic's readings."""
    runs, page_log = read_recording(spark, data_dir)
    folder = scratch_folder(spark, "backlog")
    topic = FolderTopic(spark, f"{folder}/topic")
    backlog = Backlog(topic, f"{folder}/state", skip_repeats=True)
    backlog.work_off(runs, page_log, _half_raw_run_count(runs))
    published = messages.parse_payloads(
        topic.read(), (*SERIES_KEY, "date", "value"), ["origin.*"]
    )
    value = lenient_number(col("value"))
    return published.select(
        *ORIGIN_COLUMNS, *SERIES_KEY, measured_at().alias("ts"), value.alias("value")
    )


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the page and record counts of each run."""
    return audit.run_reconciliation(*read_recording(spark, data_dir))


def page_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that need to be refetched."""
    return audit.page_refetch_plan(*read_recording(spark, data_dir))


def paging_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the feed changed during each run's pagination."""
    return audit.paging_drift(read_table(spark, data_dir, "feed_pages"))


def run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each run was already fetched by earlier runs."""
    return audit.run_overlap(*read_recording(spark, data_dir))


def run_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges that need a backfill."""
    return audit.run_coverage_gaps(*read_recording(spark, data_dir))


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly response metrics for each endpoint."""
    return audit.feed_health_hourly(*read_recording(spark, data_dir))


def _half_raw_run_count(runs: DataFrame) -> int:
    return runs.filter(pages.is_raw_run()).count() // 2 + 1
