"""Landing tables of unvalidated feed responses, for lineage and reprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, size

from plumeline.operators import pages
from plumeline.operators.frames import last_per_key
from plumeline.operators.pages import PAGE_KEY
from plumeline.operators.records import parse_records
from plumeline.schemas import ORIGIN_COLUMNS
from plumeline.sources.feed import replay
from plumeline.sources.versioned import VersionedTable


def scan_recorded_runs(
    runs: DataFrame, page_log: DataFrame, failures_table: VersionedTable
) -> DataFrame:
    """Return every expected page of each run with its attempt count and latest response.

    Failed and missing pages are included. If a run's first page fails or reports more pages than
    can be numbered, the run yields no rows and is appended to `failures_table` with the reason.
    """
    replayed = replay(runs, page_log.drop("fetched_at"))
    sized_runs = pages.fail_oversized_runs(replayed.runs)
    failures_table.append(pages.failed_runs(sized_runs))
    attempt_count = size(collect_set("attempt")).alias("attempts")
    latest_responses = last_per_key(replayed.log, PAGE_KEY, ["attempt"], attempt_count)
    return (
        pages.explode_pages(
            sized_runs.filter(col("n_pages") > 0).select("run_id", "n_pages")
        )
        # Force a sort-merge join: bodies compress well, so they can look small enough to broadcast.
        .join(latest_responses.hint("merge"), list(PAGE_KEY), "left")
        .fillna(0, "attempts")
        .select(*PAGE_KEY, "attempts", "status", "body")
    )


def land_records(page_log: DataFrame, landing_table: VersionedTable) -> None:
    """Overwrite the table with all records of valid pages, as JSON with origin and key columns."""
    records = pages.page_unnest(pages.good_pages(page_log.drop("fetched_at")))
    parsed = parse_records(records, "record", ("location", "parameter", "date"))
    date_utc = col("date")["utc"].alias("date_utc")
    landing_table.replace(
        parsed.select(
            *ORIGIN_COLUMNS, "is_object", "location", "parameter", date_utc, "record"
        )
    )
