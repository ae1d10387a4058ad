"""Test audits and summaries on small synthetic tables against hand-computed results, not SQL."""

from __future__ import annotations

import math
from datetime import date

import pytest

from plumeline.catalog import QUERIES
from tests.samples import (
    UGM3,
    as_archive_rows,
    as_messages,
    at,
    page_body,
    record,
    write_tables,
)

FEED_URL = "https://feed.example"
DAY = date(2024, 1, 24)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name: str, **tables: list) -> list[tuple]:
        rows = (
            QUERIES[name](spark, write_tables(tmp_path, **tables)).toArrow().to_pylist()
        )
        return sorted((tuple(row.values()) for row in rows), key=str)

    return run_query


def make_run_row(run_id, hours=1, profile="typed", limit=None):
    return run_id, FEED_URL, profile, at(hours), limit, None


def make_page_row(run_id, page, records=(), found=0, status=200, attempt=1):
    return run_id, page, attempt, at(1), status, page_body(list(records), found)


def test_run_reconciliation_ignores_duplicate_and_extra_pages(answer):
    first_page = make_page_row(
        1, 1, [record(0), record(-0.001), record(value="n/a")], found="7"
    )
    pages = [
        first_page,
        first_page,
        make_page_row(1, 3, [17]),
        make_page_row(1, 4, [record()]),
        make_page_row(2, 1, status=206),
    ]
    runs = [make_run_row(1, limit=3), make_run_row(2, profile="raw")]
    assert answer("run_reconciliation", ingest_runs=runs, feed_pages=pages) == [
        (1, 7, 3, 2, 4, 2, 1, 1),
        (2, None, 0, 0, 0, 0, 0, 0),
    ]


def test_paging_drift_flags_only_cross_page_duplicates_or_changed_totals(answer):
    pages = [
        make_page_row(1, 1, [record(), record()]),
        make_page_row(1, 2, [record(1)]),
        make_page_row(4, 1),
    ]
    pages += [make_page_row(2, 1, [record()]), make_page_row(2, 2, [record(value=1)])]
    pages += [make_page_row(3, 1, found=5), make_page_row(3, 9, found=6)]
    assert answer("paging_drift", feed_pages=pages) == [
        (1, 2, 0, 0, 2, 0, False),
        (2, 2, 0, 0, 1, 1, True),
        (3, 2, 5, 6, 0, 0, True),
    ]


def test_run_overlap_is_computed_per_profile_in_start_time_order(answer):
    runs = [
        make_run_row(1, hours=2),
        make_run_row(2),
        make_run_row(3, hours=3, profile="raw"),
        make_run_row(4),
    ]
    pages = [
        make_page_row(1, 1, [record(), record(1)]),
        *(make_page_row(n, 1, [record()]) for n in (2, 3)),
    ]
    overlap = answer("run_overlap", ingest_runs=runs, feed_pages=pages)
    assert overlap == [(1, 2, 1, 1), (2, 1, 0, 1), (3, 1, 0, 1), (4, 0, 0, 0)]


def test_coverage_merges_adjacent_runs_and_excludes_failed_runs(answer):
    runs = [make_run_row(n, hours) for n, hours in enumerate([1, 2, 3, 3.5])]
    pages = [make_page_row(n, 1, status=500 if n == 2 else 204) for n in range(4)]
    gaps = answer("run_coverage_gaps", ingest_runs=runs, feed_pages=pages)
    assert gaps == [(FEED_URL, "typed", at(2), at(2.5), 1800)]


def test_feed_health_deduplicates_logged_requests(answer):
    statuses = enumerate([429, 503, None, 404, 204], 1)
    pages = [
        (1, 1, attempt, at(1.5), status, status and "é") for attempt, status in statuses
    ]
    pages += [pages[0], make_page_row(9, 1)]
    health = answer(
        "feed_health_hourly", ingest_runs=[make_run_row(1)], feed_pages=pages
    )
    assert health == [(FEED_URL, at(1), 5, 1, 1, 1, 1, 1, 4, 8)]


def test_topic_reconciliation_compares_latest_values_including_quoted_and_invalid(
    answer,
):
    typed = [(0, 9), (0, 2.5), (1, "NaN"), (2, 1), (3, 1)]
    raw = [(0, "2.5"), (1, None), (2, None), (4, 1), (5, 1)]
    typed, raw = (
        as_messages(record(hour, value=x) for hour, x in readings)
        for readings in (typed, raw)
    )
    reconciliation = answer(
        "topic_reconciliation", typed_messages=typed, raw_messages=raw
    )
    assert reconciliation == [("A", "pm25", 1, 2, 2, 1)]


def test_offset_gaps_are_detected_per_topic(answer):
    typed = [(0, offset, at(-offset), None, None) for offset in (5, 6, 9)]
    raw = [(0, 7, at(0), None, None)]
    gaps = answer("topic_offset_gaps", typed_messages=typed, raw_messages=raw)
    assert gaps == [("typed", 0, 7, 8, 2, at(-6), at(-9))]


def test_attribution_counts_each_message_once_per_provider(answer):
    attributions = [
        [{"name": "P"}, {"name": "P"}, {"name": "Q"}],
        [{"name": "P"}],
        [{"name": 4}],
    ]
    raw = as_messages(
        record(location=n, attribution=x) for n, x in enumerate(attributions)
    )
    day = at(500).date()
    counts = answer("source_attribution_counts", raw_messages=raw)
    assert counts == [("P", day, 2, 2, 1), ("Q", day, 1, 1, 1), (None, day, 1, 1, 1)]


def test_quarantine_repair_requires_quoted_finite_number_and_no_other_errors(answer):
    quoted_coords = {"latitude": "1.5", "longitude": 2.5}
    payloads = [
        record(value="2.5"),
        *(record(value=x, coordinates=quoted_coords) for x in (None, "3")),
    ]
    payloads += [
        record(),
        record(value="NaN"),
        record(value="n/a", coordinates=quoted_coords),
    ]
    repaired = answer("quarantine_repair", typed_messages=as_messages(payloads))
    assert [row[-2:] for row in repaired] == [
        (2.5, "value"),
        (None, "coordinates"),
        (3, "both"),
    ]


def test_validation_lists_every_failed_check_in_order(answer):
    mismatched_date = {
        "utc": record(501)["date"]["utc"],
        "local": record(0)["date"]["local"],
    }
    invalid_record = record(
        location="",
        unit=None,
        date=mismatched_date,
        value=-1.0,
        coordinates={"latitude": 1.0},
    )
    rows = as_archive_rows(
        [record(500, coordinates={}, value=0.0), invalid_record, record(date=None)]
    )
    assert answer("archive_validation", measurements=rows) == [
        (0, True, ""),
        (
            1,
            False,
            "no_location,unknown_unit,future_time,clock_mismatch,bad_value,bad_position",
        ),
        (2, False, "bad_time"),
    ]


def test_normalization_lowercases_parameters_but_not_units(answer):
    rows = [
        record(parameter="O3", unit="ppb"),
        record(parameter="o3", unit="PPB", value=-1.0),
    ]
    rows += [record(value=math.inf), record()]
    assert answer("unit_normalization", measurements=as_archive_rows(rows)) == [
        (0, "o3", 21, "converted"),
        (1, "o3", None, "unknown_unit"),
        (2, "pm25", None, "bad_value"),
        (3, "pm25", 10.5, "unchanged"),
    ]


def test_reverted_value_counts_as_two_changes(answer):
    values = enumerate([1.0, -2.0, math.nan, 1.0, 1.0])
    rows = [
        *(record(value=x, received_at=at(n)) for n, x in values),
        record(1),
        record(1),
    ]
    revisions = answer("reading_revisions", measurements=as_archive_rows(rows))
    assert revisions == [("A", "pm25", at(0), 4, 2, 1, 1, at(3))]


def test_delays_use_first_arrival_and_may_be_negative(answer):
    arrivals = [(0, 1), (0, 9), (1, 0), (2, 5)]
    rows = as_archive_rows(
        record(hour, received_at=at(arrival_hour), country=None)
        for hour, arrival_hour in arrivals
    )
    (delays,) = answer("arrival_delay_percentiles", measurements=rows)
    assert delays == pytest.approx((None, 3, 3600, 10_080, 10_656, 10_800, 1))


def test_location_catalog_keeps_latest_valid_attributes(answer):
    partial_coords = {"latitude": 9.0}
    rows = [
        record(2),
        record(1, city="", country="XB", parameter="PM10", coordinates=partial_coords),
    ]
    catalog = answer(
        "location_catalog", measurements=as_archive_rows([*rows, record(location=None)])
    )
    assert catalog == [("A", "XB", "Town", 1.5, 2.5, "PM10,pm25", at(1), at(2), 2)]


def test_local_day_is_complete_at_18_hours_and_weights_hours_equally(answer):
    rows = [
        *(record(hour, value=1.0) for hour in range(1, 20)),
        record(1.25, value=37.0),
    ]
    assert [
        row[3:]
        for row in answer("local_day_summary", measurements=as_archive_rows(rows))
    ] == [
        (DAY, 19, 18, True, 2, 1, 37, at(1.25)),
        (date(2024, 1, 25), 1, 1, False, 1, 1, 1, at(19)),
    ]


def test_compliance_excludes_incomplete_days_and_treats_limit_as_inclusive(answer):
    days = [(18, 20.0), (18, 30.0), (17, 99.0)]
    rows = [
        record(24 * n + h, value=x)
        for n, (hours, x) in enumerate(days)
        for h in range(hours)
    ]
    units = [("pm25", UGM3, 1.0, None, 20.0)]
    (row,) = answer(
        "limit_compliance", measurements=as_archive_rows(rows), parameter_units=units
    )
    assert row[3:] == (2, 1, date(2024, 1, 25), 25, pytest.approx(29.8))


def test_rollup_distinguishes_null_city_from_country_subtotal(answer):
    rows = as_archive_rows([record(0, value=10.0), record(1, value=30.0, city=None)])
    assert answer("area_rollup", measurements=rows) == [
        ("city", "pm25", "XA", "Town", 1, 1, 10, 10),
        ("city", "pm25", "XA", None, 1, 1, 30, 30),
        ("country", "pm25", "XA", None, 2, 1, 20, 30),
        ("world", "pm25", None, None, 2, 1, 20, 30),
    ]


def test_daily_cycle_uses_local_time_for_weekends_and_weights_locations_equally(answer):
    # Friday 19:00 UTC is Saturday 00:30 local time.
    rows = [
        record(67, value=10.0),
        record(67.25, value=30.0),
        record(67, location="B", value=40.0),
    ]
    cycle = answer("daily_cycle_profile", measurements=as_archive_rows(rows))
    assert cycle == [("XA", "pm25", True, 0, 2, 30)]


def test_grid_cell_indices_are_floored_for_negative_coordinates(answer):
    rows = [
        record(0, coordinates={"latitude": -0.2, "longitude": 8.0}),
        record(1, coordinates={}),
    ]
    cells = answer("grid_cell_daily_means", measurements=as_archive_rows(rows))
    common_values = ("pm25", DAY, 1, 1, 10.5)
    assert cells == [
        (0.125, -2, 64, *common_values),
        (1, -1, 8, *common_values),
        (8, -1, 1, *common_values),
    ]
