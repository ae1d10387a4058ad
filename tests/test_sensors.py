"""Tests for sensor fault detection on synthetic time series with known faults."""

from __future__ import annotations

import random

import pytest

from plumeline.plans.sensors import faults, queries
from plumeline.sources.tables import read_table
from plumeline.sql import get_query_sql
from tests.comparing import assert_same_rows, run_sql
from tests.samples import as_archive_rows, at, make_df, record


def test_spikes_match_reference_sql_when_long_series_are_split(
    spark, as_on_a_cluster, awkward_dir
):
    spikes_df = faults.spike_outliers(
        read_table(spark, awkward_dir, "measurements"), task_rows=90
    )
    assert_same_rows(
        spikes_df.toArrow(), run_sql(get_query_sql(queries.spike_outliers), awkward_dir)
    )


@pytest.mark.parametrize(
    "query", [queries.stuck_sensor_runs, queries.location_position_history]
)
def test_runs_match_reference_sql_across_partitions(
    spark, as_on_a_cluster, awkward_dir, query
):
    assert_same_rows(
        query(spark, awkward_dir).toArrow(), run_sql(get_query_sql(query), awkward_dir)
    )


def test_stuck_run_requires_six_hours_and_ignores_invalid_readings(spark):
    hours_by_location = {
        "stuck": [0, 2, 4, 6],
        "too short": [0, 2, 4, 5.99],
        "paused": [0, 2, 4.01, 6],
    }
    rows = [
        record(hour, location=location)
        for location in hours_by_location
        for hour in hours_by_location[location]
    ]
    rows.append(record(3, location="stuck", value=-999.0))
    runs_df = faults.stuck_runs(make_df(spark, "measurements", as_archive_rows(rows)))
    assert runs_df.select("location", "readings").collect() == [("stuck", 4)]


def test_detects_resolved_and_ongoing_outages_longer_than_three_hours(spark):
    measurements_df = make_df(
        spark, "measurements", as_archive_rows(map(record, [1, 4, 7.5, 20]))
    )
    outages = (
        faults.reporting_outages(measurements_df, as_of=at(20))
        .orderBy("silent_from")
        .collect()
    )
    assert [(row.silent_seconds / 3600, row.resumed_at is None) for row in outages] == [
        (3.5, False),
        (12.5, True),
    ]


def test_drift_flags_only_drifting_sensors_and_is_null_for_two_location_cities(
    spark, units
):
    rng = random.Random(0)
    city_sizes = (2, 3, 4, 5, 30)
    rows = []
    for day in range(20):
        daily_baseline = rng.uniform(50, 200) * 1.05**day
        for size, site in ((size, site) for size in city_sizes for site in range(size)):
            value = (
                daily_baseline
                * rng.gauss(1, 0.02)
                * (1.05**day if site == 0 else 1 + site % 5 / 4)
            )
            rows.append(
                record(24 * day, city=str(size), location=f"{size}/{site}", value=value)
            )
    drift_rows = faults.sensor_drift(
        make_df(spark, "measurements", as_archive_rows(rows)), units
    ).collect()
    assert {row.location: row.drift_per_day for row in drift_rows if row.drifting} == {
        f"{size}/0": pytest.approx(0.05, abs=0.004) for size in city_sizes[1:]
    }
    assert {row.location for row in drift_rows if row.drifting is None} == {
        "2/0",
        "2/1",
    }
