"""Tests for timestamp, numeric and geospatial column expressions."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from plumeline.functions import geo, numbers, times
from tests.samples import make_df


def apply_column_function(spark, function, data_type, inputs) -> dict:
    df = make_df(spark, f"x {data_type}", [(x,) for x in inputs])
    return dict(
        zip(inputs, df.select(function(col("x"))).toArrow().column(0).to_pylist())
    )


def test_parses_only_valid_iso_timestamps_with_timezone(spark):
    noon = datetime(2024, 1, 30, 12, tzinfo=UTC)
    expected = {
        "2024-01-30T12:00:00Z": noon,
        "2024-01-30T12:00:00.000Z": noon,
        "2024-01-30T17:30:00+05:30": noon,
        "2024-01-30T00:30:00-11:30": noon,
        "2024-01-30T12:00:00.123456789Z": noon + timedelta(microseconds=123456),
        "2024-01-30T12:00:00": None,
        "2024-01-30 12:00:00Z": None,
        "2024-01-30T12:00Z": None,
        "2024-01-30T12:00:00+0530": None,
        "2024-01-30T12:00:00.Z": None,
        "2024-01-30T12:00:00Z\n": None,
        " 2024-01-30T12:00:00Z": None,
        "2024-02-30T12:00:00Z": None,
        "2024-01-30T24:00:00Z": None,
        "2024-01-30T12:00:00+05:61": None,
        "now": None,
        "": None,
        None: None,
    }
    assert (
        apply_column_function(spark, times.instant, "string", list(expected))
        == expected
    )


def test_window_cutoff_is_unaffected_by_session_timezone_dst(spark):
    expected = {
        datetime(2024, 1, 31, 0, 0, 0, 900_000, tzinfo=UTC): "2024-01-30T23:00:00",
        datetime(2024, 3, 10, 3, 30, tzinfo=UTC): "2024-03-10T02:30:00",
        datetime(2024, 3, 10, 6, 0, tzinfo=UTC): "2024-03-10T05:00:00",
        datetime(1970, 1, 1, 0, 0, 0, 500_000, tzinfo=UTC): "1969-12-31T23:00:00",
    }

    def format_cutoff(as_of):
        return times.format_utc(times.window_cutoff(as_of, times.HOUR))

    assert (
        apply_column_function(spark, format_cutoff, "timestamp", list(expected))
        == expected
    )


def test_utc_day_uses_utc_date_boundaries(spark):
    expected = {
        datetime(2024, 1, 31, tzinfo=UTC): date(2024, 1, 31),
        datetime(2024, 1, 30, 23, 59, 59, 999_999, tzinfo=UTC): date(2024, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC): date(1969, 12, 31),
    }
    assert (
        apply_column_function(spark, times.utc_day, "timestamp", list(expected))
        == expected
    )


def test_parses_numeric_strings_only_in_decimal_notation(spark):
    valid_cases = {
        "2.5": 2.5,
        "-999": -999.0,
        " 1e3 ": 1000.0,
        ".5": 0.5,
        "-Infinity": -math.inf,
    }
    invalid_cases = dict.fromkeys(
        ["n/a", "<2.0", "12,5", "1d", "0x1p3", "inf", "nan", "", None]
    )
    expected = {**valid_cases, **invalid_cases}
    assert (
        apply_column_function(spark, numbers.spelled_number, "string", list(expected))
        == expected
    )


def test_usable_values_are_finite_and_non_negative(spark):
    expected = {
        0.0: True,
        5.0: True,
        -0.1: False,
        math.inf: False,
        math.nan: False,
        None: None,
    }
    assert (
        apply_column_function(spark, numbers.is_usable, "double", list(expected))
        == expected
    )


def test_distance_handles_antimeridian_and_poles(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (89.5, 0.0, 89.5, 180.0),
        (30.0, 10.0, -30.0, -170.0),
    ]
    schema = ", ".join(
        f"{name} double"
        for name in (*geo.POSITION_COLUMNS, *geo.NEIGHBOUR_POSITION_COLUMNS)
    )
    distances = [
        row[0]
        for row in make_df(spark, schema, pairs).select(geo.distance_km()).collect()
    ]
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    assert distances == pytest.approx(
        [km_per_degree, km_per_degree, 180 * km_per_degree]
    )
