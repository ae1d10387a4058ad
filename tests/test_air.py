"""Test air quality statistics on small synthetic datasets with hand-computed expected values."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from plumeline.plans.air import limits, means, trends
from tests.samples import BANDS, as_archive_rows, make_df, record


@pytest.fixture
def archive(spark):
    return lambda records: make_df(spark, "measurements", as_archive_rows(records))


def test_excludes_reading_when_latest_revision_is_invalid(archive, units):
    rows = [record(0, value=10.0), record(0.5, value=30.0), record(0.5, value=-999.0)]
    hourly_df = means.hourly_pollutants(archive(rows), units)
    assert hourly_df.select("pm25", "pm10", "readings").collect() == [(10.0, None, 1)]


def test_cities_with_equal_means_rank_by_name(archive, units):
    rows = [record(0, value=0.15, city="First")]
    values = [0.1, 0.2]
    rows += [
        record(hour, value=x, city="Second", location="B")
        for hour, x in enumerate(values)
    ]
    ranked_df = means.most_polluted_cities(archive(rows), units).select(
        "city_rank", "city"
    )
    assert sorted(ranked_df.collect()) == [(1, "First"), (2, "Second")]


def test_interpolates_three_hour_gaps_and_marks_longer_gaps_missing(archive):
    rows = [record(0, value=10.0), record(4, value=50.0), record(9, value=0.0)]
    grid = means.hourly_grid(archive(rows)).orderBy("hour_start").collect()
    assert [row.value for row in grid] == [
        10,
        20,
        30,
        40,
        50,
        None,
        None,
        None,
        None,
        0,
    ]
    assert "".join(row.origin[0] for row in grid) == "oiiiommmmo"


def test_very_long_gap_does_not_cause_partition_skew(archive):
    grid_df = means.hourly_grid(archive([record(-3_000_000), record(0)]))
    partition_sizes = [
        row["count"] for row in grid_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3_000_001
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)


def test_ozone_windows_extend_past_midnight_and_last_reading(archive, units):
    rows = [
        record(hour, parameter="o3", unit="ppb", value=float(hour))
        for hour in range(18, 24)
    ]
    assert sorted(limits.ozone_daily_max_8h(archive(rows), units).collect()) == [
        ("A", date(2024, 1, 24), 1, 41.0),
        ("A", date(2024, 1, 25), 2, 41.0),
    ]


def test_episodes_split_on_missing_hour_but_not_at_midnight(archive, units):
    rows = [record(hour, value=60.0) for hour in (19, 20, 22, 23, 24)]
    assert [
        row.hours for row in limits.pollution_episodes(archive(rows), units).collect()
    ] == [3]


def test_index_band_lower_bound_is_inclusive(spark, archive, units):
    rows = [
        record(value=25.003),
        record(parameter="pm10"),
        record(parameter="o3", value=1.0),
    ]
    index_df = limits.daily_pollution_index(
        archive(rows), units, make_df(spark, "index_bands", BANDS)
    )
    assert index_df.collect() == [("A", date(2024, 1, 24), 50.0, "pm25", "hazy", 2)]


def test_constant_series_has_zero_slope_and_null_correlation(archive, units):
    # Averaging one, two or three copies of 0.1 does not always give the same floating-point value.
    rows = [
        record(hour + n / 4, value=0.1)
        for hour in range(48)
        for n in range(1 + hour % 3)
    ]
    rows += [record(hour, parameter="pm10", value=hour / 2) for hour in range(48)]
    trends_df = trends.series_trend(archive(rows)).select(
        "parameter", "slope_per_day", "r_squared"
    )
    assert sorted(trends_df.collect()) == [
        pytest.approx(("pm10", 12, 1)),
        ("pm25", 0, None),
    ]
    correlations = trends.pollutant_correlation(archive(rows), units).collect()
    assert correlations == [("A", "pm10", "pm25", 48, None)]
