"""Entry points that compute air quality statistics from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumeline.plans.air import limits, means, trends
from plumeline.sources.tables import read_archive, read_table


def hourly_pollutant_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly means per location, with one column per pollutant."""
    return means.hourly_pollutants(*read_archive(spark, data_dir))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to an hourly grid, interpolating short gaps."""
    return means.hourly_grid(read_table(spark, data_dir, "measurements"))


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series by local calendar day."""
    return means.local_day_summary(read_table(spark, data_dir, "measurements"))


def daily_cycle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekday and weekend means per country, pollutant and local hour."""
    return means.daily_cycle_profile(*read_archive(spark, data_dir))


def most_polluted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most polluted cities per pollutant and day."""
    return means.most_polluted_cities(*read_archive(spark, data_dir))


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each pollutant to city, country and world level."""
    return means.area_rollup(*read_archive(spark, data_dir))


def ozone_daily_max_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily maximum of the eight-hour ozone mean."""
    return limits.ozone_daily_max_8h(*read_archive(spark, data_dir))


def limit_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each series against its daily limit."""
    return limits.limit_compliance(*read_archive(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more hours above the hourly limit."""
    return limits.pollution_episodes(*read_archive(spark, data_dir))


def daily_pollution_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily pollution index for each location."""
    bands = read_table(spark, data_dir, "index_bands")
    return limits.daily_pollution_index(*read_archive(spark, data_dir), bands)


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear trend of each series."""
    return trends.series_trend(read_table(spark, data_dir, "measurements"))


def pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise pollutant correlations for each location."""
    return trends.pollutant_correlation(*read_archive(spark, data_dir))
