"""Queries that fit models to the measurements in a data directory."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from plumeline.plans.models import apportionment, bias, clusters, forecasts
from plumeline.sources.tables import read_archive

_logger = logging.getLogger(__name__)


def next_hour_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 1, 27, tzinfo=UTC),
) -> DataFrame:
    """Forecast pm25 one hour ahead from `cutoff` onward and log the mean absolute errors."""
    forecast = forecasts.next_hour_forecast(*read_archive(spark, data_dir), cutoff)
    _logger.info("mean absolute errors: %s", forecasts.forecast_errors(forecast))
    return forecast


def next_day_exceedance_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 26)
) -> DataFrame:
    """Predict each series' probability of exceeding its daily limit from `cutoff` onward."""
    return forecasts.exceedance_risk(*read_archive(spark, data_dir), cutoff)


def pm25_from_other_pollutants(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 1, 27, tzinfo=UTC),
) -> DataFrame:
    """Estimate pm25 for hours with pm10 data from `cutoff` onward."""
    return forecasts.pm25_from_other_pollutants(*read_archive(spark, data_dir), cutoff)


def location_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's bias relative to its city."""
    return bias.location_biases(*read_archive(spark, data_dir))


def location_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into four clusters by their daily pm25 cycle."""
    return clusters.cluster_profiles(
        clusters.daily_profiles(*read_archive(spark, data_dir))
    )


def source_factor_apportionment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's pollution sources and their hourly strengths."""
    return apportionment.apportion_sources(
        apportionment.city_pollutant_means(*read_archive(spark, data_dir))
    )
