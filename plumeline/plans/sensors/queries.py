"""Location catalog and sensor health queries over a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from plumeline.plans.sensors import faults, register
from plumeline.sources.tables import read_archive, read_table
from plumeline.sources.versioned import VersionedTable
from plumeline.workspace import scratch_folder


def location_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location catalog to a table and read it back."""
    catalog = VersionedTable(spark, scratch_folder(spark, "catalog"))
    catalog.replace(
        register.location_catalog(read_table(spark, data_dir, "measurements"))
    )
    return catalog.read()


def location_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's position history with validity intervals."""
    return register.position_history(read_table(spark, data_dir, "measurements"))


def reporting_outages(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 1, 28, tzinfo=UTC),
) -> DataFrame:
    """Return reporting gaps longer than three hours."""
    return faults.reporting_outages(read_table(spark, data_dir, "measurements"), as_of)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods in which a sensor reported the same value for six hours or more."""
    return faults.stuck_runs(read_table(spark, data_dir, "measurements"))


def spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are outliers relative to their series' median."""
    return faults.spike_outliers(read_table(spark, data_dir, "measurements"))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's drift rate relative to its peers in the same city."""
    return faults.sensor_drift(*read_archive(spark, data_dir))
