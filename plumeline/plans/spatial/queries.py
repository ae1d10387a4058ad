"""Entry points that run the spatial jobs on the measurements and places in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumeline.plans.spatial import grid, kriging, neighbours
from plumeline.sources.tables import read_archive, read_table, read_tables


def grid_cell_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means for grid cells of 0.125, 1 and 8 degrees."""
    return grid.cell_daily_means(*read_archive(spark, data_dir))


def regional_pollution_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pm25 smog events by clustering exceedances in space and time."""
    return grid.regional_events(*read_archive(spark, data_dir))


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest locations to each place."""
    return neighbours.nearest_locations(
        *read_tables(spark, data_dir, "places", "measurements")
    )


def place_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each place's pm25 level and exposure."""
    places = read_table(spark, data_dir, "places")
    return neighbours.place_exposure(places, *read_archive(spark, data_dir))


def neighbour_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's daily pm25 mean with the median of its neighbours."""
    return neighbours.neighbour_deviation(*read_archive(spark, data_dir))


def colocated_location_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group location names that refer to the same site."""
    return neighbours.colocated_groups(read_table(spark, data_dir, "measurements"))


def kriged_concentration_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily concentrations per place and pollutant, with a 90% prediction interval."""
    levels = kriging.station_levels(*read_archive(spark, data_dir))
    places = read_table(spark, data_dir, "places")
    return kriging.krige(places, levels, kriging.fit_variograms(levels))
