"""Grid cell aggregations. Each reading is assigned to a cell by its own row's coordinates."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    pmod,
    struct,
    unix_date,
)

from plumeline.functions.geo import POSITION_COLUMNS, has_valid_coordinates
from plumeline.functions.times import utc_day
from plumeline.operators.components import with_component
from plumeline.operators.readings import (
    concentrations,
    series_readings,
    join_unit_attributes,
)
from plumeline.workspace import checkpoint_df

CELLS_PER_DEGREE = 8

_GRID_COLUMNS = 360 * CELLS_PER_DEGREE
# Padded to fit every row and its two neighbours, so node ids never collide across days.
_GRID_ROWS = 180 * CELLS_PER_DEGREE + 3


def cell_daily_means(
    measurements: DataFrame, units: DataFrame, zooms: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Compute daily means per pollutant and grid cell, at `zooms` times the base cell width."""
    # Coarser cells are unions of base cells, so pre-aggregate once before exploding by zoom.
    base_cells = (
        concentrations(measurements, units, *POSITION_COLUMNS)
        .filter(has_valid_coordinates())
        .groupBy(
            floor(col("latitude") * CELLS_PER_DEGREE).alias("row"),
            floor(col("longitude") * CELLS_PER_DEGREE).alias("column"),
            "parameter",
            utc_day("ts").alias("reading_day"),
            "location",
        )
        .agg(count("*").alias("count"), F.sum("concentration").alias("total"))
    )
    zoom = col("zoom")
    return (
        base_cells.withColumn("zoom", explode(lit(list(zooms))))
        .groupBy(
            (zoom / CELLS_PER_DEGREE).alias("cell_degrees"),
            floor(col("row") / zoom).cast("int").alias("cell_row"),
            floor(col("column") / zoom).cast("int").alias("cell_col"),
            "parameter",
            "reading_day",
        )
        .agg(
            F.sum("count").alias("readings"),
            count_distinct("location").alias("locations"),
            (F.sum("total") / F.sum("count")).alias("mean_concentration"),
        )
    )


def regional_events(
    measurements: DataFrame, units: DataFrame, parameter: str = "pm25"
) -> DataFrame:
    """Find smog events: connected components of cell-days with readings above the hourly limit.

    An event is identified by its minimum (day, row, column). Grid columns wrap around the globe.
    """
    readings = series_readings(
        measurements.filter(col("parameter") == parameter), *POSITION_COLUMNS
    )
    exceedances = checkpoint_df(
        join_unit_attributes(readings, units, "hourly_limit")
        .filter((col("value") > col("hourly_limit")) & has_valid_coordinates())
        .groupBy(
            utc_day("ts").alias("day"),
            floor(col("latitude") * CELLS_PER_DEGREE).alias("row"),
            pmod(floor(col("longitude") * CELLS_PER_DEGREE), _GRID_COLUMNS).alias(
                "column"
            ),
        )
        .agg(count("*").alias("high_readings"))
        .withColumn("node", _cell_day_node_id())
    )
    # Edges are undirected, so only 13 of the 26 neighbours in space and time need checking.
    offsets = [
        offset
        for offset in itertools.product((-1, 0, 1), repeat=3)
        if offset > (0, 0, 0)
    ]
    neighbours = explode(array(*(_cell_day_node_id(*offset) for offset in offsets)))
    edges = exceedances.select(col("node").alias("a"), neighbours.alias("b")).join(
        exceedances.select(col("node").alias("b")), "b", "left_semi"
    )
    first_cell = F.min(struct("day", "row", "column"))
    return (
        with_component(exceedances, edges)
        .groupBy("component")
        .agg(
            first_cell["day"].alias("first_day"),
            first_cell["row"].cast("int").alias("cell_row"),
            first_cell["column"].cast("int").alias("cell_col"),
            F.max("day").alias("last_day"),
            count("*").alias("cell_days"),
            F.sum("high_readings").alias("high_readings"),
        )
        .drop("component")
    )


def _cell_day_node_id(
    day_offset: int = 0, row_offset: int = 0, column_offset: int = 0
) -> Column:
    """Return the node id of the cell-day at the given offsets from the current one."""
    day = unix_date("day").cast("long") + day_offset
    column = pmod(col("column") + column_offset, _GRID_COLUMNS)
    return (day * _GRID_ROWS + col("row") + row_offset) * _GRID_COLUMNS + column
