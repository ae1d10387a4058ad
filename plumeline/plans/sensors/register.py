"""Derive a catalog of monitoring locations, since the source records do not include one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    max_by,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from plumeline.functions.geo import POSITION_COLUMNS, has_valid_coordinates
from plumeline.operators.frames import last_per_key
from plumeline.operators.ordered import collapse_runs, with_running_aggregates
from plumeline.operators.readings import ARRIVAL_ORDER, with_event_time
from plumeline.operators.records import flatten_maps


def location_catalog(measurements: DataFrame) -> DataFrame:
    """Return each location's last known country, city and position, parameters and time range."""
    position = _last_where(has_valid_coordinates(), struct(*POSITION_COLUMNS))
    return (
        _get_rows_with_location(measurements)
        .groupBy("location")
        .agg(
            *(_last_where(col(x) != "", col(x)).alias(x) for x in ("country", "city")),
            *(position[name].alias(name) for name in POSITION_COLUMNS),
            array_join(sort_array(collect_set("parameter")), ",").alias("parameters"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("row_count"),
        )
    )


def position_history(measurements: DataFrame) -> DataFrame:
    """Return each location's position history (SCD Type 2) with contiguous validity intervals.

    A mobile station has roughly one version per timestamp, so version numbering is also
    distributed across tasks.
    """
    valid_rows = _get_rows_with_location(measurements).filter(
        col("ts").isNotNull() & has_valid_coordinates()
    )
    dedup_key = ["ts", "location"]
    positions = last_per_key(
        valid_rows.select(*dedup_key, *ARRIVAL_ORDER, *POSITION_COLUMNS),
        dedup_key,
        ARRIVAL_ORDER,
    )
    intervals = collapse_runs(positions, ["location"], "ts", same=POSITION_COLUMNS)
    # In descending time order, the preceding row is the next interval, whose start is `valid_to`.
    descending_start = -unix_micros("first")
    numbered = with_running_aggregates(
        intervals,
        ["location"],
        [descending_start],
        maxima={"followed": descending_start},
    )
    return numbered.select(
        "location",
        (col("rows_total") - col("rows_before")).cast("int").alias("version"),
        *POSITION_COLUMNS,
        col("first").alias("valid_from"),
        timestamp_micros(-col("followed")).alias("valid_to"),
        col("length").alias("instants"),
    )


def _get_rows_with_location(measurements: DataFrame) -> DataFrame:
    return flatten_maps(with_event_time(measurements.dropna(subset="location")))


def _last_where(condition: Column, value: Column) -> Column:
    return max_by(value, when(condition, struct(*ARRIVAL_ORDER)))
