"""Convert archived rows and messages to *readings*, keyed by location, parameter and timestamp.

The archive and the topics contain duplicate readings, sometimes with a revised value. Archive rows
are deduplicated by keeping the latest arrival, even if its value is unusable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from plumeline.functions.geo import POSITION_COLUMNS, has_valid_coordinates
from plumeline.functions.numbers import parse_unquoted_number, is_usable
from plumeline.functions.times import (
    epoch_hour,
    instant,
    extract_local_date,
    extract_local_hour,
)
from plumeline.operators.frames import last_per_key, with_once
from plumeline.operators.joins import prepare_lookup
from plumeline.operators.messages import parse_payloads
from plumeline.operators.records import measured_at, flatten_maps

# The timestamp comes first because it is a far more selective sort prefix than the location name.
READING_KEY = ("ts", "location", "parameter")
SERIES_KEY = ("location", "parameter", "unit")

# Sort keys for archive arrival order and message send order.
ARRIVAL_ORDER = ("received_at", "row_id")
SEND_ORDER = ("sent_at", "partition_id", "msg_offset")

POLLUTANTS = ("pm25", "pm10", "no2", "o3", "so2", "co", "bc")
# A daily mean is valid if at least 75% of the day's hours have readings.
COMPLETE_DAY_HOURS = 18


def with_event_time(records: DataFrame) -> DataFrame:
    """Add the event time `ts`, parsed from `date.utc`, or null if it cannot be parsed."""
    return with_once(records, "ts", measured_at())


def has_reading_key() -> Column:
    """Return whether a record has a non-null location, parameter and timestamp."""
    return (
        col("location").isNotNull()
        & col("parameter").isNotNull()
        & col("ts").isNotNull()
    )


def filter_keyed_readings(records: DataFrame) -> DataFrame:
    """Add `ts` and keep the records with a complete reading key, without deduplicating."""
    return with_event_time(records).filter(has_reading_key())


def latest_readings(measurements: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per reading key, with its arrival, `unit`, `value` and `columns`."""
    output_columns = [*READING_KEY, *ARRIVAL_ORDER, "unit", "value", *columns]
    return last_per_key(
        flatten_maps(filter_keyed_readings(measurements)).select(*output_columns),
        READING_KEY,
        ARRIVAL_ORDER,
    )


def is_series_reading() -> Column:
    """Return whether a reading has the unit and usable value required to belong to a series."""
    return col("unit").isNotNull() & is_usable(col("value"))


def has_valid_city() -> Column:
    """Return whether a reading has a country and a city, excluding `N/A` and empty placeholders."""
    return col("country").isNotNull() & ~col("city").isin("", "N/A")


def series_readings(measurements: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated readings that have a unit and a usable value."""
    return (
        latest_readings(measurements, *columns)
        .filter(is_series_reading())
        .drop(*ARRIVAL_ORDER)
    )


def join_unit_attributes(
    df: DataFrame, units: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Join `attributes` from the unit lookup table on `parameter` and `unit`."""
    return df.join(
        prepare_lookup(units.select("parameter", "unit", *attributes)),
        ["parameter", "unit"],
        how,
    )


def with_concentration(df: DataFrame, units: DataFrame) -> DataFrame:
    """Replace `value` and `unit` with `concentration` in micrograms per cubic metre.

    Rows with no match in `units` are dropped.
    """
    return (
        join_unit_attributes(df, units, "ugm3_factor")
        .withColumn("concentration", col("value") * col("ugm3_factor"))
        .drop("value", "unit", "ugm3_factor")
    )


def concentrations(
    measurements: DataFrame,
    units: DataFrame,
    *columns: str,
    parameter: str | None = None,
) -> DataFrame:
    """Return usable readings in micrograms per cubic metre, optionally for one `parameter`."""
    if parameter is not None:
        measurements = measurements.filter(col("parameter") == parameter)
    return with_concentration(series_readings(measurements, *columns), units)


def hourly_means(
    readings: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the `mean` of `value_column` per key and UTC epoch `hour`.

    The result has at most one row per key and hour (8,760 a year), however often a sensor reports.
    Window partitions over an hourly or daily series are therefore bounded and need no splitting.
    """
    return readings.groupBy(*keys, epoch_hour("ts").alias("hour")).agg(
        avg(value_column).alias("mean")
    )


def with_local_day_and_hour(readings: DataFrame) -> DataFrame:
    """Keep rows with a parseable `date_local` and add wall-clock `local_day` and `local_hour`."""
    date_local = col("date_local")
    return readings.filter(instant(date_local).isNotNull()).withColumns(
        {
            "local_day": extract_local_date(date_local),
            "local_hour": extract_local_hour(date_local),
        }
    )


def latest_location_positions(measurements: DataFrame) -> DataFrame:
    """Return the latest valid position for each location, by arrival order."""
    geolocated = flatten_maps(measurements).filter(
        col("location").isNotNull() & has_valid_coordinates()
    )
    positions = last_per_key(
        geolocated.select("location", *ARRIVAL_ORDER, *POSITION_COLUMNS),
        ["location"],
        ARRIVAL_ORDER,
    )
    return positions.drop(*ARRIVAL_ORDER)


def parse_valid_messages(
    messages: DataFrame, fields: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Parse messages, keeping those with a reading key, a unit and an unquoted, non-negative value.

    `fields` lists extra record fields to parse, and `keep` lists message columns to pass through.
    """
    parsed = parse_payloads(messages, (*SERIES_KEY, "date", "value", *fields), keep)
    readings = with_once(
        filter_keyed_readings(parsed), "value", parse_unquoted_number(col("value"))
    )
    # Normalise -0.0 to 0.0: streaming state compares bytes and would treat them as distinct.
    value = F.abs("value").alias("value")
    return readings.filter(is_series_reading()).select(
        *keep, *SERIES_KEY, "ts", value, *fields
    )
