"""Batch queries that run directly on a topic's JSON messages."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, map_values, when

from plumeline.functions.numbers import is_finite, lenient_number, parse_quoted_number
from plumeline.functions.times import HOUR
from plumeline.operators.messages import decode_messages, parse_payloads
from plumeline.operators.records import (
    cast_numeric_fields,
    geo_filter,
    has_invalid_number,
    trailing_window_filter,
)
from plumeline.schemas import OFFSET_COLUMNS, RECORD_FIELDS


def recent_geolocated(
    messages: DataFrame, as_of: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Decode typed messages and keep geolocated measurements since `as_of` minus `lookback`."""
    return geo_filter(
        trailing_window_filter(decode_messages(messages), as_of, lookback)
    )


def repair_quoted_numbers(messages: DataFrame) -> DataFrame:
    """Recover messages that the typed decoder cannot fully parse only because a number is quoted.

    `repaired` records where quoted numbers were found: `value`, `coordinates` or `both`.
    """
    has_quoted_value = _is_quoted_finite(col("value"))
    has_quoted_coordinates = exists(map_values("coordinates"), _is_quoted_finite)
    repair_type = (
        when(has_quoted_value & has_quoted_coordinates, "both")
        .when(has_quoted_value, "value")
        .when(has_quoted_coordinates, "coordinates")
    )
    repairable = (
        parse_payloads(messages, keep=OFFSET_COLUMNS)
        .withColumn("repaired", repair_type)
        .filter(col("repaired").isNotNull() & ~has_invalid_number(lenient_number))
    )
    typed_records = cast_numeric_fields(repairable, missing_value=None)
    return typed_records.select(*OFFSET_COLUMNS, *RECORD_FIELDS, "repaired")


def _is_quoted_finite(token: Column) -> Column:
    return is_finite(parse_quoted_number(token))
