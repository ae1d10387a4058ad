"""JSON parsing, type casting and filtering of measurement records.

All transformations are row-level and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    format_string,
    lit,
    map_values,
    transform_values,
    when,
)

from plumeline.functions.json_text import (
    unwrap_json_object,
    has_type_mismatch,
    variant_to_json,
    parse_wrapped_json,
)
from plumeline.functions.numbers import is_unquoted_number, lenient_number
from plumeline.functions.times import HOUR, instant, window_cutoff
from plumeline.operators.frames import with_once
from plumeline.schemas import RECORD_FIELDS

NumberReader = Callable[[Column], Column]

# Numeric fields are parsed as variants to preserve whether a number was quoted.
_FIELD_PARSE_TYPES = {
    "date": "map<string,string>",
    "coordinates": "map<string,variant>",
    "value": "variant",
    "attribution": "array<variant>",
}


def parse_records(
    df: DataFrame,
    column: str,
    fields: Sequence[str] = RECORD_FIELDS,
    value_as_text: bool = False,
) -> DataFrame:
    """Parse the JSON text in `column` once and add the requested `fields` as columns.

    `value` and the entries of `coordinates` are returned as JSON tokens, so each caller can apply
    its own numeric validation. With `value_as_text`, `value` is unquoted instead. Also adds the
    flags `is_object` and `misshapen` (an object whose `date` or `coordinates` is not an object).
    """
    types = (
        {**_FIELD_PARSE_TYPES, "value": "string"}
        if value_as_text
        else _FIELD_PARSE_TYPES
    )
    schema = ",".join(f"{name}:{types.get(name, 'string')}" for name in fields)
    wrapper = col("_frame")
    record = col("_record")
    columns = {name: record[name] for name in fields}
    if "value" in fields and not value_as_text:
        columns["value"] = variant_to_json(record["value"])
    if "coordinates" in fields:
        columns["coordinates"] = transform_values(
            record["coordinates"], lambda _, entry: variant_to_json(entry)
        )
    columns["is_object"] = record.isNotNull()
    columns["misshapen"] = record.isNotNull() & has_type_mismatch(wrapper)
    return (
        with_once(df, "_frame", parse_wrapped_json(col(column), f"struct<{schema}>"))
        .withColumn("_record", unwrap_json_object(wrapper))
        .withColumns(columns)
        .drop("_frame", "_record")
    )


def read_coordinates(parse_number: NumberReader) -> Column:
    """Convert `coordinates` to a map of numbers, or return null if any entry fails to parse."""
    coordinates = transform_values("coordinates", lambda _, token: parse_number(token))
    return when(~_has_invalid_coordinate(parse_number), coordinates)


def has_invalid_number(parse_number: NumberReader) -> Column:
    """Return whether a record has a non-null value or coordinate that fails to parse. Never null."""
    return _is_invalid_number(col("value"), parse_number) | _has_invalid_coordinate(
        parse_number
    )


def cast_numeric_fields(
    parsed: DataFrame, missing_value: float | None = 0.0
) -> DataFrame:
    """Cast parsed values and coordinates to numbers, including quoted ones.

    A null or absent value defaults to `missing_value`.
    """
    value = col("value")
    default = lit(missing_value).cast("double")
    return parsed.withColumns(
        {
            "value": when(value.isNull(), default).otherwise(lenient_number(value)),
            "coordinates": transform_values(
                "coordinates", lambda _, x: lenient_number(x)
            ),
        }
    )


def measurement_conform(
    records: DataFrame, column: str = "record", missing_value: float | None = 0.0
) -> DataFrame:
    """Replace the JSON text in `column` with the eight typed fields, dropping unknown keys.

    `rejected` flags records that do not conform to the schema; their fields are all null.
    `value_defaulted` flags those filled with `missing_value`; pass None to leave missing values null.
    """
    parsed = parse_records(records, column).withColumns(
        {
            "rejected": (
                ~col("is_object")
                | col("misshapen")
                | has_invalid_number(lenient_number)
            ),
            "value_defaulted": col("value").isNull() & lit(missing_value is not None),
        }
    )
    return cast_numeric_fields(parsed, missing_value).select(
        *(name for name in records.columns if name != column),
        *(
            when(~col("rejected"), col(name)).alias(name)
            for name in (*RECORD_FIELDS, "value_defaulted")
        ),
        "rejected",
    )


def is_geolocated() -> Column:
    """Return whether a record has both coordinates. Their range is not checked."""
    coordinates = col("coordinates")
    return coordinates["latitude"].isNotNull() & coordinates["longitude"].isNotNull()


def measured_at() -> Column:
    """Return a record's `date.utc` as a timestamp, or null if it cannot be parsed."""
    return instant(col("date")["utc"])


def in_trailing_window(as_of: datetime | Column, lookback: timedelta = HOUR) -> Column:
    """Return whether a record was measured at or after the window cutoff, with no upper bound."""
    return measured_at() >= window_cutoff(as_of, lookback)


def geo_filter(records: DataFrame) -> DataFrame:
    """Keep the records that have both coordinates."""
    return records.filter(is_geolocated())


def trailing_window_filter(
    records: DataFrame, as_of: datetime | Column, lookback: timedelta = HOUR
) -> DataFrame:
    """Keep the records measured since `as_of` minus `lookback`, dropping invalid timestamps."""
    return records.filter(in_trailing_window(as_of, lookback))


def flatten_maps(records: DataFrame) -> DataFrame:
    """Flatten the `date` and `coordinates` maps into scalar columns, preserving column order."""
    map_fields = {
        "date": {"date_utc": "utc", "date_local": "local"},
        "coordinates": {"latitude": "latitude", "longitude": "longitude"},
    }
    columns = []
    for name in records.columns:
        if name in map_fields:
            columns += [
                col(name)[key].alias(alias) for alias, key in map_fields[name].items()
            ]
        else:
            columns.append(col(name))
    return records.select(*columns)


def measurement_label(records: DataFrame) -> DataFrame:
    """Add a human-readable `label`. Values have six decimal places; nulls print as `null`."""
    template = "Measurement: Param=%s, Value=%f %s at %s, %s, %s."
    fields = ("parameter", "value", "unit", "location", "city", "country")
    return records.withColumn("label", format_string(template, *fields))


def _is_invalid_number(token: Column, parse_number: NumberReader) -> Column:
    return token.isNotNull() & ~is_unquoted_number(token) & parse_number(token).isNull()


def _has_invalid_coordinate(parse_number: NumberReader) -> Column:
    any_invalid = exists(
        map_values("coordinates"), lambda token: _is_invalid_number(token, parse_number)
    )
    return coalesce(any_invalid, lit(False))
