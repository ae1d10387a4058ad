"""Row-level validation and unit normalization of measurements. Neither job shuffles the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lower, when

from plumeline.functions.geo import has_valid_coordinates
from plumeline.functions.numbers import is_usable
from plumeline.functions.times import instant
from plumeline.operators.frames import with_once
from plumeline.operators.readings import with_event_time, join_unit_attributes
from plumeline.sources.versioned import VersionedTable


def with_rejection_reasons(measurements: DataFrame, units: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of failed checks that is empty for valid rows."""
    ts = col("ts")
    latitude = col("latitude")
    longitude = col("longitude")
    failure_conditions = {
        "no_location": coalesce("location", lit("")) == "",
        "unknown_unit": col("ugm3_factor").isNull(),
        "bad_time": ts.isNull(),
        "future_time": ts > col("received_at"),
        "clock_mismatch": ts != instant(col("date")["local"]),
        "bad_value": col("value").isNull() | ~is_usable(col("value")),
        "bad_position": (latitude.isNotNull() | longitude.isNotNull())
        & ~has_valid_coordinates(),
    }
    df = join_unit_attributes(
        with_event_time(measurements), units, "ugm3_factor", how="left"
    )
    df = df.withColumns(
        {key: col("coordinates")[key] for key in ("latitude", "longitude")}
    )
    reasons = concat_ws(
        ",", *(when(cond, name) for name, cond in failure_conditions.items())
    )
    return with_once(df, "reasons", reasons).select(*measurements.columns, "reasons")


def split_by_validity(
    measurements: DataFrame,
    units: DataFrame,
    clean: VersionedTable,
    quarantine: VersionedTable,
) -> None:
    """Write valid rows unchanged to `clean`, and invalid rows with `reasons` to `quarantine`.

    The archive is scanned once for each table, which is cheaper than caching all of it.
    """
    validated = with_rejection_reasons(measurements, units)
    clean.replace(validated.filter(col("reasons") == "").drop("reasons"))
    quarantine.replace(validated.filter(col("reasons") != ""))


def normalize_units(measurements: DataFrame, units: DataFrame) -> DataFrame:
    """Add `concentration` in micrograms per cubic metre, and the conversion status as `outcome`.

    `parameter` is lowercased before the unit lookup.
    """
    factor = col("ugm3_factor")
    concentration = when(is_usable(col("value")), col("value") * factor)
    outcome = (
        when(factor.isNull(), "unknown_unit")
        .when(concentration.isNull(), "bad_value")
        .when(factor == 1, "unchanged")
        .otherwise("converted")
    )
    lowercased = measurements.withColumn("parameter", lower("parameter"))
    return join_unit_attributes(lowercased, units, "ugm3_factor", how="left").select(
        *measurements.columns,
        concentration.alias("concentration"),
        outcome.alias("outcome"),
    )
