"""Arrival delays and value revisions of archived readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, when

from plumeline.functions.numbers import is_finite
from plumeline.functions.times import HOUR, seconds_between
from plumeline.operators.frames import first_per_key
from plumeline.operators.joins import materialise_lookup
from plumeline.operators.ordered import collapse_runs
from plumeline.operators.quantiles import exact_quantiles, histogram
from plumeline.operators.readings import (
    ARRIVAL_ORDER,
    READING_KEY,
    filter_keyed_readings,
)
from plumeline.workspace import checkpoint_df


def reading_revisions(measurements: DataFrame) -> DataFrame:
    """Return revision statistics for readings delivered with multiple distinct finite values."""
    deliveries = filter_keyed_readings(
        measurements.filter(is_finite(col("value")))
    ).select(*READING_KEY, "value", struct(*ARRIVAL_ORDER).alias("arrival"))
    # Revisions are rare, so find the revised keys first and sort only their rows.
    readings = deliveries.groupBy(*READING_KEY).agg(
        (F.min("value") < F.max("value")).alias("revised")
    )
    revised_keys = materialise_lookup(readings.filter("revised").drop("revised"))
    history = checkpoint_df(
        deliveries.join(revised_keys, list(READING_KEY), "left_semi")
    )
    return (
        collapse_runs(history, READING_KEY, "arrival", same=["value"])
        .groupBy("location", "parameter", "ts")
        .agg(
            F.sum("length").alias("deliveries"),
            (count("*") - 1).alias("changes"),
            min_by("value", "first").alias("first_value"),
            max_by("value", "first").alias("last_value"),
            F.max("first.received_at").alias("last_changed_at"),
        )
    )


def arrival_delays(measurements: DataFrame, lookback: timedelta = HOUR) -> DataFrame:
    """Compute exact per-country percentiles of the seconds from event time to first arrival.

    `beyond_lookback` counts the readings that arrived too late for a run with the given `lookback`.
    """
    deliveries = filter_keyed_readings(measurements).select(
        *READING_KEY, *ARRIVAL_ORDER, "country"
    )
    first_arrivals = first_per_key(deliveries, READING_KEY, ARRIVAL_ORDER)
    delays = histogram(
        first_arrivals, ["country"], seconds_between("ts", "received_at")
    )
    late_count = when(col("value") > lookback.total_seconds(), col("weight")).otherwise(
        0
    )
    return exact_quantiles(
        delays,
        ["country"],
        {
            "p50_seconds": 0.5,
            "p95_seconds": 0.95,
            "p99_seconds": 0.99,
            "max_seconds": 1.0,
        },
        beyond_lookback=F.sum(late_count),
    ).withColumnRenamed("rows_total", "readings")
