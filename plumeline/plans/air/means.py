"""Mean concentrations by hour, day and area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    lead,
    lit,
    row_number,
    struct,
    weekday,
    when,
)

from plumeline.functions.times import epoch_hour, hour_start, utc_day
from plumeline.operators.frames import explode_range
from plumeline.operators.readings import (
    COMPLETE_DAY_HOURS,
    POLLUTANTS,
    SERIES_KEY,
    concentrations,
    hourly_means,
    has_valid_city,
    series_readings,
    with_local_day_and_hour,
)

_SATURDAY = 5


def hourly_pollutants(measurements: DataFrame, units: DataFrame) -> DataFrame:
    """Pivot mean concentrations to one row per location and hour, with a column per pollutant."""
    return (
        concentrations(measurements, units)
        .groupBy("location", hour_start(epoch_hour("ts")).alias("hour_start"))
        .agg(
            *(
                avg(when(col("parameter") == name, col("concentration"))).alias(name)
                for name in POLLUTANTS
            ),
            count("*").alias("readings"),
        )
    )


def hourly_grid(measurements: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Resample each series to one row per hour between its first and last reading.

    `origin` is `observed`, `interpolated` (linearly, in gaps of up to `max_gap_hours`) or
    `missing` (in longer gaps). A single bad date can create a gap of centuries, so the generated
    rows are distributed across tasks to avoid skew.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    step = col("step")
    span = col("span")
    mean = col("mean")
    observed = hourly_means(
        series_readings(measurements), SERIES_KEY, "value"
    ).withColumns(
        {
            "span": coalesce(lead("hour").over(series_window) - col("hour"), lit(1)),
            "rise": lead(mean).over(series_window) - mean,
        }
    )
    is_short_gap = span - 1 <= max_gap_hours
    value = when(step == 0, mean).when(is_short_gap, mean + col("rise") * step / span)
    origin = (
        when(step == 0, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    return explode_range(observed, "step", lit(0), span - 1, spread=True).select(
        *SERIES_KEY,
        hour_start(col("hour") + step).alias("hour_start"),
        value.alias("value"),
        origin.alias("origin"),
    )


def local_day_summary(measurements: DataFrame) -> DataFrame:
    """Aggregate each series by local calendar day, weighting each clock hour equally."""
    day_key = [*SERIES_KEY, "local_day"]
    peak_sort_key = struct((-col("value")).alias("negated"), "ts")
    hourly = (
        with_local_day_and_hour(series_readings(measurements, "date_local"))
        .groupBy(*day_key, "local_hour")
        .agg(
            count("*").alias("readings"),
            avg("value").alias("mean"),
            F.min("value").alias("min_value"),
            F.min(peak_sort_key).alias("peak"),
        )
    )
    return hourly.groupBy(*day_key).agg(
        F.sum("readings").alias("readings"),
        count("*").cast("int").alias("hours"),
        (count("*") >= COMPLETE_DAY_HOURS).alias("complete"),
        avg("mean").alias("mean_value"),
        F.min("min_value").alias("min_value"),
        (-F.min("peak")["negated"]).alias("max_value"),
        F.min("peak")["ts"].alias("peak_ts"),
    )


def daily_cycle_profile(measurements: DataFrame, units: DataFrame) -> DataFrame:
    """Compute weekday and weekend means per country, pollutant and local hour.

    Readings are first averaged per location and hour, so that locations that report more often
    do not bias the result.
    """
    readings = concentrations(measurements, units, "country", "date_local").dropna(
        subset="country"
    )
    is_weekend = weekday("local_day") >= _SATURDAY
    return (
        with_local_day_and_hour(readings)
        .groupBy("country", "location", "parameter", "local_day", "local_hour")
        .agg(avg("concentration").alias("mean"))
        .groupBy("country", "parameter", is_weekend.alias("weekend"), "local_hour")
        .agg(
            count("*").alias("location_hours"), avg("mean").alias("mean_concentration")
        )
    )


def most_polluted_cities(
    measurements: DataFrame, units: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` cities per pollutant and day, ranked by the mean of their location means.

    Ties are broken by country, then city.
    """
    city_means = (
        concentrations(measurements, units, "country", "city")
        .filter(has_valid_city())
        .groupBy(
            "parameter",
            utc_day("ts").alias("reading_day"),
            "country",
            "city",
            "location",
        )
        .agg(avg("concentration").alias("mean"))
        .groupBy("parameter", "reading_day", "country", "city")
        .agg(avg("mean").alias("mean_concentration"), count("*").alias("locations"))
    )
    # Floating-point error depends on summation order, so round to keep equal means tied.
    rank_window = Window.partitionBy("parameter", "reading_day").orderBy(
        F.round("mean_concentration", 10).desc(), "country", "city"
    )
    return city_means.select(
        "parameter",
        "reading_day",
        row_number().over(rank_window).alias("city_rank"),
        "country",
        "city",
        "mean_concentration",
        "locations",
    ).filter(col("city_rank") <= top_n)


def area_rollup(measurements: DataFrame, units: DataFrame) -> DataFrame:
    """Roll up each pollutant to city, country and world level, as indicated by `area_level`."""
    # Grouping sets replicate each input row per level, so pre-aggregate by location.
    location_stats = (
        concentrations(measurements, units, "country", "city")
        .groupBy("parameter", "country", "city", "location")
        .agg(
            count("*").alias("count"),
            F.sum("concentration").alias("total"),
            F.max("concentration").alias("highest"),
        )
    )
    area_key = ["parameter", "country", "city"]
    area_level = (
        when(grouping("country") == 1, "world")
        .when(grouping("city") == 1, "country")
        .otherwise("city")
    )
    totals = location_stats.groupingSets(
        [area_key, area_key[:2], area_key[:1]], *area_key
    ).agg(
        area_level.alias("area_level"),
        F.sum("count").alias("readings"),
        count_distinct("location").alias("locations"),
        (F.sum("total") / F.sum("count")).alias("mean_concentration"),
        F.max("highest").alias("max_concentration"),
    )
    return totals.select("area_level", *totals.drop("area_level").columns)
