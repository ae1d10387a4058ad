"""Limit compliance and pollution index calculations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lead,
    percentile,
    row_number,
    sequence,
    struct,
    when,
)

from plumeline.functions.times import epoch_hour_to_date, hour_start, utc_day
from plumeline.operators.joins import prepare_lookup
from plumeline.operators.readings import (
    COMPLETE_DAY_HOURS,
    SERIES_KEY,
    concentrations,
    hourly_means,
    series_readings,
    join_unit_attributes,
)


def ozone_daily_max_8h(measurements: DataFrame, units: DataFrame) -> DataFrame:
    """Compute the daily maximum of the rolling eight-hour ozone mean for each location.

    A window ends at every clock hour, even one without data, and needs six hours of data to be valid.
    """
    ozone = concentrations(measurements, units, parameter="o3")
    hour = col("hour")
    # Partition by location first, to avoid a shuffle after exploding each hour into eight windows.
    windows = (
        hourly_means(ozone, ["location"], "concentration")
        .repartition("location")
        .withColumn("last_hour", explode(sequence(hour, hour + 7)))
        .groupBy("location", "last_hour")
        .agg(count("*").alias("hours"), avg("mean").alias("mean"))
    )
    return (
        windows.filter(col("hours") >= 6)
        .groupBy("location", epoch_hour_to_date(col("last_hour")).alias("reading_day"))
        .agg(
            count("*").cast("int").alias("valid_windows"), F.max("mean").alias("max_8h")
        )
    )


def limit_compliance(measurements: DataFrame, units: DataFrame) -> DataFrame:
    """Summarise exceedances for each series with a daily limit, using complete days only."""
    daily_means = (
        hourly_means(series_readings(measurements), SERIES_KEY, "value")
        .groupBy(*SERIES_KEY, epoch_hour_to_date(col("hour")).alias("day"))
        .agg(count("*").alias("hours"), avg("mean").alias("mean"))
        .filter(col("hours") >= COMPLETE_DAY_HOURS)
    )
    days_with_limit = join_unit_attributes(daily_means, units, "daily_limit").filter(
        col("daily_limit").isNotNull()
    )
    exceeds_limit = col("mean") > col("daily_limit")
    return days_with_limit.groupBy(*SERIES_KEY).agg(
        count("*").alias("valid_days"),
        count_if(exceeds_limit).alias("exceedance_days"),
        F.min(when(exceeds_limit, col("day"))).alias("first_exceedance"),
        avg("mean").alias("period_mean"),
        # A series has one value per day here, so the in-memory percentile is safe.
        percentile("mean", 0.98).alias("p98"),
    )


def pollution_episodes(
    measurements: DataFrame, units: DataFrame, min_hours: int = 3
) -> DataFrame:
    """Find episodes where a series' hourly mean exceeds its limit for at least `min_hours` in a row."""
    hourly = hourly_means(series_readings(measurements), SERIES_KEY, "value")
    exceedances = join_unit_attributes(hourly, units, "hourly_limit").filter(
        "mean > hourly_limit"
    )
    # Gaps and islands: the hour minus its row number is constant across consecutive hours.
    episode_id = col("hour") - row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy("hour")
    )
    return (
        exceedances.withColumn("stretch", episode_id)
        .groupBy(*SERIES_KEY, "stretch")
        .agg(
            hour_start(F.min("hour")).alias("episode_start"),
            hour_start(F.max("hour") + 1).alias("episode_end"),
            count("*").cast("int").alias("hours"),
            F.max("mean").alias("peak_value"),
            avg("mean").alias("mean_value"),
        )
        .filter(col("hours") >= min_hours)
        .drop("stretch")
    )


def daily_pollution_index(
    measurements: DataFrame, units: DataFrame, bands: DataFrame
) -> DataFrame:
    """Return the highest sub-index per location and day, with its pollutant and category."""
    next_lower_bound = lead("conc_low").over(
        Window.partitionBy("parameter").orderBy("conc_low")
    )
    mean = col("mean")
    lower_bound = col("conc_low")
    upper_bound = col("conc_high")
    sub_index = col("index_low") + col("index_slope") * (mean - lower_bound)
    dominant = F.min(struct((-sub_index).alias("negated"), "parameter", "category"))
    return (
        concentrations(measurements, units)
        .groupBy("location", "parameter", utc_day("ts").alias("reading_day"))
        .agg(avg("concentration").alias("mean"))
        .join(
            prepare_lookup(bands.withColumn("conc_high", next_lower_bound)), "parameter"
        )
        .filter((mean >= lower_bound) & (upper_bound.isNull() | (mean < upper_bound)))
        .groupBy("location", "reading_day")
        .agg(
            (-dominant["negated"]).alias("index_value"),
            dominant["parameter"].alias("dominant"),
            dominant["category"].alias("category"),
            count("*").cast("int").alias("pollutants"),
        )
    )
