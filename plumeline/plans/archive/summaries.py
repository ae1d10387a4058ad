"""Compact summaries of the archive: mergeable sketches and a stratified audit sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from plumeline.functions.times import utc_day
from plumeline.operators.readings import (
    READING_KEY,
    concentrations,
    filter_keyed_readings,
)

# 2^15 registers: sketches of at most 32 KB with a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
# The rank error, relative to the group size, is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_SKETCH_COLUMNS = {"readings": READING_KEY, "locations": ("location",)}


def distinct_sketches(measurements: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches per country and arrival day."""
    readings = filter_keyed_readings(measurements).dropna(subset="country")
    return readings.groupBy(
        "country", utc_day("received_at").alias("received_day")
    ).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(xxhash64(*columns), _HLL_LG_CONFIG_K).alias(name)
            for name, columns in _SKETCH_COLUMNS.items()
        ),
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate daily and total distinct counts per country. Totals have a null `received_day`."""
    country_totals = sketches.groupBy("country").agg(
        F.sum("row_count").alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS),
    )
    return sketches.unionByName(country_totals, allowMissingColumns=True).select(
        "country",
        "received_day",
        "row_count",
        *(
            hll_sketch_estimate(name).alias(f"{name}_estimate")
            for name in _SKETCH_COLUMNS
        ),
    )


def concentration_quantiles(measurements: DataFrame, units: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 concentration per country and pollutant."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "concentration", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        concentrations(measurements, units, "country")
        .dropna(subset="country")
        .groupBy("country", "parameter")
        .agg(
            count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def stratified_sample(
    measurements: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample `size` rows per country and pollutant, or all rows if there are fewer.

    Rows are ranked by a hash of `seed` and `row_id`, so the sample does not depend on how the
    archive is partitioned. Each task keeps only its first `size` rows per stratum before the
    shuffle.
    """
    stratum_key = ["country", "parameter"]
    df = measurements.select(*stratum_key, "row_id").dropna(subset=stratum_key)
    hash_window = Window.partitionBy(*stratum_key).orderBy(
        xxhash64(lit(seed), "row_id"), "row_id"
    )
    sampled = df.withColumn("draw", row_number().over(hash_window)).filter(
        col("draw") <= size
    )
    counts = df.groupBy(*stratum_key).agg(count("*").alias("stratum_rows"))
    return sampled.join(counts, stratum_key).select(
        *stratum_key, "draw", "stratum_rows", "row_id"
    )
