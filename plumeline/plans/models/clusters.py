"""Cluster locations into site types, such as roadside or residential, by daily pm25 cycle."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from plumeline.operators.joins import broadcast_if_small
from plumeline.operators.readings import concentrations, with_local_day_and_hour
from plumeline.session import shuffle_partitions
from plumeline.workspace import checkpoint_df

_HOURS_PER_DAY = 24
_CENTRE_BYTES = 16 * _HOURS_PER_DAY
_MAX_INIT_ATTEMPTS = 10
_MAX_ITERATIONS = 2**31 - 1


def daily_profiles(measurements: DataFrame, units: DataFrame) -> DataFrame:
    """Return mean-normalized pm25 averages by local hour for locations covering all 24 hours."""
    readings = with_local_day_and_hour(
        concentrations(measurements, units, "date_local", parameter="pm25")
    )
    daily_cycles = (
        readings.groupBy("location", "local_hour")
        .agg(count("*").alias("readings"), avg("concentration").alias("mean"))
        .groupBy("location")
        .agg(
            F.sum("readings").alias("readings"),
            avg("mean").alias("level"),
            sort_array(collect_list(struct("local_hour", "mean")))["mean"].alias(
                "cycle"
            ),
        )
        .filter((size("cycle") == _HOURS_PER_DAY) & (col("level") > 0))
    )
    # Round off floating-point noise from summation order so that seeded runs are reproducible.
    profile = transform("cycle", lambda mean: F.round(mean / col("level"), 12))
    return daily_cycles.select("location", "readings", profile.alias("profile"))


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Return each location's k-means `cluster` and its `distance` from the centroid."""
    # K-means initialization samples per partition, so partitioning and order must be deterministic.
    repartitioned = profiles.repartition(
        shuffle_partitions(profiles.sparkSession), "location"
    )
    clustered = _assign_clusters(
        checkpoint_df(repartitioned.sortWithinPartitions("location")), k, seed
    )
    centroids = clustered.groupBy("cluster").agg(
        array(*(avg(col("profile")[hour]) for hour in range(_HOURS_PER_DAY))).alias(
            "centre"
        )
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda value, centroid: (value - centroid) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(
        broadcast_if_small(centroids, k * _CENTRE_BYTES), "cluster"
    ).select("location", "readings", "cluster", distance.alias("distance"))


def _assign_clusters(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    k = profiles.select("profile").distinct().limit(k).count()
    if k < 2:
        return profiles.withColumn("cluster", lit(0))
    vectors = profiles.withColumn("features", array_to_vector(col("profile")))
    for attempt in range(_MAX_INIT_ATTEMPTS):
        kmeans = KMeans(k=k, seed=seed + attempt, initSteps=2 + attempt, tol=1e-9)
        model = (
            kmeans.setMaxIter(_MAX_ITERATIONS).setPredictionCol("cluster").fit(vectors)
        )
        if all(model.summary.clusterSizes):
            return model.transform(vectors).drop("features")
    raise RuntimeError(
        f"k-means left one of {k} clusters empty in {_MAX_INIT_ATTEMPTS} seedings"
    )
