"""Ordered computations over groups that may be too large for one task.

A plain window sends a whole group to one task. Here rows are first range-partitioned by key and
order, which splits a large group into contiguous partitions of roughly equal size regardless of
skew. Windows run within partitions, and only a row or two per partition is exchanged between them.

`order` must be unique within a key. Null keys are treated like any other key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from plumeline.session import shuffle_partitions, estimate_task_count
from plumeline.workspace import checkpoint_df, materialize_parquet

Adjacency = Callable[[Column, Column], Column]

_PARTITION_ID_COLUMN = "_slice"


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    same: Sequence[str] = (),
    adjacent: Adjacency | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Collapse each key's rows into maximal runs: `keys`, `same`, `first`, `last` and `length`.

    A row extends the previous row's run if both have equal values in the `same` columns and
    `adjacent(previous order, current order)` holds. `keep` is a filter on the runs. It is applied
    as soon as a run is known to be complete, to avoid shuffling discarded runs.

    A task holds all runs of its partition, so the input is materialized and counted first. A larger
    input then increases the partition count rather than the partition size.
    """
    keep = lit(True) if keep is None else keep
    run_bounds = [col(order).alias("first"), col(order).alias("last")]
    materialized_df = materialize_parquet(df.select(*keys, *same, order))
    num_partitions = estimate_task_count(materialized_df)
    single_row_runs_df = materialized_df.repartitionByRange(
        num_partitions, *keys, order
    ).select(
        *keys,
        *same,
        spark_partition_id().alias(_PARTITION_ID_COLUMN),
        *run_bounds,
        lit(1).alias("length"),
    )
    runs_df = _merge_adjacent_runs(
        _repartition_one_per_task(single_row_runs_df, num_partitions),
        keys,
        same,
        adjacent,
    )
    # Only a key's first and last run in a partition can extend into another partition. These are
    # co-located under a negative partition ID and may merge only across an original partition boundary.
    is_boundary_run = col("_opens") | col("_closes")
    partition_id = when(
        is_boundary_run, -1 - pmod(F.hash(*keys), lit(2**30))
    ).otherwise(col(_PARTITION_ID_COLUMN))
    candidates_df = _repartition_one_per_task(
        runs_df.filter(is_boundary_run | keep).withColumn(
            _PARTITION_ID_COLUMN, partition_id
        ),
        num_partitions,
    )
    complete_runs_df = _merge_adjacent_runs(
        candidates_df, keys, same, adjacent, may_join=col("_opens")
    )
    return complete_runs_df.filter(keep).select(*keys, *same, "first", "last", "length")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    maxima: Mapping[str, Column] | None = None,
    weight: Column | None = None,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same key.

    Adds the counts `rows_before` and `rows_total`, both weighted by `weight`, and for each entry
    of `maxima` the maximum over the preceding rows. Taking the maximum of a struct whose leading
    fields are the order columns yields the previous row.

    Callers that can split the order into bounded partitions may pass `slice_by`, an expression
    that is monotonically non-decreasing in `order`, to skip the range partitioning.
    """
    maxima = dict(maxima or {})
    weight = lit(1) if weight is None else weight
    if slice_by is None:
        # Range bounds are sampled, so checkpoint to give both downstream reads the same partitions.
        partitioned_df = checkpoint_df(_range_partition(df, keys, order))
    else:
        partitioned_df = df.withColumn(_PARTITION_ID_COLUMN, slice_by)
    partitioned_df = partitioned_df.withColumns({**maxima, "_weight": weight})

    key_window = Window.partitionBy(*keys).orderBy(_PARTITION_ID_COLUMN)
    preceding_partitions_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_aggregates_df = (
        partitioned_df.groupBy(*keys, _PARTITION_ID_COLUMN)
        .agg(
            F.sum("_weight").alias("_weight"),
            *(F.max(name).alias(name) for name in maxima),
        )
        .select(
            *keys,
            _PARTITION_ID_COLUMN,
            F.sum("_weight").over(preceding_partitions_window).alias("_weight"),
            F.sum("_weight").over(all_partitions_window).alias("_total"),
            *(
                F.max(name).over(preceding_partitions_window).alias(name)
                for name in maxima
            ),
        )
    )

    # Seed each partition with a synthetic first row holding the aggregates of preceding partitions.
    seeded_df = partitioned_df.unionByName(
        prefix_aggregates_df, allowMissingColumns=True
    )
    if slice_by is None:
        seeded_df = _repartition_one_per_task(
            seeded_df, shuffle_partitions(df.sparkSession)
        )
    partition_window = Window.partitionBy(*keys, _PARTITION_ID_COLUMN).orderBy(
        "_is_real", *order
    )
    preceding_rows_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        seeded_df.withColumn("_is_real", col("_total").isNull())
        .select(
            *df.columns,
            "_is_real",
            coalesce(F.sum("_weight").over(preceding_rows_window), lit(0)).alias(
                "rows_before"
            ),
            F.max("_total").over(preceding_rows_window).alias("rows_total"),
            *(F.max(name).over(preceding_rows_window).alias(name) for name in maxima),
        )
        .filter("_is_real")
        .drop("_is_real")
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return df.repartitionByRange(*keys, *order).withColumn(
        _PARTITION_ID_COLUMN, spark_partition_id()
    )


def _repartition_one_per_task(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by ID, since hash collisions could send several partitions of a large group to one task."""
    return df.repartitionById(num_partitions, _PARTITION_ID_COLUMN)


def _merge_adjacent_runs(
    runs_df: DataFrame,
    keys: Sequence[str],
    same: Sequence[str],
    adjacent: Adjacency | None,
    may_join: Column | None = None,
) -> DataFrame:
    """Merge consecutive partial runs within each partition, flagging each key's first and last run."""
    partition_window = Window.partitionBy(*keys, _PARTITION_ID_COLUMN).orderBy("first")
    previous_run_end = lag("last").over(partition_window)
    continues_run = previous_run_end.isNotNull() if may_join is None else may_join
    for name in same:
        continues_run &= lag(name).over(partition_window) == col(name)
    if adjacent is not None:
        continues_run &= adjacent(previous_run_end, col("first"))
    flagged_df = runs_df.select(
        *keys,
        *same,
        _PARTITION_ID_COLUMN,
        "first",
        "last",
        "length",
        when(continues_run, 0).otherwise(1).alias("_starts"),
        previous_run_end.isNull().alias("_is_first"),
        lead("length").over(partition_window).isNull().alias("_is_last"),
    )
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        flagged_df.withColumn("_run", F.sum("_starts").over(cumulative_window))
        .groupBy(*keys, _PARTITION_ID_COLUMN, "_run", *same)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
            F.max("_is_first").alias("_opens"),
            F.max("_is_last").alias("_closes"),
        )
    )
