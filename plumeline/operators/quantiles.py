"""Exact quantiles for groups of any size.

The built-in `percentile` holds all of a group's distinct values in one task's memory. This module
instead counts each distinct value, then ranks the resulting histogram with a distributed sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when

from plumeline.operators.ordered import with_running_aggregates


def histogram(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column | None = None
) -> DataFrame:
    """Compute the frequency (`weight`) of each `value` per key. Values must not be null."""
    weight = lit(1) if weight is None else weight
    return df.groupBy(*keys, value.alias("value")).agg(F.sum(weight).alias("weight"))


def order_statistics(
    counts: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, Column],
    **aggregates: Column,
) -> DataFrame:
    """Return the row count `rows_total` and the values at the given ranks for each histogram key.

    Ranks are zero-based and may reference `rows_total`. An out-of-range rank returns null.
    `aggregates` are additional aggregations over each key's `value` and `weight`.
    """
    ranked = with_running_aggregates(counts, keys, ["value"], weight=col("weight"))
    min_rank = col("rows_before")
    max_rank = col("rows_before") + col("weight") - 1
    return ranked.groupBy(*keys, "rows_total").agg(
        *(
            F.max(when(rank.between(min_rank, max_rank), col("value"))).alias(name)
            for name, rank in ranks.items()
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    **aggregates: Column,
) -> DataFrame:
    """Return `rows_total` and quantiles per histogram key, interpolated at rank p * (n - 1)."""
    fractional_ranks = {
        name: p * (col("rows_total") - 1) for name, p in probabilities.items()
    }
    ranks = {}
    quantiles = []
    for name, rank in fractional_ranks.items():
        ranks[f"{name}_below"], ranks[f"{name}_above"] = floor(rank), ceil(rank)
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        fraction = rank - floor(rank)
        interpolated = lower * (1 - fraction) + upper * fraction
        quantiles.append(
            when(lower == upper, lower).otherwise(interpolated).alias(name)
        )
    statistics = order_statistics(counts, keys, ranks, **aggregates)
    return statistics.select(*keys, "rows_total", *quantiles, *aggregates)
