"""General-purpose DataFrame transformations that tolerate key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from plumeline.session import shuffle_partitions

_RANGE_BLOCK_SIZE = 10_000


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream use.

    Catalyst inlines a projected expression into every filter that it pushes down. It never inlines
    a generator, and predicate pushdown still works for the other columns.
    """
    return df.withColumn(name, explode(array(value)))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Keep the last row per key by `order_by`, with optional aggregates over all the key's rows.

    Partial aggregation deduplicates each partition before the shuffle.
    """
    row = _sortable_row_struct(df, keys, order_by)
    # Maps are not orderable, so rows with maps need max_by, which shuffles the sort columns twice.
    has_maps = any("map<" in data_type for _, data_type in df.dtypes)
    last_row = max_by(row, struct(*order_by)) if has_maps else F.max(row)
    return _pick_per_key(df, keys, last_row, aggregates)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by `order_by`; the counterpart of `last_per_key`."""
    return _pick_per_key(df, keys, F.min(_sortable_row_struct(df, keys, order_by)), ())


def explode_range(
    df: DataFrame, name: str, first: Column, last: Column, spread: bool = False
) -> DataFrame:
    """Repeat each row for every integer from `first` to `last` inclusive. Requires `first <= last`.

    Ranges are split into blocks first to avoid building huge arrays. With `spread`, the blocks
    are also repartitioned across all tasks.
    """
    blocks = df.withColumn(
        "_block", explode(sequence(first, last, lit(_RANGE_BLOCK_SIZE)))
    )
    if spread:
        blocks = blocks.repartition(
            shuffle_partitions(df.sparkSession), *blocks.columns
        )
    block_end = least(last, col("_block") + (_RANGE_BLOCK_SIZE - 1))
    return blocks.withColumn(name, explode(sequence("_block", block_end))).drop(
        "_block"
    )


def _sortable_row_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    return struct(
        *order_by, *(name for name in df.columns if name not in (*keys, *order_by))
    )


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column, aggregates: Sequence[Column]
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(row_agg.alias("_picked"), *aggregates)
    original_cols = (name if name in keys else f"_picked.{name}" for name in df.columns)
    return aggregated.select(*original_cols, *aggregated.columns[len(keys) + 1 :])
