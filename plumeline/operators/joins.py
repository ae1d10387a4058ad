"""Join strategy selection based on measured table size.

Spark's size estimates are unreliable after aggregations and explodes. When skewed data is joined
to a small lookup table, only a broadcast join avoids shuffling the hot key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    zeroifnull,
)

from plumeline.workspace import checkpoint_df

BROADCAST_BYTES = 64 * 2**20


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the in-memory size of `df`. All columns must be scalars."""
    string_sizes = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    return zeroifnull(F.sum(sum(string_sizes, lit(16 * (len(df.columns) + 1)))))


def fits_broadcast(size: int) -> bool:
    """Return whether a table of `size` bytes is within the broadcast threshold."""
    return size <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if `size` bytes is within the threshold, otherwise a sort-merge join.

    AQE handles skewed keys in a sort-merge join. The other side is never broadcast.
    """
    return broadcast(df) if fits_broadcast(size) else df.hint("merge")


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Measure a table that is cheap to read again, and apply `broadcast_if_small` to it."""
    return broadcast_if_small(df, _estimate_size_bytes(df))


def materialise_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a table that is expensive to recompute, then apply `prepare_lookup`."""
    return prepare_lookup(checkpoint_df(df))


def split_off_large_groups(
    df: DataFrame, keys: Sequence[str], is_large: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and large groups (None if there are none).

    `is_large` is an aggregate over a group. Keys must not be null, and `df` is read three times.
    """
    groups = df.groupBy(*keys).agg(is_large.alias("_large"))
    hot_keys = checkpoint_df(groups.filter("_large").drop("_large"))
    size = _estimate_size_bytes(hot_keys)
    if not size:
        return df, None
    hot_keys = broadcast_if_small(hot_keys, size)
    return df.join(hot_keys, list(keys), "left_anti"), df.join(
        hot_keys, list(keys), "left_semi"
    )


def salted_grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], lanes: int
) -> DataFrame:
    """Inner join with each key salted over a `lanes` by `lanes` grid. Also supports streaming.

    Each row is salted by its hash and replicated for every salt value of the other side. Matching
    rows therefore join in exactly one cell, and each cell holds about 1/`lanes` of a key's rows.
    """

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salt = pmod(F.hash(*df.columns), lit(lanes))
        all_salts = explode(sequence(lit(0), lit(lanes - 1)))
        return df.select("*", salt.alias(salt_col), all_salts.alias(other_salt_col))

    salt_cols = ["_left_lane", "_right_lane"]
    joined = add_salt(left, *salt_cols).join(
        add_salt(right, *reversed(salt_cols)), [*keys, *salt_cols]
    )
    return joined.drop(*salt_cols)


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(total_bytes(df)).first()[0]
