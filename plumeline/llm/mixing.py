"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006).

Each source is repeated for as many full epochs as fit its target. The remainder is sampled in
ascending order of a random exponential key divided by document quality. Only keys and sizes are
sorted, in ranges within each source, and text is never shuffled. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from plumeline.llm.columns import null_to_empty, unique_column_name
from plumeline.operators.joins import prepare_lookup
from plumeline.operators.ordered import with_running_aggregates
from plumeline.workspace import materialize_parquet


def symbol_quality_weight(text: Column | str) -> Column:
    """Return a simple quality weight: 1 with no symbols, 1/2 at one symbol run per 100 bytes."""
    symbol_runs = regexp_count(null_to_empty(text), lit("[#*$%&|<>!]+"))
    return 1 / (1 + 100 * symbol_runs / greatest(octet_length(text), lit(1)))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, null last."""
    sources = materialize_parquet(docs.select("source").distinct())
    ranked = with_running_aggregates(sources, [], [asc_nulls_last("source")])
    weights = lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[col("rows_before") % len(cycle)].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add each row's number of `copies` in the mix, and its source's `source_size` and `target`.

    Requires `doc_id` and `source`; `size` is the row's token count. The budget, `budget_share`
    times the total size, is allocated according to `weights` (`source`, `weight`). Each target is
    capped at `max_epochs` times the source's size, and the excess is redistributed to the other
    sources. The sampled size is within half a document of the target, and the sample is
    deterministic for a given seed regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Null sizes count as 0, and rows without a positive
    `quality` are sampled last. Rows with the same id, size and quality are sampled together as
    one larger document.
    """
    size = greatest(size.cast("long"), lit(0))
    doc_metrics = docs.select(
        "doc_id", "source", size.alias("size"), quality.alias("quality")
    )
    sampling_key = _exponential_key(col("size"), col("quality"), seed).alias("key")
    sizes_by_key = doc_metrics.groupBy("source", sampling_key).agg(
        F.sum("size").alias("size")
    )
    quotas = materialize_parquet(
        _compute_source_quotas(
            materialize_parquet(sizes_by_key), weights, budget_share, max_epochs
        )
    )

    aliases = {
        name: unique_column_name(docs, f"quota_{name}") for name in quotas.columns
    }
    quota_cols = {name: col(alias) for name, alias in aliases.items()}
    same_source = col("source").eqNullSafe(quota_cols["source"])
    joined = docs.join(
        prepare_lookup(quotas.withColumnsRenamed(aliases)), same_source, "left"
    )
    extra_copy = when(
        quota_cols["last_key"] >= _exponential_key(size, quality, seed), 1
    ).otherwise(0)
    new_cols = {name: quota_cols[name] for name in ("source_size", "target")}
    new_cols["copies"] = quota_cols["epochs"] + extra_copy
    return joined.withColumns(new_cols).drop(*aliases.values())


def sample_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    **settings: float,
) -> DataFrame:
    """Repeat each row by its `copies` from `mix_sources`, keeping only the input columns."""
    row_col = unique_column_name(docs, "row")
    mixed = mix_sources(
        docs.withColumn(row_col, struct("*")), weights, size, quality, **settings
    )
    return mixed.select(row_col, explode(array_repeat(lit(0), "copies"))).select(
        f"{row_col}.*"
    )


def _exponential_key(size: Column, quality: Column, seed: int) -> Column:
    random_bits = xxhash64(lit(seed), "doc_id", size)
    uniform = (shiftrightunsigned(random_bits, 12) + 0.5) / 2.0**52
    rate = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(1e-300))
    return -log(uniform) / rate


def _compute_source_quotas(
    sizes_by_key: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, `target`, full `epochs` and partial-epoch cutoff `last_key`."""
    weight = nanvl(col("weight").cast("double"), lit(0.0)).alias("weight")
    combined = sizes_by_key.unionByName(
        weights.select("source", weight), allowMissingColumns=True
    )
    sources = combined.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        greatest(F.sum("weight"), lit(0.0)).alias("weight"),
    )
    sources = materialize_parquet(sources.filter("source_size IS NOT NULL"))
    target = _target_token_count(sources, budget_share, max_epochs)
    epochs = floor(target / greatest("source_size", lit(1))).cast("int")
    source_targets = sources.select(
        col("source").alias("planned"),
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
    )

    running_totals = with_running_aggregates(
        sizes_by_key, ["source"], ["key"], weight=col("size")
    )
    joined = running_totals.join(
        prepare_lookup(source_targets), col("source").eqNullSafe(col("planned"))
    )
    remainder = col("target") - col("epochs") * col("source_size")
    reduces_error = col("rows_before") + col("size") / 2 < remainder
    last_key = F.max(when(reduces_error, col("key"))).alias("last_key")
    return joined.groupBy("source", "source_size", "target", "epochs").agg(last_key)


def _target_token_count(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> Column:
    """Allocate the token budget by weight, redistributing the excess from capped sources."""
    max_tokens = col("source_size").cast("double") * max_epochs
    weight = col("weight")
    remaining_budget, uncapped_weight = 0.0, 1.0
    while True:
        allocation = weight * remaining_budget / uncapped_weight
        is_capped = max_tokens <= allocation
        next_budget, next_weight = sources.agg(
            budget_share * F.sum("source_size")
            - F.sum(when(is_capped, max_tokens).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not next_weight
            or next_budget / next_weight <= remaining_budget / uncapped_weight
        ):
            return least(max_tokens, allocation)
        remaining_budget = next_budget
        uncapped_weight = next_weight
