"""Exact mining of the minimal token itemsets that predict blocked URLs.

A URL with n tokens has 2^n itemsets, so the search prunes those that cannot be minimal rules:

1. A token that meets the confidence threshold on its own is excluded from longer rules.
2. Tokens that always co-occur are collapsed into one representative (`leader`), which is expanded
   again once the rules are known.
3. FP-growth mines the short baskets of representatives and finds every frequent itemset that occurs
   in no long basket. Itemsets in long baskets are grown level-wise until they can be pruned.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_remove,
    bit_xor,
    bool_and,
    col,
    collect_list,
    concat_ws,
    element_at,
    explode,
    get,
    least,
    lit,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from plumeline.operators.frames import explode_range
from plumeline.operators.joins import prepare_lookup
from plumeline.session import shuffle_partitions
from plumeline.workspace import materialize_parquet


def mine_minimal_rules(
    examples: DataFrame, min_count: int, min_confidence: float, basket_size: int
) -> DataFrame:
    """Return all minimal itemsets that meet `min_confidence` and the support count `min_count`.

    Support counts blocked rows. An itemset is minimal if no proper subset meets `min_confidence`.
    `examples` has one row per distinct `tokens` list, with its `blocked` and `total` row counts.
    """
    is_confident = _confidence() >= min_confidence
    exploded = examples.withColumn("token", explode("tokens"))
    occurrence_hash = bit_xor(xxhash64("tokens")).alias("places")
    token_counts = exploded.groupBy("token").agg(
        *_support_aggregates(), occurrence_hash
    )
    frequent = materialize_parquet(token_counts.filter(col("support") >= min_count))
    token_freqs = prepare_lookup(frequent.select("token", col("fits").alias("rows")))
    rules = frequent.filter(is_confident).select(
        array("token").alias("items"), "support", "fits"
    )

    low_confidence_tokens = materialize_parquet(
        _with_representative_tokens(frequent.filter(~is_confident), exploded)
    )
    representatives = low_confidence_tokens.filter("token = leader")
    baskets = materialize_parquet(_build_baskets(exploded, representatives))
    blocked = baskets.filter("blocked > 0")
    is_short = size("tokens") <= basket_size
    if not blocked.isEmpty():
        candidates = materialize_parquet(
            _with_pattern_and_key(
                _mine_frequent_itemsets(blocked.filter(is_short), min_count),
                token_freqs,
            )
        )
        candidate_counts = (
            matches(baskets, candidates)
            .groupBy("pattern", "key")
            .agg(*_support_aggregates())
        )
        levels = _grow_itemsets(
            blocked.filter(~is_short),
            baskets,
            representatives,
            min_count,
            min_confidence,
        )
        confident_rules = functools.reduce(
            DataFrame.unionByName, levels, candidate_counts
        ).filter(is_confident)
        minimal_rules = materialize_parquet(
            _drop_supersets(materialize_parquet(confident_rules.distinct()))
        )
        rules = rules.unionByName(
            _expand_representative_tokens(minimal_rules, low_confidence_tokens)
        )
    return _with_pattern_and_key(rules, token_freqs).select(
        "pattern", "key", "support", _confidence()
    )


def matches(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose items are a subset of its `tokens`, via an inverted index."""
    candidates = df.withColumn("key", explode("tokens")).join(
        prepare_lookup(rules), "key"
    )
    return candidates.filter(size(array_except(_items(), "tokens")) == 0)


def _with_representative_tokens(tokens: DataFrame, exploded: DataFrame) -> DataFrame:
    """Add `leader`, a representative token that occurs in exactly the same rows.

    Candidates are found by hash and then verified against the rows.
    """
    group_keys = ["places", "fits"]
    min_tokens = tokens.groupBy(*group_keys).agg(F.min("token").alias("first"))
    candidates = materialize_parquet(tokens.join(min_tokens, group_keys).drop("places"))
    always_cooccurs = bool_and(array_contains("tokens", col("first")))
    representative = (
        when(always_cooccurs, col("first")).otherwise(col("token")).alias("leader")
    )
    return (
        exploded.join(prepare_lookup(candidates), "token")
        .groupBy(*candidates.columns)
        .agg(representative)
    )


def _build_baskets(exploded: DataFrame, representatives: DataFrame) -> DataFrame:
    """Aggregate examples into baskets of two or more representative `tokens`, rarest first."""
    sorted_tokens = sort_array(collect_list(struct("fits", "token")))["token"].alias(
        "ranked"
    )
    joined = exploded.join(
        prepare_lookup(representatives.select("token", "fits")), "token"
    )
    ranked = (
        joined.groupBy("tokens", "blocked", "total")
        .agg(sorted_tokens)
        .filter("size(ranked) > 1")
    )
    counts = (F.sum(name).alias(name) for name in ("blocked", "total"))
    return ranked.groupBy(col("ranked").alias("tokens")).agg(*counts)


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the `items` of each itemset that occurs in at least `min_count` blocked rows."""
    # Only reaching the support threshold matters here, so cap each basket at min_count copies.
    copies = least("blocked", lit(min_count))
    transactions = explode_range(baskets, "copy", lit(1), copies, spread=True)
    transactions = materialize_parquet(
        transactions.select(col("tokens").alias("items"))
    )
    count = transactions.count()
    if count < min_count:
        return transactions.limit(0)
    return (
        FPGrowth(minSupport=(min_count - 0.5) / count)
        .fit(transactions)
        .freqItemsets.select("items")
    )


def _grow_itemsets(
    long_baskets: DataFrame,
    baskets: DataFrame,
    representatives: DataFrame,
    min_count: int,
    min_confidence: float,
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of `long_baskets` level by level, counted over all `baskets`.

    An itemset is not extended if it already meets `min_confidence`, can never meet it, or has a
    token that excludes no allowed row. In the last case, any superset would be at least as
    confident without that token.
    """
    if long_baskets.isEmpty():
        return
    # A small input can expand into many itemsets, so repartition before each join.
    n_partitions = shuffle_partitions(long_baskets.sparkSession)
    long_baskets, baskets = (
        df.repartition(n_partitions, "tokens") for df in (long_baskets, baskets)
    )
    support = col("support")
    allowed = col("fits") - col("support")
    # Any rule matches at least one blocked basket, and so also the allowed rows with that basket.
    min_false_positives = F.min(when(col("blocked") > 0, col("total") - col("blocked")))
    can_reach_confidence = support / (support + col("inseparable")) >= min_confidence
    should_extend = (
        (_confidence() < min_confidence)
        & can_reach_confidence
        & (allowed < col("in_parts"))
    )

    frontier = representatives.select("token", "token", allowed).toDF(
        "pattern", "key", "allowed"
    )
    while not frontier.isEmpty():
        matched = matches(
            baskets,
            materialize_parquet(_generate_next_candidates(frontier, long_baskets)),
        )
        counts = matched.groupBy("pattern", "key", "in_parts")
        counts = counts.agg(
            *_support_aggregates(), min_false_positives.alias("inseparable")
        )
        level = materialize_parquet(counts.filter(support >= min_count))
        yield level.select(_pattern(_items()), "key", "support", "fits")
        frontier = level.filter(should_extend).select(
            "pattern", "key", allowed.alias("allowed")
        )


def _generate_next_candidates(frontier: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return the (k+1)-itemsets in `baskets` whose k-subsets are all in `frontier`, as in Apriori.

    Patterns keep the baskets' token order. `in_parts` is the subsets' minimum `allowed` count.
    """
    last_position = array_position("tokens", element_at(_items(), -1))
    next_token = explode(
        F.slice("tokens", (last_position + 1).cast("int"), size("tokens"))
    )
    extensions = matches(baskets, frontier).select(
        "pattern", "key", next_token.alias("token")
    )
    candidates = extensions.select(
        concat_ws(" ", "pattern", "token").alias("pattern"), "key"
    ).distinct()
    subsets = candidates.withColumn("token", explode(_items()))
    subsets = subsets.withColumn(
        "part", array_join(array_remove(_items(), col("token")), " ")
    )
    matched_subsets = subsets.join(
        frontier.select(col("pattern").alias("part"), "allowed"), "part"
    )
    aggregates = [F.count("*").alias("parts"), F.min("allowed").alias("in_parts")]
    subset_counts = matched_subsets.groupBy("pattern", "key").agg(*aggregates)
    return subset_counts.filter(col("parts") == size(_items())).drop("parts")


def _drop_supersets(rules: DataFrame) -> DataFrame:
    rule_tokens = rules.select("pattern", _items()).toDF("own", "tokens")
    supersets = matches(rule_tokens, rules).filter("pattern != own").select("own")
    return rules.join(supersets, col("pattern") == col("own"), "left_anti")


def _expand_representative_tokens(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Expand each rule into one row per combination of `items` equivalent to its representatives."""
    token_lookup = prepare_lookup(tokens.select("leader", "token"))
    expanded = rules.withColumn("items", array().cast("array<string>"))
    for position in range(rules.agg(F.max(size(_items()))).first()[0] or 0):
        joined = expanded.withColumn("leader", get(_items(), position)).join(
            token_lookup, "leader", "left"
        )
        items = array_compact(array_append("items", col("token"))).alias("items")
        expanded = joined.select(*rules.columns, items)
    return expanded.select("items", "support", "fits")


def _with_pattern_and_key(itemsets: DataFrame, token_freqs: DataFrame) -> DataFrame:
    """Replace `items` with a `pattern` string and `key`, the itemset's rarest token."""
    exploded = itemsets.select("*", _pattern("items"), explode("items").alias("token"))
    key = F.min(struct("rows", "token"))["token"].alias("key")
    other_columns = itemsets.drop("items").columns
    return (
        exploded.join(token_freqs, "token").groupBy("pattern", *other_columns).agg(key)
    )


def _support_aggregates() -> list[Column]:
    return [F.sum("blocked").alias("support"), F.sum("total").alias("fits")]


def _confidence() -> Column:
    return (col("support") / col("fits")).alias("confidence")


def _items() -> Column:
    return split("pattern", " ")


def _pattern(items: Column | str) -> Column:
    return array_join(sort_array(items), " ").alias("pattern")
