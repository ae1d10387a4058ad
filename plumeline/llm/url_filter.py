"""Block URLs using association rules mined from labelled data with FP-growth, all in the JVM."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from plumeline.llm.columns import unique_column_name
from plumeline.llm.url_mining import mine_minimal_rules, matches
from plumeline.llm.url_rules import ALLOW, BLOCK, SiteRule, tokenize_url, with_site_rule
from plumeline.operators.frames import with_once
from plumeline.operators.joins import prepare_lookup
from plumeline.workspace import materialize_parquet


def label_by_seed_words(pages: DataFrame, seed_words: Sequence[str]) -> DataFrame:
    """Label an unlabelled crawl: return `url` and `blocked`, true if the host has a seed word."""
    seed_tokens = lit([f"host:{word}" for word in seed_words]).cast("array<string>")
    return pages.select(
        "url", arrays_overlap(tokenize_url("url"), seed_tokens).alias("blocked")
    )


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.01,
    min_count: int = 3,
    min_confidence: float = 0.9,
    basket_size: int = 10,
) -> DataFrame:
    """Mine the minimal token itemsets that predict that a `url` is `blocked`.

    A rule must match at least a `min_support` fraction of the blocked rows, and at least
    `min_count` of them. At least a `min_confidence` fraction of the rows it matches must be
    blocked. Rows with no label or no tokens are skipped, and duplicate rows are counted separately.

    Returns `pattern` (the sorted, space-separated tokens), `support` (a row count), `confidence`
    and `key` (the rule's rarest token, used as its inverted index key).

    URLs are never truncated. Baskets of up to `basket_size` tokens are mined with FP-growth and
    longer ones with joins; the value does not affect the resulting rules.
    """
    tokenized = with_once(
        labelled_urls.select("url", "blocked"), "tokens", tokenize_url("url")
    )
    blocked_count = count_if("blocked").alias("blocked")
    valid_urls = tokenized.filter("blocked IS NOT NULL AND size(tokens) > 0")
    examples = materialize_parquet(
        valid_urls.groupBy("tokens").agg(blocked_count, count("*").alias("total"))
    )
    total_blocked = examples.agg(F.sum("blocked")).first()[0] or 0
    support_threshold = max(1, min_count, math.ceil(min_support * total_blocked))
    return materialize_parquet(
        mine_minimal_rules(examples, support_threshold, min_confidence, basket_size)
    )


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `pattern` to rows with a `url`.

    The longest matching site rule takes precedence. If none matches, a URL is blocked when it has
    all tokens of a mined rule and allowed otherwise. Null and malformed URLs are allowed. `pattern`
    is the matching mined rule with the highest confidence, then support. Every row is classified,
    including duplicates.
    """
    urls = pages.select("url", tokenize_url("url").alias("tokens"))
    url_col = unique_column_name(pages, "matched_url")
    pattern_col = unique_column_name(pages, "best_pattern")
    best_pattern = F.max(struct("confidence", "support", "pattern"))["pattern"].alias(
        pattern_col
    )
    matched = materialize_parquet(
        matches(urls, mined_rules).groupBy(col("url").alias(url_col)).agg(best_pattern)
    )
    joined = pages.join(prepare_lookup(matched), col("url") == col(url_col), "left")
    verdict = coalesce(
        "verdict", when(col(pattern_col).isNull(), ALLOW).otherwise(BLOCK)
    )
    classified = with_site_rule(joined, site_rules).withColumns(
        {"verdict": verdict, "pattern": col(pattern_col)}
    )
    return classified.drop(url_col, pattern_col)
