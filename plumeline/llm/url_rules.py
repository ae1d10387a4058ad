"""URL parsing and hand-written rules that allow or block URLs by host and path prefix."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from plumeline.llm.columns import ascii_lower, null_to_empty

ALLOW, BLOCK = "allow", "block"


class SiteRule(NamedTuple):
    """An allow or block rule for the path prefix `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return ascii_lower(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, without query or fragment; empty for a null URL or one without `://`."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def tokenize_url(url: Column | str) -> Column:
    """Split a URL into distinct `host:word` and `path:word` tokens. Digits act as delimiters."""

    def extract_tokens(component: Column, prefix: str) -> Column:
        words = regexp_extract_all(component, lit(r"[^\x00-\x60\x7B-\x7F]+"), 0)
        return transform(words, lambda word: concat(lit(prefix), word))

    return array_union(
        extract_tokens(extract_host(url), "host:"),
        extract_tokens(ascii_lower(extract_path(url)), "path:"),
    )


def with_site_rule(pages: DataFrame, rules: Sequence[SiteRule]) -> DataFrame:
    """Add the `host` and `path` of `url`, plus the longest matching `rule` and its `verdict`.

    `rule` and `verdict` are null if no rule matches. Block rules take precedence on equal length.
    """
    host, path = col("host"), col("path")
    match_exprs = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
        )
    ]
    best_match = coalesce(
        *match_exprs, lit(None).cast("struct<rule:string,verdict:string>")
    )
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )
