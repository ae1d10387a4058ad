"""Test site rules against known cases and mined rules against brute force. URLs are synthetic."""

from __future__ import annotations

import itertools
import random
import string

import pytest

from plumeline.llm.recipe import SITE_RULES
from plumeline.llm.url_filter import (
    classify_urls,
    label_by_seed_words,
    mine_block_rules,
)
from plumeline.llm.url_rules import ALLOW, BLOCK, SiteRule, with_site_rule
from tests.llm.corpora import by_id, table, with_conflicting_columns

CASES = {
    "https://A.Example.NET/en/X?q=/de/": (
        "a.example.net",
        "/en/X",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://net/": ("net", "/", "net/", BLOCK),
    "http://example.net?/en/": ("example.net", "", None, None),
    "http://internet/": ("internet", "/", None, None),
    "http://badexample.com/de/1": ("badexample.com", "/de/1", None, None),
    "x://É.example.com/de/\n1#u://org/": (
        "É.example.com",
        "/de/\n1",
        "example.com/de/",
        BLOCK,
    ),
    "://a.org/fr/": ("a.org", "/fr/", "org/fr/", ALLOW),
    "example.net/en/": ("", "", None, None),
    None: ("", "", None, None),
}


def make_urls_df(spark, urls):
    return table(spark, [(url,) for url in urls], "url string")


def collect_mined_rules(spark, rows, **options):
    urls = [(f"x:///{'/'.join(words)}", blocked) for words, blocked in rows]
    rules_df = mine_block_rules(
        table(spark, urls, "url string, blocked boolean"), **options
    )
    return sorted(map(tuple, rules_df.collect()))


def brute_force(rows):
    rows = [({f"path:{word}" for word in words}, blocked) for words, blocked in rows]
    tokens = sorted(set().union(*(basket for basket, _ in rows)))
    rules = {}
    for size in range(1, len(tokens) + 1):
        for rule in map(frozenset, itertools.combinations(tokens, size)):
            matched_labels = [blocked for basket, blocked in rows if basket >= rule]
            confidence = sum(matched_labels) / max(1, len(matched_labels))
            if (
                sum(matched_labels) >= 3
                and confidence >= 0.9
                and not any(rule > x for x in rules)
            ):
                key = min(
                    sorted(rule),
                    key=lambda token: sum(token in basket for basket, _ in rows),
                )
                rules[rule] = (
                    " ".join(sorted(rule)),
                    key,
                    sum(matched_labels),
                    confidence,
                )
    return sorted(rules.values())


def test_longest_site_rule_takes_precedence_and_ties_block(spark):
    rows = with_site_rule(make_urls_df(spark, CASES), SITE_RULES).collect()
    assert {row.url: row[1:] for row in rows} == CASES
    tied_rules = [SiteRule(ALLOW, "a.test", "/"), SiteRule(BLOCK, "test", "/x/")]
    assert (
        with_site_rule(make_urls_df(spark, ["http://a.test/x/"]), tied_rules)
        .first()
        .verdict
        == BLOCK
    )


def test_mined_rules_are_minimal_itemsets_meeting_confidence_threshold(spark):
    rng = random.Random(6)
    baskets = [frozenset(rng.sample("abcdefg", 3)) for _ in range(400)]
    labels = [
        basket >= {"a", "b"} or basket >= {"c", "d", "e"} or "g" in basket
        for basket in baskets
    ]
    rows = [
        (f"http://{'.'.join(sorted(basket))}/", blocked)
        for basket, blocked in zip(baskets, labels)
    ]
    rows += [(None, True), ("http://a.b/", None)]
    rules_df = mine_block_rules(
        table(spark, rows, "url string, blocked boolean"), min_count=5
    )

    rule_support = {}
    for rule in (
        frozenset(x) for n in (1, 2, 3) for x in itertools.combinations("abcdefg", n)
    ):
        matched_labels = [
            blocked for basket, blocked in zip(baskets, labels) if basket >= rule
        ]
        if sum(matched_labels) >= max(5, 0.9 * len(matched_labels)) and not any(
            rule > x for x in rule_support
        ):
            rule_support[rule] = sum(matched_labels)
    expected = {
        " ".join(f"host:{x}" for x in sorted(rule)): n
        for rule, n in rule_support.items()
    }
    assert {row.pattern: row.support for row in rules_df.collect()} == expected
    assert {"host:g", "host:a host:b", "host:c host:d host:e"} <= set(expected)

    urls = ["http://b-new-a.test/", "http://a.test/b", "http://g.org/fr/", None, None]
    pages_df = with_conflicting_columns(
        make_urls_df(spark, urls), "verdict", "tokens", "key", "matched_url"
    )
    classified = classify_urls(pages_df, rules_df, SITE_RULES).collect()
    assert [row.verdict for row in classified] == [BLOCK, ALLOW, ALLOW, ALLOW, ALLOW]
    assert (classified[0].pattern, classified[0].matched_url) == (
        "host:a host:b",
        "own",
    )


def test_seed_labels_propagate_to_cooccurring_tokens_in_long_urls(spark):
    path = (
        "/".join(map("".join, itertools.product(string.ascii_lowercase[:5], repeat=2)))
        * 999
    )
    pages_df = make_urls_df(
        spark, [f"http://lucky-casino.test/{path}"] * 4 + ["http://news.test/"] * 4
    )
    rules_df = mine_block_rules(
        label_by_seed_words(pages_df, ["casino"]), basket_size=6
    )
    classified = by_id(
        classify_urls(
            make_urls_df(spark, ["x://lucky.test", "x://news.test"]), rules_df
        ),
        "host",
    )
    assert (classified["lucky.test"].verdict, classified["news.test"].verdict) == (
        BLOCK,
        ALLOW,
    )


def test_mines_single_rule_from_least_and_most_frequent_of_eleven_tokens(spark):
    rows = 5 * [("abcdefghijk", True), ("abcdefghij", False), ("bcdefghijk", False)]
    rows += [(word, False) for word in "bcdefghij" + 20 * "k"]
    assert (
        collect_mined_rules(spark, rows)
        == brute_force(rows)
        == [("path:a path:k", "path:a", 5, 1.0)]
    )


@pytest.mark.parametrize("basket_size", [5, 10])
def test_mined_rules_match_brute_force_for_mixed_url_lengths(spark, basket_size):
    rng, rows = random.Random(3), 3 * [("za", True)]
    rows += 5 * [(subset, False) for subset in itertools.combinations("cdef", 3)]
    for _ in range(150):
        basket = set(rng.sample("abcdefgh", rng.randint(1, 7)))
        blocked = basket >= set("ab") or basket >= set("cdef") or rng.random() < 0.1
        rows.append(
            ("".join(sorted(basket)).replace("a", "ax").replace("b", "by"), blocked)
        )
    expected = brute_force(rows)
    assert {"path:x path:y", "path:c path:d path:e path:f"} <= {
        rule[0] for rule in expected
    }
    assert collect_mined_rules(spark, rows, basket_size=basket_size) == expected


def test_mines_sixty_token_template_without_truncation(spark):
    template = list(map("".join, itertools.product("abcdef", "abcdefghij")))
    rows = [
        (["x", *template, "y"], True),
        (["x", *template], False),
        ([*template, "y"], False),
    ]
    rows = 4 * rows + [([word], False) for word in template + 20 * ["y"]]
    assert collect_mined_rules(spark, rows) == [("path:x path:y", "path:x", 4, 1.0)]
