"""Quality scoring with weak supervision (Ratner et al., "Data programming", 2016).

Each rule is a labelling function, and no single rule rejects a document. Expectation-maximisation
estimates the rules' accuracies from their agreement, without ground-truth labels. Their votes are
then combined into the probability that the document is of good quality.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from plumeline.llm.training import logistic

# Fitting collects one count per vote pattern, so this caps it at 3^13, or 1.6 million, rows.
MAX_RULES = 13
# Prior accuracy of each rule, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10


def vote(good: Column | None = None, bad: Column | None = None) -> Column:
    """Build a labelling function: -1 if `bad`, else 1 if `good`, else 0 (abstain)."""
    good, bad = (
        lit(False) if condition is None else condition for condition in (good, bad)
    )
    return when(bad, -1).when(good, 1).otherwise(0)


def prose_rules() -> dict[str, Column]:
    """Return heuristic quality rules for prose, based on the columns from `with_statistics`."""
    n_words = col("n_words")
    plain_share = col("plain_share")
    short_share = col("short_share")
    commonest_share = col("commonest_share")
    repeat_share = col("repeat_share")
    is_long = n_words >= 20
    is_diverse = (commonest_share <= 0.2) & (repeat_share <= 0.3)
    has_sentences = col("stop_share").between(0.02, 0.35)
    return {
        "symbols": vote(bad=col("symbols_per_word") > 0.1),
        "capitals": vote(bad=col("capital_share") > 0.3),
        "exclamations": vote(bad=col("exclamations_per_word") > 0.3),
        "digits": vote(bad=col("digit_share") > 0.3),
        "word_length": vote(bad=~col("word_length").between(3, 10)),
        "echoes": vote(bad=col("echo_share") > 0.25),
        "repetition": vote(bad=(repeat_share > 0.5) | (col("dup_line_share") > 0.5)),
        "vocabulary": vote(
            bad=is_long & ((commonest_share > 0.25) | (col("distinct_share") < 0.1))
        ),
        "wording": vote(good=(plain_share >= 0.8) & is_diverse, bad=plain_share < 0.7),
        "function_words": vote(
            good=short_share.between(0.18, 0.65) & is_diverse,
            bad=is_long & (short_share < 0.1),
        ),
        "sentences": vote(
            good=has_sentences & (plain_share >= 0.7) & (repeat_share <= 0.5)
        ),
    }


@dataclass(frozen=True)
class LabelModel:
    """Rules, their accuracies when not abstaining, and the prior probability of good quality."""

    rules: Mapping[str, Column]
    accuracies: Mapping[str, float]
    prior: float

    def probability(self) -> Column:
        """Return the posterior probability of good quality, as an expression over rule inputs."""
        terms = (
            rule * _log_odds(self.accuracies[name]) for name, rule in self.rules.items()
        )
        return logistic(sum(terms, lit(_log_odds(self.prior))))

    def judge(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the probability as `quality`, and a `kept` flag for `quality >= threshold`."""
        scored = df.withColumn("quality", self.probability())
        return scored.withColumn("kept", col("quality") >= threshold)


def fit_label_model(
    df: DataFrame, rules: Mapping[str, Column] | None = None, prior: float = 0.5
) -> LabelModel:
    """Estimate the accuracies of `rules`, by default `prose_rules`, from their votes on all rows.

    Spark counts the vote patterns in one pass, and the EM iterations use only those counts. A rule
    abstains where its condition is null, and duplicate rows are counted separately. A rule that
    always abstains, as on empty input, keeps its prior accuracy. A rule that is no better than
    chance gets zero weight. The default rules vote against null and empty texts.
    """
    rules = prose_rules() if rules is None else rules
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be from 1 to {MAX_RULES} rules")
    base3_terms = (
        (rule + 1) * 3**position for position, rule in enumerate(rules.values())
    )
    patterns = (
        df.groupBy(sum(base3_terms).alias("pattern"))
        .count()
        .toArrow()
        .sort_by("pattern")
    )
    codes = patterns["pattern"].to_numpy()
    votes = (codes[:, None] // 3 ** np.arange(len(rules)) % 3 - 1).astype(np.int8)
    accuracies = _expectation_maximisation(votes, patterns["count"].to_numpy(), prior)
    return LabelModel(rules, dict(zip(rules, accuracies.tolist())), prior)


def _expectation_maximisation(
    votes: np.ndarray, counts: np.ndarray, prior: float
) -> np.ndarray:
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    while True:
        log_odds = _log_odds(prior) + votes @ np.log(accuracies / (1 - accuracies))
        expected_good = counts * np.exp(-np.logaddexp(0, -log_odds))
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        updated = np.maximum(
            (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / total_votes, 0.5
        )
        if np.abs(updated - accuracies).max() < 1e-9:
            return updated
        accuracies = updated


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
