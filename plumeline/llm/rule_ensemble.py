"""An interpretable quality classifier: a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Boosted trees are fitted to text statistics, and every path from a root becomes a candidate rule.
Lasso selects a sparse subset of the rules, which compiles into one Spark column expression.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from plumeline.llm.statistics import RATIOS, with_statistics
from plumeline.llm.training import fit_logistic, labelled_sample, logistic

FEATURES = ("n_words", *RATIOS)

_LEARNING_RATE = 0.4
_MIN_LEAF_SIZE = 2
# A small L2 penalty keeps the intercept finite when all labels are the same.
_INTERCEPT_RIDGE = 0.1


class Condition(NamedTuple):
    """A threshold test on one statistic: `>` if `above` is set, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds(self, features: Mapping[str, np.ndarray | Column]) -> np.ndarray | Column:
        """Evaluate the rule on features given as either NumPy arrays or Spark columns."""
        predicates = (
            features[name] > threshold if above else features[name] <= threshold
            for name, above, threshold in self.conditions
        )
        return functools.reduce(operator.and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are the intercept plus the matching rules' weights."""

    intercept: float
    weights: Mapping[Rule, float]

    def __str__(self) -> str:
        lines = (f"{weight:+.3f} if {rule}" for rule, weight in self.weights.items())
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the `with_statistics` columns."""
        columns = {name: col(name) for name in FEATURES}
        terms = (
            rule.holds(columns).cast("int") * weight
            for rule, weight in self.weights.items()
        )
        return logistic(sum(terms, lit(self.intercept)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the statistics and `score`, the probability of label 1, without a shuffle.

        Null and empty texts are also scored, with all statistics set to 0.
        """
        return with_statistics(docs).withColumn("score", self.probability())

    def accepted(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the documents scoring at least `threshold`, with only their original columns."""
        scored = self.score(docs.select("text", struct("*").alias("row")))
        return scored.filter(col("score") >= threshold).select("row.*")


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 30_000,
    num_trees: int = 40,
    max_depth: int = 3,
    l1_penalty: float = 0.5,
) -> RuleEnsemble:
    """Fit a rule ensemble to `labels` (`doc_id`, `label`) using at most `sample_size` documents.

    See `labelled_sample` for which labels are used. Only the sample's statistics are collected to
    the driver. A rule is kept if it improves the log likelihood by `l1_penalty` per unit of weight.
    With no labels, every text scores 0.5. With one class, all get the same score, favouring that class.
    """
    sample = with_statistics(labelled_sample(docs, labels, sample_size))
    table = sample.select("doc_id", "label", *FEATURES).toArrow().sort_by("doc_id")
    features = {name: table[name].to_numpy().astype(float) for name in FEATURES}
    targets = table["label"].to_numpy().astype(float)

    rules = _deduplicate_rules(
        list(_boosted_paths(features, targets, num_trees, max_depth)), features
    )
    design_matrix = np.array(
        [np.ones(len(targets), bool), *(rule.holds(features) for rule in rules)]
    )
    intercept, *weights = _fit_lasso(design_matrix, targets, l1_penalty).tolist()
    return RuleEnsemble(intercept, {rule: w for rule, w in zip(rules, weights) if w})


def _boosted_paths(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Yield the paths of boosted trees, each fitted to half the rows and a third of the features."""
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(labels))
    for _ in range(num_trees):
        residuals = labels - 1 / (1 + np.exp(-log_odds))
        names = rng.choice(FEATURES, len(FEATURES) // 3, replace=False).tolist()
        sampled_features = {name: features[name] for name in names}
        stack = [(Rule(), np.flatnonzero(rng.random(len(labels)) < 0.5))]
        while stack:
            path, rows = stack.pop()
            split = (
                _find_best_split(sampled_features, residuals, rows)
                if len(path.conditions) < max_depth
                else None
            )
            if split:
                for condition in (split, split._replace(above=False)):
                    child_path = Rule(tuple(sorted((*path.conditions, condition))))
                    stack.append((child_path, rows[child_path.holds(features)[rows]]))
                    yield child_path
            elif path.conditions:
                log_odds[path.holds(features)] += (
                    _LEARNING_RATE * residuals[rows].mean()
                )


def _find_best_split(
    features: Mapping[str, np.ndarray], residuals: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """Return the split, midway between two values, that most reduces the squared error, if any."""
    if len(rows) < 2 * _MIN_LEAF_SIZE:
        return None
    left_counts = np.arange(1, len(rows))
    right_counts = len(rows) - left_counts
    centred = residuals[rows] - residuals[rows].mean()
    best_split, best_gain = None, 1e-6
    for name, column in features.items():
        order = np.argsort(column[rows])
        values = column[rows[order]]
        is_valid = (values[:-1] < values[1:]) & (
            np.minimum(left_counts, right_counts) >= _MIN_LEAF_SIZE
        )
        gains = (
            np.cumsum(centred[order])[:-1] ** 2
            * (1 / left_counts + 1 / right_counts)
            * is_valid
        )
        if gains[split_idx := gains.argmax()] > best_gain:
            best_split = Condition(
                name, True, float(values[split_idx : split_idx + 2].mean())
            )
            best_gain = gains[split_idx]
    return best_split


def _deduplicate_rules(
    rules: list[Rule], features: Mapping[str, np.ndarray]
) -> list[Rule]:
    """Deduplicate rules that match the same examples, keeping the shortest."""
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(rules, key=lambda rule: len(rule.conditions)):
        rules_by_mask.setdefault(np.packbits(rule.holds(features)).tobytes(), rule)
    return list(rules_by_mask.values())


def _fit_lasso(
    design_matrix: np.ndarray, labels: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Fit a lasso logistic regression with one weight per `design_matrix` row, intercept first."""
    _, unique_idx, inverse = np.unique(
        np.packbits(design_matrix, axis=0), True, True, axis=1
    )
    patterns = design_matrix[:, unique_idx].astype(float)
    is_rule = np.arange(len(design_matrix)) > 0
    l1_penalties = l1_penalty * is_rule
    l2_penalties = _INTERCEPT_RIDGE * ~is_rule

    def newton_step(
        weights: np.ndarray, sample_gradients: np.ndarray, sample_hessians: np.ndarray
    ) -> np.ndarray:
        gradient = (
            patterns @ np.bincount(inverse, sample_gradients) + l2_penalties * weights
        )
        hessian = patterns * np.bincount(
            inverse, sample_hessians
        ) @ patterns.T + np.diag(l2_penalties + 1e-9)
        return _coordinate_descent(weights, gradient, hessian, l1_penalties) - weights

    return fit_logistic(
        labels,
        len(design_matrix),
        lambda weights: (weights @ patterns)[inverse],
        lambda weights: l1_penalties @ np.abs(weights) + l2_penalties @ weights**2 / 2,
        newton_step,
    )


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic, greedily updating the weight with the largest gain."""
    weights = initial_weights.copy()
    hessian_diag = hessian.diagonal()
    while True:
        unpenalised = weights - gradient / hessian_diag
        proposed = np.sign(unpenalised) * np.maximum(
            np.abs(unpenalised) - l1_penalties / hessian_diag, 0
        )
        gains = hessian_diag * (proposed - weights) ** 2
        if gains[coord := gains.argmax()] < 1e-6:
            return weights
        gradient = gradient + hessian[coord] * (proposed[coord] - weights[coord])
        weights[coord] = proposed[coord]
