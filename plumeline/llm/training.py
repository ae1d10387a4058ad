"""Shared classifier utilities: cross-validation folds, bounded sampling and logistic regression."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, exp, xxhash64

from plumeline.workspace import materialize_parquet

_TOLERANCE = 1e-6


def in_fold(n_folds: int, fold: int) -> Column:
    """Test if the CRC-32 of `doc_id` as a string, modulo `n_folds`, is `fold`. False for nulls."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample at most `sample_size` documents by id hash, returning `doc_id`, `text` and `label`.

    `labels` has `doc_id` and `label` (0 or 1). Null ids, null labels and ids with conflicting
    labels are skipped. If an id has several texts, the lexicographically smallest is used.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).join(
        docs, "doc_id", "left_semi"
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    sampled = (
        label_ranges.filter("label = top")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    # The limit bounds the broadcast size, and only the sampled texts are shuffled.
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return materialize_parquet(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + exp(-log_odds))


def fit_logistic(
    labels: np.ndarray,
    n_weights: int,
    log_odds: Callable[[np.ndarray], np.ndarray],
    penalty: Callable[[np.ndarray], float],
    newton_step: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the weights that minimize logistic loss plus `penalty`, using damped Newton steps.

    `newton_step` receives the weights and the first and second derivatives of each example's loss
    with respect to its log odds.
    """

    def compute_loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * labels) * log_odds(weights)).sum() + penalty(
            weights
        )

    weights = np.zeros(n_weights)
    loss = compute_loss(weights)
    while True:
        probabilities = np.exp(-np.logaddexp(0, -log_odds(weights)))
        step = newton_step(
            weights, probabilities - labels, probabilities * (1 - probabilities)
        )
        while (new_loss := compute_loss(weights + step)) > loss:
            step /= 2
        weights += step
        if loss - new_loss <= _TOLERANCE * (1 + new_loss):
            return weights
        loss = new_loss
