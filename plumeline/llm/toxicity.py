"""A toxicity classifier on character n-grams with naive Bayes features (Wang and Manning, 2012).

The model is a logistic regression on n-gram densities, each scaled by its log-count ratio: how much
more likely the n-gram is to occur in toxic texts than in clean ones. Character n-grams need no word
list and also match inflected, compound and partly obfuscated words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from plumeline.llm.columns import with_text_fields
from plumeline.llm.training import fit_logistic, labelled_sample, logistic
from plumeline.llm.words import Texts
from plumeline.workspace import ship_package

SHORTEST, LONGEST = 3, 6
# Density is the square root of an n-gram's count per DENSITY_BYTES bytes, capped at MOST_DENSITY.
DENSITY_BYTES, MOST_DENSITY = 500, 2
PASSAGE_BYTES = 4000

_HASH_BITS = 23
# Fibonacci hashing: an odd multiplier near 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Minimum G-test statistic for selecting an n-gram, corresponding to p = 0.0001.
_MIN_EVIDENCE = 15
# N-grams below this log-count ratio are common ones that mostly identify the language.
_MIN_RATIO = 2
# The intercept is a constant feature with this value, so L2 regularization barely shrinks it.
_INTERCEPT_SCALE = 10


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose log odds are the intercept plus a weighted sum of n-gram densities."""

    intercept: float
    ngrams: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1, without a shuffle.

        A text gets the maximum score over its passages of about `PASSAGE_BYTES`, so toxic content
        is not diluted in long texts. Null and empty texts have no n-grams and are scored by the
        intercept alone.
        """

        def compute_log_odds(texts: Texts) -> dict:
            extract_densities = _make_density_extractor(self.ngrams)
            max_scores = [
                max(
                    self.weights[indices] @ values
                    for indices, values in map(extract_densities, passages)
                )
                for passages in map(_split_passages, texts.each)
            ]
            return {"score": self.intercept + np.array(max_scores)}

        scored = with_text_fields(docs, "score double", compute_log_odds)
        return scored.withColumn("score", logistic(col("score")))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 50_000,
    max_ngrams: int = 4096,
    reg_param: float = 0.1,
) -> ToxicityModel:
    """Fit a model to `labels` (`doc_id`, `label`) using at most `sample_size` documents.

    See `labelled_sample` for which labels are used. Spark counts the sample's n-grams and selects
    the `max_ngrams` most significantly associated with toxicity. Only their densities in the sample
    are collected to the driver. With no labels, every text scores 0.5. With a single class, every
    text gets the same score, biased towards that class.
    """
    sample = labelled_sample(docs, labels, sample_size)
    ngrams, ratios = _select_toxic_ngrams(sample, max_ngrams)

    def extract_features(texts: Texts) -> dict:
        indices, values = zip(*map(_make_density_extractor(ngrams), texts.each))
        return {"found": indices, "densities": values}

    examples = with_text_fields(
        sample, "found array<int>, densities array<double>", extract_features
    )
    table = examples.drop("text").toArrow().sort_by("doc_id")
    weights = _fit_scaled_regression(table, ratios, reg_param)
    return ToxicityModel(float(weights[-1]), ngrams, weights[:-1])


def ngram_hashes(text: bytes) -> np.ndarray:
    """Hash all n-grams of `SHORTEST` to `LONGEST` characters in lowercased, space-padded text."""
    padded = f" {text.decode(errors='replace').lower()} ".replace("\n", " ")
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, LONGEST):
        hashes.append((hashes[-1][:-1] + code_points[offset:]) * _HASH_MULTIPLIER)
    return np.concatenate(hashes[SHORTEST - 1 :]) >> (32 - _HASH_BITS)


def _split_passages(text: bytes) -> Iterator[bytes]:
    """Split a text into equal-sized passages that overlap by the maximum n-gram byte length."""
    n_passages = len(text) // PASSAGE_BYTES + 1
    bounds = [len(text) * i // n_passages for i in range(n_passages + 1)]
    return (text[start : end + 4 * LONGEST] for start, end in zip(bounds, bounds[1:]))


def _make_density_extractor(
    ngrams: np.ndarray,
) -> Callable[[bytes], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps a text to sparse (indices, densities) over the sorted `ngrams`."""
    is_selected = np.zeros(2**_HASH_BITS, bool)
    is_selected[ngrams] = True

    def extract_densities(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        hashes = ngram_hashes(text)
        matched_hashes, counts = np.unique(
            hashes[is_selected.take(hashes)], return_counts=True
        )
        values = np.minimum(
            MOST_DENSITY, np.sqrt(counts * DENSITY_BYTES / max(len(text), 1))
        )
        return np.searchsorted(ngrams, matched_hashes).astype(np.int32), values

    return extract_densities


def _select_toxic_ngrams(
    sample: DataFrame, max_ngrams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and log-count ratios of the top toxic n-grams by G statistic."""
    class_counts = dict(sample.groupBy("label").count().collect())
    n_clean = class_counts.get(0, 0)
    n_toxic = class_counts.get(1, 0)
    if not n_clean or not n_toxic:
        return np.empty(0, np.uint32), np.empty(0)
    counts = _ngram_counts(sample)

    clean, toxic = col("clean"), col("toxic")
    pooled_rate = (clean + toxic) / (n_clean + n_toxic)
    cells = [
        (clean, n_clean * pooled_rate),
        (n_clean - clean, n_clean * (1 - pooled_rate)),
    ]
    cells += [
        (toxic, n_toxic * pooled_rate),
        (n_toxic - toxic, n_toxic * (1 - pooled_rate)),
    ]
    terms = (
        when(obs > 0, obs * log(obs / expected)).otherwise(0) for obs, expected in cells
    )
    g_statistic = 2 * sum(terms)
    # Smooth both rates equally so that an unseen n-gram has a log-count ratio of zero.
    smoothing = 1 / (n_clean + n_toxic)
    ratio = log((toxic / n_toxic + smoothing) / (clean / n_clean + smoothing))
    significant = counts.filter((ratio >= _MIN_RATIO) & (g_statistic >= _MIN_EVIDENCE))
    top_ngrams = significant.orderBy(g_statistic.desc(), "ngram").limit(max_ngrams)
    table = top_ngrams.select("ngram", ratio.alias("ratio")).toArrow().sort_by("ngram")
    return table["ngram"].to_numpy().astype(np.uint32), table["ratio"].to_numpy()


def _ngram_counts(sample: DataFrame) -> DataFrame:
    """Return the document frequency of each `ngram` in `clean` and `toxic` texts."""
    ship_package(sample.sparkSession)
    texts = sample.select(col("text").cast("binary"), "label")
    partial = texts.mapInArrow(
        _count_partition_ngrams, "ngram int, clean int, toxic int"
    )
    return partial.groupBy("ngram").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts that contain each n-gram within one partition."""
    counts_by_label = np.zeros((2, 2**_HASH_BITS), np.int32)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            counts_by_label[label][
                ngram_hashes(text.as_py() or b"").astype(np.intp)
            ] += 1
    seen_hashes = np.flatnonzero(counts_by_label[0] | counts_by_label[1])
    clean, toxic = counts_by_label[:, seen_hashes]
    counts = pa.table(
        {"ngram": seen_hashes.astype(np.int32), "clean": clean, "toxic": toxic}
    )
    yield from counts.to_batches(max_chunksize=100_000)


def _fit_scaled_regression(
    examples: pa.Table, ratios: np.ndarray, reg_param: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return the weights, with the intercept last."""
    labels = examples["label"].to_numpy().astype(float)
    rows = pc.list_parent_indices(examples["found"]).to_numpy()
    columns, values = (
        pc.list_flatten(examples[x]).to_numpy() for x in ("found", "densities")
    )
    scaled = values * ratios[columns]

    def matvec(weights: np.ndarray) -> np.ndarray:
        sums = np.bincount(rows, scaled * weights[columns], len(labels))
        return sums + _INTERCEPT_SCALE * weights[-1]

    def transpose_matvec(row_values: np.ndarray) -> np.ndarray:
        sums = np.bincount(columns, scaled * row_values[rows], len(ratios))
        return np.append(sums, _INTERCEPT_SCALE * row_values.sum())

    def newton_step(
        weights: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> np.ndarray:
        return _conjugate_gradients(
            lambda vector: transpose_matvec(hessians * matvec(vector))
            + reg_param * vector,
            -transpose_matvec(gradients) - reg_param * weights,
        )

    def l2_penalty(weights: np.ndarray) -> float:
        return reg_param * weights @ weights / 2

    scale = np.append(ratios, _INTERCEPT_SCALE)
    return scale * fit_logistic(labels, len(scale), matvec, l2_penalty, newton_step)


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite linear system to a relative residual norm of 0.1."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > 0.01 * rhs @ rhs:
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
