"""Linear models fitted with MLlib and returned as plain column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    forall,
    greatest,
    lit,
)

from plumeline.functions.numbers import is_finite
from plumeline.workspace import cached

# A small ridge penalty prevents a singular fit when features are constant or duplicated.
_RIDGE = 1e-4


def fit_median_regression(
    training_df: DataFrame,
    target: Column,
    features: Sequence[Column],
    tolerance: float = 1e-3,
    min_residual: float = 0.05,
) -> Column:
    """Fit a least absolute deviations model, robust to `target` outliers, and return its prediction.

    Uses iteratively reweighted least squares (IRLS), weighting each row by the inverse of its
    previous absolute residual, floored at `min_residual`. Stops once the relative improvement in
    mean absolute error is at most `tolerance`. Predicts 0 if there are no training rows.
    """
    rows = _get_training_rows(training_df, target, features)
    feature_values = [col("values")[index] for index in range(len(features))]
    regression = LinearRegression(solver="normal", weightCol="weight", regParam=_RIDGE)
    with cached(rows):
        if not rows.count():
            return lit(0.0)
        abs_residual, mae = lit(1.0), math.inf
        while True:
            weight = 1 / greatest(abs_residual, lit(min_residual))
            model = regression.fit(
                _with_feature_vector(rows).withColumn("weight", weight)
            )
            abs_residual = F.abs(
                col("label") - _linear_predictor(model, feature_values)
            )
            previous_mae, mae = mae, rows.agg(avg(abs_residual)).first()[0]
            if not mae < (1 - tolerance) * previous_mae:
                return _linear_predictor(model, features)


def fit_logistic_regression(
    training_df: DataFrame, outcome: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return the predicted probability of the boolean `outcome`.

    If either class is missing from the training data, returns the Laplace-smoothed positive rate
    as a constant.
    """
    rows = _get_training_rows(training_df, outcome, features)
    with cached(rows):
        total_count, positive_count = rows.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if positive_count in (0, total_count):
            return lit((positive_count + 1) / (total_count + 2))
        model = LogisticRegression(regParam=10 * _RIDGE, tol=1e-4).fit(
            _with_feature_vector(rows)
        )
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def _get_training_rows(
    training_df: DataFrame, label: Column, features: Sequence[Column]
) -> DataFrame:
    """Return the training rows whose label and features are all finite.

    Extreme readings can overflow to non-finite values, which MLlib rejects.
    """
    rows = training_df.select(
        label.cast("double").alias("label"), array(*features).alias("values")
    )
    return rows.filter(is_finite(col("label")) & forall("values", is_finite))


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("values")))


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, lit(model.intercept))
