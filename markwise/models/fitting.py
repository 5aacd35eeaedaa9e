"""Shared fitting and evaluation helpers for the prediction models."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_RIDGE = 1e-4


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and its evaluation metrics on held-out data."""

    rows: DataFrame
    column: str
    quality: dict[str, float | None]

    def reported(self) -> DataFrame:
        """Log the metrics and return the rows with the non-null metrics as metadata on the prediction column."""
        log.info("Held-out quality of %s: %s", self.column, self.quality)
        metrics = {
            name: value for name, value in self.quality.items() if value is not None
        }
        return self.rows.withMetadata(self.column, {"held_out": metrics})


def squared_errors(
    actual: Column, predicted: Column, baseline: float
) -> dict[str, Column]:
    """Return aggregate expressions for the label count, the model's MSE and the MSE of a constant `baseline`."""
    return {
        "n_rows": F.count(actual),
        "mse": F.avg(F.pow(actual - predicted, 2)),
        "constant_mse": F.avg(F.pow(actual - baseline, 2)),
    }


def fit_regression(
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    fallback: float,
    weight: Column | None = None,
    logistic: bool = False,
) -> Column:
    """Fit a linear or logistic regression and return its prediction as a column expression.

    Null features are imputed with their training mean. If all labels are equal, the prediction is that
    value; if there are no labels, it is `fallback`.
    """
    stats_df = train_df.agg(
        F.min(label),
        F.max(label),
        *[F.coalesce(F.avg(name), F.lit(0.0)) for name in features]
    )
    min_label, max_label, *means = stats_df.first()
    if min_label == max_label:
        return F.lit(fallback if min_label is None else float(min_label))

    centred = [
        F.coalesce(F.col(name) - mean, F.lit(0.0))
        for name, mean in zip(features, means)
    ]
    examples = train_df.select(
        array_to_vector(F.array(*centred)).alias("features"),
        label.alias("label"),
        (F.lit(1.0) if weight is None else weight).alias("weight"),
    )
    estimator = LogisticRegression if logistic else LinearRegression
    model = estimator(weightCol="weight", regParam=_RIDGE, tol=1e-4).fit(examples)
    raw_score = sum(
        (value * float(coef) for value, coef in zip(centred, model.coefficients)),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-raw_score)) if logistic else raw_score


def shrunken_means(
    train_df: DataFrame,
    keys: Sequence[str],
    residual: Column,
    prior_weight: float,
    weight: Column | None = None,
) -> DataFrame:
    """Return each key's mean residual as `effect`, shrunk toward 0 with a pseudo-count of `prior_weight`."""
    weight = F.lit(1.0) if weight is None else weight
    effect = F.sum(weight * residual) / (F.sum(weight) + prior_weight)
    return train_df.groupBy(*keys).agg(effect.alias("effect"))
