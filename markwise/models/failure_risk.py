"""Predict which students are at risk of failing upcoming exams."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markwise.functions.numeric import clamp
from markwise.functions.skew import join_lookup
from markwise.keys import EXAM, SITTING
from markwise.models.fitting import Predictions, fit_regression, squared_errors
from markwise.sources.scratch import Scratch

# Smoothing pseudo-count: each student's history includes this many extra exams at the global mean.
_PRIOR_EXAMS = 0.5
_HALF_LIFE_DAYS = 60


def _exam_history_terms(cutoff: date, mean_rate: float) -> dict[str, Column]:
    """Return one exam's contributions to the student's history aggregates, or 0 outside the training period."""
    deviation = clamp("rate") - mean_rate
    decay = F.pow(0.5, F.datediff(F.lit(cutoff), "examdate") / _HALF_LIFE_DAYS)
    terms = {
        "n_exams": F.lit(1.0),
        "lead": deviation,
        "recency": decay,
        "recent_lead": decay * deviation,
    }
    return {
        name: F.when(F.col("examdate") < cutoff, term).otherwise(0.0)
        for name, term in terms.items()
    }


def learn(rates: DataFrame, cutoff: date, scratch: Scratch) -> Predictions:
    """Predict the `risk` of scoring below 60% on each exam on or after `cutoff`, using logistic regression.

    The features are the student's overall and recency-weighted performance before `cutoff`. Training
    features are leave-one-out: they exclude the row's own exam, as is the case at prediction time.
    """
    is_train = F.col("examdate") < cutoff
    label = F.col("failed").cast("double")
    failed = (5 * F.col("totalscore") < 3 * F.col("examtotalscore")).alias("failed")
    sittings, train_stats = scratch.keep_and_measure(
        rates.filter(F.col("examdate").isNotNull()).select(
            *SITTING, "examdate", "rate", failed
        ),
        mean_rate=F.avg(F.when(is_train, clamp("rate"))),
        failed_share=F.avg(F.when(is_train, label)),
    )

    terms = _exam_history_terms(cutoff, train_stats["mean_rate"] or 0.0)
    sum_exprs = [F.sum(term).alias(name) for name, term in terms.items()]
    history_df = sittings.filter(is_train).groupBy("studentid").agg(*sum_exprs)
    leave_one_out = {name: F.zeroifnull(name) - term for name, term in terms.items()}
    features = {
        "level": leave_one_out["lead"] / (leave_one_out["n_exams"] + _PRIOR_EXAMS),
        "recent_level": leave_one_out["recent_lead"]
        / (leave_one_out["recency"] + _PRIOR_EXAMS),
    }
    features_df = join_lookup(
        sittings, history_df, ["studentid"], "left", spread_by=EXAM
    ).withColumns(features)
    features_df = scratch.keep(
        features_df.select(*SITTING, "examdate", "failed", *features), "features"
    )

    risk = fit_regression(
        features_df.filter(is_train), list(features), label, fallback=0.5, logistic=True
    )
    predictions, metrics = scratch.keep_and_measure(
        features_df.filter(~is_train).select(*SITTING, "failed", risk.alias("risk")),
        **squared_errors(label, F.col("risk"), train_stats["failed_share"] or 0.0),
    )
    if metrics["n_rows"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
        metrics["auc"] = evaluator.evaluate(
            predictions.select("risk", label.alias("label"))
        )
    return Predictions(predictions, "risk", metrics)
