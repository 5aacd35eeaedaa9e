"""Predict entrance scores with a model trained on actual results instead of the fixed forecast rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markwise.functions.numeric import clamp, safe_divide
from markwise.functions.skew import join_lookup
from markwise.keys import EXAM, SITTING
from markwise.models.fitting import Predictions, fit_regression
from markwise.operators.forecast import ENTRANCE_FULL_MARKS
from markwise.session import run_concurrently
from markwise.sources.scratch import Scratch

N_FOLDS = 5

_FEATURES = ("mean_rate", "mean_lead", "trend", "steadiness")


def _build_student_features(roster: DataFrame, exams: DataFrame) -> DataFrame:
    """Compute each student's mean score rate and the mean, trend and spread of their deviation from exam means."""
    exam_stats = (
        roster.groupBy("examid")
        .agg(F.avg("totalscore").alias("mean_total"))
        .join(exams, "examid")
    )
    sittings = join_lookup(
        roster.select(*SITTING, "totalscore"), exam_stats, EXAM, "left"
    )
    rate = clamp(safe_divide("totalscore", "examtotalscore"))
    deviation = rate - clamp(safe_divide("mean_total", "examtotalscore"))
    return sittings.groupBy("studentid").agg(
        F.avg(rate).alias("mean_rate"),
        F.avg(deviation).alias("mean_lead"),
        F.covar_pop(deviation, F.unix_date("examdate")).alias("trend"),
        F.stddev_pop(deviation).alias("steadiness"),
    )


def fit_predict(
    roster: DataFrame, exams: DataFrame, entrance_results: DataFrame, scratch: Scratch
) -> Predictions:
    """Predict every student's entrance score by cross-fitted linear regression.

    Students are assigned to folds by a hash of their id. Each fold is scored by a model trained on the
    labelled students in the other folds, which prevents label leakage and gives an out-of-fold error.
    """
    students = _build_student_features(roster, exams).join(
        entrance_results, "studentid", "left"
    )
    students = scratch.keep(
        students.withColumn("fold", F.pmod(F.hash("studentid"), F.lit(N_FOLDS))),
        "students",
    )
    label = F.col("entrancescore")

    def fit_excluding_fold(fold: int) -> Column:
        train_df = students.filter(label.isNotNull() & (F.col("fold") != fold))
        return fit_regression(
            train_df, _FEATURES, label, fallback=ENTRANCE_FULL_MARKS / 2
        )

    fold_predictions = F.array(
        *run_concurrently(scratch.spark, fit_excluding_fold, range(N_FOLDS))
    )
    scored_df = students.withColumn(
        "raw", F.get(fold_predictions, F.col("fold"))
    ).select(
        "studentid",
        label,
        clamp("raw", 0.0, ENTRANCE_FULL_MARKS).alias("predicted_score"),
    )
    predictions, metrics = scratch.keep_and_measure(
        scored_df,
        n_rows=F.count(label),
        rmse=F.sqrt(F.avg(F.pow(label - F.col("predicted_score"), 2))),
        label_std=F.stddev_pop(label),
    )
    return Predictions(predictions, "predicted_score", metrics)
