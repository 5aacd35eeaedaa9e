"""Predict the difficulty of the problems on a new exam before it is taken."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markwise.functions.numeric import clamp
from markwise.functions.skew import join_lookup
from markwise.models.fitting import (
    Predictions,
    fit_regression,
    shrunken_means,
    squared_errors,
)
from markwise.operators import tags
from markwise.operators.tags import POINT, TYPE, TagColumns
from markwise.sources.scratch import Scratch

# Evaluate only problems with at least this many answers, as means of smaller samples are mostly noise.
MIN_STUDENTS_FOR_EVALUATION = 10

_FEATURES = ("place", "place_squared", "log_marks", "place_by_marks")
_STUDENTS_FOR_HALF_WEIGHT = 5.0
_PRIOR_PROBLEMS = {TYPE: 8.0, POINT: 2.0}


def _build_problem_features(
    problems: DataFrame, exams: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the features and observed outcomes of every problem that has an exam date."""
    outcomes = rates.groupBy("problemid").agg(
        F.count("problemrate").alias("n_students"),
        F.avg(clamp("problemrate")).alias("actual_rate"),
    )
    has_number = F.col("problemnumber").isNotNull()
    position = F.percent_rank().over(
        Window.partitionBy("examid", has_number).orderBy("problemnumber")
    )
    return (
        problems.join(exams.select("examid", "examdate").dropna(), "examid")
        .withColumns(
            {"place": F.when(has_number, position), "log_marks": F.log("problemscore")}
        )
        .withColumn("place_squared", F.col("place") * F.col("place"))
        .withColumn("place_by_marks", F.col("place") * F.col("log_marks"))
        .join(outcomes, "problemid", "left")
        .fillna(0, ["n_students"])
    )


def _add_tag_effects(
    estimates: DataFrame, links: DataFrame, tag_columns: TagColumns, scratch: Scratch
) -> DataFrame:
    """Adjust each problem's `estimate` by the shrunken mean training residuals of its tags."""
    residual = (F.col("actual_rate") - F.col("estimate")).alias("residual")
    residuals = estimates.select("examid", "problemid", "weight", residual)
    tag_residuals = scratch.keep(tags.weights(links, residuals, tag_columns))
    effects = shrunken_means(
        tag_residuals.filter(F.col("weight") > 0),
        [tag_columns.id],
        F.col("residual"),
        _PRIOR_PROBLEMS[tag_columns],
        F.col("weight") * F.col("proportion"),
    )
    adjustments = (
        join_lookup(tag_residuals, effects, [tag_columns.id], spread_by=["problemid"])
        .groupBy("problemid")
        .agg(F.sum(F.col("proportion") * F.col("effect")).alias("shift"))
    )
    joined_df = estimates.join(adjustments, "problemid", "left")
    return joined_df.withColumn(
        "estimate", F.col("estimate") + F.zeroifnull("shift")
    ).drop("shift")


def learn(
    rates: DataFrame,
    problems: DataFrame,
    exams: DataFrame,
    problem_points: DataFrame,
    problem_types: DataFrame,
    cutoff: date,
    scratch: Scratch,
) -> Predictions:
    """Predict the mean score rate of every problem dated on or after `cutoff`, training on earlier problems.

    First fit a regression on each problem's maximum marks and position in the exam, then estimate
    question type and knowledge point effects from the residuals.
    """
    n_students = F.col("n_students")
    actual = F.col("actual_rate")
    is_train = F.col("examdate") < cutoff
    eval_label = F.when(n_students >= MIN_STUDENTS_FOR_EVALUATION, actual)
    weight = F.when(
        is_train, n_students / (n_students + _STUDENTS_FOR_HALF_WEIGHT)
    ).otherwise(0.0)
    features_df, stats = scratch.keep_and_measure(
        _build_problem_features(problems, exams, rates).withColumn("weight", weight),
        mean=F.avg(F.when(is_train, eval_label)),
    )

    train_df = features_df.filter(F.col("weight") > 0)
    estimates = features_df.withColumn(
        "estimate", fit_regression(train_df, _FEATURES, actual, 0.5, F.col("weight"))
    )
    estimates = _add_tag_effects(estimates, problem_types, TYPE, scratch)
    estimates = _add_tag_effects(estimates, problem_points, POINT, scratch)

    predicted = clamp("estimate").alias("predicted_rate")
    predictions, metrics = scratch.keep_and_measure(
        estimates.filter(~is_train).select(
            "problemid", "examid", n_students, actual, predicted
        ),
        **squared_errors(
            eval_label,
            F.col("predicted_rate"),
            0.5 if stats["mean"] is None else stats["mean"],
        ),
    )
    return Predictions(predictions, "predicted_rate", metrics)
