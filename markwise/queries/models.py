"""Model-fitting queries. Predictive models log their holdout metrics and attach them to the prediction column."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from markwise.keys import EXAM
from markwise.models import (
    entrance_score,
    failure_risk,
    problem_difficulty,
    scales,
    study_groups,
    topic_rates,
)
from markwise.plans.analysis import Analysis
from markwise.settings import DEFAULT_CUTOFF

_HOLDOUT_START_DATE = DEFAULT_CUTOFF.date()


def equate_exams(spark: SparkSession, folder: str) -> DataFrame:
    """Put all exams on a common scale by estimating an average student's score rate on each."""
    analysis = Analysis.load(spark, folder, EXAM)
    return scales.equate_exams(analysis.overall_rates, analysis.scratch)


def calibrate_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate student ability and problem difficulty on a common scale."""
    analysis = Analysis.load(spark, folder, EXAM)
    return scales.calibrate_problems(
        analysis.sittings, analysis.inputs["problems"], analysis.scratch
    )


def learn_entrance_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return an out-of-sample prediction of each student's entrance score."""
    analysis = Analysis.load(spark, folder, EXAM, store=["class_roster"])
    exams = analysis.inputs["exams"]
    results = analysis.inputs["entrance_results"]
    return entrance_score.fit_predict(
        analysis.class_roster, exams, results, analysis.scratch
    ).reported()


def learn_topic_rates(
    spark: SparkSession, folder: str, cutoff: date = _HOLDOUT_START_DATE
) -> DataFrame:
    """Predict students' topic score rates for exams on or after the cutoff, training on earlier exams."""
    analysis = Analysis.load(spark, folder, EXAM)
    return topic_rates.fit_and_predict(
        analysis.topic_results, cutoff, analysis.scratch
    ).reported()


def learn_failure_risk(
    spark: SparkSession, folder: str, cutoff: date = _HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the risk of scoring below 60% for exams on or after the cutoff, training on earlier exams."""
    analysis = Analysis.load(spark, folder, EXAM)
    return failure_risk.learn(
        analysis.overall_rates, cutoff, analysis.scratch
    ).reported()


def learn_problem_difficulty(
    spark: SparkSession, folder: str, cutoff: date = _HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the mean score rate of each problem dated on or after the cutoff from its tags, marks and position."""
    analysis = Analysis.load(spark, folder, EXAM)
    master_tables = {
        name: analysis.inputs[name]
        for name in ("problems", "exams", "problem_points", "problem_types")
    }
    rates = analysis.student_problem_rates
    return problem_difficulty.learn(
        rates, **master_tables, cutoff=cutoff, scratch=analysis.scratch
    ).reported()


def cluster_study_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster students into five groups by topic strengths and weaknesses, regardless of overall level."""
    analysis = Analysis.load(spark, folder, EXAM)
    return study_groups.cluster_students(
        analysis.student_topic_mastery, analysis.scratch
    )
