"""Ranks, distributions and comparisons across classes and schools."""

from pyspark.sql import DataFrame, SparkSession

from markwise.keys import EXAM
from markwise.operators import marks, neighbours, standings
from markwise.plans.analysis import Analysis


def exam_wide_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's school rank, exam-wide rank and percentile."""
    return standings.compute_exam_wide_ranks(
        Analysis.load(spark, folder, store=["class_roster"]).class_roster
    )


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count students per exam and integer total, with the cumulative count at or above each total."""
    return standings.compute_score_distribution(
        Analysis.load(spark, folder, EXAM).class_roster
    )


def approx_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute six approximate percentiles of the total scores for each exam."""
    return standings.compute_total_quantiles(
        Analysis.load(spark, folder, EXAM).class_roster
    )


def topic_mastery_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean and median topic score rates at exam, school and class level."""
    return standings.build_topic_drilldown(
        Analysis.load(spark, folder).student_topic_mastery
    )


def approx_similar_students(spark: SparkSession, folder: str) -> DataFrame:
    """Find each student's five approximate nearest neighbours on an exam, based on per-problem marks."""
    analysis = Analysis.load(spark, folder, EXAM)
    full_sittings = marks.sittings(analysis.inputs["scores"], analysis.exam_sizes)
    return neighbours.find_similar_students(
        analysis.scratch.keep(full_sittings), analysis.scratch
    )
