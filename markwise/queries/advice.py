"""Queries for peer baselines, performance gaps and study recommendations."""

from pyspark.sql import DataFrame, SparkSession

from markwise.keys import EXAM, EXAM_SCHOOL, SITTING
from markwise.operators import advice, practice
from markwise.plans.analysis import Analysis


def point_band_baselines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return peer baselines per class, score band and knowledge point."""
    return Analysis.load(spark, input_dir).point_band_baselines


def point_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the knowledge points on which a student scores below classmates with similar total scores."""
    return Analysis.load(spark, input_dir).point_gaps


def point_study_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return recommended knowledge points per student, with study hours and priority order."""
    return Analysis.load(spark, input_dir).point_study_plan


def school_wide_study_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return study plans using peer baselines from all classes in the student's school."""
    plan = Analysis.load(spark, input_dir, EXAM_SCHOOL).point_advice
    return plan.select(
        *EXAM_SCHOOL, "studentid", "pointid", "n_students", *advice.PLAN_METRIC_COLUMNS
    )


def exam_wide_study_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return study plans using peers from all schools, which gives more stable baselines on joint exams."""
    plan = Analysis.load(spark, input_dir, EXAM).point_advice
    return plan.select(*SITTING, "pointid", "n_students", *advice.PLAN_METRIC_COLUMNS)


def plan_to_target(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the prefix of each study plan needed to reach the target score, with the required study hours."""
    return Analysis.load(spark, input_dir).plan_to_target


def type_band_baselines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return peer baselines per class, score band and question type."""
    return Analysis.load(spark, input_dir).type_band_baselines


def type_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the question types on which a student scores below classmates with similar totals, by any margin."""
    return Analysis.load(spark, input_dir).type_gaps


def type_study_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return recommended question types for each student to practise, with priority order."""
    return Analysis.load(spark, input_dir).type_study_plan


def class_reteach_priorities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each class's top five knowledge points by recoverable marks."""
    return advice.rank_reteach_priorities(Analysis.load(spark, input_dir).point_advice)


def practice_problem_picks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recommend three unseen problems from earlier exams for the top knowledge point in each student's plan."""
    analysis = Analysis.load(spark, input_dir, store=["weighted_points"])
    plan = analysis.point_advice
    exams = analysis.inputs["exams"]
    return practice.pick_problems(
        plan, analysis.point_weights, exams, analysis.scored_points, analysis.scratch
    )
