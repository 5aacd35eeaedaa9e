"""Queries for the individual report feeds."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from markwise.jobs import publishing
from markwise.keys import EXAM
from markwise.plans.analysis import Analysis
from markwise.settings import DEFAULT_CUTOFF
from markwise.sources.inputs import Inputs
from markwise.sources.scratch import Scratch


def _rows(analysis: Analysis, feed_name: str) -> DataFrame:
    return publishing.build_feed(analysis, feed_name, datetime.now(UTC))


def _publish_to_scratch(analysis: Analysis, feed_name: str) -> DataFrame:
    return publishing.publish_feed(
        analysis, feed_name, analysis.scratch.location("serving"), datetime.now(UTC)
    )


def feed_point_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's recommended knowledge points, with hours and integer percentages."""
    return _rows(Analysis.load(spark, folder), "feed_point_plan")


def feed_type_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's recommended question types, with the run timestamp."""
    return _rows(Analysis.load(spark, folder), "feed_type_plan")


def feed_student_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's total and rank per exam."""
    return _rows(Analysis.load(spark, folder, EXAM), "feed_student_summary")


def feed_student_problem_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's mark and percentage per answered problem."""
    return _rows(Analysis.load(spark, folder, EXAM), "feed_student_problem_rates")


def feed_student_point_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's percentage per knowledge point, whether or not it is recommended."""
    return _rows(Analysis.load(spark, folder, EXAM), "feed_student_point_rates")


def feed_student_type_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's percentage per question type, whether or not it is recommended."""
    return _rows(Analysis.load(spark, folder, EXAM), "feed_student_type_rates")


def feed_knowledge_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leaf nodes of each student's knowledge map: recommended points with their parent and topic."""
    return _rows(Analysis.load(spark, folder), "feed_knowledge_map")


def feed_knowledge_map_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Append the direct parents of the recommended knowledge points to a serving table."""
    return _publish_to_scratch(
        Analysis.load(spark, folder, store=["sittings"]), "feed_knowledge_map_parents"
    )


def feed_tested_topics(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Publish each school's tested topics as of the cutoff, then upsert from the full input."""
    inputs = Inputs.from_folder(spark, folder)
    location = Scratch(spark).location("tested_topics")
    publishing.upsert_tested_topics(
        spark, inputs.uploaded_before(cutoff), location, first_publication=True
    )
    return publishing.upsert_tested_topics(spark, inputs, location)


def feed_class_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard deviation of total scores per class and exam."""
    return _rows(Analysis.load(spark, folder), "feed_class_spread")


def feed_exam_problem_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each problem's mean percentage across all students who took the exam."""
    return _rows(Analysis.load(spark, folder, EXAM), "feed_exam_problem_rates")


def feed_class_problem_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each problem's mean percentage per class."""
    return _rows(Analysis.load(spark, folder), "feed_class_problem_rates")


def feed_topic_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each topic's percentage across all students who took the exam."""
    return _rows(Analysis.load(spark, folder, EXAM), "feed_topic_rates")


def feed_school_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Append student counts and score statistics per school and exam to a serving table."""
    return _publish_to_scratch(Analysis.load(spark, folder), "feed_school_scores")
