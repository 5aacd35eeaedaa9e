"""Queries for mark allocation and student mastery by knowledge point, topic and question type."""

from pyspark.sql import DataFrame, SparkSession

from markwise.operators import tags
from markwise.plans.analysis import Analysis


def exam_problem_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the links from problems to knowledge points for exams with marks, including duplicates."""
    analysis = Analysis.load(spark, folder)
    links = tags.join_problem_links(
        analysis.inputs["problem_points"], analysis.exam_problems, tags.POINT
    )
    return links.select("examid", "problemid", "pointid")


def point_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Split each problem's marks evenly among its knowledge points."""
    return Analysis.load(spark, folder).point_weights


def point_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the knowledge points on each paper, with their syllabus position, hours and frequency."""
    return Analysis.load(spark, folder).point_values.drop(tags.POINT.score)


def point_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the knowledge points on each paper, with their attributes and available marks."""
    return Analysis.load(spark, folder).point_values


def student_point_mastery(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's marks and score rate per attempted knowledge point."""
    return Analysis.load(spark, folder).student_point_mastery


def topic_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the available marks per exam and top-level topic."""
    return Analysis.load(spark, folder).topic_values


def student_topic_mastery(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's marks and score rate per attempted topic."""
    return Analysis.load(spark, folder).student_topic_mastery


def class_topic_mastery(spark: SparkSession, folder: str) -> DataFrame:
    """Return each class's mean marks and score rate per topic."""
    return Analysis.load(spark, folder).class_topic_mastery


def exam_problem_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the links from problems to question types for exams with marks, including duplicates."""
    analysis = Analysis.load(spark, folder)
    links = tags.join_problem_links(
        analysis.inputs["problem_types"], analysis.exam_problems, tags.TYPE
    )
    return links.select("examid", "problemid", "questiontypeid")


def type_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Split each problem's marks evenly among its question types."""
    return Analysis.load(spark, folder).type_weights


def type_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the question types on each paper, with their parent, topic and frequency."""
    return Analysis.load(spark, folder).type_values.drop(tags.TYPE.score)


def type_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the question types on each paper, with their attributes and available marks."""
    return Analysis.load(spark, folder).type_values


def student_type_mastery(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's marks and score rate per attempted question type."""
    return Analysis.load(spark, folder).student_type_mastery
