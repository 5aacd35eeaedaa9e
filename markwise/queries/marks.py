"""Queries for current marks, exam rosters and per-problem performance."""

from pyspark.sql import DataFrame, SparkSession

from markwise.keys import EXAM
from markwise.plans.analysis import Analysis


def current_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate re-uploads and corrections to one valid mark per student and problem, with school and class."""
    return Analysis.load(spark, folder).current_marks


def exam_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exams that have usable marks, including those missing from the master data."""
    return Analysis.load(spark, folder).exam_ids


def exam_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return the syllabus, full marks and problems of each exam in the master data that has marks."""
    return Analysis.load(spark, folder).exam_context


def exam_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Return all problems of the exams that have marks, including unanswered problems."""
    return Analysis.load(spark, folder).exam_problems


def class_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return the students who took each exam, with school, class, and the total and rank from the source file."""
    return Analysis.load(spark, folder).class_roster


def target_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's next target score: their total plus five, capped at full marks."""
    return Analysis.load(spark, folder, EXAM).target_scores


def student_problem_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's score rate (marks earned / marks available) per answered problem."""
    return Analysis.load(spark, folder).student_problem_rates


def problem_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean score rate per class and problem, flagging problems that were easy for the class."""
    return Analysis.load(spark, folder).problem_difficulty


def difficulty_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's marks on easy problems and on all others, with the matching class statistics."""
    return Analysis.load(spark, folder).difficulty_profile


def student_performance_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each student as 'underperformed', 'limited ability' or 'on track', with the shortfalls behind it."""
    return Analysis.load(spark, folder).student_performance_labels
