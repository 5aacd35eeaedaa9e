"""Queries that track students and knowledge points across the school year."""

from pyspark.sql import DataFrame, SparkSession

from markwise.functions.skew import HotKeys
from markwise.keys import EXAM
from markwise.operators import history, pages, syllabus_tree, weak_points
from markwise.plans.analysis import Analysis


def student_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's overall score rate per exam, with their previous, recent and best rates."""
    rates = Analysis.load(spark, folder, EXAM, store=["overall_rates"]).overall_rates
    return history.compute_progress(rates, HotKeys(rates, ["studentid"]))


def class_value_added(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each class's value added on a shared exam, relative to predictions from prior results."""
    analysis = Analysis.load(spark, folder, store=["overall_rates"])
    rates = analysis.overall_rates
    return history.value_added(
        analysis.scratch.keep(
            history.with_prior_mean(rates, HotKeys(rates, ["studentid"]))
        )
    )


def cumulative_point_mastery(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each student's mastery per knowledge point across all their exams."""
    return history.compute_cumulative_mastery(
        Analysis.load(spark, folder, EXAM).point_results
    )


def knowledge_tree_mastery(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each student's marks for the year from knowledge points to sections and topics."""
    analysis = Analysis.load(spark, folder, EXAM, store=["sittings"])
    results, paths = analysis.together("point_results", "ancestor_paths")
    estimated_rows = analysis.sittings.count() * pages.PAGE_SIZE
    # Shuffle by student once so the yearly aggregation and the tree rollup share the partitioning.
    by_student = HotKeys(analysis.sittings, ["studentid"]).gather(
        results, estimated_rows, spread_by=EXAM
    )
    return syllabus_tree.roll_up_mastery(
        history.compute_cumulative_mastery(by_student), paths, estimated_rows
    )


def persistent_weak_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find knowledge points where a student scored below their peers on at least three consecutive tests."""
    analysis = Analysis.load(spark, folder)
    point_tests = analysis.point_tests
    return history.find_persistent_weaknesses(
        point_tests, HotKeys(analysis.scored_points, ["studentid"])
    )


def plan_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Compare improvement on the next test of a knowledge point, with and without a recommendation."""
    analysis = Analysis.load(spark, folder)
    estimated_rows = analysis.scored_points.count() * pages.PAGE_SIZE
    return history.compute_follow_up_changes(
        analysis.point_tests,
        HotKeys(analysis.scored_points, ["studentid"]),
        estimated_rows,
    )


def weak_point_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of weak knowledge points that frequently co-occur."""
    analysis = Analysis.load(spark, folder)
    return weak_points.compute_co_occurrence(analysis.point_tests, analysis.hot_exams)


def approx_weak_point_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of students advised to study each knowledge point, by month and overall."""
    return weak_points.reach(Analysis.load(spark, folder).point_advice)
