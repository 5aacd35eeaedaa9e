"""Queries for the rule-based entrance exam forecast and its evaluation."""

from pyspark.sql import DataFrame, SparkSession

from markwise.keys import EXAM
from markwise.operators import forecast
from markwise.plans.analysis import Analysis


def syllabus_blueprint(spark: SparkSession, folder: str) -> DataFrame:
    """Return each topic's share of the entrance exam, with the full marks of each paper taken."""
    return Analysis.load(spark, folder).syllabus_blueprint


def entrance_score_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each student's entrance score from their topic score rates and the syllabus weights."""
    return Analysis.load(spark, folder).entrance_score_forecast


def entrance_score_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecast gain if each student closed their mastery gaps, per topic and in total."""
    return Analysis.load(spark, folder).entrance_score_ceiling


def student_report_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per student and exam with the total, rank, target, forecast and study plan summary."""
    return Analysis.load(spark, folder, store=["advised_gains"]).student_report_cards


def blueprint_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare topic shares between each paper and the entrance exam, including topics found in only one."""
    analysis = Analysis.load(spark, folder)
    return forecast.compute_blueprint_coverage(
        analysis.sat_exams, analysis.syllabus_blueprint, analysis.topic_values
    )


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute forecast error against actual results, grouped by the number of topics assumed mastered."""
    analysis = Analysis.load(spark, folder, EXAM, store=["predictions"])
    return forecast.backtest(analysis.predictions, analysis.inputs["entrance_results"])
