"""Queries that backfill the streaming jobs by replaying a stored table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from markwise.sources.inputs import Inputs
from markwise.sources.scratch import Scratch
from markwise.streaming.job import StreamingJob
from markwise.streaming.marks import (
    ClassStatistics,
    CurrentMarks,
    ProblemDifficulty,
    StudyPlans,
)
from markwise.streaming.monitor import UploadMonitor
from markwise.streaming.sheets import SheetConversion
from markwise.streaming.sources import replay


def _run_replay(
    spark: SparkSession, folder: str, job_type: type[StreamingJob]
) -> DataFrame:
    job = job_type(Inputs.from_folder(spark, folder), Scratch(spark).folder)
    with Scratch(spark) as scratch:
        return job.catch_up(replay(spark, folder, job.SOURCE, scratch))


def stream_sheet_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each mark sheet to long-format scores once, as it arrives."""
    return _run_replay(spark, folder, SheetConversion)


def stream_current_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each micro-batch into the current marks."""
    return _run_replay(spark, folder, CurrentMarks)


def stream_problem_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Update each problem's difficulty across all schools as marks and corrections arrive."""
    return _run_replay(spark, folder, ProblemDifficulty)


def stream_class_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Update each class's student count and the mean, maximum and spread of its totals as files arrive."""
    return _run_replay(spark, folder, ClassStatistics)


def stream_study_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Update each class's study plans whenever its marks change."""
    return _run_replay(spark, folder, StudyPlans)


def stream_upload_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files, lines and invalid lines received per day and school."""
    return _run_replay(spark, folder, UploadMonitor)
