"""Ingestion jobs that load mark sheets, long-format score files and score bands into tables.

Each job writes named tables to its output directory, overwrites them on a rerun and never modifies
its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwise.operators import bands, score_files, sheets
from markwise.plans.analysis import Analysis
from markwise.session import run_concurrently
from markwise.settings import DEFAULTS, Settings
from markwise.sources import csv_files
from markwise.sources.inputs import Inputs
from markwise.sources.scratch import Scratch
from markwise.sources.tables import overwrite_table

SHEET_SCORES = "sheet_scores"
SHEET_SCORES_CSV = "sheet_scores_csv"
REJECTED_LINES = "rejected_sheet_lines"
SCORES = "scores"
UNREAD_FILES = "unread_files"
SCORE_BANDS = "score_bands"
DERIVED_BANDS = "derived_score_bands"
DERIVED_BANDS_CSV = "derived_score_bands_csv"
STUDY_PLANS = "study_plans"

PLAN_MASTER_TABLES = (
    "problems",
    "exams",
    "problem_points",
    "syllabus_points",
    "students",
    "score_bands",
)


def _build_rejects(
    conversion: sheets.ConvertedSheets, unread_files_df: DataFrame
) -> DataFrame:
    """Union the conversion's rejects with one row per unread file. Empty files are reported as bad headers."""
    file_rejects_df = unread_files_df.replace(
        csv_files.EMPTY_FILE, sheets.BAD_HEADER, "reason"
    ).drop("uploadedat")
    return conversion.rejected().unionByName(
        file_rejects_df.withColumn("lineno", F.lit(1)), allowMissingColumns=True
    )


def quarantine_sheets(
    spark: SparkSession, inbox: str, output: str, header_lines: int = 2
) -> DataFrame:
    """Write and return the files and lines that a conversion would reject, with their rejection reasons."""
    with Scratch(spark) as scratch:
        conversion = sheets.ConvertedSheets(
            csv_files.read_mark_sheets(spark, inbox), scratch, header_lines
        )
        return overwrite_table(
            _build_rejects(conversion, csv_files.unread_files(spark, inbox)),
            output,
            REJECTED_LINES,
        )


def convert_mark_sheets(
    spark: SparkSession, inbox: str, output: str, header_lines: int = 2
) -> DataFrame:
    """Unpivot wide mark sheets into long-format scores with totals and ranks, and return the scores.

    The scores are written as headerless CSV and as a table that also records each score's source file
    and line. Rejected sheets, rejected lines and unreadable files go to a quarantine table.
    """
    with Scratch(spark) as scratch:
        conversion = sheets.ConvertedSheets(
            csv_files.read_mark_sheets(spark, inbox), scratch, header_lines
        )
        rejects_df = _build_rejects(conversion, csv_files.unread_files(spark, inbox))
        outputs = {SHEET_SCORES: conversion.scores(), REJECTED_LINES: rejects_df}
        scores_df, _ = run_concurrently(
            spark, lambda name: overwrite_table(outputs[name], output, name), outputs
        )
    csv_files.write_scores(scores_df, output, SHEET_SCORES_CSV)
    return scores_df


def load_score_files(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Load long-format score files into a typed scores table, and return the written table.

    Unreadable files in a CSV directory are recorded in a separate table.
    """
    with Scratch(spark) as scratch:
        lines_df = csv_files.read_score_lines(spark, inbox, scratch)
        outputs = {
            SCORES: score_files.parse_scores(lines_df),
            UNREAD_FILES: csv_files.unread_files(spark, inbox),
        }
        return run_concurrently(
            spark, lambda name: overwrite_table(outputs[name], output, name), outputs
        )[0]


def load_score_bands(spark: SparkSession, band_file: str, output: str) -> DataFrame:
    """Load the manually maintained score band file into a table, and return the written table."""
    return overwrite_table(
        csv_files.read_score_bands(spark, band_file), output, SCORE_BANDS
    )


def derive_score_bands(
    spark: SparkSession, source: Inputs | str, output: str
) -> DataFrame:
    """Derive score bands from actual totals, write them as a table and a CSV band file, and return the table."""
    bands_df = overwrite_table(
        bands.derive_bands(Analysis(Inputs.of(spark, source)).class_roster),
        output,
        DERIVED_BANDS,
    )
    csv_files.write_score_bands(bands_df, output, DERIVED_BANDS_CSV)
    return bands_df


def sheets_to_study_plans(
    spark: SparkSession,
    inbox: str,
    masters: Inputs | str,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Convert the mark sheets, then write and return study plans based only on those scores."""
    inputs = Inputs.of(spark, masters)
    inputs.require(*PLAN_MASTER_TABLES)
    scores_df = convert_mark_sheets(spark, inbox, output)
    with Scratch(spark) as scratch:
        analysis = Analysis(
            inputs.replace(scores=scores_df), settings=settings, scratch=scratch
        )
        return overwrite_table(analysis.brief_study_plan, output, STUDY_PLANS)
