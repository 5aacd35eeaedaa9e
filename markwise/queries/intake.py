"""Ingestion queries for mark sheets, score files and score bands."""

from pyspark.sql import DataFrame, SparkSession

from markwise.jobs import inbox, intake, updates
from markwise.operators import bands, sheets
from markwise.sources import csv_files
from markwise.sources.inputs import read_table
from markwise.sources.scratch import Scratch


def convert_mark_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot wide mark sheets to long format, with each line's total and rank within its sheet."""
    scores = intake.convert_mark_sheets(spark, folder, Scratch(spark).folder)
    return scores.select(*sheets.CONVERTED_COLUMNS)


def rejected_sheet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sheets and lines rejected during conversion, with the rejection reason."""
    return intake.quarantine_sheets(spark, folder, Scratch(spark).folder)


def sheet_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accepted sheet line with its total and rank, including absent students."""
    ranked_students = sheets.ConvertedSheets(
        read_table(spark, folder, "upload_files"), Scratch(spark)
    ).students()
    return ranked_students.drop("uploadedat", "problems", "cells")


def sheet_class_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each student's latest sheet total within their registered class."""
    scratch = Scratch(spark)
    lines = sheets.ConvertedSheets(
        read_table(spark, folder, "upload_files"), scratch
    ).lines
    totals = sheets.get_latest_totals(lines, read_table(spark, folder, "students"))
    return sheets.compute_class_ranks(scratch.keep(totals))


def sheets_to_study_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Build study plans end to end, using mark sheets as the only source of marks."""
    return intake.sheets_to_study_plans(spark, folder, folder, Scratch(spark).folder)


def load_score_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every line of the long-format score files into typed columns and store the result."""
    return intake.load_score_files(spark, folder, Scratch(spark).folder)


def merge_score_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the long-format score files and return the current marks with their merge status."""
    store_folder = Scratch(spark).folder
    updates.store_marks(spark, folder, store_folder)
    return updates.merge_score_files(spark, folder, store_folder)


def ingest_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert wide- and long-format inbox files into the current marks and return a receipt per file."""
    store_folder = Scratch(spark).folder
    updates.store_marks(spark, folder, store_folder)
    return inbox.ingest_inbox(spark, folder, store_folder)


def derive_score_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the narrowest score bands that give 90% of students a classmate to compare with."""
    return intake.derive_score_bands(spark, folder, Scratch(spark).folder)


def load_score_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Export the score bands as editable CSV, then reload and validate them."""
    output_folder = Scratch(spark).folder
    csv_files.write_score_bands(
        read_table(spark, folder, "score_bands"), output_folder, "band_file"
    )
    return bands.validate_bands(
        intake.load_score_bands(spark, f"{output_folder}/band_file", output_folder)
    )
