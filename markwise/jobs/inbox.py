"""Ingest an inbox of mark sheets and long-format score files into the marks table, with a receipt per file."""

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwise.jobs.intake import REJECTED_LINES, UNREAD_FILES
from markwise.jobs.updates import MARKS, UNUSABLE_LINES, record_once
from markwise.keys import SITTING
from markwise.operators import marks, score_files, sheets
from markwise.session import run_concurrently
from markwise.sources import csv_files, files
from markwise.sources.incremental import IncrementalTable
from markwise.sources.inputs import read_table
from markwise.sources.schemas import TABLE_SCHEMAS
from markwise.sources.scratch import Scratch
from markwise.sources.tables import empty_frame

RECEIPTS = "receipts"

_LAYOUTS = ("wide", "long")
_FILE_COLUMNS = ("fileid", "originalname", "uploadedat")
_COUNT_COLUMNS = ("n_rejected", "n_marks", "n_inserted", "n_corrected", "n_confirmed")
_UNKNOWN_LAYOUT = "unknown_layout"


def _list_files(spark: SparkSession, inbox: str) -> DataFrame:
    """List all inbox files, with a `reason` column that is null unless the file is skipped."""
    if csv_files.has_upload_table(spark, inbox):
        is_empty = F.coalesce("csvtext", F.lit("")) == ""
        files_df = read_table(spark, inbox, "upload_files").withColumn(
            "reason", F.when(is_empty, csv_files.EMPTY_FILE)
        )
    else:
        listing_dfs = [
            csv_files.list_inbox(spark, f"{inbox}/{layout}").withColumn(
                "layout", F.lit(layout)
            )
            for layout in ("", *_LAYOUTS)
        ]
        files_df = reduce(DataFrame.union, listing_dfs)
    layout_error = F.when(F.col("layout").isin(*_LAYOUTS), None).otherwise(
        _UNKNOWN_LAYOUT
    )
    return files_df.select(
        *_FILE_COLUMNS, F.coalesce("reason", layout_error).alias("reason")
    )


def _read_both_layouts(
    spark: SparkSession, inbox: str, scratch: Scratch
) -> tuple[sheets.ConvertedSheets, DataFrame]:
    wide_path, long_path = (
        inbox if csv_files.has_upload_table(spark, inbox) else f"{inbox}/{layout}"
        for layout in _LAYOUTS
    )
    uploads_df = empty_frame(spark, TABLE_SCHEMAS["upload_files"])
    lines_df = empty_frame(spark, TABLE_SCHEMAS["scores"])
    if files.exists(spark, wide_path):
        uploads_df = csv_files.read_mark_sheets(spark, wide_path)
    if files.exists(spark, long_path):
        lines_df = scratch.keep(
            score_files.parse_scores(
                csv_files.read_score_lines(spark, long_path, scratch)
            ),
            "lines",
        )
    return sheets.ConvertedSheets(uploads_df, scratch), lines_df


def _build_receipts(
    files_df: DataFrame,
    rejects_df: DataFrame,
    incoming_df: DataFrame,
    existing_df: DataFrame,
) -> DataFrame:
    reject_stats_df = rejects_df.groupBy("fileid").agg(
        F.count_if(
            ~F.col("reason").isin(sheets.BAD_HEADER, sheets.STUDENT_IN_HEADER)
        ).alias("n_rejected"),
        F.bool_or(F.col("reason") == sheets.BAD_HEADER).alias("has_bad_header"),
    )
    status = (
        F.when(F.col("reason") == csv_files.EMPTY_FILE, "empty")
        .when(F.col("reason").isNotNull(), _UNKNOWN_LAYOUT)
        .when(F.col("has_bad_header"), sheets.BAD_HEADER)
        .otherwise("read")
    )
    counts_df = files_df.join(reject_stats_df, "fileid", "left").join(
        score_files.count_merge_outcomes(existing_df, incoming_df), "fileid", "left"
    )
    n_outdated = F.expr(
        "n_marks - n_inserted - n_corrected - n_confirmed AS n_outdated"
    )
    filled_df = counts_df.fillna(0, list(_COUNT_COLUMNS))
    return filled_df.select(
        "fileid", "originalname", status.alias("status"), *_COUNT_COLUMNS, n_outdated
    )


def ingest_inbox(spark: SparkSession, inbox: str, store: str) -> DataFrame:
    """Upsert marks from all inbox files into the marks table, and return the receipts from all runs so far.

    The inbox contains either an `upload_files` table or CSV files under `wide` and `long`. A receipt records
    a file's read status, its rejected line count, and how many of its marks were inserted, corrected,
    confirmed or outdated. Skipped files and rejected lines are appended to quarantine tables. The job is
    idempotent: each file keeps its first receipt, and a repeated or resumed run creates no duplicates.
    """
    marks_table = IncrementalTable.open(spark, f"{store}/{MARKS}")
    with Scratch(spark) as scratch:
        files_df = scratch.keep(_list_files(spark, inbox), "files")
        conversion, lines_df = _read_both_layouts(spark, inbox, scratch)
        incoming_df = scratch.keep(
            conversion.scores().unionByName(lines_df.filter(marks.is_valid_line())),
            "incoming",
        )
        affected_keys_df = incoming_df.select(*SITTING).distinct()
        existing_df = scratch.keep(marks_table.read_groups(affected_keys_df), "stored")

        wide_rejects_df = conversion.rejected()
        long_rejects_df = score_files.find_invalid_lines(lines_df)
        rejects_df = wide_rejects_df.select("fileid", "reason").union(
            long_rejects_df.select("fileid", "reason")
        )
        write_specs = [
            (
                _build_receipts(files_df, rejects_df, incoming_df, existing_df),
                f"{store}/{RECEIPTS}",
                ["fileid"],
            ),
            (files_df.dropna(subset="reason"), f"{store}/{UNREAD_FILES}", ["fileid"]),
            (wide_rejects_df, f"{store}/{REJECTED_LINES}", ["fileid", "lineno"]),
            (long_rejects_df, f"{store}/{UNUSABLE_LINES}", ["fileid", "lineno"]),
        ]
        receipts_table, *_ = run_concurrently(
            spark, lambda spec: record_once(*spec), write_specs
        )
        # Write the marks last, so a resumed run still computes its receipts against the pre-upsert marks.
        marks_table.replace(
            score_files.merge(
                existing_df, marks.get_latest_marks(incoming_df), uuid4().hex
            ),
            affected_keys_df,
            in_order=True,
        )
    return receipts_table.read()
