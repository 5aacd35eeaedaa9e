"""Parse long-format score files from the inbox and upsert them into the stored marks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markwise.functions import csv_text
from markwise.keys import MARK, SITTING
from markwise.operators import marks
from markwise.sources.schemas import SCORE_FILE_SCHEMA

STORED_COLUMNS = (*SCORE_FILE_SCHEMA.names, "uploadedat")


def parse_scores(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line of the long-format files into a `scores` row.

    Fields map to the declared schema by position. A field that is missing, empty or cannot be cast
    becomes null, and the row is kept.
    """
    values = [
        csv_text.cast_field(csv_text.field_at("fields", i), field)
        for i, field in enumerate(SCORE_FILE_SCHEMA)
    ]
    return lines.filter(F.col("line") != "").select(
        *values, "fileid", "lineno", "uploadedat"
    )


def find_invalid_lines(scores: DataFrame) -> DataFrame:
    """Return lines with a null key column or mark, with a `reason` naming the first missing column."""
    reason = F.coalesce(
        *[
            F.when(F.col(name).isNull(), f"missing_{name}")
            for name in marks.REQUIRED_COLUMNS
        ]
    )
    return scores.filter(~marks.is_valid_line()).withColumn("reason", reason)


def to_stored_schema(
    current_marks: DataFrame, action: str = "kept", merge_id: str | None = None
) -> DataFrame:
    """Convert marks to the merged table's schema, where `mergeid` identifies the last merge that wrote each row."""
    return current_marks.select(
        *STORED_COLUMNS,
        F.lit(action).alias("action"),
        F.lit(merge_id).cast("string").alias("mergeid"),
    )


def merge(stored: DataFrame, incoming: DataFrame, merge_id: str) -> DataFrame:
    """Upsert one incoming row per mark, keeping the stored row only if it was uploaded later.

    A sitting's marks stay co-located, and each output partition is sorted by exam and student.
    """
    updates = to_stored_schema(incoming, "inserted", merge_id).withColumn(
        "is_incoming", F.lit(True)
    )
    combined = updates.unionByName(stored.withColumn("is_incoming", F.lit(False)))
    value_columns = [
        name for name in stored.columns if name not in (*MARK, "uploadedat")
    ]
    deduplicated = (
        marks.with_problem_bucket(combined)
        .repartition(*SITTING, "part")
        .groupBy(*MARK, "part")
        .agg(
            F.max(F.struct("uploadedat", "is_incoming", *value_columns)).alias(
                "winner"
            ),
            F.bool_and("is_incoming").alias("is_new"),
        )
    )
    action = F.when(F.col("is_incoming") & ~F.col("is_new"), "updated").otherwise(
        F.col("action")
    )
    merged = deduplicated.sortWithinPartitions(*SITTING).select(
        *MARK, "is_new", "winner.*"
    )
    return merged.withColumn("action", action).select(*stored.columns)


def count_merge_outcomes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count each file's incoming marks and how many of them `merge` would insert, correct or confirm."""
    existing = stored.select(
        *MARK,
        F.col("uploadedat").alias("stored_at"),
        F.col("studentscore").alias("stored_score"),
    )
    is_new = F.col("stored_score").isNull()
    is_unchanged = F.col("studentscore") == F.col("stored_score")
    overwrites = F.col("stored_at").isNull() | (
        F.col("uploadedat") >= F.col("stored_at")
    )
    updates = marks.get_latest_marks(incoming).join(existing, list(MARK), "left")
    outcome_counts = updates.groupBy("fileid").agg(
        F.count_if(is_new).alias("n_inserted"),
        F.count_if(overwrites & ~is_unchanged).alias("n_corrected"),
        F.count_if(overwrites & is_unchanged).alias("n_confirmed"),
    )
    return (
        incoming.groupBy("fileid")
        .agg(F.count("*").alias("n_marks"))
        .join(outcome_counts, "fileid", "left")
    )


def build_merge_report(stored: DataFrame, merge_id: str) -> DataFrame:
    """Return the merged table with the `action` that the given merge applied to each row."""
    action = F.when(F.col("mergeid") == merge_id, F.col("action")).otherwise("kept")
    return stored.select(*STORED_COLUMNS, action.alias("action"))
