"""Counts of uploaded files and lines, deduplicated across redeliveries.

Line numbers are tracked in bitmaps, one 64-bit word per row. Bitwise OR is idempotent and
order-independent, so duplicate or late-arriving data needs no special handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markwise.operators import marks

DAY_SCHOOL_KEY = ("upload_day", "schoolid")
BITMAP_WORD_KEY = (*DAY_SCHOOL_KEY, "fileid", "word")

_SECONDS_PER_DAY = 86_400


def merge_bitmaps(
    bitmaps: DataFrame, group_keys: tuple[str, ...] = BITMAP_WORD_KEY
) -> DataFrame:
    """Merge bitmap words that share a key using bitwise OR."""
    return bitmaps.groupBy(*group_keys).agg(
        F.bit_or("seen").alias("seen"), F.bit_or("unusable").alias("unusable")
    )


def build_line_bitmaps(scores: DataFrame, students: DataFrame) -> DataFrame:
    """Build bitmaps of each file's received (`seen`) and invalid (`unusable`) lines per UTC day and school."""
    upload_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("uploadedat") / _SECONDS_PER_DAY).cast("int")
    )
    bitmask = F.expr("shiftleft(1L, lineno & 63)")
    line_bits = scores.select(
        upload_day.alias("upload_day"),
        "studentid",
        "fileid",
        F.shiftright("lineno", 6).alias("word"),
        bitmask.alias("seen"),
        F.when(marks.is_valid_line(), 0).otherwise(bitmask).alias("unusable"),
    )
    student_bitmaps = merge_bitmaps(
        line_bits, ("upload_day", "studentid", "fileid", "word")
    )
    return merge_bitmaps(marks.attach_cohort(student_bitmaps, students))


def compute_daily_counts(bitmaps: DataFrame) -> DataFrame:
    """Count files, lines and invalid lines per day and school."""
    return bitmaps.groupBy(*DAY_SCHOOL_KEY).agg(
        F.count_distinct("fileid").alias("n_files"),
        F.sum(F.bit_count("seen")).alias("n_lines"),
        F.sum(F.bit_count("unusable")).alias("n_unusable"),
    )
