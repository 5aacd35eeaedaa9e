"""CSV readers and writers for the upload inbox, long-format score files and score bands."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markwise.functions import csv_text
from markwise.functions.skew import join_lookup
from markwise.sources import files
from markwise.sources.inputs import read_table, table_path
from markwise.sources.schemas import SCORE_FILE_SCHEMA, TABLE_SCHEMAS
from markwise.sources.scratch import Scratch
from markwise.sources.tables import empty_frame

FILE_LISTING_SCHEMA = (
    "fileid bigint, originalname string, uploadedat timestamp, reason string"
)
EMPTY_FILE = "empty_file"
BAD_FILE_NAME = "bad_file_name"

_CSV_GLOB = "[^._]*.[cC][sS][vV]"

# No header, quotes escaped by doubling, and whitespace preserved.
_CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def has_upload_table(spark: SparkSession, inbox: str) -> bool:
    """Return whether the inbox contains an `upload_files` table rather than raw CSV files."""
    return files.exists(spark, table_path(inbox, "upload_files"))


def _file_identity_columns(
    path: Column, size: Column, modified_at: Column
) -> list[Column]:
    """Build the file ID, name and upload time (mtime) columns. A re-upload under the same name gets a new ID."""
    return [
        F.xxhash64(path, size, modified_at).alias("fileid"),
        F.substring_index(path, "/", -1).alias("originalname"),
        modified_at.alias("uploadedat"),
    ]


def _source_identity_columns() -> list[Column]:
    encoded_path = F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return _file_identity_columns(
        path, F.col("_metadata.file_size"), F.col("_metadata.file_modification_time")
    )


def list_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in a folder with the `reason` each is skipped, or null if it is read.

    The reason is 'empty_file', or 'bad_file_name' if the name does not end in .csv (case-insensitive)
    or starts with a dot or an underscore, which Spark treats as hidden.
    """
    listing = [
        file._asdict()
        for file in files.list_files(spark, folder)
        if not file.path.endswith("/_SUCCESS")
    ]
    schema = pa.schema({"path": pa.string(), "size": pa.int64(), "changed": pa.int64()})
    is_visible_csv = F.col("path").rlike(r"(?i)/[^/._][^/]*\.csv\z")
    reason = F.when(F.col("size") == 0, EMPTY_FILE).when(~is_visible_csv, BAD_FILE_NAME)
    return spark.createDataFrame(pa.Table.from_pylist(listing, schema)).select(
        *_file_identity_columns(
            F.col("path"), F.col("size"), F.timestamp_millis("changed")
        ),
        reason.alias("reason"),
    )


def unread_files(spark: SparkSession, inbox: str) -> DataFrame:
    """Return the skipped files from `list_inbox`. The result is always empty for an `upload_files` table."""
    if has_upload_table(spark, inbox):
        return empty_frame(spark, StructType.fromDDL(FILE_LISTING_SCHEMA))
    return list_inbox(spark, inbox).dropna(subset="reason")


def read_mark_sheets(spark: SparkSession, inbox: str) -> DataFrame:
    """Read wide-format uploads, one row per sheet, from an `upload_files` table or CSV files; see `unread_files`."""
    if has_upload_table(spark, inbox):
        return read_table(spark, inbox, "upload_files").filter(
            F.col("layout") == "wide"
        )
    raw_df = spark.read.text(inbox, wholetext=True, pathGlobFilter=_CSV_GLOB)
    return raw_df.select(
        *_source_identity_columns(),
        F.lit("wide").alias("layout"),
        F.col("value").alias("csvtext"),
    )


def read_score_lines(spark: SparkSession, inbox: str, scratch: Scratch) -> DataFrame:
    """Read long-format uploads from an `upload_files` table or CSV files as numbered lines split into fields.

    CSV files can be any size because their blocks are read in parallel. Each line number is the line's
    position within its block plus the line count of the preceding blocks.
    """
    if has_upload_table(spark, inbox):
        uploads = read_table(spark, inbox, "upload_files").filter(
            F.col("layout") == "long"
        )
        is_large = csv_text.is_large("csvtext")
        file_lines = csv_text.explode_numbered_lines(
            csv_text.lines(F.col("csvtext")), split=~is_large
        )
        columns = "fileid", "uploadedat", file_lines
        large_file_lines = csv_text.repartition_and_split(
            uploads.filter(is_large).select(*columns)
        )
        return uploads.filter(~is_large).select(*columns).union(large_file_lines)

    block = F.col("_metadata.file_block_start").alias("block")
    row_id = F.monotonically_increasing_id().alias("place")
    raw_df = spark.read.text(inbox, pathGlobFilter=_CSV_GLOB)
    lines = scratch.keep(
        raw_df.select(*_source_identity_columns(), block, row_id, "value").drop(
            "originalname"
        ),
        "lines",
    )
    preceding_line_count = F.sum(F.count("*")).over(
        Window.partitionBy("fileid").orderBy("block")
    ) - F.count("*")
    block_offsets = lines.groupBy("fileid", "block").agg(
        (preceding_line_count - F.min("place") + 1).alias("shift")
    )
    lineno = (F.col("place") + F.col("shift")).cast("int")
    line = F.when(
        lineno == 1, csv_text.strip_byte_order_mark(F.col("value"))
    ).otherwise(F.col("value"))
    joined_df = join_lookup(
        lines, block_offsets, ["fileid", "block"], spread_by=["place"]
    )
    return joined_df.select(
        "fileid",
        "uploadedat",
        csv_text.explode_numbered_lines(F.array(line), first=lineno),
    )


def write_scores(scores: DataFrame, folder: str, name: str) -> None:
    """Write the seven score columns as headerless CSV to `<folder>/<name>`, overwriting existing data."""
    formatted_cols = {
        column: csv_text.format_plain_decimal(F.col(column))
        for column in ("totalscore", "studentscore")
    }
    output_df = scores.select(*SCORE_FILE_SCHEMA.names).withColumns(formatted_cols)
    output_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(f"{folder}/{name}")


def read_scores(spark: SparkSession, location: str) -> DataFrame:
    """Read headerless long-format score files without adding line numbers. Ranks such as '3.0' are accepted."""
    string_schema = ", ".join(f"{name} string" for name in SCORE_FILE_SCHEMA.names)
    raw_df = spark.read.schema(string_schema).options(**_CSV_OPTIONS).csv(location)
    return raw_df.select(
        *[csv_text.cast_field(F.col(field.name), field) for field in SCORE_FILE_SCHEMA]
    )


def write_score_bands(bands: DataFrame, folder: str, name: str) -> None:
    """Write score bands as headerless CSV to `<folder>/<name>`, with nulls as empty fields."""
    output_df = bands.select(*TABLE_SCHEMAS["score_bands"].names)
    output_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(f"{folder}/{name}")


def read_score_bands(spark: SparkSession, location: str) -> DataFrame:
    """Read score bands (anchor, minimum total, maximum total) from headerless CSV."""
    return (
        spark.read.schema(TABLE_SCHEMAS["score_bands"])
        .options(**_CSV_OPTIONS)
        .csv(location)
    )
