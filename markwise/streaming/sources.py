"""Streaming readers for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from markwise.sources import files
from markwise.sources.inputs import read_table, table_path
from markwise.sources.schemas import TABLE_SCHEMAS
from markwise.sources.scratch import Scratch

MAX_FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession,
    location: str,
    name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory using an input table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(location)


def replay(
    spark: SparkSession, folder: str, name: str, scratch: Scratch, n_batches: int = 3
) -> DataFrame:
    """Replay a stored input table as a stream of roughly `n_batches` micro-batches, for backfills.

    A file cannot be split across batches, so a table with too few files is first copied into smaller ones.
    """
    df = read_table(spark, folder, name)
    location = table_path(folder, name)
    if files.count_input_files(df) < max(n_batches, 2):
        location = scratch.location(name)
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            location
        )
        df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(location)
    files_per_batch = math.ceil(files.count_input_files(df) / n_batches)
    return read_file_stream(
        spark, location, name, min(files_per_batch, MAX_FILES_PER_BATCH)
    )
