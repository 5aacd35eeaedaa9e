"""Convert mark sheets to long format as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from markwise.operators import sheets
from markwise.session import run_concurrently
from markwise.sources import files
from markwise.sources.schemas import TABLE_SCHEMAS
from markwise.sources.scratch import Scratch
from markwise.sources.tables import empty_frame
from markwise.streaming.job import StreamingJob


class SheetConversion(StreamingJob):
    """Appends each incoming sheet's long-format scores to one table and its rejected lines to another.

    Each batch overwrites only its own partition of each table, so replays are idempotent.
    """

    SOURCE = "upload_files"
    SCORES, REJECTED = "sheet_scores", "rejected_sheet_lines"

    def absorb(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        conversion = sheets.ConvertedSheets(batch_df, scratch)
        outputs = {
            self.SCORES: conversion.scores(),
            self.REJECTED: conversion.rejected(),
        }

        def write_partition(name: str) -> None:
            outputs[name].write.mode("overwrite").parquet(
                f"{self.location}/{name}/batch={batch_id}"
            )

        run_concurrently(self.spark, write_partition, outputs)

    def result(self) -> DataFrame:
        location = f"{self.location}/{self.SCORES}"
        schema = StructType(
            [TABLE_SCHEMAS["scores"][name] for name in sheets.CONVERTED_COLUMNS]
        )
        if not files.exists(self.spark, location):
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(location).select(*schema.names)
