"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates its lineage, survives executor loss and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from markwise.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


class Scratch:
    """A temporary directory for intermediate tables.

    It is deleted on exit from a `with` block. Otherwise it is retained until the application
    ends, since lazily evaluated results may still read from it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{get_checkpoint_folder(spark)}/markwise-{uuid4().hex}"
        files.make_temporary_folder(spark, self.folder)

    def location(self, prefix: str) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self.folder}/{prefix}-{uuid4().hex}"

    def keep(self, df: DataFrame, prefix: str = "table") -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back."""
        location = self.location(prefix)
        df.write.parquet(location)
        return self.spark.read.schema(df.schema).parquet(location)

    def keep_and_measure(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize a DataFrame with `keep` and collect aggregate metrics in the same pass."""
        observation = Observation()
        metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self.keep(df.observe(observation, *metrics)), observation.get

    def close(self) -> None:
        """Delete the scratch directory, invalidating any DataFrames that read from it."""
        files.remove_owned_folder(self.spark, self.folder)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()
