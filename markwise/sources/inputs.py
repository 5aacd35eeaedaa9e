"""Load analysis input tables from Parquet, a catalog or caller-supplied DataFrames."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwise.session import run_concurrently
from markwise.sources import files
from markwise.sources.schemas import TABLE_SCHEMAS


class MissingColumnsError(ValueError):
    """Raised when an input table is missing columns required by its declared schema."""


def _require_columns(columns: Iterable[str], name: str) -> None:
    present = {column.lower() for column in columns}
    missing = [column for column in TABLE_SCHEMAS[name].names if column not in present]
    if missing:
        raise MissingColumnsError(f"{name} lacks {', '.join(missing)}")


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Spark silently fills missing columns with nulls, so this validates the columns of the first
    file, including the partition columns in its path.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))
    if first_file := files.first_input_file(df):
        _require_columns(
            [
                *files.read_parquet_columns(spark, first_file),
                *re.findall(r"/(\w+)=", first_file),
            ],
            name,
        )
    return df


def conform_to_schema(
    df: DataFrame, name: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename, select and cast columns to match the declared schema of an input table."""
    renamed_df = df.withColumnsRenamed(dict(renames or {}))
    _require_columns(renamed_df.columns, name)
    return renamed_df.select(
        *[F.col(field.name).cast(field.dataType) for field in TABLE_SCHEMAS[name]]
    )


class Inputs:
    """Lazily loaded input tables, accessed by name, e.g. `inputs["exams"]`."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Inputs:
        """Create inputs from tables stored as `<folder>/<name>.parquet`."""
        return cls(spark, lambda name: read_table(spark, folder, name))

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        tables: Mapping[str, str],
        renames: Mapping[str, Mapping[str, str]] | None = None,
    ) -> Inputs:
        """Create inputs from catalog tables or views.

        Both mappings are keyed by input name. `renames` maps source column names to the declared ones.
        """
        return cls(
            spark,
            lambda name: conform_to_schema(
                spark.table(tables[name]), name, (renames or {}).get(name)
            ),
        )

    @classmethod
    def from_frames(cls, spark: SparkSession, **dfs: DataFrame) -> Inputs:
        """Create inputs from caller-supplied DataFrames."""
        return cls(spark, lambda name: conform_to_schema(dfs[name], name))

    @classmethod
    def of(cls, spark: SparkSession, source: Inputs | str) -> Inputs:
        """Return `source` if it is already an `Inputs`; otherwise treat it as a folder path."""
        return source if isinstance(source, Inputs) else cls.from_folder(spark, source)

    def replace(self, **overrides: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(
            self.spark,
            lambda name: (
                conform_to_schema(overrides[name], name)
                if name in overrides
                else self[name]
            ),
        )

    def uploaded_before(self, cutoff: datetime) -> Inputs:
        """Return a point-in-time view with only the score lines uploaded before `cutoff`."""
        return self.replace(scores=self["scores"].filter(F.col("uploadedat") < cutoff))

    def require(self, *names: str) -> None:
        """Open tables eagerly so that a missing table or column fails the job before it writes."""
        run_concurrently(self.spark, self.__getitem__, names)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]
