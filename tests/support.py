"""Helpers for comparing query results with their plain SQL definitions."""

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from markwise.queries.definitions import build_query_sql
from markwise.sources.schemas import TABLE_SCHEMAS

# Disable broadcast joins so that lookups use the same shuffle joins as they would on large inputs.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class RecordedWrite(NamedTuple):
    location: str
    plan: str
    rows: int


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def database(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_reference_query(name: str, folder: str) -> pa.Table:
    return database(folder).sql(build_query_sql(name)).to_arrow_table()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return "list" if pa.types.is_list(data_type) else str(data_type)


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    exact_cols = [
        field.name
        for field in table.schema
        if _type_name(field.type) not in ("double", "list")
    ]
    double_cols = [
        field.name for field in table.schema if _type_name(field.type) == "double"
    ]
    return table.sort_by(
        [(name, "ascending") for name in exact_cols + double_cols]
    ).to_pandas(integer_object_nulls=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error in doubles."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    left = _to_sorted_pandas(actual)
    right = _to_sorted_pandas(expected)
    for field in actual.schema:
        left_col = left[field.name]
        right_col = right[field.name]
        assert (
            actual[field.name].null_count == expected[field.name].null_count
        ), field.name
        if _type_name(field.type) == "double":
            matches = np.isclose(
                left_col, right_col, rtol=1e-9, atol=1e-9, equal_nan=True
            )
        elif _type_name(field.type) == "list":
            matches = left_col.map(tuple) == right_col.map(tuple)
        else:
            matches = (left_col == right_col) | (left_col.isna() & right_col.isna())
        assert (
            matches.all()
        ), f"{field.name}:\n{left[~matches].head().to_string()}\n{right[~matches].head().to_string()}"


def school_year_datetime(month: int, day: int, hour: int = 0) -> datetime:
    """Return a UTC datetime in the school year that starts in September 2024."""
    return datetime(2024 if month >= 9 else 2025, month, day, hour, tzinfo=UTC)


def _arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark: SparkSession, ddl_or_table: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows; `ddl_or_table` is a DDL schema string or the name of an input table."""
    schema = (
        TABLE_SCHEMAS[ddl_or_table]
        if ddl_or_table in TABLE_SCHEMAS
        else StructType.fromDDL(ddl_or_table)
    )
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def write_rows(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(TABLE_SCHEMAS[table_name], rows), path)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every input table to the folder; tables that are not provided are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def collect_tuples(rows: DataFrame, *columns: str, decimals: int = 4) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with doubles rounded."""
    collected = (rows.select(*columns) if columns else rows).collect()
    rounded = [
        tuple(round(v, decimals) if isinstance(v, float) else v for v in row)
        for row in collected
    ]
    return sorted(
        rounded, key=lambda row: [(value is not None, value) for value in row]
    )


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_writes() -> Iterator[list[RecordedWrite]]:
    """Record the location, physical plan and row count of every Parquet table written within the context."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def write_and_record(writer: DataFrameWriter, location: str, *args) -> None:
        plan = plan_of(writer._df)
        original_parquet(writer, location, *args)
        part_files = Path(location.removeprefix("file:")).rglob("*.parquet")
        writes.append(
            RecordedWrite(
                location,
                plan,
                sum(pq.read_metadata(path).num_rows for path in part_files),
            )
        )

    with patch.object(DataFrameWriter, "parquet", write_and_record):
        yield writes
