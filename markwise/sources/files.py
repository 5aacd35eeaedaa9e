"""File utilities for any Hadoop-compatible filesystem that Spark is configured to use."""

import json
from collections.abc import Iterator
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Folders created by this process. `remove_owned_folder` only deletes folders in this set.
_owned_folders: set[str] = set()


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    return _resolve_path(spark, location)[1].toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.exists(path)


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    filesystem, path = _resolve_path(spark, location)
    return (
        [child.getPath().getName() for child in filesystem.listStatus(path)]
        if filesystem.exists(path)
        else []
    )


class FileInfo(NamedTuple):
    """File metadata: path without scheme or host, size in bytes, and modification time in epoch milliseconds."""

    path: str
    size: int
    changed: int


def list_files(spark: SparkSession, location: str) -> Iterator[FileInfo]:
    """Yield the files in a folder and its partition folders (e.g. `day=3`), or nothing if it does not exist."""
    filesystem, path = _resolve_path(spark, location)
    for child in filesystem.listStatus(path) if filesystem.exists(path) else ():
        if child.isFile():
            yield FileInfo(
                child.getPath().toUri().getPath(),
                child.getLen(),
                child.getModificationTime(),
            )
        elif "=" in child.getPath().getName():
            yield from list_files(spark, child.getPath().toString())


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their paths from the JVM."""
    return len(df._jdf.inputFiles())


def first_input_file(df: DataFrame) -> str | None:
    """Return a DataFrame's first input file, if any, without fetching the other paths from the JVM."""
    uris = df._jdf.inputFiles()
    return unquote(uris[0]) if len(uris) else None


def read_parquet_columns(spark: SparkSession, location: str) -> list[str]:
    """Read the column names from a Parquet file's footer without running a Spark job."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    source = parquet.util.HadoopInputFile.fromPath(
        _resolve_path(spark, location)[1], spark._jsc.hadoopConfiguration()
    )
    reader = parquet.ParquetFileReader.open(source)
    try:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]
    finally:
        reader.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file."""
    filesystem, path = _resolve_path(spark, location)
    stream = filesystem.create(path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, content: dict[str, Any]) -> None:
    """Write a small JSON file."""
    write_bytes(spark, location, json.dumps(content).encode())


def read_json(spark: SparkSession, location: str) -> dict[str, Any]:
    """Read a small JSON file. Return an empty dict if it is missing or malformed, e.g. after an interrupted write."""
    filesystem, path = _resolve_path(spark, location)
    if not filesystem.exists(path):
        return {}
    stream = filesystem.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def make_new_folder(spark: SparkSession, location: str) -> str:
    """Create a folder and return its fully qualified path. Raise `FileExistsError` if the path exists."""
    filesystem, path = _resolve_path(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    filesystem.mkdirs(path)
    return path.toString()


def make_temporary_folder(spark: SparkSession, location: str) -> None:
    """Create a temporary folder that is deleted by `remove_owned_folder` or on application exit."""
    filesystem, path = _resolve_path(spark, make_new_folder(spark, location))
    filesystem.deleteOnExit(path)
    _owned_folders.add(path.toString())


def register_owned_folder(spark: SparkSession, location: str) -> None:
    """Register a newly written folder and all its contents as owned by this process."""
    _owned_folders.add(_resolve_path(spark, location)[1].toString())


def remove_owned_folder(spark: SparkSession, location: str) -> bool:
    """Recursively delete a folder if this process owns it, and return whether it was deleted."""
    filesystem, path = _resolve_path(spark, location)
    if path.toString() not in _owned_folders:
        return False
    removed = filesystem.delete(path, True)
    filesystem.cancelDeleteOnExit(path)
    _owned_folders.discard(path.toString())
    return removed
