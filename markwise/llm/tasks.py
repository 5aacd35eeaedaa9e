"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import TypeVar
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import markwise
from markwise.sources import files
from markwise.sources.scratch import Scratch

SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]
ArrayFunction = Callable[[pa.Array], pa.Array]
Value = TypeVar("Value")

_shipped_applications: set[str] = set()

# Per-worker caches holding the entries used by the current task and by the previous task.
_worker_cache: dict[tuple, object] = {}
_previous_worker_cache: dict[tuple, object] = {}


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not need to be installed there."""
    sc = spark.sparkContext
    package_dir = Path(markwise.__file__).parent
    if sc.applicationId in _shipped_applications or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    location = f"{Scratch(spark).location('library')}.zip"
    files.write_bytes(spark, location, buffer.getvalue())
    sc.addPyFile(location)
    _shipped_applications.add(sc.applicationId)


def get_or_build_cached(build: Callable[..., Value], source: Hashable) -> Value:
    """Return `build(source)`, cached on the worker across tasks and evicted after a task that does not use it."""
    key = build, source
    if key not in _worker_cache:
        _worker_cache[key] = _previous_worker_cache.pop(key, None) or build(source)
    return _worker_cache[key]


def _release_memory_after(results: Iterable[Value]) -> Iterator[Value]:
    """Yield a task's results, then evict unused cache entries and release unused Arrow memory."""
    yield from results
    _previous_worker_cache.clear()
    _previous_worker_cache.update(_worker_cache)
    _worker_cache.clear()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_text(column: Column | str = "text") -> Column:
    """Coerce a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds `limit` by at most their last row."""
    sizes = np.asarray(sizes, dtype=np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts into contiguous slices of about `limit` bytes."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def _make_sliced_udf(
    spark: SparkSession,
    compute: ArrayFunction,
    result_type: str,
    cut: Callable[[pa.Array], Iterator[slice]],
) -> Callable[[Column], Column]:
    _ship_library(spark)

    @F.arrow_udf(result_type)
    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _release_memory_after(
            compute(values[row_slice])
            for values in batches
            for row_slice in cut(values)
        )

    return compute_slices


def map_texts(
    spark: SparkSession,
    compute: ArrayFunction,
    result_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply `compute` to slices of the sanitized, non-null `text` column and return the result column."""
    udf = _make_sliced_udf(
        spark,
        lambda texts: compute(texts.cast(pa.string())),
        result_type,
        lambda texts: slice_texts(texts, limit),
    )
    return udf(sanitize_text())


def map_lists(
    spark: SparkSession, lists: Column, compute: ArrayFunction, result_type: str
) -> Column:
    """Apply `compute` to slices of `lists`, which must be non-null, and return the result column."""
    udf = _make_sliced_udf(
        spark,
        compute,
        result_type,
        lambda batch: slice_by_size(batch.value_lengths(), SLICE_BYTES),
    )
    return udf(lists)


def map_batches(
    rows: DataFrame,
    compute: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields each output batch as a sequence of columns."""
    _ship_library(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def compute_batches(batches: Batches) -> Batches:
        for columns in _release_memory_after(
            compute(batch for batch in batches if batch.num_rows)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(compute_batches, schema)


def group_sorted_batches(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, Batches]]:
    """Group sorted batches by integer key columns. Each group is streamed rather than held in memory."""

    def split_by_key() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            starts = np.flatnonzero(
                np.append(True, (key_values[1:] != key_values[:-1]).any(axis=1))
            ).tolist()
            for start, stop in pairwise([*starts, batch.num_rows]):
                yield tuple(key_values[start].tolist()), batch[start:stop]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(split_by_key(), itemgetter(0))
    )


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark location to a PyArrow filesystem and path for use in a task."""
    scheme, separator, path = location.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{path.lstrip('/')}"
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(path, safe='/:@')}"
    )
