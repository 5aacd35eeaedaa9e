"""Pack nearby rows that share most column values into one row, with the remaining columns as arrays.

`collect_list` would first sort a task's entire input and spill it. Packing processes one Arrow batch at a time.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _row_indices_by_key(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.ListArray:
    """Return the row indices for each key, in ascending order."""
    indexed = pa.table(batch.select(keys)).append_column(
        "_row", pa.array(np.arange(len(batch)))
    )
    return (
        indexed.group_by(list(keys), use_threads=False)
        .aggregate([("_row", "list")])["_row_list"]
        .combine_chunks()
    )


def pack_rows(
    df: DataFrame,
    array_cols: Sequence[str],
    key: Sequence[str] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Collect `array_cols` into arrays, grouping by all other columns within each batch.

    A group that spans batches produces several packed rows. If `key` is given, each batch is first
    deduplicated on it, keeping the row that sorts highest by `order`.
    """
    group_cols = [name for name in df.columns if name not in array_cols]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            if key and len(_row_indices_by_key(batch, key)) < len(batch):
                batch = batch.sort_by([(name, "descending") for name in order])
                batch = batch.take(pc.list_element(_row_indices_by_key(batch, key), 0))
            indices = _row_indices_by_key(batch, group_cols)
            group_values = batch.select(group_cols).take(pc.list_element(indices, 0))
            arrays = [
                pa.ListArray.from_arrays(
                    indices.offsets, batch[name].take(indices.values)
                )
                for name in array_cols
            ]
            yield pa.record_batch(
                [*group_values.columns, *arrays], names=[*group_cols, *array_cols]
            )

    template_df = df.select(
        *group_cols, *[F.array(name).alias(name) for name in array_cols]
    )
    return df.mapInArrow(pack_batches, template_df.schema.toNullable())


def unpack_rows(packed_df: DataFrame, array_cols: Sequence[str]) -> DataFrame:
    """Explode packed rows back into individual rows."""
    return packed_df.select(
        *packed_df.drop(*array_cols).columns, F.inline(F.arrays_zip(*array_cols))
    )
