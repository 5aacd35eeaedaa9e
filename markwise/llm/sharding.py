"""Split rows into contiguous, size-balanced shards using native Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markwise.sources.scratch import Scratch

ID_BYTES = 8


def document_size() -> Column:
    """Return the document size in bytes: the UTF-8 text length (0 if null) plus the id."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ID_BYTES


def _with_prefix_sums(partitioned_df: DataFrame) -> DataFrame:
    """Add `bytes_before`, `rows_before` and `all_bytes` to range-partitioned rows with partition id `part`.

    The only global window runs over the per-partition totals, which are then broadcast.
    """
    totals_df = partitioned_df.groupBy("part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    cumulative_window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = totals_df.select(
        "part",
        (F.sum("bytes").over(cumulative_window) - F.col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(cumulative_window) - F.col("rows")).alias("rows_before"),
        F.sum("bytes").over(total_window).alias("all_bytes"),
    )
    partition_window = (
        Window.partitionBy("part")
        .orderBy("key", "serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(F.broadcast(offsets_df), "part").withColumns(
        {
            "bytes_before": F.col("bytes_before")
            + F.sum("size").over(partition_window)
            - F.col("size"),
            "rows_before": F.col("rows_before")
            + F.count("*").over(partition_window)
            - 1,
        }
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column | str | None = None,
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add `shard`, from 0 to `n_shards - 1`, and `slot`, the row's zero-based index within its shard.

    Rows are sorted by `order` and split at evenly spaced byte offsets; each row goes to the shard that
    contains its midpoint. A shard's size therefore differs from the mean by at most the largest row, and
    a shard can be empty only if a row exceeds that mean. `size` defaults to `document_size`; null or
    negative sizes count as 0. Nulls sort first. Tied rows, including duplicates, keep their input order,
    get distinct slots, and are distributed across tasks regardless of key skew.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    scratch = Scratch(df.sparkSession)
    indexed_df = df.select(
        F.struct("*").alias("row"),
        F.struct(*order).alias("key"),
        F.greatest(document_size() if size is None else size, F.lit(0))
        .cast("long")
        .alias("size"),
        F.monotonically_increasing_id().alias("serial"),
    )
    # Generated ids and sampled range boundaries can change on retry, so materialize both before use.
    partitioned_df = scratch.keep(indexed_df, "numbered").repartitionByRange(
        "key", "serial"
    )
    prefix_sums_df = _with_prefix_sums(
        scratch.keep(
            partitioned_df.withColumn("part", F.spark_partition_id()), "ranged"
        )
    )

    shard_id = F.expr(
        f"CAST(2 * bytes_before + size AS DECIMAL(20)) * {n_shards} div greatest(2 * all_bytes, 1)"
    )
    sharded_df = prefix_sums_df.withColumn(
        "shard", F.least(shard_id, F.lit(n_shards - 1)).cast("int")
    )
    shard_starts_df = sharded_df.groupBy("shard").agg(
        F.min("rows_before").alias("first_row")
    )
    input_columns = [
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    slot = F.col("rows_before") - F.col("first_row")
    return sharded_df.join(F.broadcast(shard_starts_df), "shard").select(
        *input_columns, "shard", slot.alias("slot")
    )


def write_shards(docs_df: DataFrame, output_dir: str, n_shards: int) -> None:
    """Write documents as Parquet to new `shard=N` partitions of `output_dir`; large shards span multiple tasks."""
    assign_shards(docs_df, n_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)
