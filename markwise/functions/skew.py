"""Join and repartitioning helpers that preserve parallelism on skewed data."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SHARD = 2_000
MAX_SHARDS = 16_384
MAX_HOT_KEYS = 10_000
ROWS_PER_TASK = 1_000_000
SIEVE_BITS = 2**23

# Salt column retained across transformations so they can reuse the same partitioning.
LOT = "lot"

# Spark estimates scan size from compressed files; rows take several times as much space in memory.
_DECOMPRESSION_ALLOWANCE = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame's estimated size is well below the session's broadcast join threshold."""
    execution = df._jdf.queryExecution()
    threshold = (
        execution.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    return (
        int(execution.optimizedPlan().stats().sizeInBytes()) * _DECOMPRESSION_ALLOWANCE
        <= threshold
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[Column | str], n_rows: int, by_range: bool = False
) -> DataFrame:
    """Repartition by `keys` into enough partitions for the `n_rows` processed downstream.

    Spark would size partitions by shuffle bytes, which overloads the tasks that unpack rows.
    """
    repartition = df.repartitionByRange if by_range else df.repartition
    if n_rows <= ROWS_PER_TASK:
        return repartition(*keys)
    return repartition(
        max(
            math.ceil(n_rows / ROWS_PER_TASK),
            df.sparkSession.sparkContext.defaultParallelism,
        ),
        *keys,
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    With left_anti, return the complement. Only a bitmap of the key hashes is broadcast, capped at
    `SIEVE_BITS` bits regardless of the number of keys.
    """
    dtypes = dict(df.dtypes)
    bit_sql = f"int(pmod(xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)}), {SIEVE_BITS}))"
    word = F.expr(f"{bit_sql} div 64")
    mask = F.expr(f"shiftleft(1L, {bit_sql} % 64)")
    bitmap_df = keys_df.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return df.join(
        F.broadcast(bitmap_df),
        (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0),
        how,
    )


def get_partition_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return `keys` plus the `LOT` salt column, if present, to avoid a shuffle. No key may span `LOT` values."""
    return [*keys, LOT] if LOT in df.columns else list(keys)


class HotKeys:
    """Detects and salts keys that have too many rows for one shard. Counts are computed on first use.

    Only the `MAX_HOT_KEYS` largest keys are collected. Any key beyond that limit holds less than
    `1 / MAX_HOT_KEYS` of the rows and is not salted. If `df` is already aggregated to one row per
    key, `size` names its row count column.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], size: str | None = None):
        self._rows = df
        self._keys = keys
        self._size = size

    @cached_property
    def _hash(self) -> str:
        """SQL expression that hashes the key, so that null keys can also be detected as hot.

        A collision only salts a non-hot key unnecessarily. The casts ensure that a key has the same
        hash on both sides of a join, even if the column types differ.
        """
        dtypes = dict(self._rows.dtypes)
        return f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in self._keys)})"

    @cached_property
    def _by_shard_count(self) -> dict[int, list[str]]:
        """Hot key hashes grouped by shard count, which is always a power of two."""
        size = F.sum(self._size) if self._size else F.count("*")
        sizes_df = (
            self._rows.groupBy(F.expr(self._hash))
            .agg(size.alias("size"))
            .filter(f"size > {ROWS_PER_SHARD}")
        )
        hashes = defaultdict(list)
        for key_hash, n_rows in sizes_df.orderBy(F.desc("size")).take(MAX_HOT_KEYS):
            hashes[
                min(2 ** math.ceil(math.log2(n_rows / ROWS_PER_SHARD)), MAX_SHARDS)
            ].append(f"{key_hash}L")
        return hashes

    @property
    def exist(self) -> bool:
        """Whether any key is hot."""
        return bool(self._by_shard_count)

    @cached_property
    def n_shards(self) -> Column:
        """The shard count for each row's key, which is 1 for non-hot keys."""
        cases = [
            f"WHEN {self._hash} IN ({', '.join(hashes)}) THEN {n}"
            for n, hashes in self._by_shard_count.items()
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1")

    def deal_out(
        self, df: DataFrame, spread_by: Sequence[Column | str] = ("studentid",)
    ) -> DataFrame:
        """Add a `shard` salt column that splits hot keys by `spread_by` and is 0 for other keys.

        The salt is a hash rather than a random number, so a retried task assigns each row to the same shard.
        """
        return df.withColumn(
            "shard", F.pmod(F.xxhash64(*spread_by), self.n_shards).cast("int")
        )

    def gather(
        self, df: DataFrame, n_rows: int = 0, spread_by: Sequence[str] = ("studentid",)
    ) -> DataFrame:
        """Repartition by key, and also by shard for hot keys, using `repartition_by_row_count`."""
        if not self.exist:
            return repartition_by_row_count(df, self._keys, n_rows)
        return self.into_lots(df, n_rows, spread_by).drop(LOT)

    def into_lots(
        self, df: DataFrame, n_rows: int, spread_by: Sequence[Column | str]
    ) -> DataFrame:
        """Repartition like `gather`, but keep the salt as `LOT` so grouping by key and `LOT` needs no further shuffle."""
        return repartition_by_row_count(
            self.deal_out(df, spread_by).withColumnRenamed("shard", LOT),
            [*self._keys, LOT],
            n_rows,
        )

    def join_to_lots(
        self, salted_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a lookup table by key to the output of `into_lots`, without reshuffling the salted rows."""
        if fits_broadcast(lookup_df):
            return salted_df.join(F.broadcast(lookup_df), list(self._keys), how)
        replicated_df = self.copy_to_shards(lookup_df).withColumnRenamed("shard", LOT)
        return salted_df.join(replicated_df.hint("merge"), [*self._keys, LOT], how)

    def copy_to_shards(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per `shard` of its key."""
        return df.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), self.n_shards - 1))
        )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ("studentid",),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a sort-merge join that salts the hot keys of `fact_df` and replicates their lookup rows to each shard.

    `how` must be inner, left, left_semi or left_anti. Detecting hot keys takes an extra scan of `fact_df`;
    if that is expensive, pass `HotKeys` built from a cheaper DataFrame on all or a subset of `keys`.
    """
    hot = hot or HotKeys(fact_df, keys)
    if not hot.exist:
        return fact_df.join(lookup_df.hint("merge"), list(keys), how)
    replicated_df = hot.copy_to_shards(lookup_df).hint("merge")
    return (
        hot.deal_out(fact_df, spread_by)
        .join(replicated_df, [*keys, "shard"], how)
        .drop("shard")
    )


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ("studentid",),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a lookup table to a fact table, broadcasting it if it fits and using `salted_join` otherwise."""
    if fits_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(fact_df, lookup_df, keys, how, spread_by=spread_by, hot=hot)
