"""Running aggregates per key that avoid sorting all rows of a hot key in a single task."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from markwise.functions.skew import HotKeys

# A hot key's rows are split into at most 2^11 periods.
_PERIOD_BITS = 11


def build_balanced_periods(
    df: DataFrame, order: Sequence[Column | str], hot: HotKeys
) -> Column:
    """Build a `period` for `with_preceding_aggregates` that splits hot-key rows evenly by integer `order` columns.

    Range boundaries are sampled from those rows, and each row is assigned to a period by binary search.
    """
    if not hot.exist:
        return F.lit(0)
    sort_key = F.array(*order).cast("array<bigint>")
    sample_df = (
        df.filter(hot.n_shards > 1)
        .select(sort_key.alias("place"))
        .orderBy(F.xxhash64("place"))
    )
    bounds = sorted(row.place for row in sample_df.take(2**_PERIOD_BITS - 1))
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), "array<array<bigint>>")
    strides = F.lit([2**bit for bit in reversed(range(_PERIOD_BITS))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda n, stride: F.when(
            F.get(bounds_array, n + stride - 1) <= sort_key, n + stride
        ).otherwise(n),
    )


def _preceding_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    period: Column,
    hot: HotKeys,
) -> DataFrame:
    """Add running sums (0 if empty) and maxima over the strictly preceding rows of each key.

    To count rows, sum ones; to get the previous row, take the maximum of a struct that starts with the
    order columns. Hot keys are partitioned by `period`, an integer that must be non-decreasing in
    `order`. Periods are processed in parallel, then combined with the aggregates of earlier periods.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_specs = [(name, F.sum, value) for name, value in sums.items()]
    agg_specs += [(name, F.max, value) for name, value in maxima.items()]

    def add_running_aggregates(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = _preceding_window(partition_cols, order)
        running_cols = {
            name: agg_func(value).over(window) for name, agg_func, value in agg_specs
        }
        return input_df.withColumns(
            running_cols | {name: F.zeroifnull(running_cols[name]) for name in sums}
        )

    if not hot.exist:
        return add_running_aggregates(df, keys)

    period_keys = [*keys, "_period"]
    is_hot = hot.n_shards > 1
    with_period_df = df.withColumn("_period", F.when(is_hot, period).otherwise(0))
    agg_exprs = [agg_func(value).alias(name) for name, agg_func, value in agg_specs]
    period_aggs_df = with_period_df.filter(is_hot).groupBy(*period_keys).agg(*agg_exprs)
    period_window = _preceding_window(keys, ["_period"])
    carry = F.struct(
        *[
            agg_func(name).over(period_window).alias(name)
            for name, agg_func, _ in agg_specs
        ]
    )
    carry_df = period_aggs_df.select(*period_keys, carry.alias("_carry"))

    combined_cols = {
        name: F.col(name) + F.zeroifnull(f"_carry.{name}") for name in sums
    }
    combined_cols |= {name: F.greatest(name, f"_carry.{name}") for name in maxima}
    joined_df = add_running_aggregates(with_period_df, period_keys).join(
        carry_df.hint("merge"), period_keys, "left"
    )
    return joined_df.withColumns(combined_cols).drop("_period", "_carry")
