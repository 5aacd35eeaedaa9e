"""Deduplication, ranks and medians that avoid sorting an entire group in a single task.

Ranks and medians pre-aggregate to row counts per distinct value. Marks have low cardinality, so the
subsequent window stays small regardless of how many students took the exam.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markwise.functions.numeric import round_half_up
from markwise.functions.skew import join_lookup
from markwise.keys import VERSION

ORDERING_DECIMALS = 6


def latest(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str] = VERSION
) -> DataFrame:
    """Keep the row that sorts highest by `order_cols` for each key. Duplicates are combined before the shuffle."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count rows per key and non-null value, returning `n_equal`, `n_at_or_above` and the per-key total `n_all`."""
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("n_equal"))
    )
    desc_window = Window.partitionBy(*keys).orderBy(F.desc(value_col))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "n_at_or_above": F.sum("n_equal").over(desc_window),
            "n_all": F.sum("n_equal").over(full_window),
        }
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add a descending rank in which ties get the maximum rank: 120, 120, 118 rank as 2, 2, 3."""
    ranks_df = value_counts(df, keys, value_col).select(
        *keys, value_col, F.col("n_at_or_above").alias(rank_col)
    )
    return join_lookup(df, ranks_df, [*keys, value_col], "left").select(
        *df.columns, rank_col
    )


def mean_and_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the `count`, `mean` and exact `median` of the non-null values for each key."""
    twice_n_above = 2 * (F.col("n_at_or_above") - F.col("n_equal"))
    is_middle_value = F.col("n_all").between(twice_n_above, 2 * F.col("n_at_or_above"))
    return (
        value_counts(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum("n_equal").alias("count"),
            (F.sum(F.col(value_col) * F.col("n_equal")) / F.sum("n_equal")).alias(
                "mean"
            ),
            F.avg(F.when(is_middle_value, F.col(value_col))).alias("median"),
        )
    )


def position(keys: Sequence[str], value_col: str, tie_breaker: str) -> Column:
    """Return 1-based row numbers for small groups, descending with nulls last and ignoring floating-point noise."""
    sort_order = round_half_up(value_col, ORDERING_DECIMALS).desc_nulls_last()
    return F.row_number().over(
        Window.partitionBy(*keys).orderBy(sort_order, tie_breaker)
    )
