"""Pack exam items into short arrays, so that sittings are not exploded until reporting.

A page holds up to `PAGE_SIZE` items of one exam: its problems, knowledge points, question types or
topics. Joining pages to sittings shuffles about twenty times fewer rows than joining items to marks.
Per-item metrics are arrays in page order, and the fixed size lets Spark's built-in
partial aggregation sum them element-wise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markwise.functions.numeric import array_sum
from markwise.functions.skew import HotKeys, join_lookup
from markwise.keys import EXAM

PAGE_SIZE = 24


def paginate(
    items: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per key and `page`, collecting the non-key columns into a sorted `items` array of structs."""
    value_columns = [name for name in items.columns if name not in (*keys, *order_by)]
    row_index = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
    paged = items.withColumn("page", F.floor(row_index / PAGE_SIZE))
    return paged.groupBy(*keys, "page").agg(
        F.sort_array(F.collect_list(F.struct(*order_by, *value_columns))).alias("items")
    )


def earned_from(shares: Column) -> Column:
    """Sum a sitting's `marks` weighted by an item's `shares`; null if none of the item's problems were answered."""
    return array_sum(
        shares,
        lambda share: F.try_element_at("marks", share["problemnumber"])
        * share["proportion"],
    )


def score(
    sittings: DataFrame, pages: DataFrame, hot_exams: HotKeys | None = None
) -> DataFrame:
    """Return one row per sitting and page, replacing `marks` with the marks `earned` on each item."""
    # Make the array non-nullable so that Spark does not evaluate it a second time for a null check.
    earned = F.coalesce(F.transform(F.col("items.shares"), earned_from), F.array())
    return (
        join_lookup(sittings, pages, EXAM, hot=hot_exams)
        .withColumn("earned", earned)
        .drop("marks")
    )


def aggregate_per_slot(
    agg_function: str, array_column: str, partition_by: Sequence[str] = ()
) -> Column:
    """Apply a SQL aggregate element-wise to a page-sized array, as a window function if `partition_by` is given."""
    window = f" OVER (PARTITION BY {', '.join(partition_by)})" if partition_by else ""
    return F.expr(
        f"array({', '.join(f'{agg_function}(get({array_column}, {slot})){window}' for slot in range(PAGE_SIZE))})"
    )


def with_items(
    df: DataFrame, pages: DataFrame, hot_exams: HotKeys | None, spread_by: Sequence[str]
) -> DataFrame:
    """Join each row to its page's `items`. Call this after the other shuffles."""
    items = pages.select("examid", "page", "items")
    return join_lookup(
        df, items, ["examid", "page"], spread_by=spread_by, hot=hot_exams
    )


def explode_items(df: DataFrame, *array_columns: str) -> DataFrame:
    """Explode to one row per item, with the item's columns and the matching element of each of `array_columns`."""
    exploded = df.selectExpr("*", "posexplode(items) AS (slot, item)").selectExpr(
        "*", "item.*"
    )
    elements = {name: F.expr(f"get({name}, slot)") for name in array_columns}
    return exploded.withColumns(elements).drop(
        "page", "items", "slot", "item", "shares"
    )
