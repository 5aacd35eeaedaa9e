"""Weak knowledge points across all students: distinct student counts and pairwise co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markwise.functions.skew import HotKeys
from markwise.keys import NODE

# HyperLogLog sketches with 2^13 registers have a standard error of about 1.2%.
_SKETCH_PRECISION = 13
_WORD_BITS = 64


def reach(gaps: DataFrame) -> DataFrame:
    """Estimate the number of distinct students advised to study each knowledge point, by month and overall.

    The overall count merges the monthly HyperLogLog sketches, so the input is scanned only once.
    """
    month = F.coalesce(F.date_format("examdate", "yyyy-MM"), F.lit("undated"))
    monthly_sketches = gaps.groupBy(*NODE, month.alias("month")).agg(
        F.count("*").alias("n_advice"),
        F.hll_sketch_agg(F.xxhash64("studentid"), _SKETCH_PRECISION).alias("students"),
    )
    return (
        monthly_sketches.withColumn("period", F.explode(F.array("month", F.lit("all"))))
        .groupBy(*NODE, "period")
        .agg(
            F.sum("n_advice").alias("n_advice"),
            F.hll_sketch_estimate(F.hll_union_agg("students")).alias("n_students"),
        )
    )


def _build_student_bitmaps(weakness_flags: DataFrame, hot_exams: HotKeys) -> DataFrame:
    """Build a sorted `points` array of `tested` and `weak` student bitmaps per exam, shard and 64-bit word."""
    shard_keys = ["syllabusid", "examid", "shard"]
    sharded = hot_exams.deal_out(
        weakness_flags.select(*NODE, "examid", "studentid", "is_weak")
    )
    student_index = (
        F.dense_rank().over(Window.partitionBy(*shard_keys).orderBy("studentid")) - 1
    )
    mask = F.expr(f"shiftleft(1L, seat % {_WORD_BITS})")
    bitmaps = (
        sharded.withColumn("seat", student_index)
        .groupBy(
            *shard_keys, F.floor(F.col("seat") / _WORD_BITS).alias("word"), "pointid"
        )
        .agg(
            F.bit_or(mask).alias("tested"),
            F.bit_or(F.when(F.col("is_weak"), mask).otherwise(0)).alias("weak"),
        )
    )
    return bitmaps.groupBy(*shard_keys, "word").agg(
        F.sort_array(F.collect_list(F.struct("pointid", "tested", "weak"))).alias(
            "points"
        )
    )


def compute_co_occurrence(weakness_flags: DataFrame, hot_exams: HotKeys) -> DataFrame:
    """Count co-occurring pairs of weak knowledge points and compute their `lift` over independence.

    Encoding students as bitmaps avoids one row per student and pair: a single bitwise AND compares
    two points for 64 students. The number of points per exam is bounded by the syllabus size.
    """
    exploded = _build_student_bitmaps(weakness_flags, hot_exams).select(
        "syllabusid", "points", F.posexplode("points").alias("index", "a")
    )
    subsequent_points = F.slice("points", F.col("index") + 2, F.size("points"))
    pairs = exploded.select("syllabusid", "a", F.explode(subsequent_points).alias("b"))
    pair_counts = pairs.groupBy(
        "syllabusid",
        F.col("a.pointid").alias("point_a"),
        F.col("b.pointid").alias("point_b"),
    ).agg(
        F.expr("sum(bit_count(a.tested & b.tested))").alias("n_tested"),
        F.expr("sum(bit_count(a.weak & b.tested))").alias("n_weak_a"),
        F.expr("sum(bit_count(a.tested & b.weak))").alias("n_weak_b"),
        F.expr("sum(bit_count(a.weak & b.weak))").alias("n_weak_both"),
    )
    lift = (F.col("n_weak_both") / F.col("n_weak_a")) * (
        F.col("n_tested") / F.col("n_weak_b")
    )
    return pair_counts.filter(F.col("n_weak_both") > 0).withColumn("lift", lift)
