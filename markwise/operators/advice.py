"""Study recommendations: each student's gaps to the peer baseline, with estimated study time and score gain."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markwise.functions.numeric import (
    TOLERANCE,
    exceeds,
    safe_divide,
    round_half_up,
    snap_to_zero,
    round_to_step,
)
from markwise.functions.ranking import position
from markwise.functions.skew import get_partition_keys
from markwise.keys import COHORT, SITTING
from markwise.operators.tags import POINT, TYPE
from markwise.settings import DEFAULTS, Settings

# Non-key columns stored for each recommended knowledge point in a plan.
PLAN_METRIC_COLUMNS = (
    "rate",
    "baseline",
    "difference",
    "t_value",
    "differencescore",
    "priority",
    "position",
)

_BASE_STUDY_HOURS = 0.5


def _difference() -> Column:
    return round_half_up(F.col("baseline") - F.col("rate"), 2)


def with_weakness_flag(
    peer_comparison: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the rounded `difference` from the baseline and `is_weak`, true if it meets the recommendation threshold."""
    # Compare the unrounded gap with the rounding boundary to keep this filter cheap, as it runs on every test row.
    threshold = (math.ceil(settings.min_point_gap * 100 - TOLERANCE) - 0.5) / 100
    meets_threshold = F.col("baseline") - F.col("rate") >= threshold - TOLERANCE
    return peer_comparison.withColumns(
        {
            "difference": _difference(),
            "is_weak": F.coalesce(meets_threshold, F.lit(False)),
        }
    )


def type_gaps(peer_comparison: DataFrame) -> DataFrame:
    """Return the question types where a student is below the baseline; the rounded `difference` may be 0."""
    return peer_comparison.filter(exceeds("baseline", "rate")).withColumn(
        "difference", _difference()
    )


def study_hours(rate: Column, baseline: Column, class_hours: Column) -> Column:
    """Estimate the hours needed to reach the baseline, rounded to half hours, plus a fixed half-hour overhead.

    Effort follows a cubic curve: the marginal cost is lowest at a rate of 0.5 and rises toward 0 and 1.
    Going from a rate of 0 to 1 takes the knowledge point's class hours.
    """

    def cumulative_effort(level: Column) -> Column:
        centered = level - 0.5
        return 4 * centered * centered * centered

    effort = cumulative_effort(baseline) - cumulative_effort(rate)
    return round_to_step(effort * class_hours, steps_per_unit=2) + _BASE_STUDY_HOURS


def build_point_plan(gaps: DataFrame) -> DataFrame:
    """Rank each student's weak knowledge points by recoverable marks per hour, weighted by exam frequency."""
    with_estimates = gaps.withColumns(
        {
            "t_value": study_hours(
                F.col("rate"), F.col("baseline"), F.col("classhour")
            ),
            "differencescore": F.col("difference") * F.col(POINT.score),
        }
    )
    priority = safe_divide(F.col("differencescore") * F.col("frequency"), "t_value")
    priority_rank = position(get_partition_keys(gaps, SITTING), "priority", POINT.id)
    return with_estimates.withColumn("priority", priority).withColumn(
        "position", priority_rank
    )


def build_type_plan(gaps: DataFrame) -> DataFrame:
    """Rank each student's weak question types by recoverable marks, weighted by exam frequency."""
    return (
        gaps.withColumn("differencescore", F.col("difference") * F.col(TYPE.score))
        .withColumn("priority", F.col("differencescore") * F.col("frequency"))
        .withColumn(
            "position", position(get_partition_keys(gaps, SITTING), "priority", TYPE.id)
        )
    )


def plan_to_target(plan: DataFrame) -> DataFrame:
    """Truncate each plan after the knowledge point that reaches the target. Requires a `targetscore` column."""
    plan_window = Window.partitionBy(*get_partition_keys(plan, SITTING)).orderBy(
        "position"
    )
    running_totals = plan.withColumns(
        {
            "needed": F.col("targetscore") - F.col("totalscore"),
            "cumulative_marks": F.sum("differencescore").over(plan_window),
            "cumulative_hours": F.sum(F.coalesce("t_value", F.lit(0.0))).over(
                plan_window
            ),
        }
    ).withColumn("reached", ~exceeds("needed", "cumulative_marks"))
    already_reached = (
        F.count_if("reached").over(
            plan_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        > 0
    )
    return (
        running_totals.withColumn("is_surplus", already_reached)
        .filter(exceeds("needed", 0.0) & ~F.col("is_surplus"))
        .select(
            *SITTING,
            "position",
            "pointid",
            "needed",
            "cumulative_marks",
            "cumulative_hours",
            "reached"
        )
    )


def summarize_plans(plan: DataFrame, top_n: int = 3) -> DataFrame:
    """Aggregate each sitting's plan into its point count, study hours, recoverable marks and `top_n` points."""
    top_point = F.when(F.col("position") <= top_n, F.struct("position", "pointid"))
    return plan.groupBy(*SITTING).agg(
        F.count("*").alias("n_points"),
        F.sum("t_value").alias("study_hours"),
        snap_to_zero(F.sum("differencescore")).alias("recoverable_marks"),
        F.sort_array(F.collect_list(top_point))["pointid"].alias("first_points"),
    )


def rank_reteach_priorities(
    plan: DataFrame, keys: Sequence[str] = COHORT, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` knowledge points for each group of students, ranked by total recoverable marks."""
    point_stats = plan.groupBy(*keys, "pointid").agg(
        F.count("*").alias("n_students"),
        snap_to_zero(F.sum("differencescore")).alias("recoverable_marks"),
        F.avg("t_value").alias("mean_hours"),
    )
    return (
        point_stats.withColumn(
            "position", position(keys, "recoverable_marks", "pointid")
        )
        .filter(F.col("position") <= top_n)
        .select(
            *keys,
            "position",
            "pointid",
            "n_students",
            "recoverable_marks",
            "mean_hours"
        )
    )
