"""Exam rankings and score statistics for students, classes and schools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markwise.functions.numeric import snap_to_zero
from markwise.functions.ranking import mean_and_median, value_counts
from markwise.functions.skew import HotKeys, join_lookup
from markwise.keys import CLASS, COHORT, EXAM, EXAM_SCHOOL, SITTING
from markwise.operators import marks

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _total_score_aggregates() -> dict:
    aggregates = {
        "n_students": F.count("*"),
        "mean_total": snap_to_zero(F.avg("totalscore")),
        "min_total": F.min("totalscore"),
        "max_total": F.max("totalscore"),
        "std": snap_to_zero(F.stddev_pop("totalscore")),
    }
    return {name: expr.alias(name) for name, expr in aggregates.items()}


def compute_class_stddev(roster: DataFrame) -> DataFrame:
    """Compute the population standard deviation of total scores per exam and class."""
    return roster.groupBy(*COHORT).agg(_total_score_aggregates()["std"])


def class_statistics(roster: DataFrame) -> DataFrame:
    """Compute each class's student count, total score mean, max and stddev, and latest upload time."""
    last_uploaded_at = F.max("uploadedat").alias("last_uploadedat")
    return (
        roster.groupBy(*COHORT)
        .agg(*_total_score_aggregates().values(), last_uploaded_at)
        .drop("min_total")
    )


def compute_school_statistics(roster: DataFrame) -> DataFrame:
    """Compute the student count, class count and score statistics per exam and school."""
    n_students, *score_aggregates = _total_score_aggregates().values()
    n_classes = F.count_distinct("classesid").alias("n_classes")
    return roster.groupBy(*EXAM_SCHOOL).agg(n_students, n_classes, *score_aggregates)


def compute_exam_wide_ranks(roster: DataFrame) -> DataFrame:
    """Compute each student's school rank, exam rank and percentile (percentage of students scoring lower)."""
    exam_keys = [*EXAM, "totalscore"]
    school_keys = [*EXAM_SCHOOL, "totalscore"]
    exam_ranks = value_counts(roster, EXAM, "totalscore").select(
        *exam_keys,
        F.col("n_at_or_above").alias("examrank"),
        (100 * (F.col("n_all") - F.col("n_at_or_above")) / F.col("n_all")).alias(
            "percentile"
        ),
    )
    school_ranks = value_counts(roster, EXAM_SCHOOL, "totalscore").select(
        *school_keys, F.col("n_at_or_above").alias("schoolrank")
    )
    ranked = join_lookup(roster, school_ranks, school_keys, "left")
    ranked = join_lookup(
        ranked, exam_ranks, exam_keys, "left", hot=HotKeys(roster, exam_keys)
    )
    return ranked.select(
        *SITTING, "schoolid", "totalscore", "schoolrank", "examrank", "percentile"
    )


def compute_score_distribution(roster: DataFrame) -> DataFrame:
    """Build each exam's histogram of floored total scores, with cumulative counts at or above each score."""
    floored = roster.select("examid", F.floor("totalscore").alias("whole_total"))
    return value_counts(floored, EXAM, "whole_total").select(
        "examid",
        "whole_total",
        F.col("n_equal").alias("n_students"),
        "n_at_or_above",
        (F.col("n_at_or_above") / F.col("n_all")).alias("share_at_or_above"),
    )


def compute_total_quantiles(
    roster: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate total score percentiles per exam with a mergeable sketch. Each cutoff is an observed score."""
    fractions = [percentile / 100 for percentile in percentiles]
    exam_quantiles = (
        roster.filter(F.col("totalscore").isNotNull())
        .groupBy("examid")
        .agg(
            F.count("*").alias("n_students"),
            F.percentile_approx("totalscore", fractions, _QUANTILE_ACCURACY).alias(
                "cutoff"
            ),
        )
    )
    cutoffs = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "cutoff")
    )
    return exam_quantiles.select("examid", "n_students", cutoffs).select(
        "examid", "percentile", "n_students", "cutoff"
    )


def build_topic_drilldown(topic_mastery: DataFrame) -> DataFrame:
    """Compute the student count, mean and exact median of topic score rates at exam, school and class level."""
    level = F.col("level")
    by_level = topic_mastery.withColumn(
        "level", F.explode(F.lit(["exam", "school", "class"]))
    ).withColumns(
        {
            "schoolid": F.when(level != "exam", F.col("schoolid")),
            "classesid": F.when(level == "class", F.col("classesid")),
        }
    )
    return mean_and_median(
        by_level, ["level", *COHORT, "topid"], "topicrate"
    ).withColumnsRenamed(
        {"count": "n_students", "mean": "mean_rate", "median": "median_rate"}
    )


def find_missing_students(sittings: DataFrame, students: DataFrame) -> DataFrame:
    """Find registered students who have no scores for an exam that a classmate took.

    `sittings` must have one row per exam and student.
    """
    registered = students.select("studentid", *CLASS).dropna().distinct()
    class_sizes = registered.groupBy(*CLASS).agg(F.count("*").alias("n_registered"))
    present = join_lookup(
        sittings.select(*SITTING), registered, ["studentid"], spread_by=EXAM
    )
    attendance = present.groupBy(*COHORT).agg(F.count("*").alias("n_present"))
    incomplete_classes = join_lookup(
        attendance, class_sizes, CLASS, spread_by=EXAM
    ).filter("n_present < n_registered")
    expected = join_lookup(registered, incomplete_classes, CLASS)
    absent = expected.join(sittings.hint("merge"), list(SITTING), "left_anti")
    return absent.select(*COHORT, "studentid", "n_registered", "n_present")


def build_report_cards(
    targets: DataFrame,
    predictions: DataFrame,
    topic_uplifts: DataFrame,
    plan_summaries: DataFrame,
    cohort_keys: Sequence[str] = COHORT,
) -> DataFrame:
    """Build one row per exam and student with the target, forecast, score ceiling and study plan summary."""
    total_uplifts = topic_uplifts.groupBy(*SITTING).agg(
        F.coalesce(F.sum("uplift"), F.lit(0.0)).alias("uplift")
    )
    report_cards = targets
    for df in (
        predictions.select(*SITTING, "predicted_score"),
        total_uplifts,
        plan_summaries,
    ):
        report_cards = report_cards.join(df.hint("merge"), list(SITTING), "left")
    return report_cards.fillna(
        0, ["n_points", "study_hours", "recoverable_marks"]
    ).select(
        *cohort_keys,
        "studentid",
        *marks.REPORTED_COLUMNS,
        "targetscore",
        "predicted_score",
        (F.col("predicted_score") + F.col("uplift")).alias("total_ceiling"),
        "n_points",
        "study_hours",
        "recoverable_marks",
        F.coalesce("first_points", F.array().cast("array<string>")).alias(
            "first_points"
        ),
    )
