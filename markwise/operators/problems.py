"""Compute per-problem score rates and difficulty, and classify student performance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markwise.functions.numeric import (
    array_sum,
    exceeds,
    safe_divide,
    round_half_up,
    snap_to_zero,
)
from markwise.functions.skew import HotKeys, join_lookup
from markwise.keys import COHORT, EXAM
from markwise.operators import pages
from markwise.settings import DEFAULTS, Settings

EASY, OTHER = 1, 0
PROBLEM_COLUMNS = ("problemid", "problemnumber", "problemscore")

_NEGLIGIBLE_SPREAD = 1e-6


def explode_answers(
    sittings: DataFrame,
    problems: DataFrame,
    keys: Sequence[str] = EXAM,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row per sitting and answered problem, with `studentscore` and `problemrate`.

    `problems` has one row per key and problem. Marks for unlisted problem numbers are dropped, and a
    number that is listed twice produces two rows.
    """
    numbered = problems.filter(F.col("problemnumber").isNotNull())
    joined = join_lookup(
        sittings,
        pages.paginate(numbered, keys, ["problemnumber", "problemid"]),
        keys,
        hot=hot,
    )
    exploded = pages.explode_items(joined).withColumn(
        "studentscore", F.try_element_at("marks", "problemnumber")
    )
    answered = exploded.drop("marks").filter(F.col("studentscore").isNotNull())
    return answered.withColumn(
        "problemrate", safe_divide("studentscore", "problemscore")
    )


def difficulty_tag(mean_rate: Column | str, settings: Settings = DEFAULTS) -> Column:
    """Return `EASY` if the unrounded mean rate is strictly above the threshold, otherwise `OTHER`."""
    return F.when(exceeds(mean_rate, settings.easy_above), EASY).otherwise(OTHER)


def compute_difficulty(
    rates: DataFrame, keys: Sequence[str] = COHORT, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean rate, rounded to two decimals, and the difficulty tag per group and problem."""
    mean_rate = F.avg("problemrate")
    return rates.groupBy(*keys, *PROBLEM_COLUMNS).agg(
        round_half_up(mean_rate, 2).alias("studentscorerate_avg"),
        difficulty_tag(mean_rate, settings).alias("problemtag"),
    )


def aggregate_marks(current_marks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count and sum the current marks per group and problem number."""
    return current_marks.groupBy(*keys, "problemnumber").agg(
        F.count("*").alias("n_students"), F.sum("studentscore").alias("total")
    )


def compute_pooled_difficulty(
    mark_totals: DataFrame, problems: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up `aggregate_marks` output into each problem's exam-wide student count, unrounded mean rate and tag."""
    problem_stats = mark_totals.groupBy("examid", "problemnumber").agg(
        F.sum("n_students").alias("n_students"),
        (F.sum("total") / F.sum("n_students")).alias("mean_score"),
    )
    mean_rate = safe_divide("mean_score", "problemscore")
    return problem_stats.join(problems, ["examid", "problemnumber"]).select(
        "examid",
        "problemid",
        "n_students",
        snap_to_zero(mean_rate).alias("mean_rate"),
        difficulty_tag(mean_rate, settings).alias("problemtag"),
    )


def difficulty_profile(
    sittings: DataFrame, difficulty: DataFrame, keys: Sequence[str] = COHORT
) -> DataFrame:
    """Return each student's total marks per difficulty tag, with their group's statistics.

    `difficulty` is the output of `compute_difficulty`. A problem's expected score is its maximum score times
    its rounded mean rate. `studentscore_avg` is the sum of the expected scores, and `studentscore_std` is their
    population standard deviation across problems, not across students.
    """
    expected = F.col("problemscore") * F.col("studentscorerate_avg")
    tag_stats = difficulty.groupBy(*keys, "problemtag").agg(
        F.collect_list("problemnumber").alias("numbers"),
        snap_to_zero(F.sum(expected)).alias("studentscore_avg"),
        snap_to_zero(F.stddev_pop(expected), _NEGLIGIBLE_SPREAD).alias(
            "studentscore_std"
        ),
    )
    earned = array_sum("numbers", lambda number: F.try_element_at("marks", number))
    # Use `explode` to drop tags with no answers, because a filter would evaluate the sum twice.
    answered = join_lookup(sittings, tag_stats, keys).withColumn(
        "earned", F.explode(F.array_compact(F.array(earned)))
    )
    studentscore = snap_to_zero("earned").alias("studentscore")
    return answered.select(
        *keys,
        "studentid",
        "problemtag",
        studentscore,
        "studentscore_avg",
        "studentscore_std",
    )


def classify_performance(
    sittings: DataFrame,
    difficulty: DataFrame,
    keys: Sequence[str] = COHORT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Label each student by their shortfall against the group on easy and on harder problems.

    A shortfall is the group's expected marks minus the student's, as a fraction of the available marks,
    with blanks counted as 0. A shortfall above the margin on the harder problems is labelled 'limited
    ability'. A shortfall above it on only the easy problems is 'underperformed'. All other students are
    'on track'.
    """
    group_window = Window.partitionBy(*keys)
    group_stats, agg_exprs = {}, []
    for prefix, tag in (("easy", EASY), ("other", OTHER)):
        has_tag = F.col("problemtag") == tag
        available = F.when(has_tag, F.col("problemscore"))
        group_stats[f"{prefix}_available"] = F.sum(available).over(group_window)
        group_stats[f"{prefix}_expected"] = F.sum(
            available * F.col("studentscorerate_avg")
        ).over(group_window)
        earned = F.sum(F.when(has_tag, F.col("studentscore")).otherwise(0.0))
        shortfall = safe_divide(
            F.max(f"{prefix}_expected") - earned, F.max(f"{prefix}_available")
        )
        agg_exprs += [
            earned.alias(f"{prefix}_score"),
            shortfall.alias(f"{prefix}_shortfall"),
        ]

    students = (
        explode_answers(sittings, difficulty.withColumns(group_stats), keys)
        .groupBy(*keys, "studentid")
        .agg(*agg_exprs)
    )
    label = (
        F.when(exceeds("other_shortfall", settings.trailing_margin), "limited ability")
        .when(exceeds("easy_shortfall", settings.trailing_margin), "underperformed")
        .otherwise("on track")
    )
    return students.withColumn("label", label)
