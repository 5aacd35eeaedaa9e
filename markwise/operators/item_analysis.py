"""Classical test theory statistics: item discrimination and internal consistency reliability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markwise.functions.numeric import TOLERANCE, round_half_up
from markwise.functions.skew import HotKeys, join_lookup
from markwise.keys import EXAM, SITTING
from markwise.operators import pages, tags
from markwise.operators.problems import explode_answers


def _with_paper_total(sittings: DataFrame, problems: DataFrame) -> DataFrame:
    """Add `paper_total`, the sum of the marks on problems listed in `problems`, or null if there are none."""
    paper_weights = tags.worth(
        problems.withColumn("proportion", F.lit(1.0)), EXAM, "available"
    )
    with_weights = join_lookup(sittings.select(*SITTING, "marks"), paper_weights, EXAM)
    return with_weights.select(
        *SITTING, "marks", pages.earned_from(F.col("shares")).alias("paper_total")
    )


def compute_discrimination(sittings: DataFrame, problems: DataFrame) -> DataFrame:
    """Compute each problem's item-rest correlation among the students who answered it.

    A value near or below zero suggests a flawed problem or an incorrect answer key.
    """
    answers = explode_answers(
        _with_paper_total(sittings, problems), problems, hot=HotKeys(sittings, EXAM)
    )
    item_score = F.col("studentscore")
    rest_score = F.col("paper_total") - F.col("studentscore")
    has_variance = (F.var_pop(item_score) >= TOLERANCE) & (
        F.var_pop(rest_score) >= TOLERANCE
    )
    correlation = F.try_divide(
        F.covar_pop(item_score, rest_score),
        F.sqrt(F.var_pop(item_score) * F.var_pop(rest_score)),
    )
    return answers.groupBy("examid", "problemid").agg(
        F.count("*").alias("n_students"),
        F.when(has_variance, round_half_up(correlation, 4)).alias("correlation"),
    )


def compute_reliability(sittings: DataFrame, problems: DataFrame) -> DataFrame:
    """Compute Cronbach's alpha for each exam, treating missing answers as 0.

    Missing answers are never materialized as rows: a problem's variance over all students is derived from
    the count, mean and variance among those who answered it.
    """
    exam_stats = (
        _with_paper_total(sittings, problems)
        .groupBy("examid")
        .agg(
            F.count("paper_total").alias("n_students"),
            F.var_pop("paper_total").alias("total_variance"),
        )
    )
    item_stats = (
        explode_answers(sittings, problems)
        .groupBy("examid", "problemid")
        .agg(
            F.count("*").alias("n_answers"),
            F.avg("studentscore").alias("mean"),
            F.var_pop("studentscore").alias("variance"),
        )
    )
    response_rate = F.col("n_answers") / F.col("n_students")
    item_variance = response_rate * (
        F.col("variance") + (1 - response_rate) * F.col("mean") * F.col("mean")
    )
    n_problems = F.count("*")
    total_variance = F.max("total_variance")
    alpha = F.try_divide(n_problems, n_problems - 1) * (
        1 - F.try_divide(F.sum(item_variance), total_variance)
    )
    return (
        item_stats.join(exam_stats, "examid")
        .groupBy("examid", "n_students")
        .agg(
            n_problems.alias("n_problems"),
            F.when(total_variance >= TOLERANCE, round_half_up(alpha, 4)).alias("alpha"),
        )
    )
