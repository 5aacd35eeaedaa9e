"""Entrance exam forecasts, computed from each student's topic rates and the syllabus's topic weights.

The blueprint has topic names but no ids, so it is joined to papers on the exact topic name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markwise.functions.numeric import array_sum, safe_divide, snap_to_zero
from markwise.functions.skew import HotKeys, join_lookup, get_partition_keys
from markwise.keys import COHORT, EXAM, SITTING
from markwise.operators import pages
from markwise.settings import DEFAULTS, Settings

ENTRANCE_FULL_MARKS = 150.0

_PAPER_COLUMNS = ("examid", "syllabusid", "examtotalscore")


def build_blueprint(exams: DataFrame, syllabus_topics: DataFrame) -> DataFrame:
    """Join each paper and its full marks to the entrance exam topic weights of its syllabus."""
    return join_lookup(
        exams, syllabus_topics, ["syllabusid"], spread_by=["examid"]
    ).select(
        "examid",
        "syllabusid",
        F.col("toppointname").alias("topicname"),
        "syllabusrate",
        "examtotalscore",
    )


def terms(exam_blueprint: DataFrame, topics: DataFrame) -> DataFrame:
    """Return one row per paper, with a `terms` array of each blueprint topic name's weight and matching `topics`.

    Row size depends only on the syllabus.
    """
    topic_weights = (
        exam_blueprint.repartition("examid")
        .groupBy(*_PAPER_COLUMNS, "topicname")
        .agg(
            F.sum("syllabusrate").alias("syllabusrate"), F.count("*").alias("n_entries")
        )
    )
    tested_topics = topics.groupBy("examid", "topicname").agg(
        F.sort_array(F.collect_list(F.struct("topid", "topicscore", "shares"))).alias(
            "topics"
        )
    )
    return (
        topic_weights.join(tested_topics, ["examid", "topicname"], "left")
        .groupBy(*_PAPER_COLUMNS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("syllabusrate", "n_entries", "topics"))
            ).alias("terms")
        )
    )


def _answered_rates(term: Column) -> Column:
    """Return a sitting's score rates for the topics in `term`, excluding unanswered topics."""
    topic_scores = F.transform(
        term["topics"],
        lambda topic: F.struct(
            pages.earned_from(topic["shares"]).alias("earned"),
            topic["topicscore"].alias("worth"),
        ),
    )
    answered_topics = F.filter(topic_scores, lambda topic: topic["earned"].isNotNull())
    return F.transform(
        answered_topics, lambda topic: safe_divide(topic["earned"], topic["worth"])
    )


def predict_scores(
    sittings: DataFrame,
    paper_terms: DataFrame,
    keys: Sequence[str] = COHORT,
    settings: Settings = DEFAULTS,
    hot_exams: HotKeys | None = None,
) -> DataFrame:
    """Compute each student's `predicted_score`, scaled to the full marks of the paper they took.

    Untested, unanswered or misspelled topics are imputed with `settings.untested_rate` and counted in `n_assumed`.
    """
    default_rate = F.lit(settings.untested_rate)

    def compute_weighted_rate(pair: Column) -> Column:
        rate_sum = array_sum(pair["rates"], lambda rate: F.coalesce(rate, default_rate))
        return F.coalesce(rate_sum, default_rate) * pair["terms"]["syllabusrate"]

    def count_imputed_entries(pair: Column) -> Column:
        return F.when(F.exists(pair["rates"], F.isnotnull), 0).otherwise(
            pair["terms"]["n_entries"]
        )

    with_terms = join_lookup(sittings, paper_terms, EXAM, hot=hot_exams)
    with_rates = with_terms.withColumn("rates", F.transform("terms", _answered_rates))
    term_rate_pairs = F.arrays_zip("terms", "rates")
    return with_rates.select(
        *keys,
        "studentid",
        "syllabusid",
        "examtotalscore",
        (
            array_sum(term_rate_pairs, compute_weighted_rate) * F.col("examtotalscore")
        ).alias("predicted_score"),
        array_sum(term_rate_pairs, count_imputed_entries)
        .cast("int")
        .alias("n_assumed"),
    )


def compute_uplifts(
    plan: DataFrame, paper_terms: DataFrame, hot_exams: HotKeys
) -> DataFrame:
    """Compute the forecast gain from following the plan, per sitting and blueprint topic with recommendations."""
    topics = paper_terms.select(*_PAPER_COLUMNS, F.inline("terms")).select(
        "*", F.inline("topics")
    )
    uplift_per_mark = safe_divide(
        F.col("syllabusrate") * F.col("examtotalscore"), "topicscore"
    )
    uplift_factors = topics.select(
        "examid", "topid", uplift_per_mark.alias("uplift_per_mark")
    )
    by_topic = plan.groupBy(*get_partition_keys(plan, SITTING), "topid")
    recoverable_marks = by_topic.agg(F.sum("differencescore").alias("recoverable"))
    return join_lookup(
        recoverable_marks, uplift_factors, ["examid", "topid"], hot=hot_exams
    ).select(
        *SITTING,
        "topid",
        snap_to_zero(F.col("recoverable") * F.col("uplift_per_mark")).alias("uplift"),
    )


def compute_score_ceilings(
    topic_uplifts: DataFrame, predictions: DataFrame, keys: Sequence[str] = COHORT
) -> DataFrame:
    """Compute the predicted score with each topic's uplift applied, and with all of the student's uplifts applied."""
    total_uplift = F.coalesce(
        F.sum("uplift").over(Window.partitionBy(*SITTING)), F.lit(0.0)
    )
    return topic_uplifts.join(predictions.hint("merge"), list(SITTING)).select(
        *keys,
        "studentid",
        "topid",
        "predicted_score",
        "uplift",
        (F.col("predicted_score") + F.col("uplift")).alias("topic_ceiling"),
        (F.col("predicted_score") + total_uplift).alias("total_ceiling"),
    )


def compute_blueprint_coverage(
    exams: DataFrame, exam_blueprint: DataFrame, topics: DataFrame
) -> DataFrame:
    """Compare each paper's topic weights with the entrance exam's, including topics present on only one side."""
    has_name = F.col("topicname").isNotNull()
    blueprint_topics = exam_blueprint.filter(has_name).select(
        "examid", "topicname", "syllabusrate", F.lit(True).alias("planned")
    )
    tested_topics = topics.filter(has_name).select(
        "examid", "topicname", "topicscore", F.lit(False).alias("planned")
    )
    status = (
        F.when(F.bool_and("planned"), "untested")
        .when(F.bool_or("planned"), "tested")
        .otherwise("not_in_blueprint")
    )
    coverage = (
        blueprint_topics.unionByName(tested_topics, allowMissingColumns=True)
        .groupBy("examid", "topicname")
        .agg(
            status.alias("status"),
            snap_to_zero(F.sum("syllabusrate")).alias("syllabusrate"),
            snap_to_zero(F.sum("topicscore")).alias("topicscore"),
        )
    )
    return coverage.join(exams, "examid").select(
        "examid",
        "topicname",
        "status",
        "syllabusrate",
        (F.col("syllabusrate") * F.col("examtotalscore")).alias("blueprint_marks"),
        "topicscore",
        safe_divide("topicscore", "examtotalscore").alias("paper_share"),
    )


def backtest(predictions: DataFrame, entrance_results: DataFrame) -> DataFrame:
    """Compute forecast MAE and RMSE against actual results, by syllabus and number of imputed topics."""
    valid_predictions = predictions.filter(
        F.col("predicted_score").isNotNull() & (F.col("examtotalscore") > 0)
    )
    actuals = entrance_results.filter(F.col("entrancescore").isNotNull())
    scaled_prediction = (
        F.try_divide("predicted_score", "examtotalscore") * ENTRANCE_FULL_MARKS
    )
    error = scaled_prediction - F.col("entrancescore")
    return (
        valid_predictions.join(actuals, "studentid")
        .groupBy("syllabusid", "n_assumed")
        .agg(
            F.count("*").alias("n_forecasts"),
            F.avg(scaled_prediction).alias("mean_forecast"),
            F.avg("entrancescore").alias("mean_result"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )
