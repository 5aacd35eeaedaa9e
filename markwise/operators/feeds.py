"""Flat output feeds for the reporting application.

Each row's `id` is a deterministic hash of the feed name and the row's key, so it is stable across republishes.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markwise.functions.numeric import safe_divide, whole_percent
from markwise.functions.skew import HotKeys
from markwise.keys import COHORT, EXAM, EXAM_SCHOOL, SITTING
from markwise.operators import pages, standings

FEED_KEYS = {
    "feed_point_plan": (*SITTING, "pointid"),
    "feed_type_plan": (*SITTING, "questiontypeid"),
    "feed_student_summary": ("studentid", "examid"),
    "feed_tested_topics": (*EXAM_SCHOOL, "topid"),
    "feed_class_spread": COHORT,
    "feed_exam_problem_rates": ("examid", "problemid"),
    "feed_class_problem_rates": ("classesid", "problemid"),
    "feed_topic_rates": ("examid", "topid"),
    "feed_student_problem_rates": (*SITTING, "problemid"),
    "feed_student_point_rates": (*SITTING, "pointid"),
    "feed_student_type_rates": (*SITTING, "questiontypeid"),
    "feed_knowledge_map": (*SITTING, "pointid"),
    "feed_knowledge_map_parents": (*SITTING, "pointid"),
    "feed_school_scores": EXAM_SCHOOL,
}


def _build_feed(feed_name: str, df: DataFrame, *value_cols: Column | str) -> DataFrame:
    # Length-prefix each key value to avoid collisions when an id contains the separator.
    key_parts = [
        part
        for key in FEED_KEYS[feed_name]
        for part in (F.octet_length(key), F.col(key))
    ]
    return df.select(
        F.md5(F.concat_ws(":", F.lit(feed_name), *key_parts)).alias("id"),
        *FEED_KEYS[feed_name],
        *value_cols
    )


def _rounded_percent(two_decimal_rate: str) -> Column:
    return F.rint(F.col(two_decimal_rate) * 100)


def build_point_plan_feed(plan: DataFrame) -> DataFrame:
    """Build the feed of recommended points with study hours and percentages. The application expects `flag` to be 1."""
    return _build_feed(
        "feed_point_plan",
        plan,
        whole_percent(F.col("baseline") - F.col("rate")).alias("gap_pct"),
        "t_value",
        whole_percent("rate").alias("rate_pct"),
        whole_percent("baseline").alias("baseline_pct"),
        F.lit(1).alias("flag"),
    )


def build_type_plan_feed(plan: DataFrame, run_time: datetime) -> DataFrame:
    """Build the feed of recommended question types, with the run timestamp in UTC."""
    run_time_utc = run_time.astimezone(UTC) if run_time.tzinfo else run_time
    created_at = F.lit(run_time_utc.strftime("%Y-%m-%d %H:%M:%S")).alias("created_at")
    return _build_feed(
        "feed_type_plan", plan, whole_percent("rate").alias("rate_pct"), created_at
    )


def build_student_summary_feed(roster: DataFrame) -> DataFrame:
    """Build the feed of student totals and ranks. The application's `secondary_rank` duplicates `classrank`."""
    secondary_rank = F.col("classrank").alias("secondary_rank")
    return _build_feed(
        "feed_student_summary", roster, "totalscore", "classrank", secondary_rank
    )


def tested_topics(roster: DataFrame, point_values: DataFrame) -> DataFrame:
    """Build the feed of topics tested per exam and school."""
    schools = roster.select(*EXAM_SCHOOL).distinct()
    topics = point_values.select("examid", "topid").dropna().distinct()
    return _build_feed("feed_tested_topics", schools.join(topics, "examid"))


def build_class_spread_feed(roster: DataFrame) -> DataFrame:
    """Build the feed of each class's population standard deviation of total scores."""
    return _build_feed(
        "feed_class_spread", standings.compute_class_stddev(roster), "std"
    )


def build_school_scores_feed(roster: DataFrame) -> DataFrame:
    """Build the feed of student counts and score statistics per school."""
    school_stats = standings.compute_school_statistics(roster)
    return _build_feed(
        "feed_school_scores", school_stats, *school_stats.drop(*EXAM_SCHOOL).columns
    )


def build_exam_problem_rates_feed(exam_difficulty: DataFrame) -> DataFrame:
    """Build the feed of each problem's mean score percentage across all students who took the exam."""
    percent = _rounded_percent("studentscorerate_avg").alias("scorerate")
    return _build_feed("feed_exam_problem_rates", exam_difficulty, percent)


def build_class_problem_rates_feed(class_difficulty: DataFrame) -> DataFrame:
    """Build the feed of each problem's mean score percentage per class id, regardless of school."""
    percent = _rounded_percent("studentscorerate_avg").alias("studentscorerate_avg")
    return _build_feed("feed_class_problem_rates", class_difficulty, percent)


def build_topic_rates_feed(exam_topic_mastery: DataFrame) -> DataFrame:
    """Build the feed of each topic's score percentage across all students who took the exam."""
    return _build_feed(
        "feed_topic_rates",
        exam_topic_mastery,
        whole_percent("topicrate").alias("rate_pct"),
    )


def student_problem_rates(rates: DataFrame) -> DataFrame:
    """Build the feed of marks and unrounded score percentages per student and problem."""
    percent = (F.col("problemrate") * 100).alias("scorerate")
    return _build_feed("feed_student_problem_rates", rates, "studentscore", percent)


def build_student_point_rates_feed(mastery: DataFrame) -> DataFrame:
    """Build the feed of unrounded score percentages per student and knowledge point."""
    return _build_feed(
        "feed_student_point_rates",
        mastery,
        (F.col("pointrate") * 100).alias("pointrate"),
    )


def build_student_type_rates_feed(mastery: DataFrame) -> DataFrame:
    """Build the feed of unrounded score percentages per student and question type."""
    percent = (F.col("questiontyperate") * 100).alias("questiontyperate")
    return _build_feed("feed_student_type_rates", mastery, percent)


def build_knowledge_map_feed(plan: DataFrame) -> DataFrame:
    """Build the feed of knowledge map leaf nodes, which are each student's recommended points."""
    return _build_feed(
        "feed_knowledge_map",
        plan,
        whole_percent("rate").alias("rate_pct"),
        "parentid",
        "topid",
    )


def build_knowledge_map_parents_feed(
    plan: DataFrame, sittings: DataFrame, parent_pages: DataFrame
) -> DataFrame:
    """Build the feed of the recommended points' direct parents, with rates computed over all their tested children."""
    parent_ids = plan.groupBy(*SITTING).agg(F.collect_set("parentid").alias("parents"))
    with_marks = parent_ids.join(
        sittings.select(*SITTING, "marks").hint("merge"), list(SITTING)
    )
    nodes = pages.explode_items(
        pages.score(with_marks, parent_pages, HotKeys(sittings, EXAM)), "earned"
    )
    plan_parents = nodes.filter(F.array_contains("parents", F.col("pointid")))
    rate_pct = whole_percent(safe_divide("earned", "pointscore")).alias("rate_pct")
    return _build_feed(
        "feed_knowledge_map_parents", plan_parents, rate_pct, "parentid", "topid"
    )
