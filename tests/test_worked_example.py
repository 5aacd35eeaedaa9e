"""Tests that compare results for the small class dataset with values calculated by hand using exact fractions."""

from datetime import datetime, timedelta, timezone

import pytest

from markwise import Analysis, Settings
from markwise.keys import EXAM_SCHOOL
from markwise.operators import feeds
from markwise.queries import advice, intake
from tests import small_class
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return small_class.write(tmp_path_factory.mktemp("small"))


@pytest.fixture(scope="module")
def analysis(spark, folder) -> Analysis:
    return Analysis.load(spark, folder, store=["point_advice", "type_advice"])


def test_ties_share_worst_rank_and_absent_student_ranks_last(spark, folder):
    assert collect_tuples(
        intake.sheet_totals(spark, folder), "studentid", "totalscore", "classrank"
    ) == [
        ("s1", 120, 2),
        ("s2", 120, 2),
        ("s3", 118, 3),
        ("s4", 60, 5),
        ("s5", 75.5, 4),
        ("s6", 0, 6),
    ]


def test_marks_available(analysis):
    assert dict(collect_tuples(analysis.point_values, "pointid", "pointscore")) == {
        "A": 45,
        "B": 15,
        "C": 40,
        "D": 50,
    }
    assert dict(collect_tuples(analysis.point_values, "pointid", "frequency")) == {
        "A": 250,
        "B": 10,
        "C": 50,
        "D": 1,
    }
    assert dict(collect_tuples(analysis.topic_values, "topid", "topicscore")) == {
        "T1": 60,
        "T2": 90,
    }
    assert dict(
        collect_tuples(analysis.type_values, "questiontypeid", "questiontypescore")
    ) == {"X": 60, "Y": 65, "Z": 25}


def test_point_mastery_counts_blanks_in_available_marks_and_omits_unanswered_points(
    analysis,
):
    mastery = analysis.student_point_mastery.filter("studentid = 's4'")
    assert dict(collect_tuples(mastery, "pointid", "pointrate")) == {
        "A": 0.3333,
        "C": 0.25,
        "D": 0.7,
    }


def test_class_metrics(analysis):
    assert dict(collect_tuples(analysis.class_topic_mastery, "topid", "topicrate")) == {
        "T1": 0.691,
        "T2": 0.6578,
    }
    assert collect_tuples(
        analysis.problem_difficulty,
        "problemnumber",
        "studentscorerate_avg",
        "problemtag",
    ) == [
        (1, 0.79, 1),
        (2, 0.65, 0),
        (3, 0.63, 0),
        (4, 0.68, 0),
    ]
    assert collect_tuples(
        feeds.build_class_spread_feed(analysis.class_roster), "std"
    ) == [(25.7519,)]


def test_difficulty_profile(analysis):
    profile = analysis.difficulty_profile.filter("studentid = 's5'")
    assert collect_tuples(
        profile, "problemtag", "studentscore", "studentscore_avg", "studentscore_std"
    ) == [
        (0, 55.5, 78.7, 5.9645),
        (1, 20, 23.7, 0),
    ]


def test_labels_distinguish_underperformance_from_limited_ability(spark, tmp_path):
    marks = small_class.MARKS | {"s4": (30, None, None, None), "s6": (12, 25, 30, 40)}
    folder = small_class.write(
        tmp_path, scores=small_class.make_score_rows(marks=marks)
    )
    labels = dict(
        collect_tuples(
            Analysis.load(spark, folder).student_performance_labels,
            "studentid",
            "label",
        )
    )
    assert (labels["s1"], labels["s4"], labels["s6"]) == (
        "on track",
        "limited ability",
        "underperformed",
    )


def test_point_plan(analysis):
    metrics = ("baseline", "difference", "t_value", "differencescore", "priority")
    assert collect_tuples(
        analysis.point_study_plan, "studentid", "position", "pointid", *metrics
    ) == [
        ("s1", 1, "D", 0.7333, 0.33, 1, 16.5, 16.5),
        ("s2", 1, "C", 0.8, 0.3, 1, 12, 600),
        ("s2", 2, "B", 0.7556, 0.09, 0.5, 1.35, 27),
        ("s3", 1, "A", 0.8741, 0.14, 1, 6.3, 1575),
        ("s3", 2, "B", 0.7556, 0.16, 0.5, 2.4, 48),
        ("s4", 1, "A", 0.4, 0.07, 0.5, 3.15, 1575),
        ("s4", 2, "C", 0.4, 0.15, 1, 6, 300),
    ]


def test_in_reading_order_sorts_study_plan(analysis):
    rows = analysis.in_reading_order("point_study_plan").collect()
    assert [row.studentid + row.pointid for row in rows] == [
        "s1D",
        "s2C",
        "s2B",
        "s3A",
        "s3B",
        "s4A",
        "s4C",
    ]


def test_type_plan_has_no_minimum_gap(analysis):
    assert collect_tuples(
        analysis.type_study_plan,
        "studentid",
        "position",
        "questiontypeid",
        "difference",
        "priority",
    ) == [
        ("s1", 1, "Z", 0.33, 2062.5),
        ("s1", 2, "Y", 0.01, 32.5),
        ("s2", 1, "Y", 0.08, 260),
        ("s2", 2, "X", 0.01, 6),
        ("s3", 1, "X", 0.14, 84),
        ("s4", 1, "X", 0.15, 90),
    ]


def test_feed_percentages_are_truncated_not_rounded(analysis):
    feed = feeds.build_point_plan_feed(analysis.point_advice).filter("studentid = 's2'")
    assert collect_tuples(feed, "pointid", "gap_pct", "rate_pct", "baseline_pct") == [
        ("B", 8, 66, 75),
        ("C", 30, 50, 80),
    ]


def test_type_feed_timestamp_is_utc(analysis):
    run_time = datetime(2025, 3, 1, 7, 30, tzinfo=timezone(timedelta(hours=8)))
    assert set(
        collect_tuples(
            feeds.build_type_plan_feed(analysis.type_advice, run_time), "created_at"
        )
    ) == {("2025-02-28 23:30:00",)}


def test_forecast_and_ceilings(analysis):
    predicted = dict(
        collect_tuples(analysis.entrance_score_forecast, "studentid", "predicted_score")
    )
    assert predicted == {"s1": 135, "s2": 127.5, "s3": 120.5, "s4": 71.25, "s5": 90.625}
    assert collect_tuples(
        analysis.entrance_score_ceiling,
        "studentid",
        "topid",
        "topic_ceiling",
        "total_ceiling",
    ) == [
        ("s1", "T2", 143.25, 143.25),
        ("s2", "T1", 129.1875, 135.1875),
        ("s2", "T2", 133.5, 135.1875),
        ("s3", "T1", 131.375, 131.375),
        ("s4", "T1", 75.1875, 78.1875),
        ("s4", "T2", 74.25, 78.1875),
    ]


def test_study_plans_from_sheets_match_plans_from_loaded_scores(
    spark, folder, analysis
):
    assert_same_rows(
        intake.sheets_to_study_plans(spark, folder), analysis.brief_study_plan
    )


def test_school_wide_plan_pools_classes_within_same_school_only(
    spark, tmp_path, analysis
):
    students = [(f"s{n}", "school", f"class {n % 2}") for n in range(1, 6)] + [
        ("s6", "elsewhere", "class 0")
    ]
    scores = small_class.make_score_rows(
        marks=small_class.MARKS | {"s6": (0, 30, 40, 50)}
    )
    plan = advice.school_wide_study_plan(
        spark, small_class.write(tmp_path, students=students, scores=scores)
    )
    columns = (*EXAM_SCHOOL, "studentid", "pointid", "baseline", "position")
    assert collect_tuples(
        plan.filter("schoolid = 'school'"), *columns
    ) == collect_tuples(analysis.point_study_plan, *columns)


def test_custom_settings_change_model_output(spark, folder):
    settings = Settings(
        floor_totals=True, min_point_gap=0.15, untested_rate=0.5, target_step=31
    )
    analysis = Analysis.load(spark, folder, settings=settings)
    assert collect_tuples(analysis.point_gaps, "studentid", "pointid") == [
        ("s1", "D"),
        ("s2", "C"),
        ("s3", "B"),
        ("s4", "C"),
        ("s5", "B"),
    ]
    assert (
        dict(
            collect_tuples(
                analysis.entrance_score_forecast, "studentid", "predicted_score"
            )
        )["s1"]
        == 120
    )
    assert [
        target for (target,) in collect_tuples(analysis.target_scores, "targetscore")
    ] == [91, 106.5, 149, 150, 150]
