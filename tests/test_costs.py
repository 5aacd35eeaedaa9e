"""Tests that job reads, shuffles and writes scale with the data being processed, not the total data stored."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from markwise import Analysis, Inputs
from markwise.functions import csv_text
from markwise.jobs import intake
from markwise.models import scales
from markwise.operators import audits, practice
from markwise.streaming.marks import CurrentMarks, ProblemDifficulty
from tests import small_class
from tests.small_class import OCTOBER
from tests.support import (
    NO_BROADCAST,
    configured,
    make_df,
    plan_of,
    recorded_writes,
    collect_tuples,
)


def make_joint_exam_scores(spark, first_class: int, end_class: int) -> DataFrame:
    """Generate scores for one exam, with one file of ten students and four problems per class."""
    return spark.range(40 * first_class, 40 * end_class, numPartitions=1).selectExpr(
        "'007' AS examid",
        "string(id div 4) AS studentid",
        "'' AS studentname",
        "8D AS totalscore",
        "1 AS classrank",
        "int(id % 4 + 1) AS problemnumber",
        "2D AS studentscore",
        "id div 40 AS fileid",
        "int(id % 40 + 1) AS lineno",
        "timestamp'2024-10-01' AS uploadedat",
    )


def test_streaming_writes_scale_linearly_with_batch_count(spark, tmp_path, scratch):
    job = CurrentMarks(
        Inputs.from_folder(spark, small_class.write(tmp_path / "in")),
        f"{tmp_path}/output",
    )
    with recorded_writes() as writes:
        for batch_id in range(20):
            job.absorb(
                make_joint_exam_scores(spark, batch_id, batch_id + 1), batch_id, scratch
            )
    assert job.result().count() == 800
    assert (
        sum(write.rows for write in writes if job.location in write.location) < 4 * 800
    )


def test_new_class_updates_joint_exam_aggregates_incrementally(
    spark, tmp_path, scratch
):
    job = ProblemDifficulty(
        Inputs.from_folder(spark, small_class.write(tmp_path / "in")),
        f"{tmp_path}/output",
    )
    job.absorb(make_joint_exam_scores(spark, 0, 200), 0, scratch)
    with recorded_writes() as writes:
        job.absorb(make_joint_exam_scores(spark, 200, 201), 1, scratch)
    assert [
        write.rows for write in writes if re.search(r"/sums/.*/rows", write.location)
    ] == [4]
    assert max(write.rows for write in writes) == 40
    assert collect_tuples(job.result(), "n_students") == [(2010,)] * 4


def test_sheets_are_scanned_once_and_only_large_files_are_repartitioned(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_text, "LARGE_FILE_BYTES", 1000)
    large_sheet = "e,s,n,name,1\n,,,\n" + "".join(
        f"008,{n},{n},Ada,{n}\n" for n in range(300)
    )
    uploads = [
        (1, "wide", "small.csv", OCTOBER, small_class.SHEET),
        (2, "wide", "large.csv", OCTOBER, large_sheet),
    ]
    with recorded_writes() as writes:
        scores = intake.convert_mark_sheets(
            spark, small_class.write(tmp_path, upload_files=uploads), f"{tmp_path}/out"
        )
    assert scores.count() == 319
    assert (
        sum(
            len(re.findall(r"FileScan parquet \[\S*csvtext", write.plan))
            for write in writes
        )
        == 1
    )
    assert [write.rows for write in writes if "REPARTITION_BY_COL" in write.plan] == [
        300
    ]


@pytest.mark.parametrize("n_students", [100, 400])
def test_practice_candidates_scale_linearly_with_students_after_joint_exams(
    spark, scratch, n_students
):
    joint_ids = [f"joint{n}" for n in range(5)]
    old_ids = [f"old{n:03}" for n in range(n_students)]
    exam_rows = [
        (exam, "SY", 150.0, date(2024, 10 if exam in joint_ids else 9, 1))
        for exam in joint_ids + old_ids
    ]
    problems = [
        (exam, f"{exam}-{n}", "A", 1.0)
        for exam in joint_ids + old_ids
        for n in range(10 if exam in joint_ids else 1)
    ]
    study_plan = spark.range(n_students).selectExpr(
        "'new' examid",
        "string(id) studentid",
        "'SY' syllabusid",
        "'A' pointid",
        "1 position",
    )
    study_plan = study_plan.selectExpr("*", "date'2024-11-01' examdate")
    attendance = make_df(
        spark,
        "examid string, studentid string",
        [(exam, str(n)) for exam in joint_ids for n in range(n_students)],
    )
    schema = "examid string, problemid string, pointid string, proportion double"
    weights = make_df(spark, schema, [*problems, ("new", "new-1", "A", 1.0)])
    exams = make_df(
        spark, "exams", [*exam_rows, ("new", "SY", 150.0, date(2024, 11, 1))]
    )

    candidate_counts = []
    original_filter = practice._new_to_student

    def record_candidate_count(candidates: DataFrame, sittings: DataFrame) -> DataFrame:
        candidate_counts.append(candidates.count())
        return original_filter(candidates, sittings)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(practice, "_new_to_student", record_candidate_count)
        picks = practice.pick_problems(study_plan, weights, exams, attendance, scratch)
    assert collect_tuples(picks.groupBy("pick", "problemid").count()) == [
        (n + 1, f"old00{n}-0", n_students) for n in range(3)
    ]
    assert candidate_counts == [12 * n_students, 24 * n_students]


def test_equating_iteration_shuffles_parameters_but_not_cached_results(spark, scratch):
    columns = (
        "string(id % 7) examid",
        "string(id div 3) studentid",
        "hash(id) / 1e10 + 0.5 rate",
    )
    rates = spark.range(300).selectExpr(*columns)
    expected = collect_tuples(scales.equate_exams(rates, scratch, relative_error=0.05))
    with configured(spark, NO_BROADCAST), recorded_writes() as writes:
        assert (
            collect_tuples(scales.equate_exams(rates, scratch, relative_error=0.05))
            == expected
        )
    # Between the plan root and the cached results, only the partial aggregates are shuffled.
    plan_above_cache = writes[-1].plan[: writes[-1].plan.index("InMemoryTableScan")]
    assert (
        plan_above_cache.count("Join") == 2 and plan_above_cache.count("Exchange") == 1
    )
    assert plan_above_cache.index("Exchange") < plan_above_cache.index("partial_")


@pytest.mark.parametrize(
    "table, most_shuffles",
    [("difficulty_profile", 4), ("point_band_baselines", 2), ("point_study_plan", 5)],
)
def test_scores_are_scanned_twice_and_final_plan_shuffles_are_bounded(
    spark, tmp_path, table, most_shuffles
):
    with recorded_writes() as writes, Analysis.load(
        spark, small_class.write(tmp_path)
    ) as analysis:
        final_plan = plan_of(getattr(analysis, table))
    all_plans = "".join([final_plan, *(write.plan for write in writes)])
    assert len(re.findall(r"FileScan parquet \[\S*studentscore#", all_plans)) == 2
    assert final_plan.count("Exchange hashpartitioning") <= most_shuffles


def test_study_plan_scans_class_data_once_and_shuffles_once_by_exam(spark, tmp_path):
    with Analysis.load(spark, small_class.write(tmp_path)) as analysis:
        plan = plan_of(analysis.point_study_plan)
    assert len(re.findall(r"FileScan parquet \[\S*classesid#", plan)) == 1
    assert plan.count("Exchange hashpartitioning(examid") == 1
    assert plan.count("SortMergeJoin") == 0


def test_sitting_with_many_problem_numbers_is_split_into_bounded_rows(spark, tmp_path):
    unmatched_rows = [
        ("007", "s1", "latest", 120.0, 2, number, 1.0, 2, number, OCTOBER)
        for number in range(10, 5_010)
    ]
    with Analysis.load(
        spark,
        small_class.write(
            tmp_path, scores=small_class.make_score_rows() + unmatched_rows
        ),
    ) as analysis:
        sitting = analysis.sittings.filter("studentid = 's1'").first()
        assert (sitting.studentname, sitting.marks) == (
            "latest",
            {1: 30, 2: 30, 3: 40, 4: 20},
        )
        assert max(len(part.marks) for part in analysis.sitting_parts.collect()) == 1024
        mismatches = audits.find_total_rank_mismatches(
            analysis.sitting_parts, analysis.inputs["students"]
        )
        assert collect_tuples(
            mismatches.filter("total_wrong"), "studentid", "computed_total"
        ) == [("s1", 5_120)]
