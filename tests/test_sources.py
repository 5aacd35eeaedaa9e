"""Tests for readers, writers, scratch storage and incremental tables."""

from pathlib import Path

import pytest

from markwise import Analysis, Inputs, session
from markwise.keys import EXAM
from markwise.sources import csv_files, files
from markwise.sources.inputs import MissingColumnsError, read_table
from markwise.sources.schemas import SCORE_FILE_SCHEMA
from markwise.sources.scratch import CHECKPOINT_SETTING, Scratch
from tests import small_class
from tests.support import configured, make_df, school_year_datetime, collect_tuples


def test_read_table_raises_on_missing_column(spark, tmp_path):
    make_df(spark, "studentid string, schoolid string", [("1", "S")]).write.parquet(
        f"{tmp_path}/students.parquet"
    )
    with pytest.raises(MissingColumnsError, match="classesid"):
        read_table(spark, str(tmp_path), "students")


def test_reads_partitioned_table_from_path_with_special_characters(spark, tmp_path):
    folder = f"{tmp_path}/school year 100%"
    make_df(spark, "students", [("1", "007", "C")]).write.partitionBy(
        "schoolid"
    ).parquet(f"{folder}/students.parquet")
    assert collect_tuples(
        read_table(spark, folder, "students"), "studentid", "schoolid"
    ) == [("1", "007")]


def test_catalog_columns_are_renamed_and_cast(spark):
    schema = "id int, examid string, no bigint, marks float, extra int"
    make_df(spark, schema, [(5, "007", 2, 1.5, 0)]).createTempView("q")
    renames = {
        "problems": {"id": "problemid", "no": "problemnumber", "marks": "problemscore"}
    }
    problems = Inputs.from_catalog(spark, {"problems": "q"}, renames)["problems"]
    assert collect_tuples(problems) == [("5", "007", 2, 1.5)]
    assert [dtype for _, dtype in problems.dtypes] == [
        "string",
        "string",
        "int",
        "double",
    ]


def test_analysis_requires_only_the_inputs_it_reads(spark):
    scores = [
        ("E", str(total), None, total, 1, 1, 1.0, 1, total, school_year_datetime(10, 1))
        for total in (144, 145, 148)
    ]
    exams = make_df(spark, "exams", [("E", None, 150.0, None)])
    analysis = Analysis(
        Inputs.from_frames(spark, scores=make_df(spark, "scores", scores), exams=exams),
        cohort=EXAM,
    )
    assert collect_tuples(analysis.target_scores, "totalscore", "targetscore") == [
        (144, 149),
        (145, 150),
        (148, 150),
    ]


def test_scores_round_trip_through_csv(spark, tmp_path):
    rows = [
        ("007", "0012 ", ' Lee, "K" \\', 75.5, 3, 1, 10.5),
        ("007", "0013", None, 1e8, None, 2, 0.0),
    ]
    csv_files.write_scores(
        make_df(spark, SCORE_FILE_SCHEMA.toDDL(), rows), str(tmp_path), "scores"
    )
    assert collect_tuples(csv_files.read_scores(spark, f"{tmp_path}/scores")) == rows


def test_read_scores_accepts_decimal_formatted_rank(spark, tmp_path):
    (tmp_path / "scores.csv").write_text("007,01,Ada,84.0,3.0,1,4.0\n")
    assert collect_tuples(csv_files.read_scores(spark, str(tmp_path))) == [
        ("007", "01", "Ada", 84, 3, 1, 4)
    ]


def test_scratch_uses_checkpoint_folder_and_removes_only_its_own_subfolder(
    spark, tmp_path
):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with configured(spark, settings), configured(
        spark, {CHECKPOINT_SETTING: str(tmp_path)}
    ), Scratch(spark) as outer:
        with Scratch(spark) as inner:
            assert inner.keep(spark.range(3)).count() == 3
            assert inner.folder.startswith(str(tmp_path)) and files.list_child_names(
                spark, inner.folder
            )
        assert not files.exists(spark, inner.folder)
        assert files.exists(spark, outer.folder)


def test_analysis_cleans_up_own_scratch_and_preserves_session_config(
    spark, tmp_path, scratch
):
    new_session = spark.newSession()
    source = small_class.write(tmp_path)
    before = {
        key: new_session.conf.get(key, None) for key in session.SQL_DEFAULTS
    }, new_session.sparkContext.getCheckpointDir()
    with Analysis.load(new_session, source) as analysis, Analysis.load(
        spark, source, scratch=scratch
    ):
        assert analysis.sittings.count() == 5 and files.list_child_names(
            spark, analysis.scratch.folder
        )
    assert not files.exists(spark, analysis.scratch.folder) and files.exists(
        spark, scratch.folder
    )
    assert before == (
        {key: new_session.conf.get(key, None) for key in before[0]},
        new_session.sparkContext.getCheckpointDir(),
    )


def test_list_child_names_handles_special_characters(spark, tmp_path):
    names = ["a,b", "{c}", "d e"]
    for name in names:
        (tmp_path / name).touch()
    assert sorted(files.list_child_names(spark, str(tmp_path))) == sorted(names)


def test_unowned_folder_is_not_removed(spark, tmp_path):
    assert not files.remove_owned_folder(spark, str(tmp_path))
    assert tmp_path.exists()


SCHEMA = "examid string, n int"
INITIAL_ROWS = [(f"{exam:02}", n) for exam in range(6) for n in range(2)]


def exams(spark, *exam_ids: str | None):
    return make_df(spark, "examid string", [(exam_id,) for exam_id in exam_ids])
