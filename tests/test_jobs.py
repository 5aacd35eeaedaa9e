"""End-to-end job tests covering reruns, failures, corrections and preservation of unrelated data."""

import os

import pyarrow.parquet as pq
import pytest

from markwise import Analysis, cli
from markwise.jobs import intake, publishing, warehouse
from markwise.jobs.inbox import ingest_inbox
from markwise.sources import csv_files, files
from markwise.sources.inputs import MissingColumnsError
from markwise.sources.schemas import SCORE_FILE_SCHEMA
from markwise.sources.tables import overwrite_table
from tests import small_class
from tests.small_class import MARKS, OCTOBER, make_score_rows
from tests.support import assert_same_rows, configured, collect_tuples

PERFECT_MARKS = dict.fromkeys(MARKS, (30, 30, 40, 50))


def write_files(folder, file_contents: dict[str, str]) -> str:
    for name, text in file_contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_every_inbox_file_is_converted_or_quarantined(spark, tmp_path):
    names = ("a.csv", "B.CSV", "三班 1+1 100%.csv", "_c.csv", ".d.csv", "e.txt")
    folder = write_files(
        tmp_path / "inbox", dict.fromkeys(names, small_class.SHEET) | {"empty.csv": ""}
    )
    scores = intake.convert_mark_sheets(spark, folder, f"{tmp_path}/out")
    converted = csv_files.list_inbox(spark, folder).join(scores, "fileid", "left_semi")
    assert collect_tuples(converted, "originalname") == sorted(zip(names[:3]))
    bad_name_rows = [(name, "bad_file_name") for name in sorted(names[3:])]
    rejected = spark.read.parquet(f"{tmp_path}/out/{intake.REJECTED_LINES}").filter(
        "lineno = 1"
    )
    assert collect_tuples(rejected, "originalname", "reason") == [
        *bad_name_rows,
        ("empty.csv", "bad_header"),
    ]

    assert (
        intake.load_score_files(spark, folder, f"{tmp_path}/out")
        .select("fileid")
        .distinct()
        .count()
        == 3
    )
    unread_files = spark.read.parquet(f"{tmp_path}/out/{intake.UNREAD_FILES}")
    assert collect_tuples(unread_files, "originalname", "reason") == [
        *bad_name_rows,
        ("empty.csv", "empty_file"),
    ]


def test_converts_csv_files_with_different_column_counts_without_modifying_them(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "out")
    inbox.mkdir()
    # The invalid mark and header are synthetic test cases.
    file_contents = {
        "a.csv": small_class.SHEET,
        "b.csv": '\ufeffe,s,n,name,7\r\n,,,\r\n008,01,1,"Lee, K",2.5\r\n008,02,2,Bo,absent',
        "c.csv": "e,s,n,name,1,1b\n,,,\n008,03,3,Cy,1,1\n",
    }
    for name, text in file_contents.items():
        (inbox / name).write_bytes(text.encode())

    intake.convert_mark_sheets(spark, str(inbox), output)
    scores = intake.convert_mark_sheets(spark, str(inbox), output).select(
        *SCORE_FILE_SCHEMA.names
    )

    assert scores.count() == 20
    assert collect_tuples(scores.filter("examid = '008'")) == [
        ("008", "01", "Lee, K", 2.5, 1, 7, 2.5)
    ]
    assert_same_rows(
        csv_files.read_scores(spark, f"{output}/{intake.SHEET_SCORES_CSV}"), scores
    )
    rejected = spark.read.parquet(f"{output}/{intake.REJECTED_LINES}")
    assert collect_tuples(rejected, "originalname", "lineno", "reason") == [
        ("b.csv", 4, "bad_mark"),
        ("c.csv", 1, "bad_header"),
    ]
    assert {
        path.name: path.read_bytes().decode() for path in inbox.iterdir()
    } == file_contents


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"007,{n:04},Ada,9.0,1.0,{n},3" if n % 7 else "" for n in range(1, 3000)]
    (tmp_path / "large.csv").write_bytes(("\ufeff" + "\r\n".join(lines)).encode())
    (tmp_path / "small.csv").write_text("\n".join(lines[:5]))
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        intake.load_score_files(spark, str(tmp_path), f"{tmp_path}/out")
        scores = intake.load_score_files(spark, str(tmp_path), f"{tmp_path}/out")
    line_numbers = sorted([n for n in range(1, 3000) if n % 7] + [1, 2, 3, 4, 5])
    assert collect_tuples(scores, "examid", "lineno", "problemnumber") == [
        ("007", n, n) for n in line_numbers
    ]


def test_cli_converts_sheets_with_one_header_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli.session, "start", lambda: spark)
    (tmp_path / "a.csv").write_text("e,s,n,name,1\n008,01,1,Ada,4\n")
    cli.main(
        ["convert-sheets", str(tmp_path), f"{tmp_path}/out", "--header-lines", "1"]
    )
    scores = csv_files.read_scores(spark, f"{tmp_path}/out/sheet_scores_csv")
    assert collect_tuples(scores) == [("008", "01", "Ada", 4, 1, 1, 4)]


def test_cli_runs_query_by_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli.session, "start", lambda: spark)
    cli.main(
        ["query", "exam_context", small_class.write(tmp_path / "in"), f"{tmp_path}/out"]
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out/exam_context")) == [
        ("007", "SY", 150, 4, 150)
    ]


def test_missing_column_fails_warehouse_build_before_any_write(spark, tmp_path):
    source = small_class.write(tmp_path / "in")
    path = f"{source}/question_types.parquet"
    pq.write_table(pq.read_table(path).drop_columns("frequency"), path)
    with pytest.raises(MissingColumnsError):
        warehouse.build_warehouse(spark, source, f"{tmp_path}/warehouse")
    assert not (tmp_path / "warehouse").exists()


def test_teardown_drops_only_working_tables_from_this_run(spark, tmp_path):
    location = small_class.write(tmp_path)
    analysis = Analysis.load(spark, location)
    publishing.publish_feed(analysis, "feed_student_summary", location, OCTOBER)
    (tmp_path / "point_values").mkdir()
    existing_paths = set(tmp_path.rglob("*"))
    overwrite_table(analysis.class_roster, location, "class_roster")

    assert warehouse.drop_working_tables(spark, location) == warehouse.TeardownResult(
        ("class_roster",), ("point_values",)
    )
    assert warehouse.drop_working_tables(spark, location).dropped == ()
    assert set(tmp_path.rglob("*")) == existing_paths


def test_publishing_is_idempotent_and_preserves_other_exams(spark, tmp_path):
    feed_names = ("feed_student_summary", "feed_class_problem_rates")

    def publish(scores, **options) -> list[list[tuple]]:
        source = small_class.write(tmp_path / "in", scores=scores)
        tables = publishing.publish_report_feeds(
            spark, source, f"{tmp_path}/serving", OCTOBER, feed_names, **options
        )
        return [collect_tuples(table) for table in tables.values()]

    initial_feeds = publish(make_score_rows("007"))
    assert [len(rows) for rows in initial_feeds] == [5, 4]
    assert publish(make_score_rows("007", PERFECT_MARKS)) == initial_feeds
    updated_feeds = publish(make_score_rows("008"))
    assert all(
        set(old) < set(new) and len(new) == 2 * len(old)
        for old, new in zip(initial_feeds, updated_feeds)
    )
    summary, _ = publish(make_score_rows("008", PERFECT_MARKS), revise=True)
    assert [row[3] for row in set(summary) - set(initial_feeds[0])] == [150] * 5


def test_upsert_tested_topics_is_idempotent(spark, tmp_path):
    location = f"{tmp_path}/topics"
    publishing.upsert_tested_topics(
        spark, small_class.write(tmp_path / "early"), location, first_publication=True
    )
    source = small_class.write(
        tmp_path / "all",
        scores=make_score_rows("007") + make_score_rows("008", fileid=2),
    )
    expected = [
        ("007", "T1", False),
        ("007", "T2", False),
        ("008", "T1", True),
        ("008", "T2", True),
    ]
    for _ in range(2):
        assert (
            collect_tuples(
                publishing.upsert_tested_topics(spark, source, location),
                "examid",
                "topid",
                "is_new",
            )
            == expected
        )
