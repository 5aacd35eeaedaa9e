"""Tests that rows stay packed through shuffles and are exploded only in the stage that writes or returns them."""

from collections.abc import Iterator
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from markwise import Analysis, Inputs
from markwise.functions import skew
from markwise.functions.bundles import pack_rows
from markwise.jobs import publishing, warehouse
from markwise.models import scales
from markwise.operators import marks, neighbours, practice
from markwise.queries import forecast, history
from markwise.sources.tables import overwrite_table
from markwise.streaming.marks import CurrentMarks, ProblemDifficulty, StudyPlans
from tests import small_class
from tests.support import (
    NO_BROADCAST,
    RecordedWrite,
    configured,
    make_df,
    plan_of,
    recorded_writes,
    collect_tuples,
)


@pytest.fixture
def source(spark, tmp_path) -> Iterator[str]:
    """Yield the small class input path, with broadcast joins disabled to simulate a large input."""
    with configured(spark, NO_BROADCAST):
        yield small_class.write(tmp_path / "in")


def after_last_shuffle(plan: str) -> str:
    return plan[: plan.index("Exchange")]


def get_first_write_plan(writes: list[RecordedWrite], table: str) -> str:
    """Return the query plan of the first write of rows to an incremental table."""
    return next(
        write.plan
        for write in writes
        if f"/{table}/" in write.location and write.location.endswith("/rows")
    )


def read_codecs(folder: Path) -> set[str]:
    footers = map(pq.read_metadata, folder.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_feed_is_exploded_in_write_stage_and_compressed_with_zstd(
    spark, source, tmp_path
):
    name = "feed_student_problem_rates"
    with recorded_writes() as writes:
        tables = publishing.publish_report_feeds(
            spark, source, f"{tmp_path}/out", small_class.OCTOBER, [name]
        )
    assert tables[name].count() == 19
    assert "posexplode" in after_last_shuffle(get_first_write_plan(writes, name))
    assert read_codecs(tmp_path / "out") == {"ZSTD"}


def test_duplicate_id_counts_are_exact_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(skew, "SIEVE_BITS", 2)
    ids = {
        "repeats": ["a", "a", "a", "b", "c", None, None],
        "sound": ["a", "b", "d"],
        "empty": [],
    }
    counts = publishing.count_feed_rows(
        {name: make_df(spark, "id string", zip(values)) for name, values in ids.items()}
    )
    assert collect_tuples(counts) == [
        ("empty", 0, 0),
        ("repeats", 5, 3),
        ("sound", 3, 3),
    ]


def test_pack_rows_keeps_nulls_and_drops_only_superseded_rows(spark):
    rows = [("a", 1, 5), (None, 1, None), ("a", 1, 7), ("a", 1, None), (None, 2, 3)]
    df = make_df(spark, "student string, problem int, line int", rows).coalesce(1)
    assert collect_tuples(pack_rows(df, ["problem", "line"])) == [
        (None, [1, 2], [None, 3]),
        ("a", [1, 1, 1], [5, 7, None]),
    ]
    latest = pack_rows(
        df, ["problem", "line"], key=["student", "problem"], order=["line"]
    )
    assert collect_tuples(latest) == [(None, [2, 1], [3, None]), ("a", [1], [7])]


def test_current_marks_are_exploded_after_class_join_and_compressed_with_zstd(
    spark, source, tmp_path
):
    with Analysis.load(spark, source) as analysis:
        assert "inline" in after_last_shuffle(plan_of(analysis.current_marks))
        assert (
            overwrite_table(
                analysis.current_marks, f"{tmp_path}/out", "current_marks"
            ).count()
            == 19
        )
    assert read_codecs(tmp_path / "out") == {"ZSTD"}


def test_diff_feeds_joins_only_changed_exams_and_detects_all_changes(spark, source):
    def make_feed(*rows: tuple) -> dict:
        return {
            "feed_student_summary": make_df(
                spark, "id string, examid string, classrank int, second int", rows
            )
        }

    unchanged_row = ("1", "same", 1, 1)
    retained_row = ("2", "grown", 1, 1)
    before = make_feed(
        unchanged_row, retained_row, ("3", "gone", 1, 1), ("4", "swapped", None, 5)
    )
    after = make_feed(
        unchanged_row,
        retained_row,
        ("5", "grown", 1, 1),
        ("4", "swapped", 5, None),
        ("6", "new", 1, 1),
    )
    changes = publishing.diff_feeds(before, after, make_df(spark, "problems", [])).drop(
        "feed"
    )
    assert plan_of(changes).count("LeftSemi") == 2
    assert collect_tuples(changes) == [
        ("gone", 1, 0, 0, 1, 0),
        ("grown", 1, 2, 1, 0, 0),
        ("new", 0, 1, 1, 0, 0),
        ("same", 1, 1, 0, 0, 0),
        ("swapped", 1, 1, 0, 0, 1),
    ]


def get_last_stage_plan(spark, tmp_path, monkeypatch, table: str) -> str:
    """Return a table's query plan after its last shuffle, when bands can be broadcast but per-exam tables cannot."""
    monkeypatch.setattr(skew, "fits_broadcast", lambda df: "examid" not in df.columns)
    with Analysis.load(spark, small_class.write(tmp_path)) as analysis:
        return after_last_shuffle(plan_of(getattr(analysis, table)))


def test_point_baselines_are_exploded_and_aggregated_in_same_stage(
    spark, tmp_path, monkeypatch
):
    assert "partial_sum" in get_last_stage_plan(
        spark, tmp_path, monkeypatch, "point_band_baselines"
    )


def test_study_plan_finds_peers_and_ranks_advice_in_same_stage(
    spark, tmp_path, monkeypatch
):
    stage = get_last_stage_plan(spark, tmp_path, monkeypatch, "point_study_plan")
    assert "collect_set" in stage and "row_number" in stage


def test_partition_count_scales_with_exploded_row_count(spark):
    assert (
        skew.repartition_by_row_count(
            spark.range(10), ["id"], 500 * skew.ROWS_PER_TASK
        ).rdd.getNumPartitions()
        == 500
    )


def test_exam_is_routed_to_few_blocks_when_classmates_have_unrelated_ids(
    spark, source, scratch
):
    columns = (
        "concat(id % 20, '-', id div 600) examid",
        "string(hash(id % 600)) studentid",
        "id % 7 / 7 rate",
    )
    with recorded_writes() as writes:
        assert (
            scales.equate_exams(
                spark.range(1800).selectExpr(*columns), scratch, relative_error=0.5
            ).count()
            == 60
        )
    _, n_exam_routes = [write.rows for write in writes if "/routes-" in write.location]
    # Each block boundary splits one class, and each class took three exams.
    assert n_exam_routes <= 60 + 3 * spark.sparkContext.defaultParallelism


def test_practice_picks_are_unchanged_for_students_exceeding_max_carried_exams(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr(practice, "MAX_CARRIED_EXAMS", 2)
    exams = make_df(
        spark,
        "exams",
        [(f"e{day}", "SY", 150.0, date(2024, 10, day)) for day in range(1, 8)],
    )
    weights = exams.selectExpr(
        "examid", "examid problemid", "'A' pointid", "1D proportion"
    )
    exams_taken = {"few": ("e7", "e6"), "many": ("e7", "e6", "e1")}
    sittings = make_df(
        spark,
        "examid string, studentid string",
        [(exam, s) for s in exams_taken for exam in exams_taken[s]],
    )
    study_plan = (
        sittings.join(exams, "examid")
        .filter("examid = 'e7'")
        .selectExpr("*", "'A' pointid", "1 position")
    )
    with recorded_writes() as writes:
        picks = practice.pick_problems(study_plan, weights, exams, sittings, scratch)
    assert collect_tuples(picks, "studentid", "pick", "problemid") == [
        (s, n, f"e{6 - n}") for s in exams_taken for n in (1, 2, 3)
    ]
    assert "isnull(sat_exams" in next(
        write.plan for write in writes if "/picks-" in write.location
    )


def record_first_batch_writes(
    job_type, spark, source: str, tmp_path, scratch
) -> list[RecordedWrite]:
    job = job_type(Inputs.from_folder(spark, source), f"{tmp_path}/out")
    with recorded_writes() as writes:
        job.absorb(job.inputs["scores"], 0, scratch)
    return writes


def test_current_marks_stream_shuffles_only_packed_rows(
    spark, source, tmp_path, scratch
):
    writes = record_first_batch_writes(CurrentMarks, spark, source, tmp_path, scratch)
    assert "inline" in after_last_shuffle(get_first_write_plan(writes, "current_marks"))


def test_report_cards_materialize_only_required_advice_columns(spark, tmp_path):
    with recorded_writes() as writes:
        assert (
            forecast.student_report_cards(spark, small_class.write(tmp_path)).count()
            == 5
        )
    [advice_path] = [
        write.location for write in writes if "differencescore" in write.plan
    ]
    assert len(spark.read.parquet(advice_path).columns) == 8


def test_peer_search_partition_count_scales_with_pair_count(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    sittings = spark.range(40).selectExpr(
        "'007' examid", "string(id) studentid", "map(1, double(id)) marks"
    )
    with recorded_writes() as writes:
        assert neighbours.find_similar_students(sittings, scratch).count() == 200
    n_tasks = max(20, spark.sparkContext.defaultParallelism)
    assert (
        next(write.plan for write in writes if "/peers-" in write.location).count(
            f", {n_tasks}), REPARTITION"
        )
        == 2
    )


def test_problem_difficulty_stream_packs_incoming_marks_before_shuffle(
    spark, source, tmp_path, scratch
):
    writes = record_first_batch_writes(
        ProblemDifficulty, spark, source, tmp_path, scratch
    )
    assert "inline" in after_last_shuffle(get_first_write_plan(writes, "marks"))
    assert "SortAggregate" not in get_first_write_plan(writes, "sums")


def test_score_rows_are_packed_without_sorting_before_shuffle(spark, source):
    with Analysis.load(spark, source) as analysis:
        for plan in map(plan_of, (analysis.current_marks, analysis.packed_marks)):
            before_shuffle = plan[: plan.index("FileScan")].rpartition("Exchange")[2]
            assert "MapInArrow" in before_shuffle and "Aggregate" not in before_shuffle


def test_knowledge_map_parents_are_exploded_in_write_stage(spark, tmp_path):
    name = "feed_knowledge_map_parents"
    with recorded_writes() as writes, Analysis.load(
        spark, small_class.write(tmp_path / "in")
    ) as analysis:
        publishing.publish_feed(analysis, name, f"{tmp_path}/out", small_class.OCTOBER)
    assert "posexplode" in after_last_shuffle(get_first_write_plan(writes, name))


def test_topic_uplifts_are_aggregated_in_same_stage_as_advice(spark, tmp_path):
    with Analysis.load(spark, small_class.write(tmp_path)) as analysis:
        assert "collect_set" in after_last_shuffle(plan_of(analysis.topic_uplifts))


def test_type_baselines_are_exploded_and_aggregated_in_same_stage(
    spark, tmp_path, monkeypatch
):
    assert "partial_sum" in get_last_stage_plan(
        spark, tmp_path, monkeypatch, "type_band_baselines"
    )


def test_study_plans_stream_writes_lines_and_advice_without_extra_shuffle(
    spark, tmp_path, scratch
):
    writes = record_first_batch_writes(
        StudyPlans, spark, small_class.write(tmp_path / "in"), tmp_path, scratch
    )
    assert "Exchange" not in get_first_write_plan(writes, "lines")
    assert "posexplode" in after_last_shuffle(
        get_first_write_plan(writes, "study_plans")
    )


def test_mastery_yearly_sum_and_tree_rollup_run_in_same_stage(spark, tmp_path):
    plan = plan_of(history.knowledge_tree_mastery(spark, small_class.write(tmp_path)))
    assert "partial_sum(studentpointscore" in after_last_shuffle(plan)


def test_plan_follow_up_shuffles_once_after_window(spark, tmp_path):
    plan = plan_of(history.plan_follow_up(spark, small_class.write(tmp_path)))
    assert plan[: plan.index("Window")].count("Exchange") == 1


def test_study_plan_is_built_and_truncated_to_target_in_same_stage(
    spark, tmp_path, monkeypatch
):
    assert "collect_set" in get_last_stage_plan(
        spark, tmp_path, monkeypatch, "plan_to_target"
    )


def test_warehouse_computes_forecasts_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        warehouse,
        "WORKING_TABLES",
        ("entrance_score_forecast", "entrance_score_ceiling"),
    )
    with recorded_writes() as writes:
        warehouse.build_warehouse(
            spark, small_class.write(tmp_path / "in"), f"{tmp_path}/out"
        )
    assert sum("arrays_zip(terms" in write.plan for write in writes) == 1


def count_bundle_shuffles(df) -> int:
    return plan_of(df).partition("MapInArrow")[0].count("Exchange")


def test_current_marks_join_large_students_table_with_single_shuffle(spark, source):
    with Analysis.load(spark, source) as analysis:
        assert count_bundle_shuffles(analysis.current_marks) == 1


def test_marks_for_skewed_student_id_span_partitions_and_keep_their_class(
    spark, as_if_large
):
    rows = [
        (f"e{n // 4}", "s1", "", 9.0, 1, n % 2, float(n % 4), 1, n, small_class.OCTOBER)
        for n in range(4_000)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        current = marks.current_marks(
            make_df(spark, "scores", rows),
            make_df(spark, "students", [("s1", "S", None)] * 2),
        )
        counts = current.groupBy(
            "schoolid", "classesid", "problemnumber", "studentscore"
        ).count()
        assert collect_tuples(counts) == [
            ("S", "unknown", 0, 2, 1_000),
            ("S", "unknown", 1, 3, 1_000),
        ]
        assert len(set(current.selectExpr("spark_partition_id()").collect())) > 4


def test_packed_marks_join_large_students_table_with_single_shuffle(spark, source):
    with Analysis.load(spark, source) as analysis:
        assert count_bundle_shuffles(analysis.packed_marks) == 1


def test_deduplication_keeps_latest_row_across_bundles_with_extreme_line_numbers(spark):
    int_max = 2**31 - 1
    entries = [
        ("Ada", 1, -int_max),
        ("Ada", 2, int_max - 1),
        ("Ada", 3, 50),
        ("Bo", 1, 7),
        ("Bo", 2, 8),
        ("Cy", 3, int_max),
    ]
    rows = [
        ("007", "s1", name, 9.0, 1, problem, float(n), 1, n, small_class.OCTOBER)
        for name, problem, n in entries
    ]
    scores = make_df(spark, "scores", rows).coalesce(1)
    expected = {1: 7, 2: int_max - 1, 3: int_max}
    assert (
        dict(collect_tuples(marks.get_latest_marks(scores), "problemnumber", "lineno"))
        == expected
    )
    assert collect_tuples(
        marks.sittings(scores, marks.exam_sizes(scores)), "studentname", "marks"
    ) == [("Cy", expected)]
