"""Tests that streaming jobs match the batch results regardless of arrival order or restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from markwise import Inputs
from markwise.streaming import marks
from markwise.streaming.marks import (
    ClassStatistics,
    CurrentMarks,
    ProblemDifficulty,
    StudyPlans,
)
from markwise.streaming.monitor import UploadMonitor
from markwise.streaming.sheets import SheetConversion
from markwise.streaming.sources import read_file_stream, replay
from tests import small_class
from tests.support import (
    assert_same_rows,
    data_folder,
    run_reference_query,
    make_df,
    school_year_datetime,
    collect_tuples,
)

REFERENCE_QUERIES = {
    SheetConversion: "convert_mark_sheets",
    CurrentMarks: "current_marks",
    ProblemDifficulty: "pooled_problem_difficulty",
    ClassStatistics: "class_statistics",
    StudyPlans: "brief_study_plan",
    UploadMonitor: "upload_counts",
}


def run_with_a_stop(spark, job_type, folder: str, place: Path):
    """Stream randomly ordered rows in three files, fail once between a batch's write and commit, then restart."""
    table = pq.read_table(f"{folder}/{job_type.SOURCE}.parquet")
    permutation = random.Random(1).sample(range(table.num_rows), table.num_rows)
    (place / "arrivals").mkdir()
    for part in range(3):
        pq.write_table(
            table.take(permutation[part::3]), place / "arrivals" / f"{part}.parquet"
        )

    class FailingJob(job_type):
        def absorb(self, batch, batch_id, scratch):
            super().absorb(batch, batch_id, scratch)
            if batch_id == 1:
                raise InterruptedError

    inputs = Inputs.from_folder(spark, folder)
    output = f"{place}/output"
    stream = read_file_stream(
        spark, f"{place}/arrivals", job_type.SOURCE, files_per_batch=1
    )
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        FailingJob(inputs, output).catch_up(stream)
    return job_type(inputs, output).catch_up(stream), output


@pytest.fixture(scope="module")
def resumed(spark, messy, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(REFERENCE_QUERIES)
    ) as pool:
        patch.setattr(marks, "COMPACT_EVERY_BATCHES", 2)
        return {
            job: pool.submit(
                run_with_a_stop, spark, job, messy, tmp_path_factory.mktemp("stream")
            )
            for job in REFERENCE_QUERIES
        }


def test_rejected_lines_are_quarantined_exactly_once(spark, resumed, messy):
    _, output = resumed[SheetConversion].result()
    rejected = spark.read.parquet(f"{output}/{SheetConversion.REJECTED}").drop("batch")
    assert_same_rows(rejected, run_reference_query("rejected_sheet_lines", messy))


def test_score_correction_removes_stale_study_plans(spark, tmp_path, scratch):
    job = StudyPlans(
        Inputs.from_folder(spark, small_class.write(tmp_path / "in")),
        f"{tmp_path}/output",
    )
    job.absorb(make_df(spark, "scores", small_class.make_score_rows()), 0, scratch)
    assert {student for (student,) in collect_tuples(job.result(), "studentid")} == {
        "s1",
        "s2",
        "s3",
        "s4",
    }

    corrected_marks = dict.fromkeys(("s2", "s3"), small_class.MARKS["s1"])
    job.absorb(
        make_df(
            spark,
            "scores",
            small_class.make_score_rows(
                "007", corrected_marks, 2, school_year_datetime(11, 1)
            ),
        ),
        1,
        scratch,
    )
    assert {student for (student,) in collect_tuples(job.result(), "studentid")} == {
        "s4"
    }


@pytest.mark.parametrize("table", ["scores", "upload_files"])
def test_replay_delivers_all_rows_across_multiple_batches(spark, scratch, table):
    folder, batch_sizes = data_folder("sf0.001"), []
    stream = replay(spark, folder, table, scratch)
    writer = stream.writeStream.foreachBatch(
        lambda df, _: batch_sizes.append(df.count())
    ).trigger(availableNow=True)
    writer.option(
        "checkpointLocation", scratch.location("replay")
    ).start().awaitTermination()
    assert len(batch_sizes) >= 3
    assert sum(batch_sizes) == pq.read_metadata(f"{folder}/{table}.parquet").num_rows
