"""Incrementally maintain tables from a stream of new, duplicate, corrected and late score lines.

Every group affected by a micro-batch is recomputed from all of its lines using the batch operators.
The tables therefore match the batch results regardless of arrival order, batch size or restarts.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from markwise.functions.bundles import pack_rows, unpack_rows
from markwise.functions.ranking import latest
from markwise.keys import CLASS, COHORT, EXAM, MARK, SITTING
from markwise.operators import marks, problems, standings
from markwise.plans.analysis import Analysis
from markwise.sources.incremental import IncrementalTable
from markwise.sources.scratch import Scratch
from markwise.streaming.job import StreamingJob

COMPACT_EVERY_BATCHES = 20

_EXAM_FILE_KEY = ("examid", "fileid")
_COHORT_SCHEMA = "examid string, schoolid string, classesid string"
_VERSION_SCHEMA = "uploadedat timestamp, fileid bigint, lineno int"
_ENRICHED_LINE_SCHEMA = f"""
    {_COHORT_SCHEMA}, studentid string, studentname string, totalscore double, classrank int,
    problemnumber int, studentscore double, {_VERSION_SCHEMA}"""


def _get_affected_groups(
    lines: DataFrame, group: Sequence[str], scratch: Scratch
) -> DataFrame:
    return scratch.keep(lines.select(*group).distinct(), "touched")


def _append_and_read_affected(
    log: IncrementalTable,
    lines: DataFrame,
    affected_groups: DataFrame,
    batch_id: int,
    scratch: Scratch,
    in_order: bool = False,
) -> DataFrame:
    """Append lines to a log table and return all logged lines for the affected groups.

    The cost of an append depends only on the batch size, and duplicates are harmless because only
    the latest line per key is used. Periodic compaction removes superseded lines.
    """
    existing_lines = scratch.keep(log.read_groups(affected_groups), "earlier")
    log.append(lines, in_order)
    if (batch_id + 1) % COMPACT_EVERY_BATCHES == 0:
        log.revise(affected_groups, lambda stored_df: latest(stored_df, log.key))
    return existing_lines.union(lines.select(*existing_lines.columns))


class CurrentMarks(StreamingJob):
    """Upserts each batch into the table of current marks. An older line never replaces a newer one."""

    def _marks(self) -> IncrementalTable:
        return self._table(
            "current_marks", _ENRICHED_LINE_SCHEMA, key=MARK, group=SITTING
        )

    def absorb(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        def upsert(stored_df: DataFrame) -> DataFrame:
            return marks.get_latest_marks(
                stored_df.drop(*CLASS).unionByName(batch_df), self.inputs["students"]
            )

        self._marks().revise(
            _get_affected_groups(
                batch_df.filter(marks.is_valid_line()), SITTING, scratch
            ),
            upsert,
            in_order=True,
        )

    def result(self) -> DataFrame:
        return self._marks().read().select(*marks.CURRENT_COLUMNS)


class ProblemDifficulty(StreamingJob):
    """Maintains each problem's student count, mean score rate and difficulty tag across all schools.

    Current marks are pre-aggregated by source file. A batch re-aggregates only its own files and those
    whose marks it corrects, so one class's upload does not reprocess the marks of an entire joint exam.
    """

    def _figures(self) -> IncrementalTable:
        schema_ddl = "examid string, problemid string, n_students bigint, mean_rate double, problemtag int"
        return self._table(
            "problem_difficulty", schema_ddl, key=["problemid"], group=EXAM
        )

    def absorb(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        schema_ddl = f"examid string, studentid string, problemnumber int, studentscore double, {_VERSION_SCHEMA}"
        marks_table = self._table("marks", schema_ddl, key=MARK, group=SITTING)
        schema_ddl = "examid string, fileid bigint, problemnumber int, n_students bigint, total double"
        sums_table = self._table(
            "sums",
            schema_ddl,
            key=[*_EXAM_FILE_KEY, "problemnumber"],
            group=_EXAM_FILE_KEY,
        )

        new_marks = scratch.keep(
            batch_df.filter(marks.is_valid_line()).select(*marks_table.schema.names),
            "arrived",
        )
        sittings = new_marks.select(*SITTING).distinct()
        exams = new_marks.select(*EXAM).distinct()
        combined_marks = scratch.keep(
            marks_table.read_groups(sittings).union(new_marks), "sittings"
        )
        affected_files = _get_affected_groups(combined_marks, _EXAM_FILE_KEY, scratch)
        latest_file_marks = marks.get_latest_marks(
            marks_table.read_groups(affected_files).union(new_marks)
        )
        sums_table.replace(
            problems.aggregate_marks(latest_file_marks, _EXAM_FILE_KEY), affected_files
        )
        exam_problems = marks.filter_by_exams(self.inputs["problems"], exams)
        self._figures().replace(
            problems.compute_pooled_difficulty(
                sums_table.read_groups(exams), exam_problems, self.settings
            ),
            exams,
        )
        # Write the marks last so that a replayed batch can still find the files whose marks it corrects.
        marks_table.replace(
            marks.get_latest_marks(combined_marks), sittings, in_order=True
        )

    def result(self) -> DataFrame:
        return self._figures().read()


class ClassStatistics(StreamingJob):
    """Maintains each class's student count and the mean, maximum and standard deviation of its total scores."""

    def _figures(self) -> IncrementalTable:
        schema_ddl = f"""
            {_COHORT_SCHEMA}, n_students bigint, mean_total double, max_total double, std double,
            last_uploadedat timestamp"""
        return self._table("class_statistics", schema_ddl, key=COHORT, group=COHORT)

    def absorb(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        schema_ddl = (
            f"{_COHORT_SCHEMA}, studentid string, totalscore double, {_VERSION_SCHEMA}"
        )
        log = self._table("totals", schema_ddl, key=SITTING, group=COHORT)
        totals = scratch.keep(
            marks.attach_cohort(marks.roster(batch_df), self.inputs["students"]),
            "totals",
        )
        cohorts = totals.select(*COHORT).distinct()
        roster = latest(
            _append_and_read_affected(log, totals, cohorts, batch_id, scratch), SITTING
        )
        self._figures().replace(standings.class_statistics(roster), cohorts)

    def result(self) -> DataFrame:
        return self._figures().read()


class StudyPlans(StreamingJob):
    """Generates and updates each class's study plans as its marks arrive.

    One student's mark changes their classmates' baselines, so all plans in an affected class are
    recomputed. Other classes that took the same exam are left unchanged.
    """

    @cached_property
    def _papers(self) -> DataFrame:
        """Syllabus points for every listed exam, computed once because the master data is static."""
        return (
            Analysis(self.inputs, settings=self.settings)
            .given(exam_problems=self.inputs["problems"])
            .point_pages
        )

    def _plans(self) -> IncrementalTable:
        schema_ddl = f"""
            {_COHORT_SCHEMA}, studentid string, pointid string, rate double, baseline double, difference double,
            t_value double, differencescore double, priority double, position int"""
        return self._table(
            "study_plans", schema_ddl, key=[*SITTING, "pointid"], group=COHORT
        )

    def absorb(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        log = self._table("lines", _ENRICHED_LINE_SCHEMA, key=MARK, group=COHORT)
        enriched_df = marks.attach_cohort(
            pack_rows(batch_df.filter(marks.is_valid_line()), marks.LINE_COLUMNS),
            self.inputs["students"],
        )
        enriched_df = scratch.keep(
            enriched_df.hint("rebalance", "examid").sortWithinPartitions(*COHORT),
            "placed",
        )
        cohorts = _get_affected_groups(enriched_df, COHORT, scratch)
        lines = _append_and_read_affected(
            log,
            unpack_rows(enriched_df, marks.LINE_COLUMNS),
            cohorts,
            batch_id,
            scratch,
            in_order=True,
        )
        analysis = Analysis(
            self.inputs.replace(scores=lines), settings=self.settings, scratch=scratch
        )
        analysis.given(point_pages=marks.filter_by_exams(self._papers, cohorts))
        self._plans().replace(analysis.brief_study_plan, cohorts, in_order=True)

    def result(self) -> DataFrame:
        return self._plans().read()
