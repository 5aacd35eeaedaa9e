"""Validate teachers' wide-format mark sheets, compute totals and ranks, and unpivot to long format.

Line 1 of a sheet lists the problem numbers, starting at the fifth field. Each line after the headers holds an
exam id, a student id, a seat number, a name and one mark per problem.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markwise.functions import csv_text
from markwise.functions.ranking import latest, with_rank
from markwise.keys import COHORT, SITTING, VERSION
from markwise.operators.marks import attach_cohort
from markwise.sources.schemas import SCORE_FILE_SCHEMA
from markwise.sources.scratch import Scratch

_IDENTITY_FIELD_COUNT = 4
_PROBLEM_NUMBER_PATTERN = r"\A[0-9]{1,9}\z"
_SHEET_COLUMNS = ("fileid", "originalname", "uploadedat", "problems")

BAD_HEADER = "bad_header"
STUDENT_IN_HEADER = "student_in_header"
CONVERTED_COLUMNS = ("fileid", "lineno", *SCORE_FILE_SCHEMA.names)


def _problem_fields(fields: Column) -> Column:
    return F.slice(fields, _IDENTITY_FIELD_COUNT + 1, F.size(fields))


def _parse_problem_numbers(names: Column) -> Column:
    """Parse the header's problem numbers, returning null unless they are a non-empty list of distinct integers."""
    numbers = F.transform(
        names,
        lambda name: F.when(name.rlike(_PROBLEM_NUMBER_PATTERN), name.try_cast("int")),
    )
    n_valid = F.size(F.array_distinct(F.array_compact(numbers)))
    return F.when((F.size(names) > 0) & (n_valid == F.size(names)), numbers)


def _extract_sheet_lines(uploads: DataFrame) -> DataFrame:
    """Explode wide uploads into lines with their sheet's `problems`. Field splitting is deferred for large sheets."""
    sheets = (
        uploads.filter(F.col("layout") == "wide")
        .withColumns(
            {
                "lines": csv_text.lines(F.col("csvtext")),
                "is_large": csv_text.is_large("csvtext"),
            }
        )
        .withColumn("header", csv_text.fields(F.get("lines", 0)))
        .withColumn(
            "problems", _parse_problem_numbers(_problem_fields(F.col("header")))
        )
    )
    lines_to_parse = F.when(
        F.col("problems").isNull(), F.slice("lines", 1, 1)
    ).otherwise(F.col("lines"))
    return sheets.select(
        *_SHEET_COLUMNS,
        csv_text.explode_numbered_lines(lines_to_parse, split=~F.col("is_large")),
    )


def _parse_lines(lines: DataFrame, header_lines: int) -> DataFrame:
    """Parse student lines into named columns, and flag invalid lines with their raw text and a `reason`.

    Sheets of any width are parsed together. `reason` is null for an accepted line. A sheet with an
    invalid header yields only its first line. Additional header lines are discarded, but reported if
    they look like student records. Lines not yet split into fields pass through as `is_unparsed`.
    """
    has_bad_header = F.col("problems").isNull()
    is_unparsed = F.col("fields").isNull()
    is_student_line = (F.col("lineno") > header_lines) & (F.col("line") != "")
    has_ids = (
        csv_text.field_at("fields", 0).isNotNull()
        & csv_text.field_at("fields", 1).isNotNull()
    )
    has_bad_mark = F.exists(
        _problem_fields(F.col("fields")),
        lambda mark: (F.trim(mark) != "") & ~csv_text.is_number(mark),
    )
    reason = (
        F.when(has_bad_header, BAD_HEADER)
        .when(~is_student_line, STUDENT_IN_HEADER)
        .when(
            F.size("fields") > F.size("problems") + _IDENTITY_FIELD_COUNT,
            "surplus_fields",
        )
        .when(~has_ids, "missing_id")
        .when(has_bad_mark, "bad_mark")
    )
    should_validate = (
        has_bad_header | is_student_line | ((F.col("lineno") > 1) & has_ids)
    )
    validated = lines.filter(should_validate | is_unparsed).withColumn("reason", reason)
    return validated.select(
        *_SHEET_COLUMNS,
        "lineno",
        "reason",
        is_unparsed.alias("is_unparsed"),
        F.when(F.col("reason").isNotNull() | is_unparsed, F.col("line")).alias("line"),
        csv_text.field_at("fields", 0).alias("examid"),
        csv_text.field_at("fields", 1).alias("studentid"),
        csv_text.field_at("fields", 3).alias("studentname"),
        F.transform(
            _problem_fields(F.col("fields")),
            lambda mark: F.when(F.trim(mark) != "", F.trim(mark)),
        ).alias("cells"),
    )


def select_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines, with the reason and raw text for the teacher to review."""
    raw_text = F.nullif(F.col("line"), F.lit("")).alias("line")
    rejected = lines.filter(F.col("reason").isNotNull())
    return rejected.select("fileid", "originalname", "lineno", "reason", raw_text)


def normalize(lines: DataFrame) -> DataFrame:
    """Return the accepted lines as named columns, without the seat number. `cells` aligns with `problems` by index."""
    return lines.filter(F.col("reason").isNull()).select(
        *VERSION, *SITTING, "studentname", "problems", "cells"
    )


def with_totals(students: DataFrame) -> DataFrame:
    """Add `n_answered` and the exact `totalscore` of each line, counting blanks as 0."""
    answered = F.array_compact("cells")
    return students.withColumns(
        {
            "n_answered": F.size(answered).cast("long"),
            "totalscore": csv_text.exact_sum(answered),
        }
    )


def with_sheet_rank(students: DataFrame) -> DataFrame:
    """Add `classrank` within each small sheet. Tied students all get the worst rank of their tie."""
    rank_window = Window.partitionBy("fileid").orderBy(F.desc("totalscore"))
    return students.withColumn("classrank", F.count("*").over(rank_window))


def unpivot(students: DataFrame) -> DataFrame:
    """Unpivot student lines into one `scores` row per non-blank mark."""
    cells = students.select("*", F.posexplode("cells").alias("index", "cell")).filter(
        F.col("cell").isNotNull()
    )
    marks = cells.withColumns(
        {
            "problemnumber": F.get("problems", F.col("index")),
            "studentscore": F.col("cell").try_cast("double"),
        }
    )
    return marks.select(*CONVERTED_COLUMNS, "uploadedat")


def get_latest_totals(lines: DataFrame, students: DataFrame) -> DataFrame:
    """Return each sitting's total from its latest accepted line, with the student's registered class."""
    totals = with_totals(normalize(lines)).select(
        *SITTING, *VERSION, "studentname", "n_answered", "totalscore"
    )
    return attach_cohort(latest(totals, SITTING).drop(*VERSION), students)


def compute_class_ranks(totals: DataFrame) -> DataFrame:
    """Rank the output of `get_latest_totals` within each registered class, regardless of source sheet."""
    return with_rank(totals, COHORT, "totalscore", "classrank").select(
        *COHORT,
        "studentid",
        "studentname",
        "n_answered",
        "totalscore",
        F.col("classrank").cast("int"),
    )


class ConvertedSheets:
    """The result of converting uploads: ranked student lines, long-format scores and rejected lines.

    Uploads are read and parsed once, then materialized in `scratch`. Only the lines of large sheets are
    repartitioned before parsing, and those sheets are ranked without a full sort.
    """

    def __init__(self, uploads: DataFrame, scratch: Scratch, header_lines: int = 2):
        staged, metrics = scratch.keep_and_measure(
            _parse_lines(_extract_sheet_lines(uploads), header_lines),
            n_unparsed=F.count_if("is_unparsed"),
        )
        self.lines = self._of_small_sheets = staged.filter(~F.col("is_unparsed"))
        self._of_large_sheets = None
        if metrics["n_unparsed"]:
            unparsed = staged.filter("is_unparsed").select(
                *_SHEET_COLUMNS, "lineno", "line"
            )
            self._of_large_sheets = scratch.keep(
                _parse_lines(csv_text.repartition_and_split(unparsed), header_lines)
            )
            self.lines = self.lines.union(self._of_large_sheets)

    def students(self) -> DataFrame:
        """Return the accepted lines with totals and ranks."""
        ranked = with_sheet_rank(with_totals(normalize(self._of_small_sheets)))
        if self._of_large_sheets is not None:
            totals = with_totals(normalize(self._of_large_sheets))
            ranked = ranked.union(
                with_rank(totals, ["fileid"], "totalscore", "classrank")
            )
        return ranked.withColumn("classrank", F.col("classrank").cast("int"))

    def scores(self) -> DataFrame:
        """Return the scores from the accepted lines in long format."""
        return unpivot(self.students())

    def rejected(self) -> DataFrame:
        """Return the rejected sheets and lines with their rejection reasons."""
        return select_rejected_lines(self.lines)
