"""Deduplicate loaded score lines into current marks and sittings (one student taking one exam)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from markwise.functions import skew
from markwise.functions.bundles import pack_rows
from markwise.functions.numeric import snap_to_zero
from markwise.functions.ranking import latest
from markwise.keys import CLASS, EXAM, MARK, SITTING, VERSION
from markwise.settings import DEFAULTS, Settings

UNKNOWN = "unknown"
REQUIRED_COLUMNS = (*MARK, "studentscore")

# Student-level columns that a file repeats on each of the student's lines.
REPORTED_COLUMNS = ("studentname", "totalscore", "classrank")

# Columns that vary across a student's lines within one file.
LINE_COLUMNS = ("problemnumber", "lineno", "studentscore")

CURRENT_COLUMNS = (
    "examid",
    *CLASS,
    "studentid",
    *REPORTED_COLUMNS,
    "problemnumber",
    "studentscore",
    "uploadedat",
)

_SAMPLES_PER_LARGE_SITTING = 16
_LINES_PER_SAMPLE = 200
_LINES_PER_BUNDLE = 20


def is_valid_line() -> Column:
    """Return a condition that is true when a score line's key columns and mark are all non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def with_problem_bucket(lines: DataFrame) -> DataFrame:
    """Add `part`, which buckets a sitting into ranges of 1,024 problem numbers."""
    return lines.withColumn("part", F.shiftright("problemnumber", 10))


def _bundle_lines(
    lines: DataFrame, keys: Sequence[str] = (), order_by: Sequence[str] = ()
) -> DataFrame:
    """Pack lines into bundles, storing `lineno` as an offset from `first_line` for much better compression."""
    # A non-negative base offset keeps the subtraction from overflowing.
    bundles = pack_rows(lines, LINE_COLUMNS, keys, order_by).withColumn(
        "first_line", F.greatest(F.array_min("lineno"), F.lit(0))
    )
    return bundles.withColumn(
        "lineno", F.transform("lineno", lambda lineno: lineno - F.col("first_line"))
    )


def _collect_bundles(fields: Sequence[str]) -> Column:
    return F.collect_list(F.struct(*fields, "first_line")).alias("bundles")


def _with_latest_lines(grouped: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpack `bundles` into `lines`, keeping the last line per problem number when sorted by `fields`."""

    def unpack_bundle(bundle: Column) -> Column:
        def build_line(_: Column, index: Column) -> Column:
            values = {
                name: bundle[name][index] if name in LINE_COLUMNS else bundle[name]
                for name in fields
            }
            values["lineno"] += bundle["first_line"]
            return F.struct(*[value.alias(name) for name, value in values.items()])

        return F.transform(bundle["problemnumber"], build_line)

    def is_latest_for_problem(line: Column, index: Column) -> Column:
        number = line["problemnumber"]
        return number.isNotNull() & ~number.eqNullSafe(
            F.get("lines", index + 1)["problemnumber"]
        )

    sorted_lines = grouped.withColumn(
        "lines", F.sort_array(F.flatten(F.transform("bundles", unpack_bundle)))
    )
    return sorted_lines.withColumn(
        "lines", F.filter("lines", is_latest_for_problem)
    ).drop("bundles")


def _select_student_classes(students: DataFrame) -> DataFrame:
    return students.select("studentid", *CLASS).distinct()


def _detect_hot_students(lines: DataFrame) -> skew.HotKeys:
    """Sample the lines to find student ids with many bundles. This affects partitioning only, not results."""
    sampled = lines.select("studentid").sample(1 / _LINES_PER_SAMPLE, seed=0)
    return skew.HotKeys(
        sampled.withColumn("n", F.lit(_LINES_PER_SAMPLE / _LINES_PER_BUNDLE)),
        ["studentid"],
        "n",
    )


def _group_bundles(
    bundles: DataFrame,
    keys: Sequence[str],
    lines: DataFrame,
    students: DataFrame | None,
) -> GroupedData:
    """Group the bundles of `lines` by `keys` in one shuffle, and also by school and class if `students` is given.

    If the student table is too large to broadcast, the join reuses that shuffle, partitioned by student.
    """
    if students is None:
        return bundles.repartition(*keys).groupBy(*keys)
    student_classes = _select_student_classes(students)
    if skew.fits_broadcast(student_classes):
        joined = bundles.repartition(*keys).join(
            F.broadcast(student_classes), "studentid", "left"
        )
    else:
        hot_students = _detect_hot_students(lines)
        joined = hot_students.join_to_lots(
            hot_students.into_lots(bundles, 0, keys), student_classes, "left"
        )
    return joined.fillna(UNKNOWN, list(CLASS)).groupBy(
        *skew.get_partition_keys(joined, keys), *CLASS
    )


def get_latest_marks(scores: DataFrame, students: DataFrame | None = None) -> DataFrame:
    """Return the latest valid line per sitting and problem, with school and class if `students` is given.

    Lines are joined, shuffled and sorted as bundles. Each output partition is sorted by exam and student.
    """
    value_columns = [name for name in scores.columns if name not in (*MARK, *VERSION)]
    lines = with_problem_bucket(scores.filter(is_valid_line()))
    cohort_columns = () if students is None else CLASS
    fields = ("problemnumber", *VERSION, *value_columns)
    keys = (*SITTING, "part")
    bundles = _bundle_lines(lines, MARK, [*VERSION, *value_columns])
    grouped = _group_bundles(bundles, keys, lines, students).agg(
        _collect_bundles(fields)
    )
    deduplicated = _with_latest_lines(grouped.sortWithinPartitions(*SITTING), fields)
    # `inline_outer` keeps Spark from evaluating `lines` a second time to filter out empty arrays.
    return deduplicated.select(*keys, *cohort_columns, F.inline_outer("lines")).select(
        *scores.columns, *cohort_columns
    )


def attach_cohort(df: DataFrame, students: DataFrame) -> DataFrame:
    """Add each student's school and class, filling missing values with 'unknown'.

    The student table grows with the data, so Spark is left to choose the join strategy and handle skewed ids.
    """
    return df.join(_select_student_classes(students), "studentid", "left").fillna(
        UNKNOWN, list(CLASS)
    )


def current_marks(scores: DataFrame, students: DataFrame) -> DataFrame:
    """Return the latest valid mark per sitting and problem, with school and class."""
    return get_latest_marks(scores, students).select(*CURRENT_COLUMNS)


def roster(scores: DataFrame) -> DataFrame:
    """Return one row per sitting, with the name, total and rank from its latest valid line."""
    return latest(
        scores.filter(is_valid_line()).select(*SITTING, *REPORTED_COLUMNS, *VERSION),
        SITTING,
    )


def exam_sizes(scores: DataFrame) -> DataFrame:
    """Estimate `n_sittings` and the maximum lines per sitting (`most_lines`) for every exam with valid marks.

    The estimates only drive skew handling, so per-student counts use a sample. This detects oversized
    sittings without shuffling every line.
    """
    sample_interval = max(skew.ROWS_PER_SHARD // _SAMPLES_PER_LARGE_SITTING, 1)
    # Every line is also counted under a null key, so sampling never drops an exam.
    count_keys = F.expr(
        f"if(rand(0) * {sample_interval} < 1, array(NULL, studentid), array(NULL))"
    )
    sampled = (
        scores.filter(is_valid_line())
        .withColumn("drawn", count_keys)
        .withColumn("drawn", F.explode_outer("drawn"))
    )
    line_counts = sampled.groupBy("examid", "drawn").agg(
        F.count("*").alias("n_lines"),
        F.expr("bit_or(shiftleft(1L, problemnumber & 63)) AS numbers"),
    )
    return line_counts.groupBy("examid").agg(
        F.ceil(F.max("n_lines") / F.bit_count(F.bit_or("numbers"))).alias("n_sittings"),
        (sample_interval * F.max(F.nvl2("drawn", "n_lines", F.lit(0)))).alias(
            "most_lines"
        ),
    )


def _reduce_skewed_exams(
    scores: DataFrame, sizes: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the valid lines, applying `reduce_fn` to exams that have an oversized sitting."""
    lines = scores.filter(is_valid_line())
    skewed_exams = sizes.filter(F.col("most_lines") > skew.ROWS_PER_SHARD).orderBy(
        "examid"
    )
    skewed_ids = [row.examid for row in skewed_exams.take(skew.MAX_HOT_KEYS + 1)]
    if not skewed_ids:
        return lines
    if len(skewed_ids) > skew.MAX_HOT_KEYS:
        return reduce_fn(lines)
    is_skewed = F.col("examid").isin(skewed_ids)
    return lines.filter(~is_skewed).unionByName(reduce_fn(lines.filter(is_skewed)))


def _aggregate_latest_marks(
    lines: DataFrame, *keys: str, students: DataFrame | None = None
) -> DataFrame:
    """Return each key's latest reported values (`stated`) and a `marks` map from problem number to latest mark."""
    fields = ("problemnumber", *VERSION, "studentscore")
    last_line = F.struct(
        "uploadedat",
        "fileid",
        F.expr("first_line + array_max(lineno) AS lineno"),
        *REPORTED_COLUMNS,
    )
    grouped = _group_bundles(_bundle_lines(lines), keys, lines, students).agg(
        F.max(last_line).alias("stated"), _collect_bundles(fields)
    )
    deduplicated = _with_latest_lines(grouped, fields)
    return deduplicated.withColumn(
        "marks", F.map_from_arrays("lines.problemnumber", "lines.studentscore")
    ).drop("lines")


def sittings(
    scores: DataFrame,
    sizes: DataFrame,
    load_problems: Callable[[], DataFrame] | None = None,
    students: DataFrame | None = None,
) -> DataFrame:
    """Return the roster with each student's current `marks`, as a map from problem number to mark.

    This is the only mark-level shuffle in the analysis. A student's lines are contiguous in their
    file, so they are packed before the shuffle, and downstream steps move one row per sitting. `sizes`
    (from `exam_sizes`) caps a packed sitting at about `skew.ROWS_PER_SHARD` lines, or else one line per problem
    number. `load_problems` tightens that to one per listed problem, for callers that ignore unlisted ones.
    If `students` is given, school and class are added without another shuffle.
    """

    def deduplicate(lines: DataFrame) -> DataFrame:
        if load_problems:
            listed_problems = (
                load_problems()
                .selectExpr("examid", "problemnumber", "problemnumber AS listed")
                .distinct()
            )
            joined = lines.join(listed_problems, ["examid", "problemnumber"], "left")
            lines = joined.drop("problemnumber").withColumnRenamed(
                "listed", "problemnumber"
            )
        return latest(lines, MARK)

    packed = _aggregate_latest_marks(
        _reduce_skewed_exams(scores, sizes, deduplicate), *SITTING, students=students
    )
    cohort_columns = () if students is None else CLASS
    return packed.select(
        *SITTING,
        *[f"stated.{name}" for name in REPORTED_COLUMNS],
        "marks",
        *cohort_columns,
    )


def sitting_parts(scores: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return `marks` and `stated` per sitting and bucket of 1,024 problem numbers, including unlisted problems."""
    lines = _reduce_skewed_exams(
        scores, sizes, lambda skewed_lines: latest(skewed_lines, MARK)
    )
    return _aggregate_latest_marks(with_problem_bucket(lines), *SITTING, "part")


def exam_ids(scores: DataFrame) -> DataFrame:
    """Return the distinct ids of exams that have valid marks."""
    return scores.filter(is_valid_line()).select("examid").distinct()


def filter_by_exams(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter a master table to the given exam ids."""
    return df.join(ids, "examid", "left_semi")


def exam_context(exams: DataFrame, problems: DataFrame) -> DataFrame:
    """Return each exam's syllabus, maximum score, problem count and total problem marks."""
    problem_totals = problems.groupBy("examid").agg(
        F.count("*").alias("n_problems"),
        snap_to_zero(F.sum("problemscore")).alias("problem_marks"),
    )
    joined = exams.select("examid", "syllabusid", "examtotalscore").join(
        problem_totals, "examid", "left"
    )
    return joined.fillna(0, ["n_problems"])


def with_target_score(
    students: DataFrame,
    exams: DataFrame,
    settings: Settings = DEFAULTS,
    hot_exams: skew.HotKeys | None = None,
    in_lots: bool = False,
) -> DataFrame:
    """Add `targetscore`: the total plus `settings.target_step`, capped at the exam's maximum score.

    `is_listed` distinguishes exams with a null maximum score from unknown exams. Set `in_lots` if
    `students` is already salted by `hot_exams`, to preserve that partitioning.
    """
    exam_totals = exams.select(
        "examid", "examtotalscore", F.lit(True).alias("is_listed")
    )
    uncapped = F.col("totalscore") + settings.target_step
    target = F.when(uncapped < F.col("examtotalscore"), uncapped).otherwise(
        F.col("examtotalscore")
    )
    if in_lots:
        joined = hot_exams.join_to_lots(students, exam_totals, "left")
    else:
        joined = skew.join_lookup(students, exam_totals, EXAM, "left", hot=hot_exams)
    return joined.withColumn("targetscore", target).drop("examtotalscore")


def target_scores(
    students: DataFrame, exams: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the target score for every student whose exam is listed in `exams`."""
    return (
        with_target_score(students, exams, settings)
        .filter("is_listed")
        .select(*SITTING, *REPORTED_COLUMNS, "targetscore")
    )


def overall_rates(students: DataFrame, exams: DataFrame) -> DataFrame:
    """Add the exam columns and score `rate`, keeping sittings with a total and a positive maximum score."""
    with_total = students.filter(F.col("totalscore").isNotNull())
    joined = skew.join_lookup(
        with_total, exams.filter(F.col("examtotalscore") > 0), EXAM
    )
    return joined.withColumn("rate", F.try_divide("totalscore", "examtotalscore"))
