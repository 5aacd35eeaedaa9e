"""Data quality checks for marks and master data, and the change history of corrected marks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markwise.functions.numeric import array_sum, round_half_up, snap_to_zero
from markwise.functions.ranking import with_rank
from markwise.functions.sequences import (
    build_balanced_periods,
    with_preceding_aggregates,
)
from markwise.functions.skew import HotKeys, join_lookup
from markwise.keys import CLASS, COHORT, EXAM, MARK, NODE, SITTING, VERSION
from markwise.operators import marks
from markwise.sources.scratch import Scratch

_TOTAL_TOLERANCE = 0.00001


def audit_mark_quality(
    scores: DataFrame,
    sitting_parts: DataFrame,
    exams: DataFrame,
    problems: DataFrame,
    students: DataFrame,
) -> DataFrame:
    """Count invalid rows, superseded rows and current marks that fail validation, per exam id."""
    row_counts = scores.groupBy("examid").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~marks.is_valid_line()).alias("n_unusable"),
    )
    score_limits = (
        problems.dropna(subset=["examid", "problemnumber"])
        .groupBy("examid", "problemnumber")
        .agg(F.min("problemscore").alias("limit"))
        .groupBy("examid")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("problemnumber", "limit"))
            ).alias("limits")
        )
    )
    registered = students.select(
        "studentid", F.lit(True).alias("is_registered")
    ).distinct()
    enriched = join_lookup(
        sitting_parts.select(*SITTING, "marks"),
        registered,
        ["studentid"],
        "left",
        spread_by=EXAM,
    )
    enriched = join_lookup(
        enriched, score_limits, EXAM, "left", hot=HotKeys(sitting_parts, EXAM)
    )

    is_known_problem = F.coalesce(
        F.map_contains_key("limits", F.col("problemnumber")), F.lit(False)
    )
    count_exprs = {
        "n_current": F.count("*"),
        "n_unknown_student": F.count_if(F.col("is_registered").isNull()),
        "n_unknown_problem": F.count_if(~is_known_problem),
        "n_negative": F.count_if(F.col("studentscore") < 0),
        "n_too_high": F.count_if(
            F.col("studentscore") > F.try_element_at("limits", "problemnumber")
        ),
    }
    mark_counts = (
        enriched.select("*", F.explode("marks").alias("problemnumber", "studentscore"))
        .groupBy("examid")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    known_exams = exams.select("examid", F.lit(True).alias("exam_listed"))
    audit = (
        row_counts.join(mark_counts, "examid", "left")
        .join(known_exams, "examid", "left")
        .fillna(0)
        .fillna(False)
    )
    n_replaced = (F.col("n_rows") - F.col("n_unusable") - F.col("n_current")).alias(
        "n_replaced"
    )
    return audit.select(
        "examid", "exam_listed", "n_rows", "n_unusable", n_replaced, *count_exprs
    )


def find_total_rank_mismatches(
    sitting_parts: DataFrame, students: DataFrame
) -> DataFrame:
    """Return students whose reported total or class rank differs from the value computed from their current marks."""
    sitting_totals = sitting_parts.groupBy(*SITTING).agg(
        F.max("stated").alias("stated"),
        round_half_up(F.sum(array_sum(F.map_values("marks"))), 6).alias(
            "computed_total"
        ),
    )
    with_cohort = marks.attach_cohort(
        sitting_totals.select(*SITTING, "stated.*", "computed_total"), students
    )
    total_differs = (
        F.abs(F.col("totalscore") - F.col("computed_total")) > _TOTAL_TOLERANCE
    )
    return (
        with_rank(with_cohort, COHORT, "computed_total", "computed_rank")
        .select(
            *COHORT,
            "studentid",
            "totalscore",
            "computed_total",
            "classrank",
            F.col("computed_rank").cast("int"),
            F.coalesce(total_differs, F.lit(True)).alias("total_wrong"),
            (~F.col("classrank").eqNullSafe(F.col("computed_rank"))).alias(
                "rank_wrong"
            ),
        )
        .filter("total_wrong OR rank_wrong")
    )


def resolve_student_ids(
    sitting_parts: DataFrame, students: DataFrame, scratch: Scratch
) -> DataFrame:
    """Match unregistered ids to registered students after trimming surrounding spaces and leading zeros.

    A match is 'resolved' only if there is exactly one candidate and the normalized id is unique within the exam.
    """
    normalized_id = F.expr("trim(LEADING '0' FROM trim(studentid))").alias("bare")
    mark_counts = sitting_parts.groupBy(*SITTING).agg(
        F.sum(F.size("marks")).alias("n_marks")
    )
    roster = scratch.keep(mark_counts.select("*", normalized_id), "roster")
    registered = (
        students.select("studentid", *CLASS)
        .dropna(subset="studentid")
        .distinct()
        .fillna(marks.UNKNOWN)
    )
    candidates = registered.groupBy(normalized_id).agg(
        F.count("*").alias("n_candidates"),
        F.when(
            F.count("*") == 1,
            F.max(F.struct(F.col("studentid").alias("matched_id"), *CLASS)),
        ).alias("only"),
    )
    id_collisions = (
        roster.groupBy("examid", "bare")
        .agg(F.count("*").alias("n_alike"))
        .filter("n_alike > 1")
    )
    unregistered = join_lookup(
        roster,
        registered.select("studentid"),
        ["studentid"],
        "left_anti",
        spread_by=EXAM,
    )
    with_candidates = join_lookup(
        unregistered, candidates.filter("bare != ''"), ["bare"], "left", spread_by=EXAM
    )
    status = (
        F.when(F.col("n_candidates").isNull(), "unmatched")
        .when(F.col("n_candidates") > 1, "ambiguous")
        .when(F.col("n_alike").isNotNull(), "conflict")
        .otherwise("resolved")
    )
    return with_candidates.join(id_collisions, ["examid", "bare"], "left").select(
        *SITTING,
        "n_marks",
        F.zeroifnull("n_candidates").alias("n_candidates"),
        status.alias("status"),
        "only.*",
    )


def _compute_unmatched_link_shares(
    problems: DataFrame, links: DataFrame, catalog: DataFrame, output_col: str
) -> DataFrame:
    """Compute the fraction of each linked problem's links with no match in `catalog`, joining on all its columns."""
    link_counts = links.dropna().groupBy(*links.columns).count()
    with_syllabus = link_counts.join(
        problems.select("problemid", "syllabusid"), "problemid"
    )
    lookup = catalog.withColumn("is_listed", F.lit(True))
    joined = join_lookup(
        with_syllabus, lookup, catalog.columns, "left", spread_by=["problemid"]
    )
    n_unmatched = F.sum(F.when(F.col("is_listed"), 0).otherwise(F.col("count")))
    return joined.groupBy("problemid").agg(
        (n_unmatched / F.sum("count")).alias(output_col)
    )


def audit_paper_tagging(
    exams: DataFrame,
    problems: DataFrame,
    problem_points: DataFrame,
    syllabus_points: DataFrame,
    problem_types: DataFrame,
    question_types: DataFrame,
) -> DataFrame:
    """Report each paper's marks with a missing or unknown point or question type, and its duplicate problem numbers."""
    exam_problems = problems.join(exams.select("examid", "syllabusid"), "examid")
    point_shares = _compute_unmatched_link_shares(
        exam_problems, problem_points, syllabus_points.select(*NODE), "points"
    )
    type_shares = _compute_unmatched_link_shares(
        exam_problems, problem_types, question_types.select("questiontypeid"), "types"
    )
    with_shares = exam_problems.join(point_shares, "problemid", "left").join(
        type_shares, "problemid", "left"
    )

    score = F.col("problemscore")
    metrics = {
        "problem_marks": score,
        "marks_without_point": F.when(F.col("points").isNull(), score),
        "marks_on_unlisted_points": score * F.col("points"),
        "marks_without_type": F.when(F.col("types").isNull(), score),
        "marks_on_unlisted_types": score * F.col("types"),
    }
    problem_totals = with_shares.groupBy("examid", "problemnumber").agg(
        F.count("*").alias("uses"),
        *[F.sum(expr).alias(name) for name, expr in metrics.items()],
    )
    paper_totals = problem_totals.groupBy("examid").agg(
        F.sum("uses").alias("n_problems"),
        F.count_if(F.col("problemnumber").isNotNull() & (F.col("uses") > 1)).alias(
            "n_repeated_numbers"
        ),
        *[snap_to_zero(F.sum(name)).alias(name) for name in metrics],
    )
    audit = exams.select("examid", "examtotalscore").join(
        paper_totals, "examid", "left"
    )
    return audit.fillna(0, ["n_problems", "n_repeated_numbers", *metrics])


def build_mark_change_history(scores: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per mark change, with the old score, the new score and its validity interval."""
    valid_rows = scores.filter(marks.is_valid_line()).select(
        *MARK, *VERSION, "studentscore"
    )
    # Few sittings have duplicate problems. Detect them with a bitmap, which is partially aggregated before the shuffle.
    n_problems = F.expr("bit_count(bit_or(shiftleft(1L, problemnumber & 63)))")
    duplicate_flags = valid_rows.groupBy(
        *SITTING, F.shiftright("problemnumber", 6)
    ).agg((F.count("*") > n_problems).alias("repeats"))
    resubmitted_sittings = scratch.keep(
        duplicate_flags.filter("repeats").select(*SITTING), "resent"
    )
    candidate_rows = join_lookup(
        valid_rows, resubmitted_sittings, SITTING, "left_semi", spread_by=VERSION
    )
    versions = scratch.keep(candidate_rows.distinct(), "versions")

    hot_keys = HotKeys(versions, MARK)
    period = F.col("period")
    with_period = versions.withColumn(
        "period",
        build_balanced_periods(
            versions, [F.unix_micros("uploadedat"), "fileid", "lineno"], hot_keys
        ),
    )
    versioned_score = F.struct(*VERSION, "studentscore")
    with_previous = with_preceding_aggregates(
        with_period,
        MARK,
        VERSION,
        maxima={"before": versioned_score},
        period=period,
        hot=hot_keys,
    )
    changes = with_previous.filter(
        F.col("before.studentscore") != F.col("studentscore")
    )
    if hot_keys.exist:
        changes = scratch.keep(changes, "changes")

    changes = with_preceding_aggregates(
        changes, MARK, VERSION, sums={"n_before": F.lit(1)}, period=period, hot=hot_keys
    )
    next_change_key = F.struct((-F.col("n_before")).alias("nearness"), "uploadedat")
    changes = with_preceding_aggregates(
        changes,
        MARK,
        [F.desc("n_before")],
        maxima={"after": next_change_key},
        period=-period,
        hot=hot_keys,
    )
    return changes.select(
        *MARK,
        (F.col("n_before") + 1).cast("int").alias("change_no"),
        F.col("before.studentscore").alias("old_score"),
        F.col("studentscore").alias("new_score"),
        "fileid",
        "uploadedat",
        F.col("after.uploadedat").alias("valid_until"),
    )
