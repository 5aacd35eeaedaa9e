"""Recommend practice problems from earlier exams for the first knowledge point of each study plan.

A popular point has many candidates and many students, so joining them directly would fan out.
Instead, each point gets one shortlist per day, shared by everyone examined on that day. The few
students who have already seen too much of their shortlist are retried with its length doubled each
time, so results are exact and the work per student is bounded by the number of exams they sat.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markwise.functions.skew import HotKeys, join_lookup, prefilter_by_keys
from markwise.keys import NODE, SITTING
from markwise.sources.scratch import Scratch

MAX_CARRIED_EXAMS = 128

_NODE_DAY_KEY = (*NODE, "examdate")


def _select_top_candidates(
    df: DataFrame, keys: tuple[str, ...], count: int
) -> DataFrame:
    """Keep the first `count` rows per key by `candidate`, ranked in `pick`. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("candidate"))
    return df.withColumn("pick", row_number).filter(F.col("pick") <= count)


def _build_candidates(point_weights: DataFrame, exams: DataFrame) -> DataFrame:
    """Return candidate problems per point and day. `candidate` sorts by highest point weight, then most recent date."""
    candidate = F.struct(
        (-F.col("proportion")).alias("dilution"),
        (-F.unix_date("examdate")).alias("age"),
        "problemid",
        F.col("examid").alias("source_examid"),
    )
    joined = point_weights.join(
        exams.dropna(subset=["syllabusid", "examdate"]), "examid"
    )
    return joined.select(*_NODE_DAY_KEY, candidate.alias("candidate"))


def _build_shortlists(candidates: DataFrame, length: int) -> DataFrame:
    """Return the top candidates from all earlier days, for each point and day on which it was tested.

    A point's timeline holds at most `length` candidates per day, regardless of the number of exams.
    """
    daily = (
        _select_top_candidates(candidates, _NODE_DAY_KEY, length)
        .groupBy(*_NODE_DAY_KEY)
        .agg(F.collect_list("candidate").alias("best"))
    )
    timelines = daily.groupBy(*NODE).agg(
        F.sort_array(F.collect_list(F.struct("examdate", "best"))).alias("days")
    )

    def append_shortlist(acc: Column, daily_top: Column) -> Column:
        merged = F.sort_array(F.concat(F.element_at(acc, -1), daily_top))
        return F.concat(acc, F.array(F.slice(merged, 1, length)))

    initial_value = F.array(F.slice(F.get("days.best", 0), 1, 0))
    cumulative = timelines.select(
        *NODE,
        F.col("days.examdate").alias("examdate"),
        F.aggregate("days.best", initial_value, append_shortlist).alias("shortlist"),
    )
    shortlists = cumulative.select(
        *NODE, F.inline(F.arrays_zip("examdate", "shortlist"))
    )
    return shortlists.filter(F.col("examdate").isNotNull() & (F.size("shortlist") > 0))


def _with_sat_exams(requests: DataFrame, sat: DataFrame) -> DataFrame:
    """Add `sat_exams`, the ids of the exams the student sat, or null if there are more than `MAX_CARRIED_EXAMS`."""
    row_number = F.row_number().over(Window.partitionBy("studentid").orderBy("examid"))
    capped = (
        sat.select(*SITTING)
        .withColumn("place", row_number)
        .filter(F.col("place") <= MAX_CARRIED_EXAMS + 1)
    )
    sat_exams = F.when(
        F.count("*") <= MAX_CARRIED_EXAMS, F.collect_set("examid")
    ).alias("sat_exams")
    return requests.join(
        capped.groupBy("studentid").agg(sat_exams), "studentid", "left"
    )


def _new_to_student(offers: DataFrame, sat: DataFrame) -> DataFrame:
    """Keep candidates from exams the student did not sit. Only rows with null `sat_exams` are shuffled."""
    seen_exams = sat.select("studentid", F.col("examid").alias("source_examid"))
    with_source = offers.withColumn("source_examid", F.col("candidate.source_examid"))
    anti_joined = with_source.filter(F.col("sat_exams").isNull()).join(
        seen_exams, ["studentid", "source_examid"], "left_anti"
    )
    return with_source.filter(
        ~F.array_contains("sat_exams", F.col("source_examid"))
    ).unionByName(anti_joined)


def pick_problems(
    plan: DataFrame,
    point_weights: DataFrame,
    exams: DataFrame,
    sat: DataFrame,
    scratch: Scratch,
    n_picks: int = 3,
    shortlist_length: int = 12,
) -> DataFrame:
    """Select the top problems for each plan's first point, from earlier exams that the student did not sit.

    `sat` holds the sittings of all exams that test any knowledge point.
    """
    first_points = plan.filter(F.col("position") == 1).select(*SITTING, *_NODE_DAY_KEY)
    pending = scratch.keep(_with_sat_exams(first_points, sat), "first-points")
    overflow_sittings = prefilter_by_keys(
        sat.select(*SITTING), pending.filter(F.col("sat_exams").isNull()), ["studentid"]
    )
    unseen = F.filter(
        "shortlist",
        lambda candidate: ~F.array_contains("sat_exams", candidate["source_examid"]),
    )
    # Exclusion applies to whole exams, so only the top `n_picks` problems of each exam can ever be selected.
    top_per_exam = _select_top_candidates(
        _build_candidates(point_weights, exams),
        (*NODE, "candidate.source_examid"),
        n_picks,
    )
    candidates = scratch.keep(top_per_exam.drop("pick"), "candidates")
    picks = []
    while not (picks and pending.isEmpty()):
        relevant_candidates = candidates.join(
            pending.select(*NODE).distinct(), list(NODE), "left_semi"
        )
        shortlists = scratch.keep(
            _build_shortlists(relevant_candidates, shortlist_length), "shortlists"
        )
        hot_keys = HotKeys(pending, _NODE_DAY_KEY)
        requests = join_lookup(pending, shortlists, _NODE_DAY_KEY, hot=hot_keys)
        student_candidates = requests.withColumn(
            "last_needed", F.get(unseen, n_picks - 1)
        ).select(
            *SITTING,
            "pointid",
            "sat_exams",
            "last_needed",
            F.explode("shortlist").alias("candidate"),
        )
        eligible = _new_to_student(student_candidates, overflow_sittings).filter(
            "last_needed IS NULL OR candidate <= last_needed"
        )
        selected = scratch.keep(
            _select_top_candidates(
                eligible.select(*SITTING, "pointid", "candidate"), SITTING, n_picks
            ),
            "picks",
        )

        full_shortlists = shortlists.filter(
            F.size("shortlist") == shortlist_length
        ).select(*_NODE_DAY_KEY)
        incomplete = pending.join(
            selected.filter(F.col("pick") == n_picks), list(SITTING), "left_anti"
        )
        pending = scratch.keep(
            join_lookup(
                incomplete, full_shortlists, _NODE_DAY_KEY, "left_semi", hot=hot_keys
            ),
            "unserved",
        )
        picks.append(selected.join(pending, list(SITTING), "left_anti"))
        shortlist_length *= 2
    return reduce(DataFrame.unionByName, picks).select(
        *SITTING,
        "pointid",
        "pick",
        "candidate.problemid",
        "candidate.source_examid",
        (-F.col("candidate.dilution")).alias("proportion"),
    )
