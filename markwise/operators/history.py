"""Student metrics across exams: progress, cumulative mastery, persistent weaknesses and follow-up.

A test is one student's result on one knowledge point of one exam. `hot_students` are skewed student ids
with so many exams that their history must be sharded, such as a placeholder id used by many schools.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markwise.functions.numeric import exceeds, safe_divide, snap_to_zero
from markwise.functions.sequences import with_preceding_aggregates
from markwise.functions.skew import HotKeys, join_lookup, repartition_by_row_count
from markwise.keys import COHORT, EXAM, NODE

STUDENT_POINT_KEY = ("studentid", *NODE)

_EXAM_ORDER_COLUMNS = ("examdate", "examid")
_NEGLIGIBLE_VARIANCE = 1e-9


def _with_history_metrics(
    df: DataFrame, keys: tuple[str, ...], hot_students: HotKeys, **aggregates
) -> DataFrame:
    return with_preceding_aggregates(
        df,
        keys,
        _EXAM_ORDER_COLUMNS,
        period=F.unix_date("examdate"),
        hot=hot_students,
        **aggregates
    )


def compute_progress(rates: DataFrame, hot_students: HotKeys) -> DataFrame:
    """Number each student's exams by date, adding the previous rate, three-exam moving average and running maximum."""
    dated_rates = rates.filter(F.col("examdate").isNotNull()).select(
        "studentid", *_EXAM_ORDER_COLUMNS, "rate"
    )
    with_lag1 = _with_history_metrics(
        dated_rates,
        ("studentid",),
        hot_students,
        sums={"n_before": F.lit(1)},
        maxima={
            "previous": F.struct(*_EXAM_ORDER_COLUMNS, "rate"),
            "best_before": F.col("rate"),
        },
    )
    with_lag2 = _with_history_metrics(
        with_lag1,
        ("studentid",),
        hot_students,
        maxima={"earlier": F.struct("n_before", "previous.rate")},
    )
    rolling_sum = (
        F.col("rate") + F.zeroifnull("previous.rate") + F.zeroifnull("earlier.rate")
    )
    exam_no = F.col("n_before") + 1
    return with_lag2.select(
        "studentid",
        "examid",
        "examdate",
        exam_no.cast("int").alias("exam_no"),
        "rate",
        F.col("previous.rate").alias("previous_rate"),
        F.datediff("examdate", "previous.examdate").alias("days_since"),
        (rolling_sum / F.least(exam_no, F.lit(3))).alias("recent_rate"),
        F.greatest("rate", "best_before").alias("best_rate"),
    )


def compute_cumulative_mastery(point_mastery: DataFrame) -> DataFrame:
    """Aggregate marks per student and knowledge point across all exams, including the rate on the latest test."""
    latest_test = F.max(F.struct(*_EXAM_ORDER_COLUMNS, "pointrate"))
    earned = snap_to_zero(F.sum("studentpointscore"))
    available = F.sum("pointscore")
    return (
        point_mastery.filter(exceeds("pointscore", 0.0))
        .groupBy(*STUDENT_POINT_KEY)
        .agg(
            F.count("*").alias("n_exams"),
            earned.alias("earned"),
            available.alias("available"),
            safe_divide(earned, available).alias("rate"),
            latest_test["examid"].alias("last_examid"),
            latest_test["pointrate"].alias("last_rate"),
        )
    )


def _select_dated_tests(tests: DataFrame) -> DataFrame:
    valid_tests = tests.filter(
        F.col("rate").isNotNull() & F.col("examdate").isNotNull()
    )
    return valid_tests.select(
        *STUDENT_POINT_KEY, *_EXAM_ORDER_COLUMNS, "rate", "difference", "is_weak"
    )


def find_persistent_weaknesses(
    tests: DataFrame, hot_students: HotKeys, min_tests: int = 3
) -> DataFrame:
    """Find streaks of at least `min_tests` consecutive weak results per student and knowledge point."""
    is_weak = F.col("is_weak")
    # Gaps and islands: counting only preceding non-weak tests groups a streak with the test that ends it.
    with_streak_id = _with_history_metrics(
        _select_dated_tests(tests),
        STUDENT_POINT_KEY,
        hot_students,
        sums={"run": (~is_weak).cast("int")},
    )
    weak_test = F.when(is_weak, F.struct(*_EXAM_ORDER_COLUMNS))
    return (
        with_streak_id.groupBy(*STUDENT_POINT_KEY, "run")
        .agg(
            F.min(weak_test)["examid"].alias("first_examid"),
            F.max(weak_test)["examid"].alias("last_examid"),
            F.count_if(is_weak).alias("n_tests"),
            F.avg(F.when(is_weak, F.col("difference"))).alias("mean_difference"),
            F.bool_and(is_weak).alias("ongoing"),
        )
        .filter(F.col("n_tests") >= min_tests)
        .drop("run")
    )


def compute_follow_up_changes(
    tests: DataFrame, hot_students: HotKeys, estimated_rows: int = 0
) -> DataFrame:
    """Compare rates on consecutive tests of each point, grouped by whether it was recommended in between.

    A single shuffle by student, sized for `estimated_rows`, serves both the lag window and the distinct student count.
    """
    test_result = F.struct(*_EXAM_ORDER_COLUMNS, "rate", "is_weak")
    dated_tests = _select_dated_tests(tests)
    is_hot = hot_students.n_shards > 1
    history_window = Window.partitionBy(*STUDENT_POINT_KEY).orderBy(
        *_EXAM_ORDER_COLUMNS
    )
    test_pairs = repartition_by_row_count(
        dated_tests.filter(~is_hot), ["studentid"], estimated_rows
    ).withColumn("before", F.lag(test_result).over(history_window))
    if hot_students.exist:
        test_pairs = test_pairs.unionByName(
            _with_history_metrics(
                dated_tests.filter(is_hot),
                STUDENT_POINT_KEY,
                hot_students,
                maxima={"before": test_result},
            )
        )
    return (
        test_pairs.filter(F.col("before").isNotNull())
        .groupBy(*NODE, F.col("before.is_weak").alias("advised"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("studentid").alias("n_students"),
            F.count_if(exceeds("rate", "before.rate")).alias("n_improved"),
            snap_to_zero(F.avg("before.rate")).alias("rate_before"),
            snap_to_zero(F.avg("rate")).alias("rate_after"),
        )
    )


def with_prior_mean(rates: DataFrame, hot_students: HotKeys) -> DataFrame:
    """Add `prior`, the student's mean overall rate on earlier dates, dropping rows with no date or no earlier rate."""
    dated_rates = rates.filter(F.col("examdate").isNotNull()).select(
        *COHORT, "studentid", "examdate", "rate"
    )
    daily_totals = dated_rates.groupBy("studentid", "examdate").agg(
        F.sum("rate").alias("total"), F.count("*").alias("n")
    )
    sum_exprs = {"total_before": F.col("total"), "n_before": F.col("n")}
    running_totals = with_preceding_aggregates(
        daily_totals,
        ["studentid"],
        ["examdate"],
        sums=sum_exprs,
        period=F.unix_date("examdate"),
        hot=hot_students,
    )
    prior_means = running_totals.filter("n_before > 0").selectExpr(
        "studentid", "examdate", "total_before / n_before AS prior"
    )
    return join_lookup(
        dated_rates,
        prior_means,
        ["studentid", "examdate"],
        spread_by=EXAM,
        hot=hot_students,
    )


def value_added(rates_with_prior: DataFrame) -> DataFrame:
    """Compute each class's mean residual from a per-exam OLS regression of rate on prior, for multi-class exams."""
    variance = F.var_pop("prior")
    cohort = F.struct(*COHORT)
    slope = F.when(
        variance >= _NEGLIGIBLE_VARIANCE, F.covar_pop("prior", "rate") / variance
    ).otherwise(0.0)
    regressions = rates_with_prior.groupBy("examid").agg(
        slope.alias("slope"),
        (F.avg("rate") - slope * F.avg("prior")).alias("intercept"),
        (F.min(cohort) != F.max(cohort)).alias("is_shared"),
    )
    class_stats = rates_with_prior.groupBy(*COHORT).agg(
        F.count("*").alias("n_students"),
        F.avg("prior").alias("mean_prior"),
        F.avg("rate").alias("mean_rate"),
    )
    expected_rate = F.col("intercept") + F.col("slope") * F.col("mean_prior")
    return class_stats.join(regressions.filter("is_shared"), "examid").select(
        *class_stats.columns,
        expected_rate.alias("expected_rate"),
        snap_to_zero(F.col("mean_rate") - expected_rate).alias("value_added")
    )
