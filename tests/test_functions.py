"""Tests for shared expressions and helpers, compared with exact Python results on generated input."""

import csv
import io
import math
import statistics
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from markwise.functions import csv_text, numeric, ranking, sequences, skew
from markwise.operators import advice
from tests.support import assert_same_rows, make_df, collect_tuples

few_large_examples = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def evaluate(spark, column_type: str, values: list, expression) -> list:
    df = make_df(spark, f"n int, value {column_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("n", expression(F.col("value"))).collect())
    ]


def test_rounding_and_percentages_match_exact_arithmetic(spark):
    exact = [Fraction(n, 2000) for n in range(-2500, 2500)]
    noisy = [float(value + Fraction(1, 3)) - 1 / 3 for value in exact]
    expected_rounded = [
        math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)), value) / 100
        for value in exact
    ]
    assert (
        evaluate(spark, "double", noisy, lambda value: numeric.round_half_up(value, 2))
        == expected_rounded
    )
    assert evaluate(spark, "double", noisy, numeric.whole_percent) == [
        int(value * 100) for value in exact
    ]


def test_safe_divide_returns_null_for_near_zero_divisor(spark):
    divisors = [0.0, 0.1 + 0.2 - 0.3, None, 4.0]
    assert evaluate(
        spark, "double", divisors, lambda value: numeric.safe_divide(1.0, value)
    ) == [None, None, None, 0.25]


def test_weakness_threshold_applies_to_rounded_difference(spark):
    rates = make_df(
        spark, "rate double, baseline double", [(0.666, 0.7), (0.665, 0.7), (None, 0.7)]
    )
    assert collect_tuples(
        advice.with_weakness_flag(rates), "difference", "is_weak"
    ) == [
        (None, False),
        (0.03, False),
        (0.04, True),
    ]


@few_large_examples
@given(
    st.lists(st.tuples(st.floats(0, 1), st.floats(0, 1), st.floats(0, 20)), min_size=30)
)
def test_study_hours_are_positive_half_hours_bounded_by_class_hours(spark, cases):
    cases = [(0.0, 1.0, 4.0)] + [(min(a, b), max(a, b), hours) for a, b, hours in cases]
    hours = evaluate(
        spark,
        "array<double>",
        cases,
        lambda case: advice.study_hours(case[0], case[1], case[2]),
    )
    assert hours[0] == 4.5
    assert all(
        h % 0.5 == 0 and 0.5 <= h <= case[2] + 0.76 for h, case in zip(hours, cases)
    )


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\\t学 \x00', max_size=6), min_size=2, max_size=6),
        min_size=40,
    )
)
def test_fields_round_trip_through_csv_writer(spark, records):
    records = [*records, ["x", '",' * 20_000]]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert (
        evaluate(spark, "string", buffer.getvalue().split("\n")[:-1], csv_text.fields)
        == records
    )


def test_line_splitting_strips_only_line_endings_and_leading_bom(spark):
    texts = ["\ufeffa\r\n\r\n\ufeffb\nc\r", None]
    assert evaluate(spark, "string", texts, csv_text.lines) == [
        ["a", "", "\ufeffb", "c\r"],
        [""],
    ]


def test_number_parsing_accepts_only_plain_ascii_decimals(spark):
    texts = [
        " 3.0 ",
        "-07",
        "3.5",
        "2147483648",
        "3.",
        ".5",
        "+3",
        "1e2",
        "５",
        "3\n",
        "NaN",
        "",
        None,
    ]
    assert (
        evaluate(spark, "string", texts, csv_text.number)
        == [3, -7, 3.5, 2**31] + [None] * 9
    )
    assert (
        evaluate(spark, "string", texts, csv_text.whole_number) == [3, -7] + [None] * 11
    )


def test_sums_are_exact_and_handle_large_values(spark):
    numbers = [["0.1", "0.2"], [], ["1" + "0" * 30]]
    assert evaluate(spark, "array<string>", numbers, csv_text.exact_sum) == [
        0.3,
        0,
        1e30,
    ]


def test_formatted_decimals_round_trip(spark):
    values = [1e7, 1.25e-5, -3.5, 1e20, 0.0, None]
    assert (
        evaluate(
            spark,
            "double",
            values,
            lambda value: csv_text.number(csv_text.format_plain_decimal(value)),
        )
        == values
    )


@few_large_examples
@given(st.lists(st.tuples(st.sampled_from("abcdefg"), st.integers(0, 6)), min_size=25))
def test_ranks_and_medians_match_python_reference(spark, pairs):
    df = make_df(
        spark,
        "studentid int, key string, total double",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    totals_by_key = {
        key: [total for other, total in pairs if other == key] for key, _ in pairs
    }
    ranks = collect_tuples(
        ranking.with_rank(df, ["key"], "total", "rank"), "studentid", "rank"
    )
    assert [rank for _, rank in ranks] == [
        sum(other >= total for other in totals_by_key[key]) for key, total in pairs
    ]
    medians = dict(
        collect_tuples(ranking.mean_and_median(df, ["key"], "total"), "key", "median")
    )
    assert medians == {
        key: statistics.median(totals) for key, totals in totals_by_key.items()
    }


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(600).selectExpr("id AS studentid", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    lookup = make_df(
        spark,
        "key int, label string",
        [(0, "a"), (0, "b"), (4, "c"), (None, "d"), (999, "e")],
    )
    assert_same_rows(
        skew.join_lookup(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_only_hot_keys_are_salted(as_if_large, skewed):
    shard_counts = (
        skew.HotKeys(skewed, ["key"])
        .deal_out(skewed)
        .groupBy("key", "shard")
        .count()
        .collect()
    )
    assert max(row["count"] for row in shard_counts) < 15
    assert {row.shard for row in shard_counts if row.key} == {0}


def test_keys_beyond_hot_key_limit_are_still_joined(
    spark, as_if_large, skewed, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    facts = skewed.withColumn("key", F.col("studentid") % 10)
    assert skew.join_lookup(facts, spark.range(10).toDF("key"), ["key"]).count() == 600


def test_only_small_dataframes_are_broadcast(spark):
    assert skew.fits_broadcast(spark.range(1000))
    assert not skew.fits_broadcast(spark.range(10**9))


def test_running_aggregates_are_unchanged_when_hot_key_is_split_by_period(
    as_if_large, skewed
):
    aggregates = sequences.with_preceding_aggregates(
        skewed.dropna(),
        ["key"],
        ["studentid"],
        sums={"n_before": F.lit(1)},
        maxima={"previous": F.col("studentid")},
        period=F.floor(F.col("studentid") / 50),
        hot=skew.HotKeys(skewed, ["key"]),
    )
    hot_key_rows = [(n, n // 3, n - 3 if n else None) for n in range(0, 600, 3)]
    unique_key_rows = [(n, 0, None) for n in range(1, 600, 3)]
    assert collect_tuples(aggregates, "studentid", "n_before", "previous") == sorted(
        hot_key_rows + unique_key_rows
    )
