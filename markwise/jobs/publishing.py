"""Publish report feeds to serving tables, one table per feed under a common directory."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwise.functions.skew import (
    join_lookup,
    prefilter_by_keys,
    repartition_by_row_count,
)
from markwise.jobs.updates import changed_since
from markwise.keys import EXAM
from markwise.operators import feeds, problems
from markwise.plans.analysis import Analysis
from markwise.session import run_concurrently
from markwise.settings import DEFAULTS, Settings
from markwise.sources.incremental import IncrementalTable
from markwise.sources.inputs import Inputs
from markwise.sources.scratch import Scratch

REPORT_FEEDS = (
    "feed_point_plan",
    "feed_type_plan",
    "feed_student_summary",
    "feed_tested_topics",
    "feed_class_spread",
    "feed_exam_problem_rates",
    "feed_class_problem_rates",
    "feed_topic_rates",
    "feed_student_problem_rates",
    "feed_student_point_rates",
    "feed_student_type_rates",
    "feed_knowledge_map",
)

# These feeds are exploded from rows already clustered by exam, and are too large to shuffle again.
_UNPACKED_BY_EXAM = (
    "feed_point_plan",
    "feed_type_plan",
    "feed_student_problem_rates",
    "feed_student_point_rates",
    "feed_student_type_rates",
    "feed_knowledge_map",
    "feed_knowledge_map_parents",
)

_SHARED_STAGES = ("sittings", "weighted_points", "point_advice")
_NEGLIGIBLE_CHANGE = 1e-6


def build_feed(analysis: Analysis, name: str, run_time: datetime) -> DataFrame:
    """Build the DataFrame for the named feed, which must be listed in `feeds.FEED_KEYS`."""

    def compute_difficulty_by(*keys: str) -> DataFrame:
        return problems.compute_difficulty(
            analysis.student_problem_rates, keys, analysis.settings
        )

    builders: dict[str, Callable[[], DataFrame]] = {
        "feed_point_plan": lambda: feeds.build_point_plan_feed(analysis.point_advice),
        "feed_type_plan": lambda: feeds.build_type_plan_feed(
            analysis.type_advice, run_time
        ),
        "feed_student_summary": lambda: feeds.build_student_summary_feed(
            analysis.class_roster
        ),
        "feed_tested_topics": lambda: feeds.tested_topics(
            analysis.class_roster, analysis.point_values
        ),
        "feed_class_spread": lambda: feeds.build_class_spread_feed(
            analysis.class_roster
        ),
        "feed_school_scores": lambda: feeds.build_school_scores_feed(
            analysis.class_roster
        ),
        "feed_exam_problem_rates": lambda: feeds.build_exam_problem_rates_feed(
            compute_difficulty_by("examid")
        ),
        "feed_class_problem_rates": lambda: feeds.build_class_problem_rates_feed(
            compute_difficulty_by("classesid")
        ),
        "feed_topic_rates": lambda: feeds.build_topic_rates_feed(
            analysis.topic_mastery_by(EXAM)
        ),
        "feed_student_problem_rates": lambda: feeds.student_problem_rates(
            analysis.student_problem_rates
        ),
        "feed_student_point_rates": lambda: feeds.build_student_point_rates_feed(
            analysis.student_point_mastery
        ),
        "feed_student_type_rates": lambda: feeds.build_student_type_rates_feed(
            analysis.student_type_mastery
        ),
        "feed_knowledge_map": lambda: feeds.build_knowledge_map_feed(
            analysis.point_advice
        ),
        "feed_knowledge_map_parents": lambda: feeds.build_knowledge_map_parents_feed(
            *analysis.together("point_advice", "sittings", "parent_pages")
        ),
    }
    return builders[name]()


def publish_feed(
    analysis: Analysis,
    name: str,
    serving: str,
    run_time: datetime,
    revise: bool = False,
) -> DataFrame:
    """Append a feed's new rows to its serving table and return the table.

    Rows with an existing key are left unchanged, so rerunning or resuming the job is idempotent.
    With `revise`, the rows of the analysed exams are replaced instead, which propagates corrected
    marks. Other exams are unaffected in both modes.
    """
    feed_df = build_feed(analysis, name, run_time)
    group_keys_df = (
        analysis.exam_ids
        if "examid" in feed_df.columns
        else analysis.exam_problems.select("problemid")
    )
    table = IncrementalTable.open_or_create(
        analysis.spark,
        f"{serving}/{name}",
        feed_df.schema,
        key=["id"],
        group=group_keys_df.columns,
    )
    write = table.replace if revise else table.append_new
    write(feed_df, group_keys_df, in_order=name in _UNPACKED_BY_EXAM)
    return table.read()


def publish_report_feeds(
    spark: SparkSession,
    source: Inputs | str,
    serving: str,
    run_time: datetime,
    names: Sequence[str] = REPORT_FEEDS,
    revise: bool = False,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Idempotently publish the report feeds to their serving tables from one shared analysis."""
    with Scratch(spark) as scratch:
        analysis = Analysis(
            Inputs.of(spark, source),
            settings=settings,
            store=_SHARED_STAGES,
            scratch=scratch,
        )
        tables = run_concurrently(
            spark,
            lambda name: publish_feed(analysis, name, serving, run_time, revise),
            names,
        )
    return dict(zip(names, tables))


def revise_report_feeds(
    spark: SparkSession,
    source: Inputs | str,
    serving: str,
    since: datetime,
    run_time: datetime,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Replace the rows in every report feed for exams that received input records at or after `since`.

    Other exams are neither analysed nor rewritten. The operation is idempotent.
    """
    with Scratch(spark) as scratch:
        _, changed_inputs = changed_since(Inputs.of(spark, source), since, scratch)
        return publish_report_feeds(
            spark, changed_inputs, serving, run_time, revise=True, settings=settings
        )


def _normalize_for_diff(
    tables: dict[str, DataFrame], exam_problems_df: DataFrame, side: str
) -> DataFrame:
    """Union all feeds into one schema: `feed`, `examid`, `id`, a struct of `texts` and `numbers`, and a row `hash`."""
    normalized_dfs = []
    for name, df in tables.items():
        value_dtypes = df.drop("id", "created_at", *feeds.FEED_KEYS[name]).dtypes
        string_values = F.array(
            *[column for column, dtype in value_dtypes if dtype == "string"]
        ).cast("array<string>")
        numeric_values = F.array(
            *[column for column, dtype in value_dtypes if dtype != "string"]
        ).cast("array<double>")
        if "examid" not in df.columns:
            df = join_lookup(
                df,
                exam_problems_df.select("problemid", "examid"),
                ["problemid"],
                spread_by=["id"],
            )
        value_struct = F.struct(
            string_values.alias("texts"), numeric_values.alias("numbers")
        )
        row_hash = F.xxhash64(
            "id",
            *[
                expr
                for column, _ in value_dtypes
                for expr in (F.isnull(column), column)
            ],
        )
        diff_cols = value_struct.alias(side), row_hash.alias("hash")
        normalized_dfs.append(
            df.select(F.lit(name).alias("feed"), "examid", "id", *diff_cols)
        )
    return reduce(DataFrame.union, normalized_dfs)


def diff_feeds(
    before: dict[str, DataFrame],
    after: dict[str, DataFrame],
    exam_problems_df: DataFrame,
) -> DataFrame:
    """Count rows before and after a revision, plus added, removed and changed rows, per feed and exam.

    The row-level join only covers exams that have rows on both sides and whose counts or checksums differ.
    """
    old_df, new_df, keys = (
        _normalize_for_diff(before, exam_problems_df, "old"),
        _normalize_for_diff(after, exam_problems_df, "new"),
        ["feed", "examid"],
    )
    hashes_df = old_df.select(*keys, "hash", F.lit(True).alias("is_old")).union(
        new_df.select(*keys, "hash", F.lit(False))
    )
    agg_exprs = (
        "count_if(is_old) AS n_before",
        "count_if(NOT is_old) AS n_after",
        "bit_xor(hash) AS checksum",
    )
    exam_stats_df = Scratch(exam_problems_df.sparkSession).keep(
        hashes_df.groupBy(*keys).agg(*map(F.expr, agg_exprs)), "feed-exams"
    )
    changed_exams_df = exam_stats_df.filter(
        "n_before > 0 AND n_after > 0 AND (n_before != n_after OR checksum != 0)"
    )
    numeric_change_flags = F.zip_with(
        "old.numbers",
        "new.numbers",
        lambda a, b: F.coalesce(F.abs(a - b) > _NEGLIGIBLE_CHANGE, ~a.eqNullSafe(b)),
    )
    is_changed = (F.col("old.texts") != F.col("new.texts")) | F.array_contains(
        numeric_change_flags, True
    )
    n_rows = changed_exams_df.agg(
        F.expr("zeroifnull(sum(n_before + n_after))")
    ).first()[0]
    old_df, new_df = (
        repartition_by_row_count(
            prefilter_by_keys(df, changed_exams_df, keys), [*keys, "id"], n_rows
        )
        for df in (old_df, new_df)
    )
    diff_counts_df = (
        old_df.join(new_df, [*keys, "id"], "full")
        .groupBy(*keys)
        .agg(
            F.count_if(F.col("old").isNull()).alias("n_added"),
            F.count_if(F.col("new").isNull()).alias("n_removed"),
            F.count_if(is_changed).alias("n_changed"),
        )
    )
    return exam_stats_df.join(diff_counts_df, keys, "left").selectExpr(
        *keys,
        "n_before",
        "n_after",
        "coalesce(n_added, greatest(n_after - n_before, 0)) AS n_added",
        "coalesce(n_removed, greatest(n_before - n_after, 0)) AS n_removed",
        "zeroifnull(n_changed) AS n_changed",
    )


def count_feed_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count and distinct id count of each serving table. The two should be equal.

    Duplicate ids have equal hashes, so the compact hashes are shuffled and only ids with a repeated hash are compared.
    """
    ids_df = reduce(
        DataFrame.union,
        [df.select(F.lit(name).alias("feed"), "id") for name, df in tables.items()],
    )
    hashed_df = ids_df.withColumn("hash", F.xxhash64("feed", "id"))
    duplicate_hashes_df = (
        repartition_by_row_count(hashed_df.select("hash"), ["hash"], ids_df.count())
        .groupBy("hash")
        .count()
        .filter("count > 1")
    )
    n_duplicates = (F.count("id") - F.count_distinct("id")).alias("n_copies")
    duplicate_counts_df = (
        prefilter_by_keys(hashed_df, duplicate_hashes_df, ["hash"])
        .groupBy("feed")
        .agg(n_duplicates)
    )
    # Add a null-id placeholder row per feed so that empty feeds still appear in the result.
    placeholders_df = ids_df.sparkSession.range(1).select(
        F.explode(F.lit(list(tables))), F.lit(None).cast("string")
    )
    row_counts_df = (
        ids_df.union(placeholders_df).groupBy("feed").agg(F.count("id").alias("n_rows"))
    )
    return row_counts_df.join(duplicate_counts_df, "feed", "left").selectExpr(
        "feed", "n_rows", "n_rows - zeroifnull(n_copies) AS n_ids"
    )


def upsert_tested_topics(
    spark: SparkSession,
    source: Inputs | str,
    location: str,
    first_publication: bool = False,
) -> DataFrame:
    """Upsert each exam's tested topics and return the updated table.

    `is_new` flags records that were not part of the first publication.
    """
    analysis = Analysis(Inputs.of(spark, source), store=["exam_ids"])
    updates_df = feeds.tested_topics(analysis.class_roster, analysis.point_values)

    def add_is_new_flag(existing_df: DataFrame) -> DataFrame:
        flagged_df = updates_df.join(existing_df.select("id", "is_new"), "id", "left")
        return flagged_df.fillna(not first_publication, ["is_new"])

    schema = updates_df.withColumn("is_new", F.lit(False)).schema
    table = IncrementalTable.open_or_create(
        spark, location, schema, key=["id"], group=EXAM
    )
    table.revise(analysis.exam_ids, add_is_new_flag)
    return table.read()
