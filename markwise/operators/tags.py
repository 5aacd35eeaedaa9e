"""Available marks and student mastery per knowledge point, question type and topic.

All three are tags on problems, and a problem's marks are split evenly across its tags, so they
share the same calculations and differ only in their column names and catalog tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markwise.functions.numeric import safe_divide, snap_to_zero
from markwise.functions.skew import join_lookup
from markwise.keys import EXAM, NODE
from markwise.operators import pages
from markwise.settings import DEFAULTS, Settings


@dataclass(frozen=True)
class TagColumns:
    """Column names for one kind of tag: ID, name, available marks, earned marks and score rate."""

    id: str
    name: str
    score: str
    earned: str
    rate: str


POINT = TagColumns(
    "pointid", "pointname", "pointscore", "studentpointscore", "pointrate"
)
TOPIC = TagColumns("topid", "topicname", "topicscore", "studenttopicscore", "topicrate")
TYPE = TagColumns(
    "questiontypeid",
    "questiontypename",
    "questiontypescore",
    "studentquestiontypescore",
    "questiontyperate",
)


def join_problem_links(
    links: DataFrame, problems: DataFrame, tag_cols: TagColumns
) -> DataFrame:
    """Join problems to their non-null tag links, keeping duplicate links."""
    return links.filter(F.col(tag_cols.id).isNotNull()).join(problems, "problemid")


def weights(links: DataFrame, problems: DataFrame, tag_cols: TagColumns) -> DataFrame:
    """Compute each tag's `proportion` of each problem. For example, links to A, A and B give 2/3 and 1/3."""
    link_counts = join_problem_links(
        links.groupBy("problemid", tag_cols.id).count(), problems, tag_cols
    )
    proportion = F.col("count") / F.sum("count").over(
        Window.partitionBy("examid", "problemid")
    )
    # An exam has few distinct links, and all downstream per-exam steps reuse this partitioning.
    return (
        link_counts.repartition("examid")
        .withColumn("proportion", proportion)
        .drop("count")
    )


def worth(
    tag_weights: DataFrame, group_keys: Sequence[str], score_col: str
) -> DataFrame:
    """Sum each group's available marks into `score_col` and collect its weights by problem number into `shares`."""
    by_problem_number = tag_weights.groupBy(*group_keys, "problemnumber").agg(
        F.sum("proportion").alias("proportion"),
        F.sum(F.col("problemscore") * F.col("proportion")).alias(score_col),
    )
    return by_problem_number.groupBy(*group_keys).agg(
        snap_to_zero(F.sum(score_col)).alias(score_col),
        F.sort_array(F.collect_list(F.struct("problemnumber", "proportion"))).alias(
            "shares"
        ),
    )


def _frequency_weight(settings: Settings) -> Column:
    weight = F.col("frequency")
    for code, replacement in settings.frequency_weights:
        weight = F.when(F.col("frequency") == code, replacement).otherwise(weight)
    return weight


def with_point_catalog(
    df: DataFrame,
    exams: DataFrame,
    syllabus_points: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Enrich rows with knowledge point attributes from the exam's syllabus, dropping unmatched points."""
    catalog = syllabus_points.withColumn("frequency", _frequency_weight(settings))
    with_exam = df.join(exams.select("examid", "syllabusid", "examdate"), "examid")
    return join_lookup(with_exam, catalog, NODE, spread_by=EXAM)


def with_type_catalog(
    df: DataFrame, question_types: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich rows with question type attributes, dropping unmatched types."""
    catalog = question_types.withColumn("frequency", _frequency_weight(settings))
    return join_lookup(df, catalog, [TYPE.id], spread_by=EXAM)


def roll_up_weights(
    point_weights: DataFrame, exams: DataFrame, syllabus_points: DataFrame, to: str
) -> DataFrame:
    """Roll up the available marks and weights of syllabus points to the nodes referenced by column `to`."""
    matched_points = with_point_catalog(point_weights, exams, syllabus_points)
    node_totals = worth(
        matched_points.withColumn("pointid", F.col(to)),
        ["examid", "examdate", *NODE],
        POINT.score,
    )
    return join_lookup(node_totals, syllabus_points, NODE, spread_by=EXAM)


def topic_worth(
    point_weights: DataFrame, exams: DataFrame, syllabus_points: DataFrame
) -> DataFrame:
    """Compute available marks and weights per exam and top-level topic, using each point's declared topic."""
    return roll_up_weights(point_weights, exams, syllabus_points, to="topid").select(
        "examid",
        "examdate",
        F.col(POINT.id).alias(TOPIC.id),
        F.col(POINT.name).alias(TOPIC.name),
        F.col(POINT.score).alias(TOPIC.score),
        "shares",
    )


def compute_mastery(
    scored_pages: DataFrame, tag_cols: TagColumns, *array_cols: str
) -> DataFrame:
    """Compute earned marks and score rate per exam, student and tag with at least one answered problem.

    Unanswered problems still count toward available marks. Any extra `array_cols` are exploded with the page items.
    """
    answered = pages.explode_items(scored_pages, "earned", *array_cols).filter(
        F.col("earned").isNotNull()
    )
    return answered.withColumn(
        tag_cols.rate, safe_divide("earned", tag_cols.score)
    ).withColumnRenamed("earned", tag_cols.earned)


def compute_group_topic_mastery(
    scored_points: DataFrame,
    point_pages: DataFrame,
    topics: DataFrame,
    group_keys: Sequence[str],
) -> DataFrame:
    """Sum mean knowledge point scores per group and topic, and divide by the topic's available marks for the rate.

    Each point is averaged over the students who answered it.
    """
    page_means = scored_points.groupBy(*group_keys, "page").agg(
        pages.aggregate_per_slot("avg", "earned").alias("mean")
    )
    point_means = pages.explode_items(
        pages.with_items(page_means, point_pages, None, spread_by=group_keys), "mean"
    )
    topic_totals = (
        point_means.filter(F.col("mean").isNotNull())
        .groupBy(*group_keys, TOPIC.id)
        .agg(snap_to_zero(F.sum("mean")).alias("meanscore"))
    )
    return topic_totals.join(topics, ["examid", TOPIC.id]).select(
        *group_keys,
        TOPIC.id,
        TOPIC.name,
        "meanscore",
        TOPIC.score,
        safe_divide("meanscore", TOPIC.score).alias(TOPIC.rate)
    )
