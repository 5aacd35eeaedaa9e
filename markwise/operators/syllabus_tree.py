"""Traversal, validation and rollups of the syllabus tree, at any depth and with cycle detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markwise.functions.numeric import safe_divide, snap_to_zero
from markwise.functions.skew import join_lookup, repartition_by_row_count
from markwise.keys import NODE
from markwise.sources.scratch import Scratch

ROOT, ORPHAN, CYCLE = "root", "orphan", "cycle"


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Run one pointer-doubling step, extending each unfinished path with the path of its `next` node."""
    next_paths = paths.select(
        "syllabusid",
        F.col("pointid").alias("next"),
        F.struct("path", "next", "ending").alias("onward"),
    )
    path = F.coalesce(F.array_union("path", "onward.path"), "path")
    end_state = F.coalesce(
        F.when(F.col("onward").isNull(), ORPHAN),
        "onward.ending",
        F.when(F.array_contains(path, F.col("onward.next")), CYCLE),
    )
    is_unfinished = F.col("ending").isNull()
    extended = (
        paths.filter(is_unfinished)
        .join(next_paths, ["syllabusid", "next"], "left")
        .select(*NODE, path.alias("path"), "onward.next", end_state.alias("ending"))
    )
    return paths.filter(~is_unfinished).unionByName(extended)


def ancestor_paths(syllabus_points: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each node's ancestor `path`, starting at the node itself and containing no duplicates.

    `ending` records whether the path terminates at a root, at a missing parent or in a cycle.
    A tree of depth d takes about log2(d) joins.
    """
    end_state = F.when(F.col("parentid").isNull(), ROOT).alias("ending")
    paths = syllabus_points.select(
        *NODE,
        F.array("pointid").alias("path"),
        F.col("parentid").alias("next"),
        end_state
    )
    while True:
        paths, metrics = scratch.keep_and_measure(
            _extend_paths(paths), unfinished=F.count_if(F.col("ending").isNull())
        )
        if not metrics["unfinished"]:
            return paths.drop("next")


def audit_tree(syllabus_points: DataFrame, paths: DataFrame) -> DataFrame:
    """Resolve each node's root and depth, and check that its declared topic matches that root."""
    has_root = F.col("ending") == ROOT
    nodes = paths.join(syllabus_points, list(NODE)).withColumns(
        {
            "rootid": F.when(has_root, F.element_at("path", -1)),
            "depth": F.when(has_root, F.size("path") - 1),
        }
    )
    topic_matches_root = (F.col("topid") == F.col("rootid")) | (
        (F.col("depth") == 0) & F.col("topid").isNull()
    )
    status = (
        F.when(~has_root, F.col("ending"))
        .when(topic_matches_root, "ok")
        .otherwise("wrong_topic")
    )
    return nodes.select(*NODE, "rootid", "depth", status.alias("status"))


def roll_up_mastery(mastery: DataFrame, paths: DataFrame, n_rows: int = 0) -> DataFrame:
    """Sum each student's cumulative marks over every node and its descendants. `n_rows` sizes the partitions."""
    # There is at most one row per student and node here, so repartitioning before the explode avoids a larger shuffle.
    joined = join_lookup(
        repartition_by_row_count(mastery, ["studentid"], n_rows),
        paths.select(*NODE, "path"),
        NODE,
    )
    exploded = joined.select(
        "studentid",
        "syllabusid",
        F.explode("path").alias("pointid"),
        "earned",
        "available",
    )
    node_totals = exploded.groupBy("studentid", *NODE).agg(
        F.count("*").alias("n_points"),
        snap_to_zero(F.sum("earned")).alias("earned"),
        F.sum("available").alias("available"),
    )
    return node_totals.withColumn("rate", safe_divide("earned", "available"))
