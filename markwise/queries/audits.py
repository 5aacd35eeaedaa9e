"""Data quality audits for marks, exam papers and syllabuses."""

from pyspark.sql import DataFrame, SparkSession

from markwise.keys import EXAM, SITTING
from markwise.operators import audits, item_analysis, marks, standings, syllabus_tree
from markwise.plans.analysis import Analysis
from markwise.sources.inputs import Inputs, read_table
from markwise.sources.scratch import Scratch


def mark_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid or superseded rows and unknown or out-of-range marks per exam."""
    analysis = Analysis.load(spark, folder, store=["sitting_parts"])
    master_tables = {
        name: analysis.inputs[name] for name in ("exams", "problems", "students")
    }
    return audits.audit_mark_quality(
        analysis.inputs["scores"], analysis.sitting_parts, **master_tables
    )


def total_rank_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find students whose reported total or class rank does not match their current marks."""
    analysis = Analysis.load(spark, folder, store=["sitting_parts"])
    return audits.find_total_rank_mismatches(
        analysis.sitting_parts, analysis.inputs["students"]
    )


def resolve_student_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Match IDs with missing leading zeros or extra spaces to registered students."""
    analysis = Analysis.load(spark, folder)
    return audits.resolve_student_ids(
        analysis.sitting_parts, analysis.inputs["students"], analysis.scratch
    )


def missing_students(spark: SparkSession, folder: str) -> DataFrame:
    """Find students who have no marks for an exam that their class took."""
    sitting_keys = marks.roster(read_table(spark, folder, "scores")).select(*SITTING)
    return standings.find_missing_students(
        Scratch(spark).keep(sitting_keys), read_table(spark, folder, "students")
    )


def mark_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the marks changed by a later line or file, with the validity period of each new value."""
    return audits.build_mark_change_history(
        read_table(spark, folder, "scores"), Scratch(spark)
    )


def paper_tagging_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each paper for marks with no knowledge point or question type, and for duplicate problem numbers."""
    table_names = (
        "exams",
        "problems",
        "problem_points",
        "syllabus_points",
        "problem_types",
        "question_types",
    )
    inputs = Inputs.from_folder(spark, folder)
    inputs.require(*table_names)
    return audits.audit_paper_tagging(**{name: inputs[name] for name in table_names})


def problem_discrimination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well each problem discriminates between strong and weak students."""
    analysis = Analysis.load(spark, folder, EXAM)
    return item_analysis.compute_discrimination(
        analysis.sittings, analysis.inputs["problems"]
    )


def exam_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the internal consistency reliability of each exam."""
    analysis = Analysis.load(spark, folder, EXAM)
    return item_analysis.compute_reliability(
        analysis.sittings, analysis.inputs["problems"]
    )


def syllabus_tree_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each syllabus node's root and depth, and flag topic mismatches, orphans and cycles."""
    nodes = read_table(spark, folder, "syllabus_points")
    return syllabus_tree.audit_tree(
        nodes, syllabus_tree.ancestor_paths(nodes, Scratch(spark))
    )
