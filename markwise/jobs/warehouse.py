"""Build and manage the warehouse: the analysis tables for all exams and classes, as Parquet under one directory."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwise.plans.analysis import Analysis
from markwise.session import run_concurrently
from markwise.settings import DEFAULTS, Settings
from markwise.sources import catalog, files
from markwise.sources.inputs import Inputs, table_path
from markwise.sources.scratch import Scratch
from markwise.sources.tables import overwrite_table

log = logging.getLogger(__name__)

INPUT_TABLES = (
    "scores",
    "score_bands",
    "exams",
    "students",
    "problems",
    "problem_points",
    "problem_types",
    "syllabus_points",
    "syllabus_topics",
    "question_types",
)

WORKING_TABLES = (
    "current_marks",
    "exam_context",
    "class_roster",
    "target_scores",
    "student_problem_rates",
    "problem_difficulty",
    "difficulty_profile",
    "point_weights",
    "point_values",
    "student_point_mastery",
    "topic_values",
    "student_topic_mastery",
    "class_topic_mastery",
    "type_weights",
    "type_values",
    "student_type_mastery",
    "point_band_baselines",
    "point_gaps",
    "point_study_plan",
    "type_band_baselines",
    "type_study_plan",
    "entrance_score_forecast",
    "entrance_score_ceiling",
)

# Intermediate stages that multiple working tables depend on.
_SHARED_STAGES = (
    "sittings",
    "exam_problems",
    "weighted_points",
    "weighted_types",
    "point_worth",
    "type_worth",
    "topic_worth",
    "problem_difficulty",
    "point_advice",
    "predictions",
)

_BUILD_MANIFEST = "_build.json"


def _fingerprint_inputs(spark: SparkSession, folder: str, settings: Settings) -> str:
    """Hash the settings together with the path, size and modification time of every input file."""
    paths = [table_path(folder, name) for name in INPUT_TABLES]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(f"{digest} {settings}".encode()).hexdigest()


def _start_or_resume_build(
    spark: SparkSession, warehouse: str, fingerprint: str | None
) -> str:
    """Return the build id, resuming an interrupted build with the same fingerprint or starting a new one."""
    manifest_path = f"{warehouse}/{_BUILD_MANIFEST}"
    previous_manifest = files.read_json(spark, manifest_path)
    if fingerprint and previous_manifest.get("fingerprint") == fingerprint:
        return previous_manifest["build"]
    build_id = uuid4().hex
    files.write_json(
        spark, manifest_path, {"build": build_id, "fingerprint": fingerprint}
    )
    return build_id


def build_warehouse(
    spark: SparkSession,
    source: Inputs | str,
    warehouse: str,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Rebuild all analysis tables in the warehouse and return the stored tables.

    The job fails before writing if an input column is missing. After an interruption, the next run
    skips completed tables, provided that `source` is a directory whose files have not changed.
    Otherwise, all tables are rebuilt.
    """
    inputs = Inputs.of(spark, source)
    inputs.require(*INPUT_TABLES)
    fingerprint = (
        _fingerprint_inputs(spark, source, settings)
        if isinstance(source, str)
        else None
    )
    completion_marker = {"build": _start_or_resume_build(spark, warehouse, fingerprint)}

    with Scratch(spark) as scratch:
        analysis = Analysis(
            inputs, settings=settings, store=_SHARED_STAGES, scratch=scratch
        )

        def build_table(name: str) -> DataFrame:
            marker_path = f"{warehouse}/{name}/{_BUILD_MANIFEST}"
            if files.read_json(spark, marker_path) == completion_marker:
                return spark.read.parquet(f"{warehouse}/{name}")
            df = overwrite_table(getattr(analysis, name), warehouse, name)
            files.write_json(spark, marker_path, completion_marker)
            log.info("Built %s", name)
            return df

        # The last tables have the longest dependency chains, so start them first.
        build_order = WORKING_TABLES[::-1]
        tables = dict(
            zip(build_order, run_concurrently(spark, build_table, build_order))
        )
    files.write_json(spark, f"{warehouse}/{_BUILD_MANIFEST}", {})
    return {name: tables[name] for name in WORKING_TABLES}


def count_rows_per_exam(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows per table and exam."""
    labelled_dfs = [
        df.select(F.lit(name).alias("tablename"), "examid")
        for name, df in tables.items()
    ]
    return (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy("tablename", "examid")
        .agg(F.count("*").alias("n_rows"))
    )


def register_warehouse(
    spark: SparkSession,
    source: Inputs | str,
    warehouse: str,
    database: str,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Rebuild the warehouse and register its tables in `database`. Other tables in the database are unaffected."""
    tables = build_warehouse(spark, source, warehouse, settings)
    return {
        name: catalog.register(df, database, name, warehouse)
        for name, df in tables.items()
    }


def build_data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its data type, comment, row count and null count."""

    def profile_table(name: str) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(field.name).alias("columnname"),
                F.lit(field.dataType.simpleString()).alias("datatype"),
                F.lit(field.metadata["comment"]).alias("description"),
                F.count("*").alias("n_rows"),
                F.count_if(F.col(field.name).isNull()).alias("n_nulls"),
            )
            for field in tables[name].schema
        ]
        stats_df = tables[name].agg(F.array(*column_stats).alias("entries"))
        return stats_df.select(F.lit(name).alias("tablename"), F.inline("entries"))

    return reduce(DataFrame.union, map(profile_table, tables))


@dataclass(frozen=True)
class TeardownResult:
    """Working tables dropped by a teardown, and those skipped because another run created them."""

    dropped: tuple[str, ...]
    left: tuple[str, ...]


def drop_working_tables(
    spark: SparkSession,
    warehouse: str,
    names: Sequence[str] = WORKING_TABLES,
    database: str | None = None,
) -> TeardownResult:
    """Unregister the working tables from `database` and delete the data of those written by this run.

    Missing tables are ignored. Inputs, serving tables and data written by earlier runs are never
    deleted, so a mistyped path cannot cause data loss. Skipped directories are reported so that
    their owner can remove them.
    """
    for name in WORKING_TABLES:
        if (
            database
            and name in names
            and catalog.unregister(spark, database, name, warehouse)
        ):
            log.info("Withdrew %s.%s", database, name)
    existing_names = set(files.list_child_names(spark, warehouse))
    candidates = [
        name for name in WORKING_TABLES if name in names and name in existing_names
    ]
    dropped = tuple(
        name
        for name in candidates
        if files.remove_owned_folder(spark, f"{warehouse}/{name}")
    )
    skipped = tuple(name for name in candidates if name not in dropped)
    if skipped:
        log.warning(
            "Left in %s, as another run wrote them: %s", warehouse, ", ".join(skipped)
        )
    return TeardownResult(dropped, skipped)
