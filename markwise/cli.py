"""Command-line interface. Run with `python -m markwise <job> ...` or through `spark-submit`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from markwise import queries, session
from markwise.jobs import inbox, intake, publishing, updates, warehouse
from markwise.sources.incremental import IncrementalTable
from markwise.sources.inputs import Inputs
from markwise.sources.tables import overwrite_table
from markwise.streaming.marks import (
    ClassStatistics,
    CurrentMarks,
    ProblemDifficulty,
    StudyPlans,
)
from markwise.streaming.monitor import UploadMonitor
from markwise.streaming.sheets import SheetConversion
from markwise.streaming.sources import read_file_stream

STREAMING_JOBS = {
    "sheet-conversion": SheetConversion,
    "current-marks": CurrentMarks,
    "problem-difficulty": ProblemDifficulty,
    "class-statistics": ClassStatistics,
    "study-plans": StudyPlans,
    "upload-monitor": UploadMonitor,
}

_LOCATIONS = {
    "inbox": "folder of uploaded CSV files, or one that holds upload_files.parquet",
    "source": "folder of the input tables, each as NAME.parquet",
    "masters": "folder of the master tables, each as NAME.parquet",
    "band_file": "headerless CSV file of anchor, lowest total and highest total",
    "arrivals": "folder in which Parquet files of new rows appear",
    "output": "folder to write the job's tables into",
    "warehouse": "folder of the working tables",
    "database": "database of the session's catalog in which the tables have their names",
    "serving": "folder of the serving tables",
    "store": "folder of the stored marks",
    "location": "the table that the job maintains",
}


def get_builtin_queries() -> dict[str, Callable]:
    """Return the public `(spark, folder)` query functions in `markwise.queries`, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, func in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public = func.__module__ == module_info.name and not name.startswith("_")
            if is_public and "folder" in inspect.signature(func).parameters:
                queries_by_name[name] = func
    return queries_by_name


def run_query(spark: SparkSession, name: str, source: str, output: str) -> None:
    """Run a built-in query and write the result to a table of the same name."""
    overwrite_table(get_builtin_queries()[name](spark, source), output, name)


def run_stream(
    spark: SparkSession,
    name: str,
    arrivals: str,
    masters: str,
    output: str,
    every: str | None,
) -> None:
    """Run a streaming job until all available data is processed, or indefinitely with --every."""
    job = STREAMING_JOBS[name](Inputs.from_folder(spark, masters), output)
    stream_df = read_file_stream(spark, arrivals, job.SOURCE)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    job.start(stream_df, **trigger).awaitTermination()


def compact_table(spark: SparkSession, location: str) -> None:
    """Compact an incremental table into one plain Parquet directory and list the obsolete directories."""
    table = IncrementalTable.open(spark, location)
    print("current", table.compact())
    for folder in table.obsolete_folders():
        print("obsolete", folder)


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Argument names match the job's parameter names."""
    parser = argparse.ArgumentParser(
        prog="markwise", description="Exam analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable, *locations: str, choices: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        for location in locations:
            subparser.add_argument(location, help=_LOCATIONS[location])
        return subparser

    convert_parser = add_command(
        "convert-sheets", intake.convert_mark_sheets, "inbox", "output"
    )
    convert_parser.add_argument("--header-lines", type=int, default=2)
    add_command("load-scores", intake.load_score_files, "inbox", "output")
    add_command("load-bands", intake.load_score_bands, "band_file", "output")
    add_command("derive-bands", intake.derive_score_bands, "source", "output")
    add_command(
        "sheets-to-plans", intake.sheets_to_study_plans, "inbox", "masters", "output"
    )
    add_command("build-warehouse", warehouse.build_warehouse, "source", "warehouse")
    add_command(
        "register-warehouse",
        warehouse.register_warehouse,
        "source",
        "warehouse",
        "database",
    )
    add_command(
        "withdraw-warehouse", warehouse.drop_working_tables, "warehouse", "database"
    )

    publish_parser = add_command(
        "publish-feeds", publishing.publish_report_feeds, "source", "serving"
    )
    publish_parser.add_argument(
        "--run-time",
        type=_moment,
        default=datetime.now(UTC),
        help="ISO time, UTC by default",
    )
    publish_parser.add_argument(
        "--revise",
        action="store_true",
        help="replace the rows of exams published before",
    )
    revise_parser = add_command(
        "revise-feeds", publishing.revise_report_feeds, "source", "serving"
    )
    revise_parser.add_argument(
        "--since", type=_moment, required=True, help="ISO time, UTC by default"
    )
    revise_parser.add_argument(
        "--run-time",
        type=_moment,
        default=datetime.now(UTC),
        help="ISO time, UTC by default",
    )

    add_command("store-marks", updates.store_marks, "source", "store")
    add_command("merge-scores", updates.merge_score_files, "inbox", "store")
    add_command("ingest", inbox.ingest_inbox, "inbox", "store")
    add_command("store-plans", updates.store_study_plans, "source", "location")
    refresh_parser = add_command(
        "refresh-plans", updates.refresh_changed_exams, "source", "location"
    )
    refresh_parser.add_argument(
        "--since", type=_moment, required=True, help="ISO time, UTC by default"
    )
    add_command("compact", compact_table, "location")

    stream_parser = add_command(
        "stream",
        run_stream,
        "arrivals",
        "masters",
        "output",
        choices=list(STREAMING_JOBS),
    )
    stream_parser.add_argument(
        "--every", help="interval between batches, such as '1 minute'"
    )
    add_command(
        "query", run_query, "source", "output", choices=sorted(get_builtin_queries())
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("markwise").setLevel(logging.INFO)
    args.pop("job")(session.start(), **args)
