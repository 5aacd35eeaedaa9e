"""Spark session configuration tuned for mark data, and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SQL_DEFAULTS = {
    # A mark takes about three bytes in Parquet, so default-sized input partitions would hold too many rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    # Keep shuffle partitions small: one row often holds a whole paper and is exploded downstream.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let stages that repeat across batches or iterations reuse their compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
}

# Settings for sessions created by this library; most cannot be changed at runtime.
STARTUP_SETTINGS = {
    # A single analysis generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 6


def apply_sql_defaults(spark: SparkSession) -> SparkSession:
    """Apply `SQL_DEFAULTS` without overriding values already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def start(app_name: str = "markwise") -> SparkSession:
    """Get or create a job's session; master, memory and shuffle partitions come from `spark-submit`."""
    return apply_sql_defaults(
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on each item in a thread pool, so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
