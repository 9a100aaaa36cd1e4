"""Spark session setup and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# The library works on any session, but needs adaptive query execution to split skewed joins and
# to size output files. The other settings only affect performance.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Duplicate rows compress so well that a skewed join partition looks small.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Decimal and JSON processing is CPU-intensive, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Jobs cache data for only a few seconds, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # A single micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "spreadwatch") -> SparkSession:
    """Get or create a session. Master, memory and partition settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply any of the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on all items concurrently, so straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
