"""The run log: one row per run of a scheduled job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, lit, stack

from spreadwatch.functions.times import timestamp_ntz_literal
from spreadwatch.jobs.detect import DetectReport
from spreadwatch.jobs.flatten import RUN_MESSAGE, FlattenReport
from spreadwatch.plans.revisions import simulate_flatten_runs
from spreadwatch.schemas import FLATTEN_TASK
from spreadwatch.sources.lake import Lake
from spreadwatch.sources.scratch import materialize

Report = TypeVar("Report", FlattenReport, DetectReport)


@contextmanager
def run_log(lake: Lake, scheduled_time: datetime) -> Iterator[Callable]:
    """Yield a function that runs a named job. Log all messages and errors in one write on exit."""
    log_values = []

    def run_step(name: str, job: Callable[[], Report]) -> Report:
        try:
            report = job()
        except Exception as error:
            log_values.extend((name, "FAILED", f"{type(error).__name__}: {error}"))
            raise
        log_values.extend((name, "SUCCEEDED", report.message))
        return report

    try:
        yield run_step
    finally:
        if log_values:
            stacked = stack(*map(lit, (len(log_values) // 3, *log_values)))
            time_col = timestamp_ntz_literal(scheduled_time).alias("scheduled_time")
            single_row = lake.spark.range(1, numPartitions=1)
            lake.run_log.append(
                single_row.select(
                    time_col, stacked.alias("name", "state", "return_value")
                )
            )


def run_with_logging(
    lake: Lake, name: str, scheduled_time: datetime, job: Callable[[], Report]
) -> Report:
    """Run ``job`` and log its message. On failure, log the error and re-raise it."""
    with run_log(lake, scheduled_time) as run_step:
        return run_step(name, job)


def log_minute_runs(lake: Lake) -> DataFrame:
    """Simulate per-minute flatten runs over the raw table, log any new ones, and return all runs."""
    runs = simulate_flatten_runs(lake.raw.read(), lake.prices.read()).select(
        "scheduled_time",
        lit(FLATTEN_TASK).alias("name"),
        lit("SUCCEEDED").alias("state"),
        "rows_seen",
        "rows_inserted",
        format_string(RUN_MESSAGE, "rows_seen", "rows_inserted").alias("return_value"),
    )
    runs = materialize(runs, "minute-runs")
    existing_runs = lake.run_log.read_written()
    lake.run_log.append(
        runs.join(existing_runs, ["name", "scheduled_time"], "left_anti")
    )
    return runs
