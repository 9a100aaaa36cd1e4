"""Incremental batch runs that track their own progress through the raw table.

Progress is stored in the checkpoint of a file stream that processes the available data and stops.
The checkpoint advances only after the output is written, so the next run retries an interrupted one.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from spreadwatch.jobs.detect import detect
from spreadwatch.jobs.flatten import FlattenReport, flatten
from spreadwatch.jobs.reports import total
from spreadwatch.jobs.runs import run_with_logging, run_log
from spreadwatch.plans.pairs import SpreadRule
from spreadwatch.schemas import DETECT_TASK, FLATTEN_TASK
from spreadwatch.sources.lake import Lake
from spreadwatch.streaming.sinks import batch_time, await_completion, for_each_batch

_CHECKPOINT_NAME = "scheduled_flatten"


@dataclass(frozen=True)
class RunReport(FlattenReport):
    """Flatten counts for a run, plus the number of opportunities inserted."""

    opportunities_inserted: int = 0


def run_pending(
    lake: Lake, as_of: datetime, rule: SpreadRule | None = None, *, strict: bool = False
) -> RunReport:
    """Flatten unprocessed raw rows and, if ``rule`` is given, detect spreads.

    Each step is recorded in the run log. If there are no new rows, the run is only logged.
    """
    reports, errors = [], []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_time = batch_time(lake, _CHECKPOINT_NAME, batch_id, lambda: as_of)
        try:
            with run_log(lake, run_time) as run_step:
                flatten_report = run_step(
                    FLATTEN_TASK,
                    partial(flatten, lake, batch_df, run_time, strict=strict),
                )
                num_opportunities = 0
                if rule and flatten_report.rows_seen:
                    num_opportunities = run_step(
                        DETECT_TASK, partial(detect, lake, run_time, rule)
                    ).rows_inserted
        except Exception as error:
            errors.append(error)
            raise
        reports.append(
            RunReport(**vars(flatten_report), opportunities_inserted=num_opportunities)
        )

    try:
        await_completion(
            for_each_batch(
                lake.raw.stream(), lake, _CHECKPOINT_NAME, process_batch, None
            )
        )
    except StreamingQueryException as query_error:
        raise errors[0] if errors else query_error
    return (
        total(RunReport(), reports)
        if reports
        else run_with_logging(lake, FLATTEN_TASK, as_of, RunReport)
    )
