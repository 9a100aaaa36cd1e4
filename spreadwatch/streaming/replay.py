"""Feed ordered input to a streaming job, from historical data or a growing table.

A table's files are unordered, so a watermark would drop everything read after the newest file
as late data. To avoid this, rows are range-partitioned by the job's ordering column and
delivered one range at a time. The job restarts from its checkpoint for each range.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, floor, spark_partition_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spreadwatch.jobs.reports import reported, total
from spreadwatch.sources import files
from spreadwatch.sources.bookmarks import Bookmark
from spreadwatch.sources.lake import Lake
from spreadwatch.sources.scratch import temporary_folder
from spreadwatch.streaming.sinks import (
    await_completion,
    for_each_batch,
    checkpoint_location,
)

StartJob = Callable[[DataFrame], StreamingQuery]

# A longer history produces more batches rather than larger ones, which bounds the state size.
MIN_BATCHES = 3
BATCH_ROWS_PER_CORE = 500_000


@dataclass(frozen=True)
class StreamReport:
    """Counts of batches processed and of late rows dropped by the watermark."""

    batches: int = 0
    rows_dropped_as_late: int = 0


def replay(
    df: DataFrame, order_col: str, start_job: StartJob, num_batches: int | None = None
) -> None:
    """Replay ``df`` in ascending ``order_col`` order through a job that has not run before."""
    spark, row_count = df.sparkSession, df.count()
    num_batches = num_batches or max(
        MIN_BATCHES, math.ceil(row_count / _default_batch_rows(spark))
    )
    with temporary_folder(spark, "replay") as staging_dir:
        _cut(df, row_count, order_col, num_batches, f"{staging_dir}/waiting/0")
        inbox_df = _read_inbox_stream(spark, staging_dir, df.schema)
        for _ in _deliver_batches(spark, staging_dir, "0"):
            await_completion(start_job(inbox_df))


def run_ordered_stream(
    stream: DataFrame,
    order_col: str,
    start_job: StartJob,
    lake: Lake,
    name: str,
    interval: str | None = None,
    batch_rows: int | None = None,
) -> StreamReport:
    """Feed new rows from ``stream`` to a job at each interval, in ascending ``order_col`` order.

    A backlog is split into batches of about ``batch_rows`` rows, which does not affect the result.
    The job then processes live data from the same state and can resume after a stop at any point.
    """
    spark = lake.spark
    staging_dir = checkpoint_location(lake, f"{name}_input")
    bookmark = Bookmark(lake, f"{name}_input")
    staged_this_run = set()

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_dir = f"{staging_dir}/waiting/{batch_id}"
        if batch_id <= bookmark.read().get("batch", -1):
            return
        if not files.exists(spark, pending_dir) and (row_count := batch_df.count()):
            num_batches = math.ceil(
                row_count / (batch_rows or _default_batch_rows(spark))
            )
            with files.own_folder(
                spark, f"{staging_dir}/cutting-{uuid.uuid4().hex}"
            ) as temp_dir:
                _cut(batch_df, row_count, order_col, num_batches, f"{temp_dir}/ranges")
                files.move(spark, f"{temp_dir}/ranges", pending_dir)
            staged_this_run.add(str(batch_id))
        bookmark.save(batch=batch_id)

    def process_staged_batches(staging_query: StreamingQuery) -> Iterator[StreamReport]:
        inbox_df = _read_inbox_stream(spark, staging_dir, stream.schema)
        terminated = False
        if files.list_dir(spark, f"{staging_dir}/inbox"):
            yield _await_stream_report(start_job(inbox_df))
        while not terminated:
            terminated = staging_query.awaitTermination(1)
            last_staged_id = bookmark.read().get("batch", -1)
            for batch_id in sorted(
                files.list_dir(spark, f"{staging_dir}/waiting", r"\d+"), key=int
            ):
                for range_dir in (
                    _deliver_batches(spark, staging_dir, batch_id)
                    if int(batch_id) <= last_staged_id
                    else ()
                ):
                    yield _await_stream_report(start_job(inbox_df))
                    if batch_id in staged_this_run:
                        files.remove_owned_folder(spark, range_dir)
                if batch_id in staged_this_run and int(batch_id) <= last_staged_id:
                    files.remove_owned_folder(
                        spark, f"{staging_dir}/waiting/{batch_id}"
                    )

    staging_query = for_each_batch(
        stream, lake, f"{name}_position", stage_batch, interval
    )
    try:
        return total(StreamReport(), process_staged_batches(staging_query))
    finally:
        staging_query.stop()


def _default_batch_rows(spark: SparkSession) -> float:
    return BATCH_ROWS_PER_CORE * spark.sparkContext.defaultParallelism


def _cut(
    df: DataFrame, row_count: int, order_col: str, num_batches: int, output_dir: str
) -> None:
    """Write ascending range partitions of similar size. Ties share a range; nulls sort last."""
    tasks_per_batch = max(1, math.ceil(row_count / num_batches / BATCH_ROWS_PER_CORE))
    partitioned_df = df.repartitionByRange(
        num_batches * tasks_per_batch, asc_nulls_last(order_col)
    )
    ranges_df = partitioned_df.withColumn(
        "range", floor(spark_partition_id() / tasks_per_batch)
    )
    ranges_df.write.options(**files.PARQUET_OPTIONS).parquet(
        output_dir, partitionBy="range"
    )


def _read_inbox_stream(
    spark: SparkSession, staging_dir: str, schema: StructType
) -> DataFrame:
    files.make_folder(spark, f"{staging_dir}/inbox")
    return spark.readStream.schema(schema).parquet(
        f"{staging_dir}/inbox", recursiveFileLookup=True
    )


def _deliver_batches(
    spark: SparkSession, staging_dir: str, batch_id: str
) -> Iterator[str]:
    """Move one pending range to the inbox per iteration and yield its new path."""
    dir_names = files.list_dir(spark, f"{staging_dir}/waiting/{batch_id}", r"range=\d+")
    for range_id in sorted(int(name.partition("=")[2]) for name in dir_names):
        range_dir = f"{staging_dir}/inbox/{batch_id}-{range_id}"
        files.move(
            spark, f"{staging_dir}/waiting/{batch_id}/range={range_id}", range_dir
        )
        yield range_dir


@reported
def _await_stream_report(query: StreamingQuery) -> StreamReport:
    await_completion(query)
    batches = [progress for progress in query.recentProgress if progress.numInputRows]
    state_operators = (op for progress in batches for op in progress.stateOperators)
    return StreamReport(
        len(batches), sum(op.numRowsDroppedByWatermark for op in state_operators)
    )
