"""Streaming sinks: ``foreachBatch``, append and upsert.

Each job stores its checkpoint in the lake alongside its tables. With an ``interval`` such as
``"1 minute"`` it runs until stopped; otherwise it processes the available input and terminates.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spreadwatch.schemas import TableSpec
from spreadwatch.session import is_local, unless_set
from spreadwatch.sources.bookmarks import Bookmark
from spreadwatch.sources.changelog import Changelog
from spreadwatch.sources.lake import Lake

# Watermark delay: jobs accept rows that are less than this far behind the latest event time.
ALLOWED_LATENESS = "1 hour"

# Held while the session config is temporarily overridden to start a query.
_START_LOCK = threading.Lock()


def checkpoint_location(lake: Lake, name: str) -> str:
    """Return the path where the job ``name`` stores its offsets and state."""
    return f"{lake.root}/stream_state/{name}"


def await_completion(query: StreamingQuery) -> None:
    """Wait for a query started without an interval to finish, stopping it even on error."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def batch_time(
    lake: Lake, name: str, batch_id: int, clock: Callable[[], datetime]
) -> datetime:
    """Return the start time of a batch's first attempt, saved to keep replays deterministic."""
    bookmark = Bookmark(lake, f"{name}_clock")
    if (saved := bookmark.read()).get("batch") == batch_id:
        return datetime.fromisoformat(saved["time"])
    now = clock()
    bookmark.save(batch=batch_id, time=now.isoformat())
    return now


def for_each_batch(
    stream: DataFrame,
    lake: Lake,
    name: str,
    action: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Call ``action`` on each batch. It must be idempotent: a restart can replay the last batch."""
    return _start_query(stream.writeStream.foreachBatch(action), lake, name, interval)


def append_to(
    stream: DataFrame, lake: Lake, spec: TableSpec, interval: str | None
) -> StreamingQuery:
    """Append each row exactly once to an unpartitioned table that has no other writer."""
    output_dir = lake.table(spec).append_folder()
    writer = (
        stream.select(*spec.columns)
        .writeStream.format("parquet")
        .option("path", output_dir)
    )
    return _start_query(writer, lake, spec.name, interval)


def upsert_into(
    stream: DataFrame, lake: Lake, spec: TableSpec, interval: str | None
) -> StreamingQuery:
    """Upsert the aggregate rows updated by each batch into a ``Changelog``."""
    writer = stream.writeStream.outputMode("update").foreachBatch(
        Changelog(lake, spec).upsert
    )
    return _start_query(writer, lake, spec.name, interval)


def _start_query(
    writer: DataStreamWriter, lake: Lake, name: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # No job relies on the watermark advancing to emit output, so no-data batches are unnecessary.
    defaults: dict[str, object] = {
        "spark.sql.streaming.noDataMicroBatches.enabled": False
    }
    if is_local(lake.spark):
        # Every state partition writes files per batch; the default 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = (
            lake.spark.sparkContext.defaultParallelism
        )
    writer = writer.option(
        "checkpointLocation", checkpoint_location(lake, name)
    ).trigger(**trigger)
    with _START_LOCK, unless_set(lake.spark, defaults):
        return writer.start()
