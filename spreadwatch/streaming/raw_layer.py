"""Streaming jobs that write to and read from the raw table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from spreadwatch.exchanges import CANDLE_EXCHANGE, TICKER_EXCHANGE
from spreadwatch.functions.times import utc_now
from spreadwatch.jobs.load import load_announced, load_lines, load_named
from spreadwatch.plans.landing_files import load_triggers
from spreadwatch.schemas import TIMESTAMP_TYPE, TableSpec
from spreadwatch.sources import files, landing
from spreadwatch.sources.lake import Lake
from spreadwatch.sources.tables import Table
from spreadwatch.streaming.sinks import append_to, for_each_batch

DEFAULT_CONSUMER = "default"

# Schema of Spark's binaryFile source. Files are only opened if ``content`` is selected.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_folder_ingest(
    landing_zone: str,
    lake: Lake,
    interval: str | None = None,
    *,
    pattern: str = landing.DEFAULT_FILE_PATTERN,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Monitor the landing zone and ingest each new file. No file is opened twice.

    Spark's file source ignores names that start with a dot or an underscore, so those files are
    loaded separately at startup.
    """
    spark = lake.spark
    raw_dir = f"{landing_zone}/{landing.RAW_FOLDER}"
    files.make_folder(spark, raw_dir)
    existing_files = landing.list_files(spark, landing_zone, pattern=pattern)
    load_named(lake, landing_zone, filter(landing.is_unusual, existing_files), clock())

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_announced(lake, landing_zone, batch_df, clock())

    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    new_files_df = reader.load(
        raw_dir, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    file_names_df = new_files_df.select(landing.relative_name(spark, landing_zone))
    return for_each_batch(file_names_df, lake, "folder_ingest", load_batch, interval)


def start_announced_ingest(
    events: DataFrame,
    lake: Lake,
    interval: str | None = None,
    *,
    lines: str | Table,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Ingest each file on its first notification event.

    ``lines`` is either the landing zone containing the files or a table of their lines.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        if isinstance(lines, Table):
            load_lines(lake, lines.read(), clock(), announced=batch_df)
        else:
            load_announced(lake, lines, batch_df, clock())

    file_names_df = load_triggers(events).select("file_name")
    return for_each_batch(file_names_df, lake, "announced_ingest", load_batch, interval)


def deliveries_table_spec(consumer: str = DEFAULT_CONSUMER) -> TableSpec:
    """Return the spec for the table of raw rows delivered to ``consumer``."""
    columns = {
        "id": "bigint",
        "source": "string",
        "route": "string",
        "fetched_at": TIMESTAMP_TYPE,
        "payload": "string",
    }
    return TableSpec(f"raw_changes_{consumer}", columns)


def start_raw_changes(
    raw: DataFrame,
    lake: Lake,
    interval: str | None = None,
    *,
    consumer: str = DEFAULT_CONSUMER,
) -> StreamingQuery:
    """Deliver each raw row to ``consumer`` exactly once, tagged with its route.

    Each consumer has its own offset, which advances only after its write completes.
    """
    source = col("source")
    route = (
        when(source == TICKER_EXCHANGE, "ticker")
        .when(source == CANDLE_EXCHANGE, "candle")
        .otherwise("none")
    )
    return append_to(
        raw.withColumn("route", route), lake, deliveries_table_spec(consumer), interval
    )


def pending_rows(lake: Lake, consumer: str = DEFAULT_CONSUMER) -> int:
    """Count the raw rows not yet delivered to ``consumer``. Only file footers are read."""
    delivered_count = lake.table(deliveries_table_spec(consumer)).read().count()
    return lake.raw.read().count() - delivered_count
