"""Publish a point-in-time snapshot of the monitoring panels.

Each refresh writes to a new numbered folder, with the manifest written last. Readers use the
latest folder with a complete manifest, so they never mix panels from different snapshots.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from spreadwatch.functions.times import timestamp_ntz_literal
from spreadwatch.jobs.reports import reported
from spreadwatch.plans import monitor
from spreadwatch.schemas import TIMESTAMP_TYPE
from spreadwatch.session import run_concurrently
from spreadwatch.sources import files
from spreadwatch.sources.lake import Lake
from spreadwatch.sources.scratch import cached

MANIFEST = "manifest"

# Timestamp column used to measure each panel's freshness.
_TIME_COLUMNS = {
    "latest_prices": "event_ts",
    "recent_opportunities": "detected_at",
    "spread_trend": "detected_at",
    "price_history": "event_ts",
    "hourly_ingestion": "hour_bucket",
    "layer_freshness": "latest",
}


@dataclass(frozen=True)
class PublishReport:
    """Output location and snapshot time of a refresh."""

    location: str
    as_of: datetime


def build_panels(
    lake: Lake,
    as_of: datetime,
    cache_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> dict[str, DataFrame]:
    """Build the seven panels. Each table is listed once, so all panels read the same files.

    Two panels share the layer summaries, which ``cache_fn`` may cache.
    """
    raw = lake.raw.snapshot()
    prices = lake.prices.snapshot()
    opportunities = lake.opportunities.read()
    summaries = cache_fn(
        monitor.layer_summaries(raw.read(), prices.read(), opportunities, as_of)
    )
    recent_prices = prices.read(since=as_of - monitor.PRICE_HISTORY_WINDOW)
    recent_raw = raw.read(since=as_of - monitor.ACTIVITY_WINDOW)
    return {
        "kpis": monitor.kpis(summaries),
        "latest_prices": monitor.latest_prices(prices.read()),
        "recent_opportunities": monitor.recent_opportunities(opportunities),
        "spread_trend": monitor.spread_trend(opportunities, as_of),
        "price_history": monitor.price_history(recent_prices, as_of),
        "hourly_ingestion": monitor.hourly_ingestion(recent_raw, as_of),
        "layer_freshness": monitor.layer_freshness(summaries),
    }


@reported
def publish(lake: Lake, folder: str, as_of: datetime) -> PublishReport:
    """Write each panel as Parquet, then a manifest of their row counts and latest timestamps."""
    spark = lake.spark
    refresh_id = max(map(int, _list_refreshes(spark, folder)), default=-1) + 1
    location = f"{folder}/{refresh_id:08d}"

    def write_panel(panel: tuple[str, DataFrame]) -> DataFrame:
        name, df = panel
        df.write.parquet(f"{location}/{name}")
        written = spark.read.schema(df.schema).parquet(f"{location}/{name}")
        return written.agg(
            lit(name).alias("panel"),
            count("*").alias("row_count"),
            F.max(_TIME_COLUMNS.get(name, lit(None).cast(TIMESTAMP_TYPE))).alias(
                "newest"
            ),
            timestamp_ntz_literal(as_of).alias("as_of"),
        )

    with ExitStack() as stack:
        panels = build_panels(lake, as_of, lambda df: stack.enter_context(cached(df)))
        summaries = run_concurrently(spark, write_panel, panels.items())
    reduce(DataFrame.unionByName, summaries).write.parquet(f"{location}/{MANIFEST}")
    return PublishReport(location, as_of)


def read_published(spark: SparkSession, folder: str, name: str = MANIFEST) -> DataFrame:
    """Read a panel or the manifest from the latest complete refresh."""
    for refresh in reversed(_list_refreshes(spark, folder)):
        if files.is_write_complete(spark, f"{folder}/{refresh}/{MANIFEST}"):
            return spark.read.parquet(f"{folder}/{refresh}/{name}")
    raise FileNotFoundError(f"nothing has been published in {folder}")


def _list_refreshes(spark: SparkSession, folder: str) -> list[str]:
    return files.list_dir(spark, folder, r"\d{8}")
