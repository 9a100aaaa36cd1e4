"""Compaction and upsert jobs. Each rewrites whole day partitions and swaps them in at the end."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, when

from spreadwatch.functions.times import to_utc_date, timestamp_ntz_literal
from spreadwatch.jobs.reports import reported
from spreadwatch.plans import revisions
from spreadwatch.plans.closes import deduplicate_prices
from spreadwatch.schemas import PRICE_KEY, TableSpec
from spreadwatch.sources.changelog import Changelog
from spreadwatch.sources.lake import Lake
from spreadwatch.sources.scratch import materialize
from spreadwatch.sources.tables import time_range_aggregates


@dataclass(frozen=True)
class CompactReport:
    """Row counts for the rewritten day partitions."""

    rows_kept: int
    rows_removed: int


@dataclass(frozen=True)
class UpsertReport:
    """Counts of inserted and updated keys. One update may replace several stored rows."""

    rows_inserted: int
    rows_updated: int


@reported
def compact_prices(lake: Lake, days: Collection[date] | None = None) -> CompactReport:
    """Deduplicate prices by key for ``days`` (default: all) and rewrite them as evenly sized files."""
    existing_prices = lake.prices.read(days=days)
    rows_before = existing_prices.count()
    rows_kept = lake.prices.rewrite(deduplicate_prices(existing_prices))
    return CompactReport(rows_kept, rows_before - rows_kept)


@reported
def merge_files(
    lake: Lake, spec: TableSpec, days: Collection[date] | None = None
) -> CompactReport:
    """Compact ``days`` (default: all) of any table into evenly sized files without changing rows."""
    if spec.key:
        return CompactReport(Changelog(lake, spec).compact(days), 0)
    table = lake.table(spec)
    return CompactReport(table.rewrite(table.read(days=days)), 0)


def find_candle_changes(lake: Lake, pending: DataFrame) -> DataFrame:
    """Return the candles in the ``pending`` raw rows that are new or supersede a stored version."""
    candles = materialize(revisions.latest_candles(pending), "latest-candles")
    time_range = candles.agg(*time_range_aggregates(col("event_ts"))).first()
    existing_prices = lake.prices.read(time_range.since, time_range.days)
    return materialize(
        revisions.candle_changes(candles, existing_prices), "candle-changes"
    )


@reported
def apply_candle_changes(
    lake: Lake, changes: DataFrame, as_of: datetime
) -> UpsertReport:
    """Upsert the output of ``find_candle_changes``. Only days with updates are rewritten.

    Applied changes are not detected again, so an interrupted run can be resumed by recomputing
    and applying the changes.
    """
    timestamped = changes.withColumn("inserted_at", timestamp_ntz_literal(as_of))
    is_update = col("action") == "update"
    stats = timestamped.agg(
        count_if(~is_update).alias("inserted"),
        count_if(is_update).alias("updated"),
        collect_set(when(is_update, to_utc_date("event_ts"))).alias("days"),
    ).first()
    if stats.updated:
        updates = timestamped.filter(is_update).drop("action")
        unchanged = lake.prices.read(days=stats.days).join(
            updates, list(PRICE_KEY), "left_anti"
        )
        lake.prices.rewrite(unchanged.unionByName(updates))
    if stats.inserted:
        lake.prices.append(timestamped.filter(~is_update))
    return UpsertReport(stats.inserted, stats.updated)
