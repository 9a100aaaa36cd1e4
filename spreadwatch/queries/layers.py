"""Batch jobs that populate and maintain the price and opportunity tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spreadwatch.functions.spreads import DEFAULT_THRESHOLD_PCT, Percent
from spreadwatch.functions.times import to_utc_date
from spreadwatch.jobs import maintenance
from spreadwatch.jobs.detect import detect
from spreadwatch.jobs.flatten import flatten
from spreadwatch.jobs.rebuild import rebuild
from spreadwatch.jobs.runs import log_minute_runs
from spreadwatch.plans import payloads
from spreadwatch.plans.pairs import DEFAULT_TOLERANCE_SECONDS, SpreadRule
from spreadwatch.queries.folders import (
    DEFAULT_AS_OF,
    create_empty_lake,
    create_sandbox_lake,
    open_lake,
)
from spreadwatch.schemas import REJECTED_PAYLOADS, RESPONSES


def flatten_ticks(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Merge all raw rows into the price table, and return the inserted prices."""
    lake = create_sandbox_lake(spark, data_dir)
    flatten(lake, lake.raw.read(), as_of, strict=strict)
    return lake.prices.read_written()


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that fail price parsing, and return them with a rejection reason."""
    lake = create_sandbox_lake(spark, data_dir)
    quarantine = lake.table(REJECTED_PAYLOADS)
    parsed = payloads.parse_payloads(lake.raw.read())
    quarantine.insert_new(payloads.rejected_payloads(parsed), ["id"])
    return quarantine.read().select("id", "source", "s3_file_name", "reason")


def flatten_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the read and insert counts of each one-minute flatten run over the raw table."""
    return log_minute_runs(create_sandbox_lake(spark, data_dir))


def detect_arbitrage(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    threshold_pct: Percent = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Record and return new cross-exchange spreads from the last hour."""
    lake = create_sandbox_lake(spark, data_dir)
    detect(lake, as_of, SpreadRule(threshold_pct))
    return lake.opportunities.read_written()


def backfill_arbitrage(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    threshold_pct: Percent = "0.01",
    tolerance_seconds: int = DEFAULT_TOLERANCE_SECONDS,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Backfill opportunities over the full history at a lower threshold, and return new rows."""
    lake = create_sandbox_lake(spark, data_dir)
    detect(lake, as_of, SpreadRule(threshold_pct, tolerance_seconds, lookback))
    return lake.opportunities.read_written().drop("id", "detected_at")


def responses_to_opportunities(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild every layer from the captured responses, and return the opportunities."""
    responses = open_lake(spark, data_dir).table(RESPONSES).read()
    lake = create_empty_lake(spark)
    rebuild(lake, responses, f"{lake.root}/landing", as_of)
    return lake.opportunities.read().drop("id", "detected_at")


def upsert_revised_candles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Upsert newer versions of candles that were stored while open, and return the changes."""
    lake = create_sandbox_lake(spark, data_dir)
    changes = maintenance.find_candle_changes(lake, lake.raw.read())
    maintenance.apply_candle_changes(lake, changes, as_of)
    return changes.drop("exchange")


def compact_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the price table into daily partitions, deduplicated by key, and return it."""
    lake = create_sandbox_lake(spark, data_dir)
    maintenance.compact_prices(lake)
    return lake.prices.read_written().withColumn("event_date", to_utc_date("event_ts"))
