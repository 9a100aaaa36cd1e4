"""Data quality and pipeline health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadwatch.plans import health, payloads, revisions
from spreadwatch.queries.folders import open_lake


def price_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key violations, invalid values and late-arriving rows per exchange and day."""
    return health.quality_audit(open_lake(spark, data_dir).prices.read())


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing minutes to backfill in each product's candles."""
    return health.candle_gaps(open_lake(spark, data_dir).prices.read())


def candle_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candle requests, of at most 300 minutes each, needed to backfill all gaps."""
    return health.refetch_plan(open_lake(spark, data_dir).prices.read())


def frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least 15 minutes in which a feed's close price did not change."""
    return health.find_frozen_periods(open_lake(spark, data_dir).prices.read())


def candle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report poll overlap and how often the initial close price was revised, per product."""
    return revisions.revision_summary(open_lake(spark, data_dir).raw.read())


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map symbols to coins, flagging coins on only one exchange or with multiple products."""
    return health.symbol_coverage(open_lake(spark, data_dir).prices.read())


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of symbols and covered symbol-minutes per exchange."""
    return health.active_symbols(open_lake(spark, data_dir).prices.read())


def approx_price_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latency from observation to price table insert, per exchange and hour."""
    return health.price_latency(open_lake(spark, data_dir).prices.read())


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's payload fields: data types, frequency and first-seen time."""
    return payloads.field_profile(open_lake(spark, data_dir).raw.read())


def price_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's contribution to the price table and its processing latency."""
    lake = open_lake(spark, data_dir)
    return health.price_lineage(lake.prices.read(), lake.raw.read())


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's failure streaks, with their length and recovery time."""
    return health.failure_streaks(open_lake(spark, data_dir).run_log.read())
