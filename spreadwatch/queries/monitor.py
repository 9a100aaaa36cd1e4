"""Reports for the monitoring dashboard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spreadwatch.jobs.publish import publish, read_published
from spreadwatch.plans import monitor
from spreadwatch.queries.folders import DEFAULT_AS_OF, open_lake
from spreadwatch.sources.scratch import scratch_folder


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish a snapshot of the seven panels, and return each one's size and latest timestamp."""
    output_dir = scratch_folder(spark, "monitor")
    publish(open_lake(spark, data_dir), output_dir, as_of)
    return read_published(spark, output_dir).drop("as_of")


def _layer_summaries(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    lake = open_lake(spark, data_dir)
    tables = lake.raw.read(), lake.prices.read(), lake.opportunities.read()
    return monitor.layer_summaries(*tables, as_of)


def kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return layer row counts, the all-time maximum spread and the last day's detection count."""
    return monitor.kpis(_layer_summaries(spark, data_dir, as_of))


def formatted_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the five KPIs formatted for display."""
    return monitor.format_kpis(kpis(spark, data_dir, as_of))


def layer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest activity time of each layer."""
    return monitor.layer_freshness(_layer_summaries(spark, data_dir, DEFAULT_AS_OF))


def hourly_ingestion(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the raw rows ingested per hour and source over the last day."""
    raw = open_lake(spark, data_dir).raw.read(since=as_of - monitor.ACTIVITY_WINDOW)
    return monitor.hourly_ingestion(raw, as_of)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each coin and exchange."""
    return monitor.latest_prices(open_lake(spark, data_dir).prices.read())


def live_spread_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest prices on both exchanges, with the current spread."""
    return monitor.spread_board(open_lake(spark, data_dir).prices.read())


def formatted_spread_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live spread board formatted for display."""
    return monitor.format_spread_board(live_spread_board(spark, data_dir))


def _read_chart_prices(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return open_lake(spark, data_dir).prices.read(
        since=as_of - monitor.PRICE_HISTORY_WINDOW
    )


def price_history(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return all prices from the last six hours, labelled by coin."""
    return monitor.price_history(_read_chart_prices(spark, data_dir, as_of), as_of)


def symbol_list(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the coins that have prices in the last six hours."""
    return monitor.coin_list(_read_chart_prices(spark, data_dir, as_of), as_of)


def symbol_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    coin: str = "BTC",
) -> DataFrame:
    """Return one coin's prices on both exchanges over the last six hours."""
    return monitor.coin_history(_read_chart_prices(spark, data_dir, as_of), coin, as_of)


def recent_prices(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return prices from the last 30 minutes on all exchanges."""
    prices = open_lake(spark, data_dir).prices.read(
        since=as_of - monitor.RECENT_PRICES_WINDOW
    )
    return monitor.recent_prices(prices, as_of)


def recent_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently detected spreads."""
    return monitor.recent_opportunities(open_lake(spark, data_dir).opportunities.read())


def top_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 widest spreads ever recorded."""
    return monitor.top_opportunities(open_lake(spark, data_dir).opportunities.read())


def spread_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the spreads detected in the last day as a time series per coin."""
    return monitor.spread_trend(open_lake(spark, data_dir).opportunities.read(), as_of)


def formatted_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recorded spreads formatted for display."""
    return monitor.format_opportunities(open_lake(spark, data_dir).opportunities.read())


def run_history(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the flatten and detect task runs from the last hour."""
    runs = open_lake(spark, data_dir).run_log.read(
        since=as_of - monitor.RUN_HISTORY_WINDOW
    )
    return monitor.run_history(runs, as_of)
