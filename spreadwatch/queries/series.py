"""Time series analysis of prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadwatch.plans import payloads, price_series
from spreadwatch.queries.folders import open_lake


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one-minute candles into hourly candles with a volume-weighted price."""
    return price_series.hourly_candles(open_lake(spark, data_dir).prices.read())


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price's return, plus the rolling one-hour mean price and volatility."""
    return price_series.rolling_volatility(open_lake(spark, data_dir).prices.read())


def smoothed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price with a time-decayed moving average as a fair value reference."""
    return price_series.smoothed(open_lake(spark, data_dir).prices.read())


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local outliers in each price series, the usual cause of false spreads."""
    return price_series.spikes(open_lake(spark, data_dir).prices.read())


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 symbols with the largest price moves per exchange and day."""
    return price_series.top_movers(open_lake(spark, data_dir).prices.read())


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample all prices for charts to the first, last, min and max per 15-minute bucket."""
    return price_series.downsample(open_lake(spark, data_dir).prices.read())


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's beta against the benchmark coin at one-minute granularity."""
    return price_series.market_beta(open_lake(spark, data_dir).prices.read())


def correlated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products with correlated price movements."""
    return price_series.correlated_products(open_lake(spark, data_dir).prices.read())


def quoted_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly bid-ask spread and depth per ticker symbol."""
    return payloads.hourly_liquidity(open_lake(spark, data_dir).raw.read())
