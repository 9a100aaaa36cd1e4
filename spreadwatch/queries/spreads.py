"""Analysis of cross-exchange and cross-market spreads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from spreadwatch.plans import (
    backtest,
    conversions,
    cross_exchange,
    opportunities,
    pairs,
)
from spreadwatch.queries.folders import open_lake


def price_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all same-coin price pairs within 60 seconds and their spreads, with no threshold."""
    return pairs.with_spreads(
        pairs.match_prices(open_lake(spark, data_dir).prices.read())
    ).select(
        "base_symbol",
        "symbol_a",
        "symbol_b",
        "event_ts_a",
        "event_ts_b",
        "price_a",
        "price_b",
        "spread_abs",
        "spread_pct",
        "ts_diff_seconds",
    )


def rejected_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the symbol pairs whose spreads do not fit the opportunity table's schema."""
    return pairs.rejected_pair_summary(open_lake(spark, data_dir).prices.read())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and coins that each combination of tolerance and threshold would flag."""
    return pairs.threshold_sweep(open_lake(spark, data_dir).prices.read())


def missed_late_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spreads that the one-hour lookback misses due to late-arriving prices, per coin."""
    return pairs.late_pair_summary(open_lake(spark, data_dir).prices.read())


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate spread quantiles per coin for threshold tuning."""
    return pairs.spread_quantiles(open_lake(spark, data_dir).prices.read())


def asof_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spreads using an as-of join from each ticker to the latest closed candle."""
    return cross_exchange.asof_spreads(open_lake(spark, data_dir).prices.read())


def executable_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spreads that remain profitable at the ticker's bid and ask prices."""
    lake = open_lake(spark, data_dir)
    return cross_exchange.executable_spreads(lake.raw.read(), lake.prices.read())


def fee_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many quoted spreads stay profitable, and by how much, per coin and fee level."""
    lake = open_lake(spark, data_dir)
    return cross_exchange.fee_sensitivity(lake.raw.read(), lake.prices.read())


def minute_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample both exchanges' prices to a one-minute grid, forward-filling up to ten minutes."""
    return cross_exchange.minute_grid(open_lake(spark, data_dir).prices.read())


def exchange_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lead-lag relationship between the exchanges for each coin."""
    return cross_exchange.lead_lag(open_lake(spark, data_dir).prices.read())


def spread_half_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean-reversion half-life of each coin's cross-exchange spread."""
    return cross_exchange.spread_half_life(open_lake(spark, data_dir).prices.read())


def spread_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each coin's recorded spreads into episodes."""
    return opportunities.build_episodes(open_lake(spark, data_dir).opportunities.read())


def spread_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up recorded spreads by coin and day, with subtotals and a grand total."""
    return opportunities.rollup_spreads(open_lake(spark, data_dir).opportunities.read())


def opportunity_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recorded spread as closed, persisted or reversed after ten minutes."""
    lake = open_lake(spark, data_dir)
    return opportunities.classify_outcomes(
        lake.opportunities.read(), lake.prices.read()
    )


def triangular_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes when a coin's USD price differs from its cross rate via another coin."""
    return conversions.triangular_spreads(open_lake(spark, data_dir).prices.read())


def implied_usd_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's implied USD price along the shortest conversion path."""
    return conversions.implied_dollar_prices(open_lake(spark, data_dir).prices.read())


def best_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's best USD conversion rate using at most four trades."""
    return conversions.best_conversions(open_lake(spark, data_dir).prices.read())


def arbitrage_cycles(
    spark: SparkSession,
    data_dir: str,
    fee_pct: float = 0.0,
    max_rate_age: timedelta | None = None,
) -> DataFrame:
    """Find profitable trade cycles of any length across both exchanges."""
    prices = open_lake(spark, data_dir).prices.read()
    return conversions.find_arbitrage_cycles(prices, fee_pct, max_rate_age=max_rate_age)


def spread_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest paper trades over the full history.

    Each trade buys the lower-priced leg, sells the higher-priced leg and unwinds on convergence.
    """
    return backtest.simulate_paper_trades(open_lake(spark, data_dir).prices.read())
