"""Reports for the live monitor.

A trailing window starts at ``as_of`` minus its duration, inclusive, and has no upper bound, so
rows timestamped slightly in the future are included. Every ranking ends in a unique tie-breaker.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    when,
)

from spreadwatch.exchanges import CANDLE_EXCHANGE, EXCHANGES, TICKER_EXCHANGE
from spreadwatch.functions.display import (
    format_count,
    format_dollars,
    format_decimal,
    format_percent,
)
from spreadwatch.functions.spreads import exact_spread_pct, spread_pct
from spreadwatch.functions.symbols import coin
from spreadwatch.functions.times import HOUR, floor_time, timestamp_ntz_literal
from spreadwatch.operators.dedup import first_per_key
from spreadwatch.plans.closes import FIRST_FETCHED_ORDER
from spreadwatch.schemas import DETECT_TASK, FLATTEN_TASK

ACTIVITY_WINDOW = timedelta(hours=24)
PRICE_HISTORY_WINDOW = timedelta(hours=6)
RUN_HISTORY_WINDOW = timedelta(hours=1)
RECENT_PRICES_WINDOW = timedelta(minutes=30)

# Maps each layer's label to the KPI column that holds its row count.
_LAYER_TOTAL_COLUMNS = {
    "RAW.market_ticks_raw": "raw_total",
    "STAGING.prices": "staging_total",
    "ANALYTICS.arbitrage_opportunities": "arb_total",
}

_OPPORTUNITY_TIE_BREAKERS = (
    "base_symbol",
    "exchange_a",
    "exchange_b",
    "event_ts_a",
    "event_ts_b",
    "id",
)


def filter_trailing_window(
    df: DataFrame, time_col: str, duration: timedelta, as_of: datetime
) -> DataFrame:
    """Return the rows whose ``time_col`` is at or after ``as_of - duration``."""
    return df.filter(col(time_col) >= timestamp_ntz_literal(as_of - duration))


def layer_summaries(
    raw: DataFrame, prices: DataFrame, opportunities: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per layer with the metrics used by ``kpis`` and ``layer_freshness``."""
    is_recent = col("detected_at") >= timestamp_ntz_literal(as_of - ACTIVITY_WINDOW)
    spread_aggs = F.max("spread_pct").alias("max_spread"), count_if(is_recent).alias(
        "arb_24h"
    )
    layers = (
        (raw, "ingested_at", ()),
        (prices, "event_ts", ()),
        (opportunities, "detected_at", spread_aggs),
    )
    summaries = (
        df.agg(
            count("*").alias("row_count"), F.max(time_col).alias("latest"), *extra_aggs
        ).withColumn("layer", lit(name))
        for name, (df, time_col, extra_aggs) in zip(_LAYER_TOTAL_COLUMNS, layers)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summaries)


def kpis(summaries: DataFrame) -> DataFrame:
    """Return one row with layer row counts, the all-time maximum spread and 24-hour detections."""
    totals = (
        F.max(when(col("layer") == layer, col("row_count"))).alias(name)
        for layer, name in _LAYER_TOTAL_COLUMNS.items()
    )
    return summaries.agg(
        *totals, *(F.max(name).alias(name) for name in ("max_spread", "arb_24h"))
    )


def format_kpis(metrics: DataFrame) -> DataFrame:
    """Format the output of ``kpis`` and unpivot it into ``metric`` and ``display`` columns."""
    max_spread = col("max_spread")
    display_columns = {name: format_count(col(name)) for name in metrics.columns}
    display_columns["max_spread"] = when(
        max_spread != 0, format_percent(max_spread, 3)
    ).otherwise("n/a")
    return metrics.withColumns(display_columns).unpivot(
        [], list(display_columns), "metric", "display"
    )


def layer_freshness(summaries: DataFrame) -> DataFrame:
    """Return the row count and latest timestamp for each of the three layers."""
    return summaries.select("layer", "row_count", "latest")


def hourly_ingestion(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Count raw rows per ingestion hour and source over the last day, oldest hour first."""
    return (
        filter_trailing_window(raw, "ingested_at", ACTIVITY_WINDOW, as_of)
        .groupBy(floor_time("ingested_at", HOUR).alias("hour_bucket"), "source")
        .agg(count("*").alias("records_ingested"))
        .orderBy("hour_bucket", "source")
    )


def _latest_per_coin(prices: DataFrame) -> DataFrame:
    key = ["base_symbol", "exchange"]
    latest_first = [desc("event_ts"), "symbol", *FIRST_FETCHED_ORDER]
    latest_rows = first_per_key(
        prices.withColumn("base_symbol", coin()), key, latest_first
    )
    return latest_rows.select(*key, "close_price", "event_ts")


def latest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest price per coin and exchange, sorted by both."""
    return _latest_per_coin(prices).orderBy(asc_nulls_last("base_symbol"), "exchange")


def spread_board(prices: DataFrame) -> DataFrame:
    """Pivot each coin's latest prices by exchange and add their spread, ignoring any time gap."""
    exchange_prices = (
        F.max(when(col("exchange") == name, col("close_price"))).alias(name)
        for name in EXCHANGES
    )
    return (
        _latest_per_coin(prices.filter(col("exchange").isin(*EXCHANGES)))
        .groupBy(col("base_symbol").alias("symbol"))
        .agg(*exchange_prices)
        .withColumn(
            "spread_pct", spread_pct(col(TICKER_EXCHANGE), col(CANDLE_EXCHANGE))
        )
    )


def format_spread_board(board: DataFrame) -> DataFrame:
    """Format the output of ``spread_board`` for display."""
    exchange_prices = (format_dollars(col(name)).alias(name) for name in EXCHANGES)
    spread = exact_spread_pct(col(TICKER_EXCHANGE), col(CANDLE_EXCHANGE))
    return board.select(
        "symbol", *exchange_prices, format_percent(spread, 4).alias("spread")
    )


def _coin_prices(prices: DataFrame, as_of: datetime) -> DataFrame:
    recent_rows = filter_trailing_window(
        prices, "event_ts", PRICE_HISTORY_WINDOW, as_of
    )
    return recent_rows.select(
        coin().alias("symbol"), "exchange", "event_ts", "close_price"
    )


def price_history(prices: DataFrame, as_of: datetime) -> DataFrame:
    """Return prices from the last six hours, labelled by coin, oldest first."""
    return _coin_prices(prices, as_of).orderBy("event_ts")


def coin_list(prices: DataFrame, as_of: datetime) -> DataFrame:
    """Return the distinct coins in ``price_history``, sorted."""
    return (
        _coin_prices(prices, as_of)
        .select("symbol")
        .dropna()
        .distinct()
        .orderBy("symbol")
    )


def coin_history(prices: DataFrame, base_symbol: str, as_of: datetime) -> DataFrame:
    """Return ``price_history`` for one coin."""
    # Every symbol starts with its coin, and a prefix filter is pushed down to the Parquet scan.
    candidates = prices.filter(col("symbol").startswith(base_symbol))
    return price_history(candidates.filter(coin() == base_symbol), as_of)


def recent_prices(prices: DataFrame, as_of: datetime) -> DataFrame:
    """Return prices from the last 30 minutes with their exchange-native symbols, newest first."""
    return (
        filter_trailing_window(prices, "event_ts", RECENT_PRICES_WINDOW, as_of)
        .select("exchange", "symbol", "close_price", "event_ts")
        .orderBy(desc("event_ts"))
    )


def recent_opportunities(opportunities: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recently detected opportunities, newest first."""
    sorted_rows = opportunities.orderBy(
        desc_nulls_last("detected_at"), *_OPPORTUNITY_TIE_BREAKERS
    )
    return sorted_rows.limit(limit).select(
        col("base_symbol").alias("symbol"),
        "exchange_a",
        "price_a",
        "exchange_b",
        "price_b",
        "spread_pct",
        "ts_diff_seconds",
        "detected_at",
    )


def top_opportunities(opportunities: DataFrame, limit: int = 20) -> DataFrame:
    """Return the all-time top opportunities by spread, widest first."""
    sorted_rows = opportunities.orderBy(desc("spread_pct"), *_OPPORTUNITY_TIE_BREAKERS)
    return sorted_rows.limit(limit).select(
        "base_symbol",
        "price_a",
        "price_b",
        "spread_pct",
        "ts_diff_seconds",
        "detected_at",
    )


def spread_trend(opportunities: DataFrame, as_of: datetime) -> DataFrame:
    """Return every spread detected in the last day, oldest first."""
    return (
        filter_trailing_window(opportunities, "detected_at", ACTIVITY_WINDOW, as_of)
        .select(col("base_symbol").alias("symbol"), "detected_at", "spread_pct")
        .orderBy("detected_at")
    )


def format_opportunities(opportunities: DataFrame) -> DataFrame:
    """Format opportunities for display."""
    return opportunities.select(
        "id",
        col("base_symbol").alias("symbol"),
        format_dollars(col("price_a")).alias("price_a"),
        format_dollars(col("price_b")).alias("price_b"),
        format_percent(col("spread_pct"), 4).alias("spread"),
        format_decimal(col("ts_diff_seconds"), 0).alias("seconds"),
        "detected_at",
    )


def run_history(run_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the last hour's runs of the flatten and detect tasks, newest first."""
    return (
        filter_trailing_window(run_log, "scheduled_time", RUN_HISTORY_WINDOW, as_of)
        .filter(col("name").isin(FLATTEN_TASK, DETECT_TASK))
        .orderBy(desc("scheduled_time"))
    )
