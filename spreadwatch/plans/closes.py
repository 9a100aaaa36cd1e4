"""Cleaned views of the price table, shared across analyses.

The stored table may contain duplicate keys and non-positive closes. These views keep the
earliest fetched positive close for each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from spreadwatch.exchanges import CANDLE_SECONDS
from spreadwatch.functions.spreads import clip, log_ratio
from spreadwatch.functions.symbols import dollar_base_asset, is_candle, is_ticker
from spreadwatch.functions.times import MINUTE, floor_time
from spreadwatch.operators.blocks import TimeBlocks, fit_blocks
from spreadwatch.operators.dedup import first_per_key
from spreadwatch.operators.series import lag_by_time
from spreadwatch.schemas import PRICE_KEY, PRICES

# Identifies a price series: one symbol on one exchange.
SERIES_KEY = ("symbol", "exchange")

# Sort order for deduplication; the first row per key is kept.
FIRST_FETCHED_ORDER = ("fetched_at", "source_row_id", "close_price")

# Log returns are clipped to this magnitude so that a single feed error cannot dominate a fit.
RETURN_LIMIT = 0.01

# Polling interval of the collectors.
POLL_SECONDS = 5 * MINUTE


def filter_positive_closes(prices: DataFrame) -> DataFrame:
    """Keep rows with a positive close; spreads and returns are undefined otherwise."""
    return prices.filter(col("close_price") > 0)


def fit_price_blocks(prices: DataFrame) -> TimeBlocks:
    """Choose time blocks that distribute even the largest price series across tasks."""
    return fit_blocks(prices, SERIES_KEY, "event_ts")


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Keep one full row per key, breaking ties on all columns for a deterministic result."""
    tie_break_cols = [
        name
        for name in PRICES.columns
        if name not in (*PRICE_KEY, *FIRST_FETCHED_ORDER)
    ]
    return first_per_key(prices, PRICE_KEY, [*FIRST_FETCHED_ORDER, *tie_break_cols])


def get_closes(prices: DataFrame) -> DataFrame:
    """Return one positive close per exchange, symbol and timestamp."""
    deduplicated = first_per_key(
        filter_positive_closes(prices), PRICE_KEY, FIRST_FETCHED_ORDER
    )
    return deduplicated.select("exchange", "symbol", "event_ts", "close_price")


def _filter_usd_markets(prices: DataFrame) -> DataFrame:
    with_base_symbol = filter_positive_closes(prices).withColumn(
        "base_symbol", dollar_base_asset()
    )
    return with_base_symbol.filter(col("base_symbol").isNotNull())


def get_usd_closes(prices: DataFrame) -> DataFrame:
    """Return USD market closes by coin. Only these are comparable across exchanges."""
    keys = ["event_ts", "base_symbol", "exchange"]
    return first_per_key(_filter_usd_markets(prices), keys, FIRST_FETCHED_ORDER).select(
        *keys, "close_price"
    )


def get_period_closes(prices: DataFrame, seconds: int) -> DataFrame:
    """Return the last USD close per coin and exchange in each tumbling window of ``seconds``."""
    keys = ["period_start", "base_symbol", "exchange"]
    with_period = _filter_usd_markets(prices).withColumn(
        "period_start", floor_time("event_ts", seconds)
    )
    latest = first_per_key(with_period, keys, [desc("event_ts"), *FIRST_FETCHED_ORDER])
    return latest.select(*keys, "event_ts", "close_price")


def compute_log_returns(
    df: DataFrame, keys: Sequence[str], time: str, seconds: int
) -> DataFrame:
    """Compute the clipped ``log_return`` of each close with another exactly ``seconds`` earlier."""
    close = col("close")
    prev_close = col("earlier")
    closes = df.select(*keys, time, col("close_price").cast("double").alias("close"))
    return (
        lag_by_time(closes, keys, time, {"earlier": close}, seconds)
        .filter(prev_close.isNotNull())
        .select(
            *keys,
            time,
            clip(log_ratio(close, prev_close), RETURN_LIMIT).alias("log_return"),
        )
    )


def compute_candle_returns(prices: DataFrame) -> DataFrame:
    """Compute log returns between consecutive candles."""
    return compute_log_returns(
        get_closes(prices.filter(is_candle())), ["symbol"], "event_ts", CANDLE_SECONDS
    )


def build_poll_slots(prices: DataFrame) -> DataFrame:
    """Join the last ticker per coin and five-minute slot to the candle for the same minute."""
    tickers = get_period_closes(prices.filter(is_ticker()), POLL_SECONDS).select(
        floor_time("event_ts", MINUTE).alias("event_ts"),
        "base_symbol",
        col("period_start").alias("slot_start"),
        col("close_price").alias("price_a"),
    )
    candles = get_usd_closes(prices.filter(is_candle()))
    return tickers.join(candles, ["event_ts", "base_symbol"]).select(
        "slot_start", "base_symbol", "price_a", col("close_price").alias("price_b")
    )
