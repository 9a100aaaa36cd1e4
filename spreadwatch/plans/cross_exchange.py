"""Cross-exchange comparisons in more detail than the detector provides, for USD markets only."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    max_by,
    sequence,
    struct,
    when,
)

from spreadwatch.exchanges import (
    CANDLE_EXCHANGE,
    CANDLE_SECONDS,
    EXCHANGES,
    TICKER_EXCHANGE,
)
from spreadwatch.functions import spreads, statistics
from spreadwatch.functions.spreads import DEFAULT_THRESHOLD_PCT, Percent
from spreadwatch.functions.symbols import dollar_base_asset, is_candle, is_ticker
from spreadwatch.functions.times import (
    MINUTE,
    to_utc_date,
    floor_time,
    seconds_between,
    slot,
    slot_start,
)
from spreadwatch.operators.dedup import first_per_key
from spreadwatch.operators.joins import asof_join
from spreadwatch.operators.series import lag_by_time
from spreadwatch.plans.closes import (
    POLL_SECONDS,
    RETURN_LIMIT,
    get_usd_closes,
    compute_log_returns,
    get_period_closes,
    build_poll_slots,
    fit_price_blocks,
)
from spreadwatch.plans.payloads import parse_quotes


def asof_spreads(prices: DataFrame) -> DataFrame:
    """Compute each ticker's spread against the last closed candle, avoiding look-ahead bias."""
    candle_duration = timedelta(seconds=CANDLE_SECONDS)
    tickers = get_usd_closes(prices.filter(is_ticker())).select(
        "base_symbol", "event_ts", col("close_price").alias("ticker_price")
    )
    closed_candles = get_usd_closes(prices.filter(is_candle())).select(
        "base_symbol",
        (col("event_ts") + candle_duration).alias("event_ts"),
        col("event_ts").alias("candle_ts"),
        col("close_price").alias("candle_price"),
    )
    age = seconds_between(col("candle_ts") + candle_duration, "event_ts")
    spread = spreads.signed_spread_pct(col("ticker_price"), col("candle_price"))
    return asof_join(
        tickers,
        closed_candles,
        ["base_symbol"],
        "event_ts",
        blocks=fit_price_blocks(prices),
    ).withColumns(
        {"age_seconds": floor(age).cast("bigint"), "signed_spread_pct": spread}
    )


def _join_candle_close(quotes: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each quote to the candle ``close_price`` for the same coin and minute."""
    join_key_exprs = {
        "base_symbol": dollar_base_asset(),
        "event_ts": floor_time("fetched_at", MINUTE),
    }
    candles = get_usd_closes(prices.filter(is_candle())).drop("exchange")
    return quotes.withColumns(join_key_exprs).join(candles, ["event_ts", "base_symbol"])


def executable_spreads(
    raw: DataFrame, prices: DataFrame, threshold_pct: Percent = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Return quotes whose same-minute candle closed outside the bid-ask range.

    The spread to the bid or ask must be at least ``threshold_pct``. Fees are ignored.
    """
    bid = col("bid")
    ask = col("ask")
    close = col("close_price")
    execution_price = when(close > ask, ask).when(close < bid, bid)
    return (
        _join_candle_close(parse_quotes(raw), prices)
        .filter(spreads.spread_meets_threshold(close, execution_price, threshold_pct))
        .select(
            "id",
            "base_symbol",
            "fetched_at",
            "bid",
            "ask",
            close.alias("candle_price"),
            when(close > ask, TICKER_EXCHANGE)
            .otherwise(CANDLE_EXCHANGE)
            .alias("buy_on"),
            spreads.spread_pct(close, execution_price).alias("edge_pct"),
        )
    )


def fee_sensitivity(
    raw: DataFrame, prices: DataFrame, fees_bps: Sequence[int] = (0, 1, 2, 5, 10, 25)
) -> DataFrame:
    """Count profitable trades and sum their profit by coin and fee (basis points per leg).

    Each trade executes the quantity quoted at the ticker's best bid or ask against the candle
    close. Quotes are deduplicated, so one that was loaded twice counts once.
    """
    bid = col("bid")
    ask = col("ask")
    close = col("close_price")

    def build_trade(buy_price: Column, sell_price: Column, size_col: str) -> Column:
        return struct(
            buy_price.alias("paid"),
            sell_price.alias("received"),
            col(size_col).alias("size"),
        )

    best_trade = when(close > ask, build_trade(ask, close, "ask_quantity")).when(
        close < bid, build_trade(close, bid, "bid_quantity")
    )
    buy_price = col("deal.paid")
    sell_price = col("deal.received")
    size = col("deal.size")
    fees = (sell_price + buy_price) * col("fee_bps").cast("decimal(5,0)")
    margin_bps = ((sell_price - buy_price) * 10_000 - fees).cast("double")
    return (
        _join_candle_close(
            first_per_key(parse_quotes(raw), ["fetched_at", "symbol"], ["id"]), prices
        )
        .select("base_symbol", best_trade.alias("deal"))
        .filter(size > 0)
        .withColumn("fee_bps", explode(lit(list(fees_bps))))
        .withColumn("profit", margin_bps / 10_000 * size.cast("double"))
        .groupBy("base_symbol", "fee_bps")
        .agg(
            count("*").alias("deals"),
            count_if(col("profit") > 0).alias("paying_deals"),
            F.sum(greatest("profit", lit(0.0))).alias("profit_usd"),
        )
    )


def minute_grid(prices: DataFrame, fill_minutes: int = 10) -> DataFrame:
    """Resample both exchanges' prices to whole minutes with a forward fill.

    Each price is filled for less than ``fill_minutes``, and only until the next price on the
    same day. Fills from two days may overlap at midnight, where the later price takes precedence.
    """
    # Shift by just under a minute so that flooring rounds each timestamp up to the minute grid.
    ceil_offset = timedelta(minutes=1, microseconds=-1)
    minute_closes = get_period_closes(
        prices.withColumn("event_ts", col("event_ts") + ceil_offset), MINUTE
    )
    day_window = Window.partitionBy(
        "base_symbol", "exchange", to_utc_date("period_start")
    )
    fill_start = col("first")
    fill_end = least(
        fill_start + fill_minutes, lead(fill_start).over(day_window.orderBy(fill_start))
    )
    exchange_prices = (
        max_by("close_price", when(col("exchange") == exchange, fill_start)).alias(
            exchange
        )
        for exchange in EXCHANGES
    )
    return (
        minute_closes.withColumn("first", slot("period_start", MINUTE))
        .withColumn("last", fill_end - 1)
        .withColumn("point", explode(sequence("first", "last")))
        .groupBy("base_symbol", "point")
        .agg(*exchange_prices)
        .select(
            "base_symbol", slot_start("point", MINUTE).alias("minute_ts"), *EXCHANGES
        )
    )


def lead_lag(
    prices: DataFrame, max_lag_minutes: int = 3, min_matches: int = 3
) -> DataFrame:
    """Compute the cross-correlation of the exchanges' five-minute returns per coin and lag.

    A peak at a positive lag means that the tickers lead the candles.
    """
    returns = compute_log_returns(
        get_period_closes(prices, MINUTE),
        ["base_symbol", "exchange"],
        "period_start",
        POLL_SECONDS,
    ).withColumn("minute", slot("period_start", MINUTE))
    lags = sequence(lit(-max_lag_minutes), lit(max_lag_minutes))
    tickers = (
        returns.filter(is_ticker())
        .withColumn("lag_minutes", explode(lags))
        .withColumn("minute", col("minute") + col("lag_minutes"))
        .select(
            "minute", "base_symbol", "lag_minutes", col("log_return").alias("ticker")
        )
    )
    candles = returns.filter(is_candle()).select(
        "minute", "base_symbol", col("log_return").alias("candle")
    )
    return (
        tickers.join(candles, ["minute", "base_symbol"])
        .groupBy("base_symbol", "lag_minutes")
        .agg(
            count("*").alias("matches"),
            statistics.correlation("ticker", "candle").alias("correlation"),
        )
        .filter(col("matches") >= min_matches)
    )


def spread_half_life(prices: DataFrame, min_samples: int = 5) -> DataFrame:
    """Estimate the half-life of each coin's cross-exchange spread by fitting an AR(1) model."""
    log_spread = spreads.clip(
        spreads.log_ratio(col("price_a"), col("price_b")), RETURN_LIMIT
    )
    slot_spreads = build_poll_slots(prices).select(
        "base_symbol", "slot_start", log_spread.alias("gap")
    )
    slope = col("slope")
    half_life = when(
        (slope > 0) & (slope < 1), POLL_SECONDS / MINUTE * math.log(0.5) / log(slope)
    )
    return (
        lag_by_time(
            slot_spreads,
            ["base_symbol"],
            "slot_start",
            {"earlier": col("gap")},
            POLL_SECONDS,
        )
        .filter(col("earlier").isNotNull())
        .groupBy("base_symbol")
        .agg(
            count("*").alias("samples"),
            statistics.slope("gap", "earlier").alias("slope"),
            statistics.intercept("gap", "earlier").alias("intercept"),
        )
        .filter(col("samples") >= min_samples)
        .withColumn("half_life_minutes", half_life)
    )
