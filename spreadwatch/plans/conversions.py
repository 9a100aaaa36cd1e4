"""Model markets as a graph of assets to find conversion rates and arbitrage cycles.

A market ``A-B`` at ``rate`` converts one A into ``rate`` B, or one B into ``1 / rate`` A.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    inline,
    length,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from spreadwatch.exchanges import DOLLAR, DOLLAR_SUFFIX, TICKER_EXCHANGE
from spreadwatch.functions import spreads
from spreadwatch.functions.spreads import DEFAULT_THRESHOLD_PCT, Percent
from spreadwatch.functions.symbols import (
    is_candle,
    is_product,
    is_ticker,
    product_base,
    product_quote,
)
from spreadwatch.functions.times import timestamp_ntz_literal
from spreadwatch.operators import graph
from spreadwatch.operators.dedup import first_per_key
from spreadwatch.plans.closes import (
    FIRST_FETCHED_ORDER,
    SERIES_KEY,
    get_closes,
    filter_positive_closes,
)
from spreadwatch.sources.scratch import materialize


def _newest(prices: DataFrame) -> DataFrame:
    return first_per_key(
        filter_positive_closes(prices),
        SERIES_KEY,
        [desc("event_ts"), *FIRST_FETCHED_ORDER],
    )


def _candle_markets(prices: DataFrame) -> DataFrame:
    latest_candles = _newest(prices.filter(is_candle())).filter(is_product())
    return latest_candles.withColumns(
        {"base": product_base(), "quote": product_quote()}
    )


def _ticker_markets(prices: DataFrame, candles: DataFrame) -> DataFrame:
    """Return the latest tickers with each symbol split into ``base`` and ``quote``.

    Ticker symbols have no separator, so suffixes are matched against the assets in ``candles``.
    A USD quote is preferred, then a split into two known assets, then the longest quote. Both
    columns are null if the symbol does not end in a known asset.
    """
    usd_suffix = DOLLAR_SUFFIX[TICKER_EXCHANGE]
    symbol = col("symbol")
    usd_asset = prices.sparkSession.range(1).select(lit(usd_suffix))
    assets = candles.select(explode(array("base", "quote"))).union(usd_asset).distinct()
    latest_tickers = materialize(_newest(prices.filter(is_ticker())), "tickers")
    splits = (
        latest_tickers.select(
            symbol, explode(sequence(lit(1), length(symbol))).alias("cut")
        )
        .selectExpr(
            "symbol", "left(symbol, cut) AS base", "substr(symbol, cut + 1) AS quote"
        )
        .join(assets.toDF("quote"), "quote")
        .join(assets.toDF("base").withColumn("is_known", lit(True)), "base", "left")
    )
    split_priority = [col("quote") != usd_suffix, "is_known", length("base")]
    best_splits = first_per_key(splits, ["symbol"], split_priority).replace(
        usd_suffix, DOLLAR, "quote"
    )
    return latest_tickers.join(
        best_splits.filter("base != quote").drop("is_known"), "symbol", "left"
    )


def _build_trade_edges(markets: DataFrame, fee_pct: float = 0.0) -> DataFrame:
    """Build both directed edges per market, materialized since traversals read them repeatedly."""
    rate = col("close_price").cast("double")
    fee_multiplier = 1 - fee_pct / 100
    directions = ("base", "quote", fee_multiplier * rate), (
        "quote",
        "base",
        fee_multiplier / rate,
    )
    edge_structs = (
        struct(
            col(source).alias("source"),
            col(target).alias("target"),
            net_rate.alias("rate"),
        )
        for source, target, net_rate in directions
    )
    label = struct("symbol", "exchange", "event_ts")
    edges = markets.select(label.alias("label"), inline(array(*edge_structs)))
    return materialize(edges, "trades")


def implied_dollar_prices(prices: DataFrame) -> DataFrame:
    """Price each asset in USD via the shortest path through candle markets, if one exists."""
    edges = _build_trade_edges(_candle_markets(prices))
    assets = edges.select(col("source").alias("node")).distinct()
    return assets.join(graph.find_shortest_paths(edges, DOLLAR), "node", "left").select(
        col("node").alias("asset"),
        "hops",
        col("label.symbol").alias("via_symbol"),
        col("worth").alias("usd_price"),
    )


def best_conversions(prices: DataFrame, max_trades: int = 4) -> DataFrame:
    """Return each asset's best USD conversion rate alongside its direct rate."""
    return graph.find_best_rates(
        _build_trade_edges(_candle_markets(prices)), DOLLAR, max_trades
    ).select(
        col("node").alias("asset"),
        col("best").alias("best_usd"),
        col("direct").alias("direct_usd"),
    )


def latest_trade_edges(
    prices: DataFrame, fee_pct: float = 0.0, max_rate_age: timedelta | None = None
) -> DataFrame:
    """Return trade edges for both exchanges at their latest rates, net of ``fee_pct``.

    Rates more than ``max_rate_age`` older than the latest rate overall are excluded as stale.
    Tickers with unknown assets are dropped and their count is logged.
    """
    candles = materialize(_candle_markets(prices), "candles")
    markets = materialize(
        candles.unionByName(_ticker_markets(prices, candles)), "markets"
    )
    is_unknown = col("quote").isNull()
    unknown_count, latest_ts = markets.agg(
        count_if(is_unknown), F.max("event_ts")
    ).first()
    if unknown_count:
        logging.getLogger(__name__).warning(
            "%d ticker symbols end in no known asset", unknown_count
        )
    if latest_ts and max_rate_age is not None:
        markets = markets.filter(
            col("event_ts") >= timestamp_ntz_literal(latest_ts - max_rate_age)
        )
    return _build_trade_edges(markets.filter(~is_unknown), fee_pct)


def find_arbitrage_cycles(
    prices: DataFrame,
    fee_pct: float = 0.0,
    min_gain_pct: float = 1e-9,
    max_rate_age: timedelta | None = None,
) -> DataFrame:
    """Find profitable cycles in ``latest_trade_edges``.

    Returns all profitable cycles of two or three trades, and the best ones of any greater length.
    By default rates may be of any age, so each cycle includes the timestamp of its oldest rate.
    """
    markets = transform(
        "labels", lambda label: concat_ws(":", label["exchange"], label["symbol"])
    )
    return (
        graph.find_profitable_cycles(latest_trade_edges(prices, fee_pct, max_rate_age))
        .select(
            col("nodes")[0].alias("start_asset"),
            size("labels").alias("trades"),
            array_join("nodes", " > ").alias("assets"),
            array_join(markets, " > ").alias("markets"),
            array_min("labels.event_ts").alias("oldest_rate_ts"),
            (100 * (col("rate") - 1)).alias("gain_pct"),
        )
        .filter(col("gain_pct") >= min_gain_pct)
    )


def triangular_spreads(
    prices: DataFrame, threshold_pct: Percent = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Find minutes where ``A-USD`` and ``A-B`` times ``B-USD`` differ by at least the threshold."""
    candles = get_closes(prices.filter(is_candle() & is_product()))
    is_usd_market = col("symbol").endswith(f"-{DOLLAR}")
    cross_rates = candles.filter(~is_usd_market).select(
        "event_ts",
        product_base().alias("base_symbol"),
        product_quote().alias("via_symbol"),
        col("close_price").alias("cross_price"),
    )

    def select_usd_leg(asset_col: str, price_col: str) -> DataFrame:
        return candles.filter(is_usd_market).select(
            "event_ts",
            product_base().alias(asset_col),
            col("close_price").alias(price_col),
        )

    direct = col("direct_price")
    cross = col("cross_price")
    via = col("via_price")
    implied = cross.cast("double") * via.cast("double")
    return (
        cross_rates.join(
            select_usd_leg("base_symbol", "direct_price"), ["event_ts", "base_symbol"]
        )
        .join(select_usd_leg("via_symbol", "via_price"), ["event_ts", "via_symbol"])
        .filter(
            spreads.product_spread_meets_threshold(direct, cross, via, threshold_pct)
        )
        .select(
            "base_symbol",
            "via_symbol",
            "event_ts",
            "direct_price",
            implied.alias("implied_price"),
            spreads.spread_pct(direct.cast("double"), implied).alias("spread_pct"),
        )
    )
