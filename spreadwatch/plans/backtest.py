"""Backtest paper trades on the cross-exchange spread.

Whether a position opens depends on when the previous one closed. The exit of every candidate
position is therefore computed independently first. Following the links from each exit to the
next entry then identifies the positions that actually open.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, signum, struct, when

from spreadwatch.exchanges import CANDLE_EXCHANGE, TICKER_EXCHANGE
from spreadwatch.functions import spreads
from spreadwatch.functions.spreads import DEFAULT_THRESHOLD_PCT, Percent
from spreadwatch.operators.blocks import fit_blocks
from spreadwatch.operators.chains import filter_reachable_rows
from spreadwatch.operators.joins import asof_join
from spreadwatch.operators.series import fill_from_nearest
from spreadwatch.plans.cross_exchange import asof_spreads
from spreadwatch.sources.scratch import materialize

_COIN_KEY = ["base_symbol"]


def simulate_paper_trades(
    prices: DataFrame,
    threshold_pct: Percent = DEFAULT_THRESHOLD_PCT,
    timeout_seconds: int = 3600,
    max_age_seconds: int = 60,
) -> DataFrame:
    """Simulate spread trades and return one row per position. Fees are ignored.

    Each coin has at most one open position. A spread at or above the threshold opens one: buy
    on the cheaper exchange and sell the same amount on the other. It closes when the long leg
    is no longer cheaper, or otherwise at the first observation after the timeout. An observation
    that closes a position cannot also open one.
    """
    ticker = col("ticker_price")
    candle = col("candle_price")
    event_ts = col("event_ts")
    fresh_spreads = asof_spreads(prices).filter(col("age_seconds") <= max_age_seconds)
    observations = materialize(
        fresh_spreads.select(*_COIN_KEY, event_ts, ticker, candle), "observations"
    )
    blocks = fit_blocks(observations, _COIN_KEY, "event_ts").repeated_after(
        timeout_seconds
    )
    bfill_options = {"backward": True, "blocks": blocks}

    is_entry = spreads.spread_meets_threshold(ticker, candle, threshold_pct) & (
        ticker != candle
    )
    observations = fill_from_nearest(
        observations,
        _COIN_KEY,
        "event_ts",
        {"next_opening": when(is_entry, event_ts)},
        **bfill_options,
    )
    observations = materialize(observations, "observations")
    exit_struct = struct(event_ts, ticker, candle, "next_opening")
    convergence_exits = {
        "risen": when(ticker >= candle, exit_struct),
        "fallen": when(ticker <= candle, exit_struct),
    }
    candidates = fill_from_nearest(
        observations, _COIN_KEY, "event_ts", convergence_exits, **bfill_options
    ).filter(is_entry)
    deadlines = candidates.select(
        *_COIN_KEY,
        event_ts.alias("opened_at"),
        (event_ts + timedelta(seconds=timeout_seconds)).alias("event_ts"),
        ticker,
        candle,
        when(ticker < candle, col("risen")).otherwise(col("fallen")).alias("converged"),
    )
    timeout_exits = observations.select(
        *_COIN_KEY, event_ts, exit_struct.alias("timeout")
    )
    candidate_exits = asof_join(
        materialize(deadlines, "deadlines"),
        timeout_exits,
        _COIN_KEY,
        "event_ts",
        **bfill_options,
    )

    first_exit = least("converged", "timeout")
    ticker_return, candle_return = (
        spreads.percent_of(first_exit[name] - col(name), col(name))
        for name in ("ticker_price", "candle_price")
    )
    outcome = when(first_exit.isNull(), "open").when(
        first_exit == col("converged"), "converged"
    )
    positions = candidate_exits.select(
        *_COIN_KEY,
        "opened_at",
        when(ticker < candle, TICKER_EXCHANGE)
        .otherwise(CANDLE_EXCHANGE)
        .alias("buy_on"),
        first_exit["event_ts"].alias("closed_at"),
        outcome.otherwise("timeout").alias("outcome"),
        (signum(candle - ticker) * (ticker_return - candle_return)).alias("return_pct"),
        first_exit["next_opening"].alias("next_opening"),
    )
    executed_positions = filter_reachable_rows(
        materialize(positions, "positions"), _COIN_KEY, "opened_at", "next_opening"
    )
    return executed_positions.drop("next_opening")
