"""Tests comparing approximate and heuristic queries with exact brute-force results."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from spreadwatch.plans.conversions import latest_trade_edges, find_arbitrage_cycles
from spreadwatch.plans.health import find_frozen_periods
from spreadwatch.queries import health, series, spreads, sql_statement
from spreadwatch.schemas import PRICES
from tests.support.compare import sql_rows, values
from tests.support.rows import at, candle_row, make_dataframe, ticker_row

parametrize_datasets = pytest.mark.parametrize("data", ["awkward", "sample", "empty"])


def assert_near_quantiles(
    estimates: list[float], probabilities: list[float], sorted_values: list[float]
):
    """Assert that the quantile estimates are sorted and each has a rank error within 0.5%."""
    count = len(sorted_values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        lower = sorted_values[max(math.floor((probability - 0.005) * count), 1) - 1]
        upper = sorted_values[
            min(math.ceil((probability + 0.005) * count) + 1, count) - 1
        ]
        assert lower - 1e-9 * abs(lower) <= estimate <= upper + 1e-9 * abs(upper)
    assert estimates == sorted(estimates)


@parametrize_datasets
def test_spread_quantiles(spark, folders, data):
    statement = sql_statement("sorted_spreads")
    exact = dict(sql_rows(folders[data], statement))
    actual = spreads.approx_spread_quantiles(spark, folders[data]).collect()
    assert {row[0]: row.pairs for row in actual} == {
        coin: len(s) for coin, s in exact.items()
    }
    for coin, _, *estimates in actual:
        assert_near_quantiles(estimates, [0.5, 0.9, 0.99], exact[coin])


@parametrize_datasets
def test_price_latency(spark, folders, data):
    statement = sql_statement("sorted_latencies")
    exact = dict(sql_rows(folders[data], statement))
    actual = health.approx_price_latency(spark, folders[data]).collect()
    assert {row[:2]: row.price_rows for row in actual} == {
        key: len(s) for key, s in exact.items()
    }
    for exchange, hour, _, *estimates, max_latency in actual:
        assert max_latency == pytest.approx(exact[exchange, hour][-1])
        assert_near_quantiles(estimates, [0.5, 0.95, 0.99], exact[exchange, hour])


@parametrize_datasets
def test_active_symbols(spark, folders, data):
    statement = sql_statement("exact_active_symbols")
    exact = {row[:2]: row[2:] for row in sql_rows(folders[data], statement)}
    actual = health.approx_active_symbols(spark, folders[data]).collect()
    assert {row[:2]: row.price_rows for row in actual} == {
        key: counts[0] for key, counts in exact.items()
    }
    for row in actual:
        assert row[3:] == pytest.approx(exact[row[:2]][1:], rel=0.04)


@parametrize_datasets
def test_correlated_products(spark, folders, data):
    statement = sql_statement("all_correlated_products")
    expected = dict(sql_rows(folders[data], statement))
    actual = series.correlated_products(spark, folders[data]).collect()
    assert [row.similarity for row in actual] == pytest.approx(
        [expected[row[:2]] for row in actual]
    )
    assert len({row[:2] for row in actual}) == len(actual) >= 0.9 * len(expected)


@parametrize_datasets
def test_cycle_gains_match_compounded_rates(spark, folders, data):
    statement = sql_statement("newest_rates")
    rates = dict(sql_rows(folders[data], statement))
    cycles = spreads.arbitrage_cycles(spark, folders[data]).collect()
    assert bool(cycles) == (data != "empty")
    for cycle in cycles:
        assets = cycle.assets.split(" > ")
        markets = cycle.markets.split(" > ")
        assert (
            assets[0] == assets[-1] == cycle.start_asset
            and len(set(markets)) == cycle.trades
        )
        amount = 1.0
        for (sold, bought), market in zip(pairwise(assets), markets, strict=True):
            direct_symbols = (f"{sold}-{bought}", f"{sold}{bought}", f"{sold}{bought}T")
            amount *= rates[market] ** (
                1 if market.partition(":")[2] in direct_symbols else -1
            )
        assert 0 < cycle.gain_pct == pytest.approx(100 * (amount - 1))


def test_cycles_span_exchanges_use_latest_rates_and_apply_fees(spark):
    rows = [
        candle_row("05:00", 100),
        candle_row("05:00", 10, "ETH-USD"),
        ticker_row("04:00", 9, "ETHBTC"),
    ]
    fair_df = make_dataframe(
        spark, PRICES, [*rows, ticker_row("05:00", "0.1", "ETHBTC")]
    )
    mispriced_df = make_dataframe(
        spark, PRICES, [*rows, ticker_row("05:00", "0.101", "ETHBTC")]
    )

    (cycle,) = find_arbitrage_cycles(mispriced_df).collect()
    assert (cycle.assets, cycle.gain_pct) == ("USD > ETH > BTC > USD", pytest.approx(1))
    assert find_arbitrage_cycles(mispriced_df, fee_pct=0.4).isEmpty()
    assert find_arbitrage_cycles(fair_df).isEmpty()


def test_finds_all_short_cycles_and_best_four_trade_cycle(spark, samples):
    prices_df = spark.read.parquet(str(samples / "sf0.1" / "prices.parquet"))
    edges_by_source = defaultdict(list)
    gains = defaultdict(list)
    for edge in latest_trade_edges(prices_df).collect():
        edges_by_source[edge.source].append(edge)

    def search_cycles(path: list[str], amount: float) -> None:
        for edge in edges_by_source[path[-1]]:
            if edge.target == path[0] and amount * edge.rate > 1 + 1e-11:
                gains[len(path)].append(100 * (amount * edge.rate - 1))
            elif edge.target > path[0] and edge.target not in path and len(path) < 4:
                search_cycles([*path, edge.target], amount * edge.rate)

    for asset in list(edges_by_source):
        search_cycles([asset], 1.0)
    actual = values(find_arbitrage_cycles(prices_df), "trades", "gain_pct")
    for length in (2, 3):
        assert [gain for n, gain in actual if n == length] == pytest.approx(
            sorted(gains[length])
        )
    assert max(gain for n, gain in actual if n == 4) == pytest.approx(max(gains[4]))


def test_long_cycle_can_be_profitable_after_fees_when_shorter_cycles_are_not(spark):
    rates = {"A-USD": 1, "B-USD": 1, "C-USD": 1, "A-B": "1.01", "B-C": "1.01"}
    rows = [
        candle_row("04:00" if symbol == "A-B" else "05:30", rates[symbol], symbol)
        for symbol in rates
    ]
    prices_df = make_dataframe(spark, PRICES, rows)
    assert values(find_arbitrage_cycles(prices_df, fee_pct=0.4), "assets") == [
        "USD > A > B > C > USD"
    ]
    assert find_arbitrage_cycles(
        prices_df, fee_pct=0.4, max_rate_age=timedelta(hours=1)
    ).isEmpty()


def test_data_gap_ends_frozen_period(spark):
    times = [
        "01:00",
        "01:05",
        "01:20",
        "01:25",
        "03:00",
        "03:05",
        "03:10",
        "05:00",
        "05:15:01",
    ]
    periods_df = find_frozen_periods(
        make_dataframe(spark, PRICES, [ticker_row(time, 7) for time in times])
    )
    assert values(periods_df, "first_ts", "last_ts", "price_rows") == [
        (at("01:00"), at("01:25"), 4)
    ]
