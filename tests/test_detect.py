"""Tests for spread detection."""

from decimal import Decimal

import pytest

from spreadwatch.jobs.detect import detect
from spreadwatch.plans.pairs import SpreadRule, match_prices
from spreadwatch.queries import sql_statement
from spreadwatch.queries.layers import detect_arbitrage
from spreadwatch.schemas import OPPORTUNITIES, PRICES, REJECTED_PAIRS
from tests.support.compare import assert_matches_sql, values
from tests.support.rows import (
    AS_OF,
    at,
    candle_row,
    make_dataframe,
    opportunity_row,
    ticker_row,
)


@pytest.mark.parametrize(
    ("time", "gaps"),
    [("05:30:00.9", [0, 60, 60]), ("05:30:01", [1, 59]), ("05:29:59.9", [1, 59])],
)
def test_ticker_matches_all_candles_within_sixty_whole_seconds(spark, time, gaps):
    rows = [
        ticker_row(time, 100),
        *(candle_row(start, 101) for start in ("05:29", "05:30", "05:31")),
    ]
    assert (
        values(match_prices(make_dataframe(spark, PRICES, rows)), "ts_diff_seconds")
        == gaps
    )


def test_threshold_is_inclusive_and_lowering_it_inserts_only_new_pairs(lake_of):
    closes = {"05:10": "100.05", "05:20": "100.049999999", "05:30": "100.001"}
    tickers = [ticker_row(time, 100) for time in closes]
    lake = lake_of(
        prices=tickers + [candle_row(time, close) for time, close in closes.items()]
    )

    report = detect(lake, AS_OF)
    assert report.message == "Inserted 1 new opportunities (threshold=0.05%)"
    assert values(lake.opportunities.read(), "event_ts_a") == [at("05:10")]
    assert detect(lake, AS_OF).rows_inserted == 0

    assert detect(lake, AS_OF, SpreadRule(threshold_pct=0.01)).rows_inserted == 1
    assert values(lake.opportunities.read(), "spread_pct") == [Decimal("0.05")] * 2


def test_lookback_applies_to_both_sides_and_has_no_upper_bound(lake_of):
    prices = [
        ticker_row("04:59:59.999999", 100),
        ticker_row("05:00", 100),
        candle_row("05:00", 101),
    ]
    prices += [ticker_row("06:30", 100), candle_row("06:30", 101)]
    prices += [ticker_row("2024-01-01 23:59:30", 100), candle_row("00:00", 101)]
    lake = lake_of(prices=prices)

    detect(lake, AS_OF)
    assert values(lake.opportunities.read(), "event_ts_a") == [at("05:00"), at("06:30")]
    assert detect(lake, AS_OF, SpreadRule(lookback=None)).rows_inserted == 2


def test_existing_pair_is_skipped_even_if_prices_differ(lake_of):
    lake = lake_of(
        prices=[ticker_row("05:30", 5), candle_row("05:30", 6)],
        arbitrage_opportunities=[opportunity_row(1, "05:30")],
    )
    assert detect(lake, AS_OF).rows_inserted == 0
    assert values(lake.opportunities.read(), "price_a") == [100]


def test_pairs_exceeding_column_limits_are_quarantined_once(lake_of):
    prices = [ticker_row("05:30", 1), ticker_row("05:30", 0), candle_row("05:30", 101)]
    prices += [
        ticker_row("05:30", 1, "ELEVENCHARSUSDT"),
        candle_row("05:30", 2, "ELEVENCHARS-USD"),
    ]
    lake = lake_of(prices=prices)

    assert [detect(lake, AS_OF).pairs_quarantined for _ in range(2)] == [2, 0]
    assert values(lake.table(REJECTED_PAIRS).read(), "reason") == [
        "long_symbol",
        "spread_overflow",
    ]
    assert lake.opportunities.read().isEmpty()


@pytest.mark.parametrize("data", ["awkward", "sample", "empty"])
def test_inserted_rows_match_sql_except_for_ids(spark, folders, data):
    inserted_df = detect_arbitrage(spark, folders[data])
    assert inserted_df.dtypes == list(OPPORTUNITIES.columns.items())
    assert len(set(values(inserted_df, "id")) - {None}) == inserted_df.count()
    statement = sql_statement("new_spreads_of_last_hour")
    assert_matches_sql(inserted_df.drop("id"), folders[data], statement)


def test_duplicate_pairs_get_unique_ids(lake_of):
    lake = lake_of(prices=[ticker_row("05:30", 100), candle_row("05:30", 101)] * 2)
    assert [detect(lake, AS_OF).rows_inserted for _ in range(2)] == [4, 0]
    assert len(set(values(lake.opportunities.read(), "id"))) == 4
