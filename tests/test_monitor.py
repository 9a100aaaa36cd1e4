"""Tests for monitor behavior not covered by SQL comparisons: row order, parameters and publishing."""

import re
from datetime import timedelta
from pathlib import Path

import pytest

from spreadwatch.jobs.publish import build_panels, publish, read_published
from spreadwatch.queries import catalog, monitor
from spreadwatch.sources.lake import Lake
from tests.support.compare import assert_same_rows, values
from tests.support.rows import AS_OF, candle_row, opportunity_row, ticker_row


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("latest_prices", ["base_symbol", "exchange"], False),
        ("symbol_list", ["symbol"], False),
        ("price_history", ["event_ts"], False),
        ("symbol_history", ["event_ts"], False),
        ("spread_trend", ["detected_at"], False),
        ("hourly_ingestion", ["hour_bucket"], False),
        ("recent_prices", ["event_ts"], True),
        ("recent_opportunities", ["detected_at"], True),
        ("top_opportunities", ["spread_pct"], True),
        ("run_history", ["scheduled_time"], True),
    ],
)
def test_query_results_are_sorted(spark, folders, name, columns, descending):
    rows = catalog()[name](spark, folders["awkward"]).collect()
    sort_keys = [
        [(row[column] is None, row[column]) for column in columns] for row in rows
    ]
    assert len(sort_keys) > 5 and sort_keys == sorted(sort_keys, reverse=descending)


def test_symbol_history_filters_by_coin_and_as_of_time(spark, lake_of):
    rows = [ticker_row("00:00", 1, "ETHUSDT"), ticker_row("05:00", 2, "ETHUSDT")]
    lake_root = lake_of(
        prices=[*rows, ticker_row("05:00", 3), ticker_row("05:00", 4, "ETHBTC")]
    ).root
    assert values(
        monitor.symbol_history(spark, lake_root, coin="ETH"), "close_price"
    ) == [1, 2]
    later_as_of = AS_OF + timedelta(microseconds=1)
    assert values(
        monitor.symbol_history(spark, lake_root, later_as_of, "ETH"), "close_price"
    ) == [2]


def test_zero_max_spread_is_formatted_as_na(spark, lake_of):
    lake_root = lake_of(arbitrage_opportunities=[opportunity_row(1, "05:00", "0")]).root
    assert (
        dict(monitor.formatted_kpis(spark, lake_root).collect())["max_spread"] == "n/a"
    )


def test_published_panels_match_query_results(spark, folders, tmp_path):
    lake = Lake(spark, folders["awkward"])
    publish(lake, str(tmp_path), AS_OF)
    for name in build_panels(lake, AS_OF):
        expected = catalog()[name](spark, lake.root).collect()
        assert_same_rows(read_published(spark, str(tmp_path), name), expected)


def test_read_published_returns_latest_complete_snapshot(spark, lake_of, tmp_path):
    lake = lake_of(prices=[ticker_row("05:00", 1)])
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, output_dir)

    publish(lake, output_dir, AS_OF)
    latest_report = publish(lake, output_dir, AS_OF + timedelta(days=1))
    assert read_published(spark, output_dir, "price_history").count() == 0

    Path(latest_report.location, "manifest", "_SUCCESS").unlink()
    assert read_published(spark, output_dir, "price_history").count() == 1


def test_trailing_window_panels_prune_date_partitions(spark, folders, lake_of, capsys):
    source_lake = Lake(spark, folders["awkward"])
    lake = lake_of()
    lake.raw.append(source_lake.raw.read())
    lake.prices.append(source_lake.prices.read())
    panels = build_panels(lake, AS_OF)
    for name in ("price_history", "hourly_ingestion"):
        panels[name].explain("formatted")
        assert re.search(r"PartitionFilters: .*>= 2024-01-0", capsys.readouterr().out)


def test_spread_board_rounds_half_to_even_at_any_magnitude(spark, lake_of):
    closes = {
        "A": ("200.0001", 200),
        "B": ("200.0003", 200),
        "C": ("9e15", "3e-12"),
        "D": (-1, 1),
    }
    rows = [ticker_row("05:00", a, f"{coin}USDT") for coin, (a, _) in closes.items()]
    rows += [candle_row("05:00", b, f"{coin}-USD") for coin, (_, b) in closes.items()]
    board_df = monitor.formatted_spread_board(spark, lake_of(prices=rows).root)
    spreads = [spread for _, spread in values(board_df, "symbol", "spread")]
    assert spreads == ["0.0000%", "0.0002%", f"{3 * 10**29 - 100}.0000%", None]
