"""Tests for compaction, candle upserts and full rebuilds, including recovery from interruptions."""

from datetime import date
from pathlib import Path

import pytest

from spreadwatch.jobs import maintenance
from spreadwatch.jobs.maintenance import CompactReport, UpsertReport
from spreadwatch.jobs.rebuild import RebuildReport, rebuild
from spreadwatch.schemas import FAILED_RESPONSES, PRICES, REJECTED_PAYLOADS, RESPONSES
from tests.support.compare import values
from tests.support.faults import fail_each_write_task_once, stop_at_write
from tests.support.rows import (
    AS_OF,
    candle_row,
    epoch,
    make_dataframe,
    raw_candle_row,
    response_row,
    ticker_row,
)

YESTERDAY = "2024-01-01 12:00"


def test_compaction_deduplicates_and_writes_one_file_per_small_partition(
    spark, lake_of
):
    lake = lake_of(prices=[candle_row(YESTERDAY, 1), candle_row(YESTERDAY, 2)])
    for close in (3, 4):
        lake.prices.append(
            make_dataframe(
                spark, PRICES, [candle_row("05:00", close), ticker_row("05:00", close)]
            )
        )

    with stop_at_write("prices"):
        maintenance.compact_prices(lake)
    assert lake.prices.read().count() == 6

    assert maintenance.compact_prices(lake, [date(2024, 1, 2)]) == CompactReport(2, 2)
    assert maintenance.compact_prices(lake) == CompactReport(3, 1)
    assert maintenance.compact_prices(lake) == CompactReport(3, 0)
    assert values(lake.prices.read(), "close_price") == [1, 3, 3]
    partitions = sorted(
        Path(path).parent.name for path in lake.prices.read_written().inputFiles()
    )
    assert partitions == ["event_date=2024-01-01", "event_date=2024-01-02"]


@pytest.fixture
def revised(lake_of):
    return lake_of(
        prices=[
            candle_row(YESTERDAY, 1),
            ticker_row("05:00", 2, "BTC-USD"),
            candle_row("05:00", 3),
            candle_row("05:00", 4, fetched_at="05:01"),
            candle_row("05:01", 5, fetched_at="05:06"),
        ],
        market_ticks_raw=[
            raw_candle_row(1, "05:00", 30, fetched_at="05:06"),
            raw_candle_row(2, "05:01", 50, fetched_at="05:06"),
            raw_candle_row(3, "05:02", 60, fetched_at="05:06"),
        ],
    )


def upsert(lake) -> UpsertReport:
    changes = maintenance.find_candle_changes(lake, lake.raw.read())
    return maintenance.apply_candle_changes(lake, changes, AS_OF)


def test_newer_fetch_replaces_all_rows_for_matching_key_only(revised):
    assert [upsert(revised), upsert(revised)] == [
        UpsertReport(1, 1),
        UpsertReport(0, 0),
    ]
    assert values(revised.prices.read(), "close_price") == [1, 2, 5, 30, 60]
    assert not list(Path(revised.root).rglob("event_date=2024-01-01"))


def test_interrupted_upsert_recovers_on_retry(revised):
    with stop_at_write("prices", after=True):
        upsert(revised)
    upsert(revised)
    assert values(revised.prices.read(), "close_price") == [1, 2, 5, 30, 60]


# Synthetic data: a duplicate ticker response, an invalid ticker, a revised candle and a failed request.
TICKERS = [
    {"symbol": "BTCUSDT", "lastPrice": "100"},
    {"symbol": "ETHUSDT", "lastPrice": "n/a"},
]
CAPTURED_RESPONSES = [
    response_row(1, "binance", TICKERS),
    response_row(2, "binance", TICKERS),
    response_row(
        3, "coinbase", [[epoch("05:30"), 1, 1, 1, close, 1] for close in (102, 101)]
    ),
    response_row(4, "coinbase", None, status=None),
]


@pytest.mark.parametrize(
    "stop", [None, "market_ticks_raw", "prices", "arbitrage_opportunities"]
)
def test_rebuild_recovers_from_interruption_at_any_stage(
    spark, lake_of, tmp_path, stop
):
    lake = lake_of()
    responses_df = make_dataframe(spark, RESPONSES, CAPTURED_RESPONSES)
    if stop:
        with stop_at_write(stop, after=True):
            rebuild(lake, responses_df, str(tmp_path), AS_OF)
    report = rebuild(lake, responses_df, str(tmp_path), AS_OF)

    assert stop or report == RebuildReport(6, 6, 2, 1)
    files_by_raw_id = dict(values(lake.raw.read(), "id", "s3_file_name"))
    assert len(files_by_raw_id) == 6 and all(
        (tmp_path / name).is_file() for name in files_by_raw_id.values()
    )
    assert values(lake.prices.read(), "close_price") == [100, 101]
    assert set(values(lake.prices.read(), "source_row_id")) < set(files_by_raw_id)
    assert values(lake.opportunities.read(), "spread_pct") == [1]
    assert values(lake.table(FAILED_RESPONSES).read(), "response_id") == [4]
    assert values(lake.table(REJECTED_PAYLOADS).read(), "reason") == ["bad_close"] * 2


def test_failed_write_tasks_leave_no_partial_output(
    spark, lake_of, tmp_path, monkeypatch
):
    fail_each_write_task_once(monkeypatch)
    lake = lake_of()
    report = rebuild(
        lake, make_dataframe(spark, RESPONSES, CAPTURED_RESPONSES), str(tmp_path), AS_OF
    )

    assert report == RebuildReport(6, 6, 2, 1)
    tables = (lake.raw, lake.prices, lake.opportunities)
    assert [table.read().count() for table in tables] == [6, 2, 1]
