"""Tests for merging raw rows into the prices table."""

from functools import partial
from pathlib import Path

import pytest

from spreadwatch.jobs.flatten import FlattenReport, RejectedRowsError, flatten
from spreadwatch.jobs.runs import log_minute_runs, run_with_logging
from spreadwatch.schemas import FLATTEN_TASK, RAW_TICKS, REJECTED_PAYLOADS
from spreadwatch.sources.lake import Lake
from tests.support.compare import values
from tests.support.rows import (
    AS_OF,
    at,
    candle_row,
    make_dataframe,
    raw_candle_row,
    raw_row,
    raw_ticker_row,
)


def test_flattens_tickers_and_candles_into_new_table(spark, tmp_path):
    pending_rows = [
        raw_ticker_row(
            1,
            "05:00:00.25",
            "3",
            openPrice="2",
            highPrice="4",
            lowPrice="1",
            volume="9",
        ),
        raw_candle_row(
            2, "04:59", 30, fetched_at="05:01", open=20, high=40, low=10, volume=None
        ),
    ]
    lake = Lake(spark, str(tmp_path / "new"))
    flatten(lake, make_dataframe(spark, RAW_TICKS, pending_rows), AS_OF)

    assert sorted(map(tuple, lake.prices.read().collect())) == [
        (
            "BTC-USD",
            "coinbase",
            at("04:59"),
            20,
            40,
            10,
            30,
            None,
            at("05:01"),
            2,
            AS_OF,
        ),
        (
            "BTCUSDT",
            "binance",
            at("05:00:00.25"),
            2,
            4,
            1,
            3,
            9,
            at("05:00:00.25"),
            1,
            AS_OF,
        ),
    ]


def test_keeps_first_write_per_key_and_is_idempotent(lake_of):
    lake = lake_of(
        prices=[candle_row("04:00", 1)],
        market_ticks_raw=[
            raw_candle_row(1, "04:00", 2),
            raw_candle_row(2, "05:00", 11, fetched_at="05:06"),
            raw_candle_row(3, "05:00", 10, fetched_at="05:01"),
            raw_candle_row(4, "05:00", "n/a", fetched_at="05:00"),
            raw_row(5, "other", "05:00", {}),
        ],
    )
    first_report, second_report = (
        flatten(lake, lake.raw.read(), AS_OF) for _ in range(2)
    )

    assert (first_report, second_report) == (
        FlattenReport(5, 1, 1),
        FlattenReport(5, 0, 1),
    )
    assert first_report.message == "Stream had 5 rows; inserted 1 new rows"
    assert values(lake.prices.read(), "close_price") == [1, 10]
    (rejected,) = lake.table(REJECTED_PAYLOADS).read().collect()
    assert (rejected.id, rejected.reason) == (
        4,
        "bad_close",
    ) and "n/a" in rejected.payload


def test_empty_input_writes_nothing(lake_of):
    lake = lake_of()
    assert flatten(lake, lake.raw.read(), AS_OF) == FlattenReport()
    assert not [path for path in Path(lake.root).iterdir() if path.is_dir()]


def test_strict_mode_fails_before_writing_and_logs_failure(lake_of):
    lake = lake_of(
        market_ticks_raw=[
            raw_ticker_row(1, "05:00"),
            raw_ticker_row(2, "05:01", volume="x"),
        ]
    )
    strict_run = partial(flatten, lake, lake.raw.read(), AS_OF, strict=True)
    with pytest.raises(RejectedRowsError, match="id 2: bad_number"):
        run_with_logging(lake, FLATTEN_TASK, AS_OF, strict_run)

    assert lake.prices.read().isEmpty()
    assert values(lake.run_log.read(), "name", "state") == [(FLATTEN_TASK, "FAILED")]


def test_minute_runs_are_logged_once(lake_of):
    fetch_times = ["05:00", "05:00:59", "05:01"]
    rows = [
        raw_candle_row(n, "04:00", fetched_at=time)
        for n, time in enumerate(fetch_times)
    ]
    lake = lake_of(market_ticks_raw=rows)
    log_minute_runs(lake)
    log_minute_runs(lake)
    assert values(lake.run_log.read(), "scheduled_time", "return_value") == [
        (at("05:01"), "Stream had 2 rows; inserted 1 new rows"),
        (at("05:02"), "Stream had 1 rows; inserted 0 new rows"),
    ]
