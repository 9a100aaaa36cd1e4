"""Test incremental batch runs that track their progress with bookmarks."""

from datetime import timedelta
from pathlib import Path

import pytest

from spreadwatch.jobs.flatten import RejectedRowsError
from spreadwatch.jobs.schedule import RunReport, run_pending
from spreadwatch.plans.pairs import SpreadRule
from spreadwatch.schemas import RAW_TICKS
from spreadwatch.sources.bookmarks import Bookmark
from tests.support.compare import values
from tests.support.faults import stop_at_write
from tests.support.rows import AS_OF, make_dataframe, raw_candle_row, raw_ticker_row


def test_run_processes_only_new_rows_regardless_of_id_or_ingestion_time(spark, lake_of):
    lake = lake_of(market_ticks_raw=[raw_ticker_row(9, "05:30")])
    assert run_pending(lake, AS_OF, SpreadRule()) == RunReport(1, 1, 0, 0)
    lake.raw.append(
        make_dataframe(
            spark, RAW_TICKS, [raw_candle_row(2, "05:30") | {"ingested_at": None}]
        )
    )
    assert run_pending(lake, AS_OF, SpreadRule()) == RunReport(1, 1, 0, 1)
    assert run_pending(lake, AS_OF, SpreadRule()) == RunReport()
    assert "No new rows in stream" in values(lake.run_log.read(), "return_value")


def test_bookmark_does_not_advance_until_writes_succeed(lake_of):
    rows = [
        raw_ticker_row(1, "05:30"),
        raw_candle_row(2, "05:30"),
        raw_ticker_row(3, "05:31", "unreadable"),
    ]
    lake = lake_of(market_ticks_raw=rows)
    with pytest.raises(RejectedRowsError):
        run_pending(lake, AS_OF, strict=True)
    with stop_at_write("arbitrage_opportunities"):
        run_pending(lake, AS_OF, SpreadRule())
    assert run_pending(lake, AS_OF + timedelta(hours=2), SpreadRule()) == RunReport(
        3, 0, 1, 1
    )


def test_partially_written_bookmark_falls_back_to_previous_version(lake_of):
    bookmark = Bookmark(lake := lake_of(), "job")
    assert bookmark.read() == {}
    for step in range(3):
        bookmark.save(step=step)
    assert bookmark.read() == {"step": 2}
    Path(lake.root, "bookmarks", "job-1.json").write_text("[3, {")
    assert bookmark.read() == {"step": 1}
