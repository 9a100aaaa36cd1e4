"""End-to-end tests of the scheduled CLI commands, from synthetic API responses to the monitor."""

import json

import pytest

from spreadwatch.cli import main
from spreadwatch.queries import sql_statement
from spreadwatch.sources.lake import Lake
from spreadwatch.streaming.alerts import SPREAD_ALERTS
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.rows import AS_OF, epoch, make_dataframe, response_row, ticker_row
from tests.test_streaming import JOBS


@pytest.fixture
def lake(lake_of):
    return lake_of(
        responses=[
            response_row(1, "binance", [{"symbol": "BTCUSDT", "lastPrice": "100"}]),
            response_row(2, "coinbase", [[epoch("05:30"), 1, 1, 1, 101, 1]]),
            response_row(
                3, "coinbase", [[epoch("05:30"), 1, 1, 1, 102, 1]], fetched_at="05:35"
            ),
        ]
    )


@pytest.fixture
def run(lake, capsys):
    def run_command(*args: object) -> dict | str:
        main(
            [*map(str, args), "--lake", lake.root, "--as-of", "2024-01-02T07:00+01:00"]
        )
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run_command


def test_batch_commands_populate_every_layer(run, lake, tmp_path):
    landing_args = ("--landing-zone", tmp_path / "landing")
    assert run("ingest", "--source", "binance", *landing_args)["records_written"] == 1
    assert run("ingest", "--source", "coinbase", *landing_args)["records_written"] == 2
    assert (
        run("export", "--folder", tmp_path / "flat", "--products", "X")[
            "records_written"
        ]
        == 1
    )
    assert run("load", *landing_args)["rows_loaded"] == 3
    assert run("flatten", "--strict")["rows_inserted"] == 2
    assert run("flatten")["rows_seen"] == run("flatten-detect")["rows_seen"] == 0
    assert run("detect", "--threshold", "1.5")["rows_inserted"] == 0
    assert run("detect", "--lookback", "all")["rows_inserted"] == 1
    assert run("revise") == {"rows_inserted": 0, "rows_updated": 1}
    assert run("compact", "--days", "2024-01-02") == {"rows_kept": 2, "rows_removed": 0}
    assert run("merge-files", "run_log") == {"rows_kept": 5, "rows_removed": 0}
    assert run("publish", "--folder", tmp_path / "monitor")["as_of"] == str(AS_OF)

    assert "Stream had 3 rows; inserted 2 new rows" in run("query", "run_history")
    run("query", "live_spread_board", "--output", tmp_path / "board")
    assert values(lake.spark.read.parquet(str(tmp_path / "board")), "spread_pct") == [
        2.0
    ]


def test_streaming_commands_process_backlog_in_sequence(run, lake, tmp_path):
    landing_args = ("--landing-zone", tmp_path)
    run("ingest", "--source", "binance", "--symbols", *landing_args)
    run("watch", *landing_args)
    assert (
        run("ingest", "--source", "coinbase", "--products", "X", *landing_args)[
            "records_written"
        ]
        == 0
    )
    run("ingest", "--source", "coinbase", "--announce", *landing_args)
    run("listen", *landing_args)
    run("stream", "flatten-detect")
    run("stream", "alerts")
    assert values(lake.table(SPREAD_ALERTS).read(), "detected_at", "spread_pct") == [
        (AS_OF, 1)
    ]


@pytest.mark.parametrize(
    ("stream", "name"),
    [
        ("ticker-bars", "stream_ticker_bars"),
        ("pair-join", "stream_pair_join"),
        ("spread-windows", "stream_spread_trend"),
        ("alerts", "stream_spread_alerts"),
    ],
)
def test_batch_limit_drops_no_rows_when_latest_day_arrives_first(
    run, lake, folders, stream, name
):
    job = JOBS[name]
    source_df = Lake(lake.spark, folders["awkward"]).table(job.source).read()
    for is_latest_day in ("TRUE", "NOT TRUE"):
        subset_df = source_df.filter(
            f"({job.order[0]} >= '2024-01-02') IS {is_latest_day}"
        )
        lake.table(job.source).append(subset_df)
    report = run("stream", stream, "--batch-rows", source_df.count() // 3 + 1)
    assert report == {"batches": 3, "rows_dropped_as_late": 0}
    columns, expected = run_sql(folders["awkward"], sql_statement(name))
    assert_same_rows(job.result(lake).select(columns), expected)


def test_stream_resumes_after_backfill_and_reports_late_rows(run, lake):
    job = JOBS["stream_ticker_bars"]
    lake.prices.append(
        make_dataframe(
            lake.spark, job.source, [ticker_row("05:00", 1), ticker_row("05:00:01", 2)]
        )
    )
    run("stream", "ticker-bars", "--batch-rows", 1)
    lake.prices.append(
        make_dataframe(
            lake.spark, job.source, [ticker_row("05:00:02", 3), ticker_row("01:00", 9)]
        )
    )
    assert run("stream", "ticker-bars") == {"batches": 1, "rows_dropped_as_late": 1}
    assert values(job.result(lake), "open_price", "close_price", "ticks") == [(1, 3, 3)]


@pytest.mark.parametrize(
    "words",
    [
        ("ingest", "--source", "binance"),
        ("detect", "--threshold", "x"),
        ("query", "nope"),
    ],
)
def test_rejects_invalid_arguments(run, words):
    with pytest.raises(SystemExit):
        run(*words)
