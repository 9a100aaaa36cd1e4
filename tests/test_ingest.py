"""Tests for response ingestion. All responses are synthetic, and some are deliberately malformed."""

import json
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest

from spreadwatch.jobs.ingest import (
    AbortedPollsError,
    IngestReport,
    export_listed,
    ingest,
)
from spreadwatch.jobs.rebuild import rebuild
from spreadwatch.schemas import FAILED_RESPONSES, RESPONSES
from tests.support.compare import values
from tests.support.rows import AS_OF, make_dataframe, response_row

TICKERS = [
    {"symbol": "BTCUSDT", "lastPrice": "42000.10", "note": {"ü": [None, 1.5]}},
    {"symbol": "XYZUSDT", "lastPrice": "7"},
]
CANDLE = [1704173400, 1.0, 4.0, 2.0, 3.0, 12.5]
NAMED_CANDLE = {
    "time": 1704173400,
    "low": 1,
    "high": 4,
    "open": 2,
    "close": 3,
    "volume": 12.5,
}


def read_landed_records(landing_dir: Path) -> list[dict]:
    texts = (
        path.read_text(encoding="utf-8")
        for path in sorted(landing_dir.rglob("*.jsonl"))
    )
    return [json.loads(line) for text in texts for line in text.splitlines()]


def normalize_json(text: str) -> str:
    """Return canonical JSON text. Numbers are parsed as doubles to match DuckDB's precision."""
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def test_tickers_land_unchanged_in_fetch_hour_partition(spark, tmp_path):
    responses = [
        response_row(
            1, "binance", [*TICKERS, None], fetched_at="2024-01-01 09:05:07.000120"
        )
    ]
    report = ingest(
        make_dataframe(spark, RESPONSES, responses), "binance", str(tmp_path)
    )

    assert report == IngestReport(3, f"{tmp_path}/raw/binance", 0, 0, 0)
    assert read_landed_records(
        tmp_path / "raw/binance/year=2024/month=01/day=01/hour=09"
    ) == [
        {
            "source": "binance",
            "fetched_at": "2024-01-01T09:05:07.000120+00:00",
            "payload": payload,
        }
        for payload in [*TICKERS, None]
    ]


def test_http_error_skips_product_and_other_errors_abort_poll(spark, tmp_path, lake_of):
    responses = [
        response_row(1, "coinbase", [[*CANDLE, "extra"]], poll_id=1, product_id=None),
        response_row(2, "coinbase", [CANDLE], poll_id=1, status=500),
        response_row(3, "coinbase", [CANDLE], poll_id=2),
        response_row(4, "coinbase", [CANDLE, CANDLE[:5]], poll_id=2),
        response_row(5, "coinbase", "[[1,2", poll_id=2),
    ]
    quarantine = lake_of().table(FAILED_RESPONSES)
    responses_df = make_dataframe(spark, RESPONSES, responses)
    report = ingest(responses_df, "coinbase", str(tmp_path), quarantine=quarantine)

    assert report == IngestReport(1, f"{tmp_path}/raw/coinbase", 3, 1, 1)
    assert [record["payload"] for record in read_landed_records(tmp_path)] == [
        {"product_id": None, **NAMED_CANDLE}
    ]
    assert values(quarantine.read(), "response_id", "reason", "effect") == [
        (2, "http_error", "skipped"),
        (4, "short_candle", "aborted"),
        (5, "bad_body", "aborted"),
    ]


def test_failed_ticker_request_writes_no_records(spark, tmp_path):
    responses_df = make_dataframe(
        spark, RESPONSES, [response_row(1, "binance", TICKERS, status=500)]
    )
    report = ingest(responses_df, "binance", str(tmp_path))
    assert (
        report.records_written,
        report.aborted_polls,
        read_landed_records(tmp_path),
    ) == (0, 1, [])


def test_strict_mode_fails_on_aborted_poll_but_not_on_skipped_product(spark, tmp_path):
    responses = [
        response_row(1, "binance", TICKERS),
        response_row(2, "binance", TICKERS, status=500),
    ]
    responses_df = make_dataframe(
        spark,
        RESPONSES,
        [*responses, response_row(3, "coinbase", [CANDLE], status=500)],
    )
    with pytest.raises(AbortedPollsError):
        ingest(responses_df, "binance", str(tmp_path), strict=True)
    assert read_landed_records(tmp_path) == []
    assert (
        ingest(responses_df, "coinbase", str(tmp_path), strict=True).skipped_responses
        == 1
    )


def test_rerun_appends_and_skip_landed_writes_only_missing_records(spark, tmp_path):
    responses = [
        response_row(n, "binance", '[{"symbol":"A","n":1e3},null]') for n in range(3)
    ]
    partial_df = make_dataframe(spark, RESPONSES, responses[:1])
    full_df = make_dataframe(spark, RESPONSES, responses)
    ingest(partial_df, "binance", str(tmp_path))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")
    }

    assert ingest(partial_df, "binance", str(tmp_path)).records_written == 2
    assert (
        ingest(full_df, "binance", str(tmp_path), skip_landed=True).records_written == 2
    )
    assert (
        ingest(full_df, "binance", str(tmp_path), skip_landed=True).records_written == 0
    )
    assert len(read_landed_records(tmp_path)) == 6
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


@pytest.mark.parametrize("destination", [None, "", " "])
def test_destination_is_required(spark, destination):
    responses_df = make_dataframe(spark, RESPONSES, [])
    with pytest.raises(ValueError, match="destination"):
        ingest(responses_df, "binance", destination)
    with pytest.raises(ValueError, match="destination"):
        export_listed(responses_df, destination)


def test_export_filters_by_symbol_lists_and_uses_defaults_when_empty(spark, tmp_path):
    responses = [
        response_row(1, "binance", TICKERS),
        response_row(2, "coinbase", [CANDLE], poll_id=2),
        response_row(3, "coinbase", "<html>", poll_id=2, product_id="XYZ-USD"),
    ]
    responses_df = make_dataframe(spark, RESPONSES, responses)
    output_dir = tmp_path / "new" / "folder"

    assert export_listed(responses_df, str(output_dir), [], []).records_written == 2
    report = export_listed(
        responses_df, str(output_dir), ["XYZUSDT"], ["BTC-USD", "XYZ-USD"]
    )
    assert report.records_written == 1
    payloads = [record["payload"] for record in read_landed_records(output_dir)]
    symbols = [payload.get("symbol") or payload["product_id"] for payload in payloads]
    assert sorted(symbols) == ["BTC-USD", "BTCUSDT", "XYZUSDT"]
    assert not [path for path in output_dir.iterdir() if path.is_dir()]


def test_ingest_preserves_numeric_precision(spark, tmp_path):
    close = "31727.6900000000375"
    for source, body in (
        ("binance", f"[{close}]"),
        ("coinbase", f"[[0,0,0,0,{close},0]]"),
    ):
        ingest(
            make_dataframe(spark, RESPONSES, [response_row(1, source, body)]),
            source,
            str(tmp_path),
        )
    assert [close in path.read_text() for path in tmp_path.rglob("*.jsonl")] == [
        True,
        True,
    ]


def test_quoted_and_unquoted_numbers_parse_to_same_exact_price(
    spark, lake_of, tmp_path
):
    numbers = [
        "1.234567890123456789e6",
        "9.999999999999999E+15",
        "5e-13",
        "0." + "4" * 50,
    ]
    literals = [literal for number in numbers for literal in (number, f'"{number}"')]
    body = ",".join(
        f"[{60 * n},0,0,0,{literal},0]" for n, literal in enumerate(literals)
    )
    lake = lake_of()
    responses_df = make_dataframe(
        spark, RESPONSES, [response_row(1, "coinbase", f"[{body}]")]
    )
    rebuild(lake, responses_df, str(tmp_path), AS_OF)

    (text,) = (path.read_text() for path in tmp_path.rglob("*.jsonl"))
    assert all(f'"close":{literal},' in text for literal in literals)
    expected = [
        Decimal(s.strip('"')).quantize(Decimal("1e-12"), ROUND_HALF_UP)
        for s in literals
    ]
    assert [
        close for _, close in values(lake.prices.read(), "event_ts", "close_price")
    ] == expected
