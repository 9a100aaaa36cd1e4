"""Generate small tables with many ties, boundary values, nulls and duplicates.

All data is synthetic, and the malformed JSON is intentional. Values are sampled with a fixed
seed from short lists to force collisions.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support.rows import (
    AS_OF,
    MICROSECOND,
    candle_row,
    envelope,
    epoch,
    landing_line_rows,
    opportunity_row,
    price_row,
    raw_row,
    response_row,
    ticker_row,
)

# Each 40-minute window spans a boundary: AS_OF - 1 day, midnight, AS_OF - 1 hour, or AS_OF.
_START_TIMES = [
    AS_OF - timedelta(hours=h, minutes=m)
    for h, m in ((24, 20), (6, 20), (1, 10), (0, 35))
]
_OFFSETS = [
    timedelta(seconds=s) for s in (0, 0, 0, 0.000001, 0.9, 1, 5, 30, 59.9, 59.999999)
]
_DELAYS = [
    timedelta(0),
    timedelta(minutes=1),
    timedelta(hours=1),
    timedelta(hours=1) + MICROSECOND,
]

# Relative to 100, these prices are at or near the 0.01, 0.05, 5 and 10000 percent thresholds.
_CLOSES = ["100"] * 6 + [
    "100.01",
    "100.05",
    "100.049999999999",
    "100.1",
    "99.95",
    "101",
    "105",
    "105.000000000001",
    "10100",
    "10099.9999995",
    "10099.999999499999",
    "0",
    "-3",
]
_EXTREME_CLOSES = ["0.000000000001", "0.000000000003", "9999999999999999.999999999999"]

_TICKER_SYMBOLS = [
    "ETHUSDT",
    "USDT",
    "USDTUSDT",
    "A-BUSDT",
    "ELEVENCHARSUSDT",
    "ETHBTC",
    "BTC",
]
_TICKER_SYMBOLS += ["btcusdt", "BTCUSDT ", "🪙USDT", "ｚUSDT"]
_PRODUCTS = [
    "BTC-EUR",
    "-USD",
    "USDT-USD",
    "A-B-USD",
    "ELEVENCHARS-USD",
    "ETHBTC",
    "USD-JPY",
]
_PRODUCTS += ["X-X", "P-Q", "Q-R", "FAR-JPY", "FAR-EUR", "🪙-USD", "ｚ-USD", "BTC-ETH"]

_NUMBERS = ["100", "100.05", 100.2, 101, "1e2", 1.0005e2, "0.1234567890125", 0, "-1"]
_INVALID_NUMBERS = [
    None,
    "",
    "NaN",
    "1,204.50",
    "n/a",
    True,
    [1],
    {"a": 1},
    4e21,
    "1e-999999999x",
]
_INVALID_DOCUMENTS = [
    "",
    " ",
    "null",
    '"text"',
    "12",
    "[]",
    "{}",
    '{"a":',
    "<html>",
    "{} x",
    "[] []",
]


def _random_minute(rng: Random) -> datetime:
    return rng.choice(_START_TIMES) + timedelta(minutes=rng.randrange(40))


def _random_timestamp(rng: Random) -> datetime:
    return _random_minute(rng) + rng.choice(_OFFSETS)


def _choose_with_outliers(
    rng: Random, typical_values: list, outliers: list, outlier_rate: float = 0.1
):
    return rng.choice(outliers if rng.random() < outlier_rate else typical_values)


def _generate_prices(rng: Random) -> list[dict]:
    rows = []
    for minute in (
        start + timedelta(minutes=m) for start in _START_TIMES for m in range(40)
    ):
        for _ in range(2):
            rows.append(ticker_row(minute + rng.choice(_OFFSETS), rng.choice(_CLOSES)))
        rows.append(
            candle_row(
                minute,
                _choose_with_outliers(rng, ["100", "100.02", "100.05"], _CLOSES, 0.3),
            )
        )
        rows.append(
            candle_row(
                minute, rng.choice(["200", "200.1", "200.099999999999"]), "ETH-USD"
            )
        )
        rows.append(candle_row(minute, rng.choice(["2", "2.001"]), "ETH-BTC"))
        rows += [ticker_row(minute, 7, "FLATUSDT"), candle_row(minute, 7, "FLAT-USD")]
    rows = [row for row in rows if rng.random() < 0.9]
    for _ in range(250):
        close = _choose_with_outliers(rng, _CLOSES, _EXTREME_CLOSES)
        rows.append(
            ticker_row(_random_timestamp(rng), close, rng.choice(_TICKER_SYMBOLS))
        )
        rows.append(
            candle_row(
                _random_timestamp(rng), rng.choice(_CLOSES), rng.choice(_PRODUCTS)
            )
        )
    for _ in range(20):
        exchange = rng.choice(["other", "Binance", "coinbase "])
        rows.append(
            price_row(exchange, "BTCUSDT", _random_timestamp(rng), rng.choice(_CLOSES))
        )
    rows += [
        {**row, "close_price": rng.choice(_CLOSES)} for row in rng.sample(rows, 200)
    ]
    for row in rows:
        event_ts = row["event_ts"]
        row["fetched_at"] = event_ts + _choose_with_outliers(
            rng, [timedelta(0)], _DELAYS
        )
        row["inserted_at"] = _choose_with_outliers(
            rng, [event_ts + delay for delay in _DELAYS], [None]
        )
        row["source_row_id"] = _choose_with_outliers(
            rng, [rng.randrange(1200)], [None], 0.3
        )
        for column in ("open_price", "high_price", "low_price", "volume"):
            row[column] = _choose_with_outliers(rng, _CLOSES, [None], 0.2)
    return rows + rng.sample(rows, 100) + [rows[0]] * 50


def _generate_ticker_payload(rng: Random) -> dict:
    fields = ["lastPrice", "openPrice", "highPrice", "lowPrice", "volume"]
    fields += ["bidPrice", "askPrice", "bidQty", "askQty"]
    payload = {
        name: _choose_with_outliers(rng, _NUMBERS, _INVALID_NUMBERS, 0.04)
        for name in fields
    }
    edge_case_symbols = [None, 5, "X" * 21, "🪙" * 20, ""]
    payload["symbol"] = _choose_with_outliers(
        rng, ["BTCUSDT", "ETHUSDT"], edge_case_symbols
    )
    payload["book"] = {"symbol": "INNER", "lastPrice": "1"}
    return {name: value for name, value in payload.items() if rng.random() < 0.97}


def _generate_candle_values(rng: Random, minute: datetime) -> list:
    start = epoch(minute)
    valid_times = [start, start, str(start), float(start)]
    time = _choose_with_outliers(
        rng,
        valid_times,
        [start * 1000, start + 0.5, -60, 0, 253402300799, "soon", None],
    )
    return [
        time,
        *(
            _choose_with_outliers(rng, _NUMBERS, _INVALID_NUMBERS, 0.03)
            for _ in range(5)
        ),
    ]


def _generate_raw_ticks(rng: Random) -> list[dict]:
    rows = []
    for row_id in sorted(rng.sample(range(1000), 600)):
        time = _random_timestamp(rng)
        if rng.random() < 0.4:
            source = "binance"
            payload = _generate_ticker_payload(rng)
        else:
            values = _generate_candle_values(rng, time.replace(second=0, microsecond=0))
            payload = dict(
                zip(["time", "low", "high", "open", "close", "volume"], values)
            )
            payload["product_id"] = _choose_with_outliers(
                rng, ["BTC-USD", "BTC-EUR"], [None, 1, "Y" * 21]
            )
            source = "coinbase"
        rows.append(
            raw_row(
                row_id,
                _choose_with_outliers(
                    rng, [source], ["other", "Binance", "coinbase "], 0.05
                ),
                time,
                _choose_with_outliers(rng, [payload], _INVALID_DOCUMENTS, 0.07),
                s3_file_name=rng.choice(
                    [None, "raw/0.jsonl", "raw/gone.jsonl", "elsewhere"]
                ),
                ingested_at=_choose_with_outliers(
                    rng, [time + delay for delay in _DELAYS], [None]
                ),
            )
        )
    return rows


def _generate_responses(rng: Random) -> list[dict]:
    rows = []
    for poll_id in range(120):
        time = _START_TIMES[poll_id % 2 + 1] + timedelta(minutes=rng.randrange(15, 25))
        api_calls = [("binance", None)]
        if poll_id % 3:
            products = rng.sample(["BTC-USD", "BTC-EUR", "ETH-USD", None], 2)
            api_calls = [("coinbase", product) for product in products]
        for source, product in api_calls:
            if source == "binance":
                records = [
                    _choose_with_outliers(
                        rng, [_generate_ticker_payload(rng)], [None, 3, []]
                    )
                    for _ in "abc"
                ]
            else:
                records = [
                    _generate_candle_values(rng, time - timedelta(minutes=m))
                    for m in range(3)
                ]
                records[0] = _choose_with_outliers(
                    rng, [records[0], records[0] + [9]], [[1, 2], None, "x"]
                )
            body = _choose_with_outliers(
                rng,
                [json.dumps(records, indent=poll_id % 2 or None)],
                _INVALID_DOCUMENTS,
            )
            columns = {
                "poll_id": poll_id,
                "product_id": product,
                "fetched_at": time + rng.choice(_OFFSETS),
                "status": _choose_with_outliers(
                    rng, [200, 399], [400, 500, None], 0.15
                ),
            }
            source = _choose_with_outliers(rng, [source], ["other", "Binance"], 0.03)
            for _ in range(_choose_with_outliers(rng, [1], [2])):
                captured_body = _choose_with_outliers(rng, [body], [None], 0.03)
                rows.append(response_row(len(rows), source, captured_body, **columns))
    return rows


_FILE_NAMES = [f"raw/{n}.jsonl" for n in range(6)] + [
    "raw/deep/er/a b+c%20 (1).jsonl",
    "raw/[odd]{name}*.jsonl",
    "raw/_hidden/币:.jsonl",
    "raw/" + "long/" * 98 + ".jsonl",
    "raw/" + "long/" * 98 + "x.jsonl",
    "raw/a.JSONL",
    "raw/a.json",
    "raw/a.jsonl.tmp",
    "raw_old/a.jsonl",
]

_EDGE_CASE_LINES = [
    *_INVALID_DOCUMENTS,
    f"[{envelope()}]",
    envelope() + envelope(),
    f"  {envelope({'symbol': 7, 'product_id': 'BTC-USD'})} ",
    envelope().replace("payload", "Payload"),
    envelope().replace("source", "Source"),
    *(envelope(source=source) for source in (None, 5, "", "s" * 20, "s" * 21)),
    *(
        envelope(fetched_at=time)
        for time in (
            "2024-01-02 05:30:00.5",
            "2024-01-02T05:30:00Z",
            "2024-01-02T05:30:00.123456-05:00",
            "2024-03-10T02:30:00",
            "2024-02-30T05:30:00",
            "2024-01-02T24:00:00",
            "2024-01-02",
            "now",
            1704173400,
            None,
        )
    ),
]


def _generate_landing_data(rng: Random) -> tuple[list[dict], list[dict]]:
    lines = landing_line_rows("raw/odd.jsonl", _EDGE_CASE_LINES) + landing_line_rows(
        "raw/blank.jsonl", ["", "  "]
    )
    for file_name in _FILE_NAMES:
        texts = [
            envelope(_generate_ticker_payload(rng)) for _ in range(4)
        ] + rng.sample(_EDGE_CASE_LINES, 3)
        lines += landing_line_rows(file_name, texts + texts[:1])
    file_names = [*_FILE_NAMES, "raw/blank.jsonl", "raw/no_lines.jsonl"]
    events = [
        {
            "file_name": file_name,
            "event_name": _choose_with_outliers(
                rng, ["ObjectCreated:Put"], ["ObjectTagging:Put"], 0.2
            ),
            "size_bytes": rng.choice([None, 0, 700]),
            "notified_at": _random_timestamp(rng),
        }
        for file_name in rng.choices(file_names, k=40) + ["raw/odd.jsonl"] * 4
    ]
    return lines, events


def _generate_opportunities(rng: Random) -> list[dict]:
    spreads = ["0.05", "0.1", "0.10005", "0.10015", "0.099999", "9999.9995", "0.7"]
    prices = ["100", "100.05", "1234567.00005", "0.00015", "-5.5", *_EXTREME_CLOSES]
    rows = []
    for row_id in rng.sample(range(1000), 300):
        minute = _random_minute(rng)
        rows.append(
            opportunity_row(
                row_id,
                minute + rng.choice(_OFFSETS[:4]),
                rng.choice(spreads),
                _choose_with_outliers(
                    rng, ["BTC"], ["ETH", "FLAT", "", "🪙", "ｚ"], 0.4
                ),
                event_ts_b=minute,
                price_a=rng.choice(prices),
                price_b=rng.choice(prices),
                ts_diff_seconds=rng.choice([None, 0, "0.5", "1.5", 60]),
                detected_at=_choose_with_outliers(
                    rng, [minute, minute + MICROSECOND], [None]
                ),
            )
        )
    return rows


def _generate_task_runs(rng: Random) -> list[dict]:
    task_names = [
        "TASK_FLATTEN_MARKET_TICKS",
        "TASK_DETECT_ARBITRAGE",
        "task_detect_arbitrage",
    ]
    return [
        {
            "name": rng.choice(task_names),
            "state": rng.choice(["SUCCEEDED", *["FAILED"] * 3, "SKIPPED", "failed"]),
            "scheduled_time": _random_minute(rng),
            "return_value": rng.choice([None, "", "done"]),
        }
        for _ in range(400)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return generated edge-case rows, keyed by table name."""
    rng = Random(seed)
    lines, events = _generate_landing_data(rng)
    return {
        "responses": _generate_responses(rng),
        "landing_lines": lines,
        "file_events": events,
        "market_ticks_raw": _generate_raw_ticks(rng),
        "prices": _generate_prices(rng),
        "arbitrage_opportunities": _generate_opportunities(rng),
        "run_log": _generate_task_runs(rng),
    }
