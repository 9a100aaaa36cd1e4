"""Row builders for each table. All coins, prices and responses are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spreadwatch import schemas

AS_OF = datetime(2024, 1, 2, 6)
MICROSECOND = timedelta(microseconds=1)

INPUT_TABLES = (
    schemas.RESPONSES,
    schemas.LANDING_LINES,
    schemas.FILE_EVENTS,
    schemas.RAW_TICKS,
    schemas.PRICES,
    schemas.OPPORTUNITIES,
    schemas.RUN_LOG,
    schemas.LISTINGS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    schemas.TIMESTAMP_TYPE: pa.timestamp("us"),
    schemas.PRICE_TYPE: pa.decimal128(28, 12),
    schemas.PERCENT_TYPE: pa.decimal128(10, 6),
    schemas.SECONDS_TYPE: pa.decimal128(10, 2),
}


def at(time: str | datetime) -> datetime:
    """Parse an ISO timestamp or a time of day on the ``AS_OF`` date. Datetimes pass through."""
    if isinstance(time, datetime):
        return time
    return datetime.fromisoformat(time if "-" in time else f"{AS_OF.date()} {time}")


def epoch(time: str | datetime) -> int:
    return (at(time) - datetime(1970, 1, 1)) // timedelta(seconds=1)


def _coerce_value(value, data_type: str):
    if value is None:
        return None
    if data_type == schemas.TIMESTAMP_TYPE:
        return at(value)
    return Decimal(str(value)) if data_type.startswith("decimal") else value


def make_arrow_table(spec: schemas.TableSpec, rows: list[dict]) -> pa.Table:
    return pa.table(
        {
            name: pa.array(
                [_coerce_value(row.get(name), data_type) for row in rows],
                _ARROW_TYPES[data_type],
            )
            for name, data_type in spec.columns.items()
        }
    )


def make_dataframe(spark, spec: schemas.TableSpec, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def write_input_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    for spec in INPUT_TABLES:
        table = make_arrow_table(spec, tables.pop(spec.name, []))
        pq.write_table(table, folder / f"{spec.name}.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def price_row(exchange: str, symbol: str, time, close, **columns) -> dict:
    row = {
        "exchange": exchange,
        "symbol": symbol,
        "event_ts": time,
        "close_price": close,
    }
    return {**row, "fetched_at": time, "inserted_at": time, **columns}


def ticker_row(time, close, symbol: str = "BTCUSDT", **columns) -> dict:
    return price_row("binance", symbol, time, close, **columns)


def candle_row(time, close, symbol: str = "BTC-USD", **columns) -> dict:
    return price_row("coinbase", symbol, time, close, **columns)


def raw_row(row_id: int, source: str, time, payload, **columns) -> dict:
    payload_text = payload if isinstance(payload, str) else json.dumps(payload)
    row = {"id": row_id, "source": source, "fetched_at": time, "payload": payload_text}
    return {**row, "s3_file_name": "raw/earlier.jsonl", "ingested_at": time, **columns}


def raw_ticker_row(row_id: int, time, close="100", **fields) -> dict:
    return raw_row(
        row_id, "binance", time, {"symbol": "BTCUSDT", "lastPrice": close, **fields}
    )


def raw_candle_row(
    row_id: int, start_time, close=101, fetched_at=None, **fields
) -> dict:
    payload = {
        "product_id": "BTC-USD",
        "time": epoch(start_time),
        "close": close,
        **fields,
    }
    return raw_row(row_id, "coinbase", fetched_at or start_time, payload)


def response_row(response_id: int, source: str, body, **columns) -> dict:
    return {
        "response_id": response_id,
        "poll_id": response_id,
        "source": source,
        "product_id": "BTC-USD" if source == "coinbase" else None,
        "fetched_at": "05:30:00",
        "status": 200,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **columns,
    }


def envelope(
    payload=None, source="binance", fetched_at="2024-01-02T05:30:00+00:00"
) -> str:
    return json.dumps({"source": source, "fetched_at": fetched_at, "payload": payload})


def landing_line_rows(file_name: str, lines: list[str]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": n, "line": text}
        for n, text in enumerate(lines, 1)
    ]


def opportunity_row(
    row_id: int, time, spread="0.1", coin: str = "BTC", **columns
) -> dict:
    return {
        "id": row_id,
        "base_symbol": coin,
        "exchange_a": "binance",
        "exchange_b": "coinbase",
        "price_a": 100,
        "price_b": 101,
        "spread_pct": spread,
        "spread_abs": 1,
        "event_ts_a": time,
        "event_ts_b": time,
        "ts_diff_seconds": 0,
        "detected_at": time,
        **columns,
    }
