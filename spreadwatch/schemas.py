"""Table schemas. Every read and write uses one of these; schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

PRICE_TYPE = "decimal(28,12)"
PERCENT_TYPE = "decimal(10,6)"
SECONDS_TYPE = "decimal(10,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

# Maximum lengths of the bounded string columns.
MAX_SOURCE_LENGTH = 20
MAX_FILE_NAME_LENGTH = 500
MAX_SYMBOL_LENGTH = 20
MAX_COIN_LENGTH = 10

# Logical keys. Timestamps come first because Spark sorts fastest on a selective numeric prefix.
PRICE_KEY = ("event_ts", "symbol", "exchange")
OPPORTUNITY_KEY = (
    "event_ts_a",
    "event_ts_b",
    "base_symbol",
    "exchange_a",
    "exchange_b",
)

# Task names of the two scheduled jobs in the run log.
FLATTEN_TASK = "TASK_FLATTEN_MARKET_TICKS"
DETECT_TASK = "TASK_DETECT_ARBITRAGE"


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema.

    If ``dated_by`` is set, the table is partitioned by that column's date, and ``day_column``
    names the partition column. ``key`` is the upsert key for tables that streams upsert into.
    """

    name: str
    columns: Mapping[str, str]
    dated_by: str | None = None
    day_column: str = "day"
    key: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


RESPONSES = TableSpec(
    "responses",
    {
        "response_id": "bigint",
        "poll_id": "bigint",
        "source": "string",
        "product_id": "string",
        "fetched_at": TIMESTAMP_TYPE,
        "status": "int",
        "body": "string",
    },
)

# Schema of a landing file line. The timestamp is an ISO string; the payload is any JSON value.
ENVELOPE_COLUMNS = {"source": "string", "fetched_at": "string", "payload": "variant"}

LANDING_LINES = TableSpec(
    "landing_lines", {"file_name": "string", "line_no": "bigint", "line": "string"}
)

FILE_EVENTS = TableSpec(
    "file_events",
    {
        "file_name": "string",
        "event_name": "string",
        "size_bytes": "bigint",
        "notified_at": TIMESTAMP_TYPE,
    },
)

LISTINGS = TableSpec(
    "listings",
    {
        "listing_id": "bigint",
        "exchange": "string",
        "symbol": "string",
        "base_asset": "string",
        "quote_asset": "string",
    },
)

RAW_TICKS = TableSpec(
    "market_ticks_raw",
    {
        "id": "bigint",
        "source": "string",
        "fetched_at": TIMESTAMP_TYPE,
        "payload": "string",
        "s3_file_name": "string",
        "ingested_at": TIMESTAMP_TYPE,
    },
    dated_by="ingested_at",
    day_column="load_date",
)

LOADED_FILES = TableSpec(
    "loaded_files",
    {
        "file_name": "string",
        "rows_loaded": "bigint",
        "rows_skipped": "bigint",
        "last_fetched_at": TIMESTAMP_TYPE,
        "loaded_at": TIMESTAMP_TYPE,
    },
    dated_by="loaded_at",
    day_column="load_date",
)

PRICES = TableSpec(
    "prices",
    {
        "symbol": "string",
        "exchange": "string",
        "event_ts": TIMESTAMP_TYPE,
        "open_price": PRICE_TYPE,
        "high_price": PRICE_TYPE,
        "low_price": PRICE_TYPE,
        "close_price": PRICE_TYPE,
        "volume": PRICE_TYPE,
        "fetched_at": TIMESTAMP_TYPE,
        "source_row_id": "bigint",
        "inserted_at": TIMESTAMP_TYPE,
    },
    dated_by="event_ts",
    day_column="event_date",
)

OPPORTUNITIES = TableSpec(
    "arbitrage_opportunities",
    {
        "id": "bigint",
        "base_symbol": "string",
        "exchange_a": "string",
        "exchange_b": "string",
        "price_a": PRICE_TYPE,
        "price_b": PRICE_TYPE,
        "spread_pct": PERCENT_TYPE,
        "spread_abs": PRICE_TYPE,
        "event_ts_a": TIMESTAMP_TYPE,
        "event_ts_b": TIMESTAMP_TYPE,
        "ts_diff_seconds": SECONDS_TYPE,
        "detected_at": TIMESTAMP_TYPE,
    },
    dated_by="event_ts_a",
    day_column="event_date",
)

RUN_LOG = TableSpec(
    "run_log",
    {
        "name": "string",
        "state": "string",
        "scheduled_time": TIMESTAMP_TYPE,
        "return_value": "string",
    },
    dated_by="scheduled_time",
    day_column="run_date",
)

FAILED_RESPONSES = TableSpec(
    "failed_responses",
    {
        "response_id": "bigint",
        "poll_id": "bigint",
        "source": "string",
        "product_id": "string",
        "fetched_at": TIMESTAMP_TYPE,
        "status": "int",
        "reason": "string",
        "effect": "string",
    },
    dated_by="fetched_at",
    day_column="fetch_date",
)

REJECTED_LINES = TableSpec(
    "rejected_lines",
    {**LANDING_LINES.columns, "reason": "string", "rejected_at": TIMESTAMP_TYPE},
    dated_by="rejected_at",
    day_column="load_date",
)

REJECTED_PAYLOADS = TableSpec(
    "rejected_payloads",
    {**RAW_TICKS.columns, "reason": "string"},
    dated_by="fetched_at",
    day_column="fetch_date",
)

REJECTED_PAIRS = TableSpec(
    "rejected_pairs",
    {
        **OPPORTUNITIES.columns,
        "symbol_a": "string",
        "symbol_b": "string",
        "reason": "string",
    },
    dated_by="event_ts_a",
    day_column="event_date",
)
