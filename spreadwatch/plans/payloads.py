"""Parse the raw table's JSON payloads into typed prices and quotes."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode_outer,
    floor,
    length,
    when,
)

from spreadwatch.exchanges import EXCHANGES, PAYLOAD_FIELDS, TICKER_EXCHANGE
from spreadwatch.functions.costly import with_columns_no_pushdown
from spreadwatch.functions.documents import (
    parse_numeric_field,
    field_string,
    field_text,
    is_json_object,
    json_type,
    parse_number,
    with_parsed_json,
)
from spreadwatch.functions.times import HOUR, floor_time, from_epoch
from spreadwatch.operators.dedup import first_per_key
from spreadwatch.schemas import MAX_SYMBOL_LENGTH, REJECTED_PAYLOADS

# Rejection reason for an otherwise valid row with an unparseable open, high, low or volume.
BAD_NUMBER = "bad_number"

OHLCV_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")

# 9999-12-31 23:59:59 in epoch seconds. Millisecond timestamps exceed this limit.
_MAX_EPOCH_SECONDS = 253_402_300_799


def _candle_start(seconds: Column) -> Column:
    is_valid = seconds.between(0, _MAX_EPOCH_SECONDS) & (seconds == floor(seconds))
    return when(is_valid, from_epoch(seconds.cast("bigint")))


def _is_ticker() -> Column:
    return col("source") == TICKER_EXCHANGE


# The next three functions are cached because building their expressions takes over a thousand
# JVM calls, which a streaming query would otherwise repeat for every micro-batch.
@cache
def _extracted_fields() -> dict[str, Column]:
    document = col("document")

    def extract_field(
        extractor: Callable[[Column, str], Column], column: str
    ) -> Column:
        ticker_value, candle_value = (
            extractor(document, field) for field in PAYLOAD_FIELDS[column]
        )
        return when(_is_ticker(), ticker_value).otherwise(candle_value)

    return {
        "is_object": is_json_object(document, col("payload")),
        "symbol": extract_field(field_string, "symbol"),
        "seconds": when(
            ~_is_ticker(), parse_numeric_field(document, "time", "decimal(36,24)")
        ),
        **{f"{name}_text": extract_field(field_text, name) for name in OHLCV_COLUMNS},
    }


@cache
def _typed_fields() -> dict[str, Column]:
    event_ts = when(_is_ticker(), col("fetched_at")).otherwise(
        _candle_start(col("seconds"))
    )
    return {
        "event_ts": event_ts,
        **{n: parse_number(col(f"{n}_text")) for n in OHLCV_COLUMNS},
    }


@cache
def _rejection_reason() -> Column:
    symbol = col("symbol")
    reason = (
        when(~col("is_object"), "not_object")
        .when(symbol.isNull() | (length(symbol) > MAX_SYMBOL_LENGTH), "bad_symbol")
        .when(col("event_ts").isNull(), "bad_time")
        .when(col("close_price").isNull(), "bad_close")
    )
    for name in OHLCV_COLUMNS:
        reason = reason.when(
            col(f"{name}_text").isNotNull() & col(name).isNull(), BAD_NUMBER
        )
    return reason


def parse_payloads(raw: DataFrame) -> DataFrame:
    """Add price columns to both exchanges' raw rows, with a rejection ``reason`` if invalid.

    Both payload schemas are handled in one scan. The event time is the fetch time for tickers
    and the start time for candles. A missing open, high, low or volume becomes null, but an
    unparseable one rejects the row. Only rejected rows keep their payload.
    """
    documents = with_parsed_json(raw.filter(col("source").isin(*EXCHANGES)), "payload")
    return (
        with_columns_no_pushdown(
            with_columns_no_pushdown(documents, _extracted_fields()), _typed_fields()
        )
        .select(
            *raw.columns,
            "symbol",
            *_typed_fields(),
            _rejection_reason().alias("reason"),
        )
        .withColumn("payload", when(col("reason").isNotNull(), col("payload")))
    )


def select_price_columns(parsed: DataFrame) -> DataFrame:
    """Project parsed rows to the price table schema, excluding ``inserted_at``."""
    return parsed.select(
        "symbol",
        col("source").alias("exchange"),
        "event_ts",
        *OHLCV_COLUMNS,
        "fetched_at",
        col("id").alias("source_row_id"),
    )


def valid_prices(parsed: DataFrame) -> DataFrame:
    """Return the valid price rows, including duplicates."""
    return select_price_columns(parsed.filter(col("reason").isNull()))


def rejected_payloads(parsed: DataFrame) -> DataFrame:
    """Return the raw rows that failed validation, each with its rejection reason."""
    return parsed.filter(col("reason").isNotNull()).select(*REJECTED_PAYLOADS.columns)


def parse_quotes(raw: DataFrame) -> DataFrame:
    """Parse the best bid and ask from each raw ticker, dropping invalid or crossed quotes."""
    document = col("document")
    tickers = with_parsed_json(raw.filter(col("source") == TICKER_EXCHANGE), "payload")
    quote_columns = {
        "symbol": field_string(document, "symbol"),
        "bid": parse_numeric_field(document, "bidPrice"),
        "ask": parse_numeric_field(document, "askPrice"),
        "bid_quantity": parse_numeric_field(document, "bidQty"),
        "ask_quantity": parse_numeric_field(document, "askQty"),
    }
    return (
        with_columns_no_pushdown(tickers, quote_columns)
        .filter(
            col("symbol").isNotNull() & (col("bid") > 0) & (col("bid") <= col("ask"))
        )
        .select("id", col("source").alias("exchange"), "fetched_at", *quote_columns)
    )


def hourly_liquidity(raw: DataFrame) -> DataFrame:
    """Summarize the bid-ask spread in basis points and quoted depth per ticker symbol and hour."""
    valid_quotes = parse_quotes(raw).filter(
        (col("bid_quantity") >= 0) & (col("ask_quantity") >= 0)
    )
    bid, ask, bid_quantity, ask_quantity = (
        col(name).cast("double")
        for name in ("bid", "ask", "bid_quantity", "ask_quantity")
    )
    width_bps = 10_000 * (col("ask") - col("bid")).cast("double") / ((ask + bid) / 2)
    return (
        first_per_key(valid_quotes, ["fetched_at", "symbol"], ["id"])
        .groupBy("symbol", floor_time("fetched_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("quotes"),
            avg(width_bps).alias("mean_width_bps"),
            F.max(width_bps).alias("max_width_bps"),
            avg(bid * bid_quantity + ask * ask_quantity).alias("mean_depth"),
        )
    )


def field_profile(raw: DataFrame) -> DataFrame:
    """Return the row count and time range for each source, top-level field and JSON type.

    Payloads that are not JSON objects are counted under a null field name.
    """
    document = col("document")
    documents = with_parsed_json(
        raw.select("source", "fetched_at", "payload"), "payload"
    )
    with_object_flag = with_columns_no_pushdown(
        documents, {"is_object": is_json_object(document, col("payload"))}
    )
    fields = explode_outer(document.try_cast("map<string,variant>")).alias(
        "field_name", "value"
    )
    field_rows = with_object_flag.select("*", fields).filter(
        col("field_name").isNotNull() | ~col("is_object")
    )
    profile = field_rows.groupBy(
        "source",
        "field_name",
        json_type(coalesce("value", document)).alias("json_type"),
    ).agg(
        count("*").alias("raw_rows"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    return profile.join(raw.groupBy("source").count(), "source").select(
        "source",
        "field_name",
        "json_type",
        "raw_rows",
        (col("raw_rows") / col("count")).alias("share"),
        "first_seen",
        "last_seen",
    )
