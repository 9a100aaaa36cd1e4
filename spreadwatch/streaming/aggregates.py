"""Running aggregates, upserted into keyed tables after each micro-batch.

All use built-in functions with partial aggregation, so a hot key sends only one row per task to
the state store. They run in update mode, so open windows are visible immediately. Read the tables
through ``Changelog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from spreadwatch.exchanges import CANDLE_EXCHANGE, EXCHANGES, TICKER_EXCHANGE
from spreadwatch.functions.spreads import spread_pct
from spreadwatch.functions.symbols import coin, is_ticker
from spreadwatch.functions.times import (
    HOUR,
    epoch_micros,
    floor_time,
    from_instant,
    to_instant,
)
from spreadwatch.plans.closes import filter_positive_closes
from spreadwatch.plans.health import LATE_THRESHOLD
from spreadwatch.schemas import PERCENT_TYPE, PRICE_TYPE, TIMESTAMP_TYPE, TableSpec
from spreadwatch.sources.lake import Lake
from spreadwatch.streaming.sinks import ALLOWED_LATENESS, upsert_into

SPREAD_BOARD = TableSpec(
    "spread_board",
    {
        "base_symbol": "string",
        TICKER_EXCHANGE: PRICE_TYPE,
        f"{TICKER_EXCHANGE}_ts": TIMESTAMP_TYPE,
        CANDLE_EXCHANGE: PRICE_TYPE,
        f"{CANDLE_EXCHANGE}_ts": TIMESTAMP_TYPE,
        "spread_pct": "double",
    },
    key=("base_symbol",),
)

INGESTION_COUNTS = TableSpec(
    "ingestion_counts",
    {
        "hour_bucket": TIMESTAMP_TYPE,
        "source": "string",
        "records_ingested": "bigint",
        "late_records": "bigint",
    },
    key=("hour_bucket", "source"),
)

TICKER_BARS = TableSpec(
    "ticker_bars",
    {
        "symbol": "string",
        "minute_start": TIMESTAMP_TYPE,
        "open_price": PRICE_TYPE,
        "high_price": PRICE_TYPE,
        "low_price": PRICE_TYPE,
        "close_price": PRICE_TYPE,
        "ticks": "bigint",
    },
    dated_by="minute_start",
    key=("minute_start", "symbol"),
)

SPREAD_WINDOWS = TableSpec(
    "spread_windows",
    {
        "base_symbol": "string",
        "window_start": TIMESTAMP_TYPE,
        "opportunities": "bigint",
        "mean_spread_pct": "double",
        "max_spread_pct": PERCENT_TYPE,
    },
    dated_by="window_start",
    key=("window_start", "base_symbol"),
)


def start_spread_board(
    prices: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Track each coin's latest price on both exchanges, ignoring older prices that arrive late."""
    sort_key = struct(
        (-epoch_micros("event_ts")).alias("age"),
        "symbol",
        "fetched_at",
        col("source_row_id").isNull().alias("untraced"),
        "source_row_id",
        "close_price",
        "event_ts",
    )
    latest_prices = (
        prices.filter(col("exchange").isin(*EXCHANGES))
        .select(coin().alias("base_symbol"), "exchange", sort_key.alias("price"))
        .groupBy("base_symbol")
        .agg(
            *(
                F.min(when(col("exchange") == e, col("price"))).alias(e)
                for e in EXCHANGES
            )
        )
    )
    board = latest_prices.select(
        "base_symbol",
        *(col(f"{exchange}.close_price").alias(exchange) for exchange in EXCHANGES),
        *(
            col(f"{exchange}.event_ts").alias(f"{exchange}_ts")
            for exchange in EXCHANGES
        ),
    ).withColumn("spread_pct", spread_pct(col(TICKER_EXCHANGE), col(CANDLE_EXCHANGE)))
    return upsert_into(board, lake, SPREAD_BOARD, interval)


def start_ingestion_counts(
    raw: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Count total and late raw rows per ingestion hour and source.

    No watermark is used: state is only two counters per group, and late rows are never dropped.
    """
    counts = (
        raw.filter(col("ingested_at").isNotNull())
        .groupBy(floor_time("ingested_at", HOUR).alias("hour_bucket"), "source")
        .agg(
            count("*").alias("records_ingested"),
            count_if(col("ingested_at") > col("fetched_at") + LATE_THRESHOLD).alias(
                "late_records"
            ),
        )
    )
    return upsert_into(counts, lake, INGESTION_COUNTS, interval)


def start_ticker_bars(
    prices: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Build one-minute OHLC bars from deduplicated ticker prices."""
    tick = struct("event_ts", "close_price")
    bars = (
        filter_positive_closes(prices)
        .filter(is_ticker())
        .select("symbol", to_instant("event_ts").alias("at"), "close_price")
        .withWatermark("at", ALLOWED_LATENESS)
        .dropDuplicates()
        .withColumn("event_ts", from_instant("at"))
        .groupBy(window("at", "1 minute"), "symbol")
        .agg(
            F.min(tick)["close_price"].alias("open_price"),
            F.max("close_price").alias("high_price"),
            F.min("close_price").alias("low_price"),
            F.max(tick)["close_price"].alias("close_price"),
            count("*").alias("ticks"),
        )
        .withColumn("minute_start", from_instant("window.start"))
    )
    return upsert_into(bars, lake, TICKER_BARS, interval)


def start_spread_windows(
    opportunities: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Aggregate each coin's detections over one-hour windows that slide every 15 minutes."""
    window_stats = (
        opportunities.filter(col("detected_at").isNotNull())
        .withColumn("at", to_instant("detected_at"))
        .withWatermark("at", ALLOWED_LATENESS)
        .groupBy(window("at", "1 hour", "15 minutes"), "base_symbol")
        .agg(
            count("*").alias("opportunities"),
            (F.sum("spread_pct").cast("double") / count("*")).alias("mean_spread_pct"),
            F.max("spread_pct").alias("max_spread_pct"),
        )
        .withColumn("window_start", from_instant("window.start"))
    )
    return upsert_into(window_stats, lake, SPREAD_WINDOWS, interval)
