"""Queries that replay historical data through a streaming job and return its output table."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spreadwatch.queries.folders import (
    DEFAULT_AS_OF,
    create_empty_lake,
    create_sandbox_lake,
    open_lake,
)
from spreadwatch.schemas import FILE_EVENTS, LANDING_LINES, LOADED_FILES
from spreadwatch.sources.changelog import Changelog
from spreadwatch.streaming import (
    aggregates,
    alerts,
    layers,
    pair_join,
    raw_layer,
    silences,
)
from spreadwatch.streaming.replay import replay


def _price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored prices, dropping the columns that no stream uses."""
    prices = open_lake(spark, data_dir).prices.read()
    return prices.drop("open_price", "high_price", "low_price", "volume")


def stream_file_ingest(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Ingest each file once on notification into an empty raw table, and return the load log."""
    source_lake = open_lake(spark, data_dir)
    lake = create_empty_lake(spark)
    lines = source_lake.table(LANDING_LINES)
    start_query = partial(
        raw_layer.start_announced_ingest, lake=lake, lines=lines, clock=lambda: as_of
    )
    replay(source_lake.table(FILE_EVENTS).read(), "notified_at", start_query)
    return lake.table(LOADED_FILES).read().drop("loaded_at")


def stream_raw_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows as delivered to a consumer: exactly once and routed by source."""
    lake = create_sandbox_lake(spark, data_dir)
    replay(lake.raw.read(), "id", partial(raw_layer.start_raw_changes, lake=lake))
    return lake.table(raw_layer.deliveries_table_spec()).read_written()


def stream_flatten(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Incrementally merge raw rows into the price table, and return the inserted prices."""
    lake = create_sandbox_lake(spark, data_dir)
    replay(
        lake.raw.read(),
        "id",
        partial(layers.start_flatten, lake=lake, clock=lambda: as_of),
    )
    return lake.prices.read_written().drop("inserted_at")


def stream_flatten_detect(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run flatten and detect per micro-batch in an empty lake, and return the opportunities."""
    lake = create_empty_lake(spark)
    start_query = partial(layers.start_flatten_detect, lake=lake, clock=lambda: as_of)
    replay(open_lake(spark, data_dir).raw.read(), "id", start_query)
    return lake.opportunities.read().drop("id", "detected_at")


def stream_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spreads as prices arrive, using a rolling one-hour lookback."""
    lake = create_empty_lake(spark)
    prices = _price_history(spark, data_dir)
    replay(prices, "inserted_at", partial(layers.start_detect, lake=lake))
    return lake.opportunities.read().select(
        "base_symbol",
        "event_ts_a",
        "event_ts_b",
        "price_a",
        "price_b",
        "spread_pct",
        "detected_at",
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate prices by key, keeping the first arrival however late a duplicate arrives."""
    lake = create_empty_lake(spark)
    prices = _price_history(spark, data_dir)
    replay(prices, "inserted_at", partial(layers.start_dedup, lake=lake))
    return lake.table(layers.FIRST_ARRIVALS).read()


def stream_pair_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two exchanges' price streams on event time, keeping only recent prices in state."""
    lake = create_empty_lake(spark)
    prices = _price_history(spark, data_dir)
    skewed_coins = pair_join.find_skewed_coins(prices)
    replay(
        prices,
        "event_ts",
        partial(pair_join.start_pair_join, lake=lake, busy_coins=skewed_coins),
    )
    return lake.table(pair_join.LIVE_PAIRS).read()


def stream_spread_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the spread board with each exchange's latest prices as they arrive."""
    lake = create_empty_lake(spark)
    prices = _price_history(spark, data_dir)
    replay(prices, "inserted_at", partial(aggregates.start_spread_board, lake=lake))
    return Changelog(lake, aggregates.SPREAD_BOARD).read()


def stream_hourly_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of raw rows per ingestion hour and source."""
    lake = create_empty_lake(spark)
    raw = open_lake(spark, data_dir).raw.read().drop("payload")
    replay(raw, "id", partial(aggregates.start_ingestion_counts, lake=lake))
    return Changelog(lake, aggregates.INGESTION_COUNTS).read()


def stream_ticker_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tickers into one-minute bars for comparison with the other exchange's candles."""
    lake = create_empty_lake(spark)
    prices = _price_history(spark, data_dir)
    replay(prices, "event_ts", partial(aggregates.start_ticker_bars, lake=lake))
    return Changelog(lake, aggregates.TICKER_BARS).read()


def stream_spread_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each coin's spreads over one-hour windows that slide every 15 minutes."""
    lake = create_empty_lake(spark)
    opportunities = open_lake(spark, data_dir).opportunities.read()
    replay(
        opportunities,
        "detected_at",
        partial(aggregates.start_spread_windows, lake=lake),
    )
    return Changelog(lake, aggregates.SPREAD_WINDOWS).read()


def stream_spread_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for detected spreads, throttled to one per coin every 30 minutes."""
    lake = create_empty_lake(spark)
    opportunities = open_lake(spark, data_dir).opportunities.read()
    replay(opportunities, "detected_at", partial(alerts.start_alerts, lake=lake))
    return lake.table(alerts.SPREAD_ALERTS).read()


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feeds that missed three consecutive polls, and report when they recovered."""
    lake = create_empty_lake(spark)
    prices = _price_history(spark, data_dir)
    replay(prices, "fetched_at", partial(silences.start_feed_silences, lake=lake))
    return Changelog(lake, silences.FEED_SILENCES).read()
