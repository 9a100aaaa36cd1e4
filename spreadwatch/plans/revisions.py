"""Compare raw rows with stored prices to find new keys per run and revised candles.

The latest candle in a response is still open, so the next poll returns it again with updated
values. Flattening keeps the first version; these plans measure and correct the resulting error.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct, when

from spreadwatch.exchanges import CANDLE_EXCHANGE
from spreadwatch.functions.spreads import percent_of
from spreadwatch.functions.symbols import is_candle
from spreadwatch.functions.times import MINUTE, floor_time
from spreadwatch.operators.dedup import first_per_key
from spreadwatch.plans.payloads import BAD_NUMBER, parse_payloads, valid_prices
from spreadwatch.schemas import PRICE_KEY


def _parse_candles(raw: DataFrame) -> DataFrame:
    return parse_payloads(raw.filter(col("source") == CANDLE_EXCHANGE))


def simulate_flatten_runs(raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Count the rows that a flatten run at the end of each minute would read and insert.

    Runs need no sequential replay because each key is inserted by the first run that reads it.
    """
    scheduled_time = floor_time("ingested_at", MINUTE) + timedelta(minutes=1)
    ingested = raw.filter(col("ingested_at").isNotNull())
    input_counts = ingested.groupBy(scheduled_time.alias("scheduled_time")).agg(
        count("*").alias("rows_seen")
    )
    insert_counts = (
        parse_payloads(ingested)
        .filter(col("reason").isNull())
        .withColumnRenamed("source", "exchange")
        .groupBy(*PRICE_KEY)
        .agg(F.min("ingested_at").alias("ingested_at"))
        .join(prices, list(PRICE_KEY), "left_anti")
        .groupBy(scheduled_time.alias("scheduled_time"))
        .agg(count("*").alias("rows_inserted"))
    )
    return input_counts.join(insert_counts, "scheduled_time", "left").fillna(
        {"rows_inserted": 0}
    )


def latest_candles(raw: DataFrame) -> DataFrame:
    """Return the most recently fetched version of each valid candle."""
    newest_first = [desc("fetched_at"), desc("source_row_id")]
    return first_per_key(valid_prices(_parse_candles(raw)), PRICE_KEY, newest_first)


def candle_changes(candles: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the ``candles`` to upsert, with an ``action`` column.

    The action is ``insert`` for a new key, and ``update`` for a candle fetched later than every
    stored row with the same key.
    """
    existing = (
        prices.filter(is_candle())
        .groupBy(*PRICE_KEY)
        .agg(F.max("fetched_at").alias("known"))
    )
    last_fetched_at = col("known")
    action = when(last_fetched_at.isNull(), "insert").when(
        col("fetched_at") > last_fetched_at, "update"
    )
    return (
        candles.join(existing, list(PRICE_KEY), "left")
        .select(*candles.columns, action.alias("action"))
        .filter(col("action").isNotNull())
    )


def revision_summary(raw: DataFrame) -> DataFrame:
    """Summarize fetched rows, distinct candles and close price revisions per product."""
    has_close = col("reason").isNull() | (col("reason") == BAD_NUMBER)
    version = struct("fetched_at", "id", "close_price")
    candles = (
        _parse_candles(raw)
        .filter(has_close)
        .groupBy("event_ts", "symbol")
        .agg(
            count("*").alias("fetches"),
            F.min(version)["close_price"].alias("first"),
            F.max(version)["close_price"].alias("last"),
        )
    )
    first_close = col("first")
    last_close = col("last")
    return candles.groupBy("symbol").agg(
        F.sum("fetches").alias("fetched_rows"),
        count("*").alias("candles"),
        count_if(first_close != last_close).alias("revised_candles"),
        F.max(percent_of(F.abs(last_close - first_close), first_close)).alias(
            "max_revision_pct"
        ),
    )
