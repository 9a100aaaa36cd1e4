"""Streaming jobs that incrementally update the price and opportunity tables.

The tables themselves are the only state, so deduplication keys never expire and replaying a
micro-batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least
from pyspark.sql.streaming import StreamingQuery

from spreadwatch.exchanges import EXCHANGES
from spreadwatch.functions.symbols import is_candle, is_ticker
from spreadwatch.functions.times import timestamp_ntz_literal, utc_now
from spreadwatch.jobs.detect import DetectReport, record_pairs
from spreadwatch.jobs.flatten import LOAD_ORDER, flatten
from spreadwatch.jobs.runs import run_log
from spreadwatch.operators.dedup import first_per_key
from spreadwatch.plans.closes import filter_positive_closes
from spreadwatch.plans.pairs import SpreadRule, flagged_pairs
from spreadwatch.schemas import DETECT_TASK, FLATTEN_TASK, PRICE_KEY, PRICES, TableSpec
from spreadwatch.sources.lake import Lake
from spreadwatch.sources.tables import time_range_aggregates
from spreadwatch.streaming.sinks import batch_time, for_each_batch

_ARRIVAL_ORDER = ("inserted_at", "source_row_id", "fetched_at", "close_price")


def _price_table_spec(name: str, *columns: str) -> TableSpec:
    column_types = {
        c: PRICES.columns[c] for c in ("symbol", "exchange", "event_ts", *columns)
    }
    return TableSpec(name, column_types, PRICES.dated_by, PRICES.day_column)


FIRST_ARRIVALS = _price_table_spec(
    "first_arrivals", "close_price", "fetched_at", "source_row_id", "inserted_at"
)

PAIRABLE_PRICES = _price_table_spec("pairable_prices", "close_price", "inserted_at")


def start_flatten(
    raw: DataFrame,
    lake: Lake,
    interval: str | None = None,
    *,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Merge new raw rows into the prices table, keeping the first row loaded for each key."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        flatten(lake, batch_df, clock(), precedence=LOAD_ORDER)

    return for_each_batch(raw, lake, "flatten", process_batch, interval)


def start_flatten_detect(
    raw: DataFrame,
    lake: Lake,
    interval: str | None = None,
    *,
    rule: SpreadRule = SpreadRule(),
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Merge new raw rows into the prices table, then detect spreads, and log both runs.

    Detection runs even if nothing was inserted, since the batch may be a replay after a failure
    between the two steps. A replay reuses the first attempt's timestamp, regardless of downtime.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        as_of = batch_time(lake, "flatten_detect", batch_id, clock)
        with run_log(lake, as_of) as run_step:
            run_step(
                FLATTEN_TASK,
                lambda: flatten(lake, batch_df, as_of, precedence=LOAD_ORDER),
            )
            run_step(DETECT_TASK, lambda: _detect_first_completed(lake, as_of, rule))

    return for_each_batch(raw, lake, "flatten_detect", process_batch, interval)


def _detect_first_completed(
    lake: Lake, as_of: datetime, rule: SpreadRule
) -> DetectReport:
    """For each key, record the pair that row-by-row processing would detect first."""
    since = rule.earliest(as_of)
    id_cols = ("source_row_id_a", "source_row_id_b")
    flagged = flagged_pairs(lake.prices.read(since), rule, ["source_row_id"])
    detections = flagged.withColumn("detected_at", timestamp_ntz_literal(as_of))
    return record_pairs(
        lake, detections, rule, since, [greatest(*id_cols), least(*id_cols)]
    )


def start_detect(
    prices: DataFrame,
    lake: Lake,
    interval: str | None = None,
    *,
    rule: SpreadRule = SpreadRule(),
) -> StreamingQuery:
    """Record spreads as prices arrive, using each price's ``inserted_at`` as the current time.

    A pair is detected when its second price is inserted, if both prices are within the lookback
    at that time. Prices are buffered in a table for later matching, and each micro-batch reads only
    the time range it can join with. Pairs of prices from earlier batches are not recomputed.
    """

    def filter_by_lookback(
        df: DataFrame, event_time: Column, as_of_col: str
    ) -> DataFrame:
        if rule.lookback is None:
            return df.filter(col(as_of_col).isNotNull())
        return df.filter(event_time >= col(as_of_col) - rule.lookback)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        (min_event_ts,) = batch_df.agg(F.min("event_ts")).first()
        if min_event_ts is None:
            return
        since = min_event_ts - timedelta(seconds=rule.tolerance_seconds + 1)
        buffer_table = lake.table(PAIRABLE_PRICES)
        dedup_key = [*PRICE_KEY, "close_price"]
        buffered_df = buffer_table.read(since)
        new_df = batch_df.groupBy(*dedup_key).agg(
            F.min("inserted_at").alias("inserted_at")
        )
        new_ticker_pairs, buffered_ticker_pairs = (
            flagged_pairs(
                df.unionByName(buffered_df.filter(side_filter)), rule, ["inserted_at"]
            )
            for df, side_filter in (
                (new_df, is_candle()),
                (new_df.filter(is_candle()), is_ticker()),
            )
        )
        flagged = new_ticker_pairs.unionByName(buffered_ticker_pairs).withColumn(
            "detected_at", greatest("inserted_at_a", "inserted_at_b")
        )
        recent_pairs = filter_by_lookback(
            flagged, least("event_ts_a", "event_ts_b"), "detected_at"
        )
        record_pairs(
            lake, recent_pairs, rule, since, ["detected_at", "price_a", "price_b"]
        )
        buffer_table.insert_new(new_df, dedup_key, since)

    pairable_prices = filter_positive_closes(prices).filter(
        col("exchange").isin(*EXCHANGES)
    )
    recent_prices = filter_by_lookback(pairable_prices, col("event_ts"), "inserted_at")
    return for_each_batch(
        recent_prices.select(*PAIRABLE_PRICES.columns),
        lake,
        "detect",
        process_batch,
        interval,
    )


def start_dedup(
    prices: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate prices by key, appending the first row to arrive to ``first_arrivals``.

    Spark's built-in streaming deduplication would either expire old keys or keep unbounded state.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        bounds = batch_df.agg(*time_range_aggregates(col("event_ts"))).first()
        if bounds.days:
            deduped_df = first_per_key(batch_df, PRICE_KEY, _ARRIVAL_ORDER)
            lake.table(FIRST_ARRIVALS).insert_new(
                deduped_df, PRICE_KEY, bounds.since, bounds.days
            )

    return for_each_batch(
        prices.select(*FIRST_ARRIVALS.columns), lake, "dedup", process_batch, interval
    )
