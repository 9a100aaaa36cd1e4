"""Data quality, latency and lineage reports, and job failure history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from spreadwatch.exchanges import CANDLES_PER_CALL
from spreadwatch.functions.statistics import quantiles
from spreadwatch.functions.symbols import coin, is_candle, is_ticker
from spreadwatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_utc_date,
    epoch_seconds,
    floor_time,
    seconds_between,
    slot,
    slot_start,
)
from spreadwatch.operators.blocks import TimeBlocks, fit_blocks
from spreadwatch.operators.series import fill_from_nearest
from spreadwatch.plans.closes import SERIES_KEY, get_closes, fit_price_blocks
from spreadwatch.schemas import PRICE_KEY

# A row is late if it is inserted more than this long after its event time.
LATE_THRESHOLD = timedelta(hours=1)

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8 percent.
_SKETCH_BITS = 14


def quality_audit(prices: DataFrame) -> DataFrame:
    """Count duplicate, invalid, incomplete and late rows per exchange and day."""
    open_, high, low, close, volume = map(
        col, ("open_price", "high_price", "low_price", "close_price", "volume")
    )
    violations = {
        "bad_close": close <= 0,
        "incomplete": open_.isNull() | high.isNull() | low.isNull() | volume.isNull(),
        "bad_range": (least(high, open_, close) < low)
        | (greatest(open_, close) > high),
        "negative_volume": volume < 0,
        "late_rows": col("inserted_at") > col("event_ts") + LATE_THRESHOLD,
    }
    counts_per_key = prices.groupBy(*PRICE_KEY).agg(
        count("*").alias("copies"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    return counts_per_key.groupBy(
        "exchange", to_utc_date("event_ts").alias("event_date")
    ).agg(
        F.sum("copies").alias("price_rows"),
        F.sum(col("copies") - 1).alias("surplus_rows"),
        *(F.sum(name).alias(name) for name in violations),
    )


def candle_gaps(prices: DataFrame) -> DataFrame:
    """Find the ranges of missing minutes between each product's consecutive candles."""
    one_minute = timedelta(minutes=1)
    minute = col("minute")
    previous = col("previous")
    candle_minutes = (
        prices.filter(is_candle())
        .select("symbol", floor_time("event_ts", MINUTE).alias("minute"))
        .distinct()
    )
    return (
        fill_from_nearest(
            candle_minutes,
            ["symbol"],
            "minute",
            {"previous": minute},
            blocks=TimeBlocks(DAY),
        )
        .filter(minute > previous + one_minute)
        .select(
            "symbol",
            (previous + one_minute).alias("gap_start"),
            (minute - one_minute).alias("gap_end"),
            (slot(minute, MINUTE) - slot(previous, MINUTE) - 1).alias(
                "missing_minutes"
            ),
        )
    )


def refetch_plan(
    prices: DataFrame, minutes_per_call: int = CANDLES_PER_CALL
) -> DataFrame:
    """Plan the API calls needed to backfill ``candle_gaps``, with the missing minutes per call.

    Time is split into buckets the length of one API response. A long gap needs one call for
    each bucket it overlaps, and short gaps in the same bucket share a call.
    """
    seconds_per_call = minutes_per_call * MINUTE
    call_indexes = sequence(
        slot("gap_start", seconds_per_call), slot("gap_end", seconds_per_call)
    )
    call_index = col("call")
    first_minute = col("first")
    last_minute = col("last")
    clipped_bounds = {
        "first": greatest(slot("gap_start", MINUTE), call_index * minutes_per_call),
        "last": least(slot("gap_end", MINUTE), (call_index + 1) * minutes_per_call - 1),
    }
    return (
        candle_gaps(prices)
        .withColumn("call", explode(call_indexes))
        .withColumns(clipped_bounds)
        .groupBy("symbol", "call")
        .agg(
            slot_start(F.min(first_minute), MINUTE).alias("request_start"),
            slot_start(F.max(last_minute), MINUTE).alias("request_end"),
            F.sum(last_minute - first_minute + 1).alias("missing_minutes"),
        )
        .drop("call")
    )


def find_frozen_periods(
    prices: DataFrame,
    min_duration: timedelta = timedelta(minutes=15),
    min_rows: int = 4,
    max_gap: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Find periods in which a feed kept reporting the same close price.

    A frozen feed looks healthy, but produces a false spread as soon as the other exchange moves.
    A gap longer than ``max_gap`` is treated as an outage and ends the period.
    """
    close = col("close_price")
    event_ts = col("event_ts")
    blocks = fit_price_blocks(prices)
    lag_columns = {"previous": close, "previous_at": event_ts}
    lagged = fill_from_nearest(
        get_closes(prices), SERIES_KEY, "event_ts", lag_columns, blocks=blocks
    )
    continues_period = close.eqNullSafe(col("previous")) & (
        event_ts <= col("previous_at") + max_gap
    )
    period_start = when(~continues_period, event_ts)
    return (
        fill_from_nearest(
            lagged, SERIES_KEY, "event_ts", {"last_move": period_start}, blocks=blocks
        )
        .groupBy(
            "exchange",
            "symbol",
            close,
            coalesce(period_start, "last_move").alias("first_ts"),
        )
        .agg(F.max(event_ts).alias("last_ts"), count("*").alias("price_rows"))
        .filter(col("price_rows") >= min_rows)
        .filter(col("last_ts") >= col("first_ts") + min_duration)
    )


def symbol_coverage(prices: DataFrame) -> DataFrame:
    """Return each symbol's coin, row count, and number of other symbols for that coin per side."""
    symbol_stats = (
        prices.groupBy("exchange", "symbol")
        .agg(
            count("*").alias("price_rows"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        .withColumn("base_symbol", coin())
    )
    feed_counts = symbol_stats.groupBy("base_symbol").agg(
        count_if(is_ticker()).alias("tickers"), count_if(is_candle()).alias("candles")
    )
    ticker_count = col("tickers")
    candle_count = col("candles")
    sibling_count = when(is_ticker(), ticker_count - 1).when(
        is_candle(), candle_count - 1
    )
    counterpart_count = when(is_ticker(), candle_count).when(is_candle(), ticker_count)
    return symbol_stats.join(feed_counts, "base_symbol", "left").select(
        "exchange",
        "symbol",
        "base_symbol",
        "price_rows",
        "first_ts",
        "last_ts",
        sibling_count.otherwise(0).alias("sibling_symbols"),
        counterpart_count.otherwise(0).alias("counterpart_symbols"),
    )


def active_symbols(prices: DataFrame) -> DataFrame:
    """Estimate distinct symbols and symbol-minutes per exchange, by day and in total.

    Total rows have a null ``event_date``. They merge the daily sketches, so prices are read once.
    """
    sketch_inputs = {
        "symbols": xxhash64("symbol"),
        "symbol_minutes": xxhash64("symbol", slot("event_ts", MINUTE)),
    }
    daily_sketches = prices.groupBy(
        "exchange", to_utc_date("event_ts").alias("event_date")
    ).agg(
        count("*").alias("price_rows"),
        *(
            hll_sketch_agg(expr, _SKETCH_BITS).alias(name)
            for name, expr in sketch_inputs.items()
        ),
    )
    grouping_sets = [["exchange", "event_date"], ["exchange"]]
    return daily_sketches.groupingSets(grouping_sets, "exchange", "event_date").agg(
        F.sum("price_rows").alias("price_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )


def price_latency(prices: DataFrame) -> DataFrame:
    """Summarize event-to-insert latency in seconds per exchange and insert hour."""
    latency = seconds_between("event_ts", "inserted_at").cast("double")
    quantile_levels = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return (
        prices.filter(col("inserted_at").isNotNull())
        .groupBy("exchange", floor_time("inserted_at", HOUR).alias("hour_bucket"))
        .agg(
            count("*").alias("price_rows"),
            *quantiles(latency, quantile_levels),
            F.max(latency).alias("max_seconds"),
        )
    )


def price_lineage(prices: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the prices traced to each source file, with their maximum ingest-to-insert delay.

    Prices are pre-aggregated by source row ID and symbol, so a skewed join key (especially
    null) enters the join only once per symbol.
    """
    price_counts = prices.groupBy(
        col("source_row_id").alias("id"), "exchange", "symbol"
    ).agg(count("*").alias("price_rows"), F.max("inserted_at").alias("inserted_at"))
    source_rows = raw.select(
        "id", "s3_file_name", "ingested_at", lit(True).alias("found")
    )
    lineage_status = (
        when(col("id").isNull(), "no_pointer")
        .when(col("found"), "traced")
        .otherwise("archived")
    )
    wait_seconds = epoch_seconds("inserted_at") - epoch_seconds("ingested_at")
    return (
        price_counts.join(source_rows, "id", "left")
        .groupBy("exchange", lineage_status.alias("lineage"), "s3_file_name")
        .agg(
            F.sum("price_rows").alias("price_rows"),
            count_distinct("symbol").alias("symbols"),
            F.max(wait_seconds).alias("max_wait_seconds"),
        )
    )


def failure_streaks(run_log: DataFrame) -> DataFrame:
    """Find each task's consecutive failures by grouping them on the next successful run."""
    state = col("state")
    scheduled_time = col("scheduled_time")
    runs = (
        run_log.filter(state.isin("FAILED", "SUCCEEDED"))
        .groupBy("name", "scheduled_time")
        .agg(bool_or(state == "SUCCEEDED").alias("succeeded"))
    )
    blocks = fit_blocks(run_log, ["name"], "scheduled_time")
    fill_columns = {"recovered_at": when(col("succeeded"), scheduled_time)}
    return (
        fill_from_nearest(
            runs, ["name"], "scheduled_time", fill_columns, backward=True, blocks=blocks
        )
        .filter(~col("succeeded"))
        .groupBy("name", "recovered_at")
        .agg(
            F.min(scheduled_time).alias("first_failed_at"),
            F.max(scheduled_time).alias("last_failed_at"),
            count("*").alias("failed_runs"),
        )
        .select(
            "name", "first_failed_at", "last_failed_at", "failed_runs", "recovered_at"
        )
    )
