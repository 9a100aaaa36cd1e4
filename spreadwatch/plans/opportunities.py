"""Analysis of recorded opportunities: episodes, rollups and outcomes."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, grouping, lit, signum, struct, when

from spreadwatch.functions.spreads import (
    DEFAULT_THRESHOLD_PCT,
    Percent,
    spread_meets_threshold,
)
from spreadwatch.functions.symbols import is_candle, is_ticker
from spreadwatch.functions.times import to_utc_date, slot
from spreadwatch.operators.blocks import fit_blocks
from spreadwatch.operators.dedup import first_per_key
from spreadwatch.operators.joins import asof_join
from spreadwatch.operators.median import lower_median
from spreadwatch.operators.series import sessionize
from spreadwatch.plans.closes import POLL_SECONDS, get_usd_closes, fit_price_blocks
from spreadwatch.schemas import OPPORTUNITY_KEY

# Stored spreads have ten digits, giving at most 200,000 bins of up to 100,000 distinct values.
_SPREAD_BIN_WIDTH = Decimal("0.1")


def _a_is_cheaper() -> Column:
    return col("price_a") < col("price_b")


def build_episodes(
    opportunities: DataFrame, max_gap_seconds: int = 2 * POLL_SECONDS
) -> DataFrame:
    """Sessionize each coin's opportunities, splitting on gaps longer than ``max_gap_seconds``."""
    peak_sort_key = struct(
        (-col("spread_pct")).alias("negated"), col("event_ts_a").alias("at")
    )
    intervals = opportunities.groupBy(
        "base_symbol", slot("event_ts_a", max_gap_seconds)
    ).agg(
        F.min("event_ts_a").alias("started_at"),
        F.max("event_ts_a").alias("ended_at"),
        F.count("*").alias("opportunities"),
        count_if(_a_is_cheaper()).alias("a_cheaper"),
        F.min(peak_sort_key).alias("peak"),
    )
    max_gap = timedelta(seconds=max_gap_seconds)
    return (
        sessionize(intervals, ["base_symbol"], "started_at", "ended_at", max_gap)
        .groupBy("base_symbol", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("opportunities").alias("opportunities"),
            F.sum("a_cheaper").alias("a_cheaper"),
            (-F.min("peak")["negated"]).alias("peak_spread_pct"),
            F.min("peak")["at"].alias("peak_at"),
        )
        .drop("session")
    )


def rollup_spreads(opportunities: DataFrame) -> DataFrame:
    """Compute counts and mean, median and maximum spread by coin-day, coin, day and overall.

    Rows are deduplicated by logical key. All levels derive from one histogram of the spreads.
    """
    spread = col("spread_pct")
    count = col("count")
    level_names = lit(["coin_day", "coin", "day", "all"])
    level = level_names[2 * grouping("base_symbol") + grouping("event_date")]
    dims = ["base_symbol", "event_date"]
    histogram = (
        first_per_key(opportunities, OPPORTUNITY_KEY, ["id"])
        .withColumn("event_date", to_utc_date("event_ts_a"))
        .groupingSets(
            [[*cols, spread] for cols in (dims, dims[:1], dims[1:], [])], *dims, spread
        )
        .agg(
            level.alias("level"),
            F.count("*").alias("count"),
            count_if(_a_is_cheaper()).alias("a_cheaper"),
        )
        .withColumn("group", struct("level", *dims))
    )
    totals = histogram.groupBy("group").agg(
        F.sum(count).alias("opportunities"),
        F.sum("a_cheaper").alias("a_cheaper"),
        (F.sum(spread * count).cast("double") / F.sum(count)).alias("mean_spread_pct"),
        F.max(spread).alias("max_spread_pct"),
    )
    medians = lower_median(histogram, "group", "spread_pct", "count", _SPREAD_BIN_WIDTH)
    return totals.join(medians, "group").select(
        "group.*",
        "opportunities",
        "a_cheaper",
        "mean_spread_pct",
        col("median").alias("median_spread_pct"),
        "max_spread_pct",
    )


def classify_outcomes(
    opportunities: DataFrame,
    prices: DataFrame,
    horizon: timedelta = timedelta(minutes=10),
    threshold_pct: Percent = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Classify each spread as closed, persisted, reversed or unknown at the end of ``horizon``.

    Prices are looked up once per coin and timestamp, even if several opportunities share them.
    """
    join_key = ["event_ts", "base_symbol"]
    targets = opportunities.select(
        "id",
        "base_symbol",
        "event_ts_a",
        (col("event_ts_a") + horizon).alias("event_ts"),
        signum(col("price_a") - col("price_b")).alias("direction"),
    )
    sides = {"a": is_ticker(), "b": is_candle()}
    side_prices = get_usd_closes(prices).select(
        "base_symbol",
        "event_ts",
        *(
            when(is_side, col("close_price")).alias(f"price_{side}")
            for side, is_side in sides.items()
        ),
        *(
            when(is_side, col("event_ts")).alias(f"priced_at_{side}")
            for side, is_side in sides.items()
        ),
    )
    later_prices = (
        when(col(f"priced_at_{side}") > col("event_ts_a"), col(f"price_{side}")).alias(
            f"later_price_{side}"
        )
        for side in sides
    )
    later_price_a = col("later_price_a")
    later_price_b = col("later_price_b")
    outcome = (
        when(later_price_a.isNull() | later_price_b.isNull(), "unknown")
        .when(
            ~spread_meets_threshold(later_price_a, later_price_b, threshold_pct),
            "closed",
        )
        .when(signum(later_price_a - later_price_b) == col("direction"), "persisted")
        .otherwise("reversed")
    )
    lookup_keys = targets.select(*join_key).distinct()
    blocks = fit_price_blocks(prices) | fit_blocks(targets, ["base_symbol"], "event_ts")
    return (
        asof_join(lookup_keys, side_prices, ["base_symbol"], "event_ts", blocks=blocks)
        .join(targets, join_key)
        .select("id", "base_symbol", "direction", *later_prices)
        .select(
            "id", "base_symbol", later_price_a, later_price_b, outcome.alias("outcome")
        )
    )
