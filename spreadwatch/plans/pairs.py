"""Match each coin's prices across the two exchanges and compute their spreads.

Side ``a`` is always the ticker and side ``b`` the candle, regardless of which is cheaper. Times
are floored to seconds before comparison, so 11:59:59.9 and 12:01:00 are 61 seconds apart.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    least,
    length,
    lit,
    struct,
    when,
)

from spreadwatch.exchanges import CANDLE_EXCHANGE, TICKER_EXCHANGE
from spreadwatch.functions import spreads
from spreadwatch.functions.spreads import DEFAULT_THRESHOLD_PCT, Percent, exact_percent
from spreadwatch.functions.statistics import quantiles
from spreadwatch.functions.symbols import coin, is_candle, is_ticker
from spreadwatch.functions.times import epoch_seconds, floor_time, seconds_between
from spreadwatch.operators.joins import band_join
from spreadwatch.plans.closes import filter_positive_closes
from spreadwatch.schemas import MAX_COIN_LENGTH, SECONDS_TYPE

DEFAULT_TOLERANCE_SECONDS = 60
DEFAULT_LOOKBACK = timedelta(hours=1)

SWEEP_TOLERANCES = (5, 30, 60, 120)
SWEEP_THRESHOLDS = ("0.01", "0.05", "0.10", "0.50", "1.00")


@dataclass(frozen=True)
class SpreadRule:
    """Criteria for detecting an opportunity. A ``lookback`` of None covers all history."""

    threshold_pct: Percent = DEFAULT_THRESHOLD_PCT
    tolerance_seconds: int = DEFAULT_TOLERANCE_SECONDS
    lookback: timedelta | None = DEFAULT_LOOKBACK

    def __post_init__(self) -> None:
        exact_percent(self.threshold_pct)

    def earliest(self, as_of: datetime) -> datetime | None:
        """Return the earliest event time included in a run at ``as_of``, or None if unbounded."""
        return None if self.lookback is None else as_of - self.lookback

    def is_met(self) -> Column:
        """Return whether a pair's unrounded spread meets the threshold."""
        return spreads.spread_meets_threshold(
            col("price_a"), col("price_b"), self.threshold_pct
        )


def select_pair_side(
    prices: DataFrame, side: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Select the positive prices for side ``a`` or ``b``, suffixing column names with the side."""
    suffixed_columns = (
        col(name).alias(f"{name}_{side}") for name in ("symbol", "event_ts", *carried)
    )
    return (
        filter_positive_closes(prices)
        .filter(is_ticker() if side == "a" else is_candle())
        .select(
            coin().alias("base_symbol"),
            *suffixed_columns,
            col("close_price").alias(f"price_{side}"),
            epoch_seconds("event_ts").alias(f"second_{side}"),
        )
    )


def match_prices(
    prices: DataFrame,
    tolerance_seconds: int = DEFAULT_TOLERANCE_SECONDS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Join each ticker to every candle of its coin within the tolerance, keeping duplicates."""
    tickers = select_pair_side(prices, "a", carried)
    candles = select_pair_side(prices, "b", carried)
    pairs = band_join(
        tickers, candles, ["base_symbol"], "second_a", "second_b", tolerance_seconds
    )
    ts_diff = F.abs(col("second_a") - col("second_b"))
    return pairs.withColumn("ts_diff_seconds", ts_diff).drop("second_a", "second_b")


def _deduplicate_with_counts(prices: DataFrame, *carried: str) -> DataFrame:
    """Deduplicate prices and add a ``count``, so duplicates do not cause join fan-out."""
    return prices.groupBy(
        "exchange", "symbol", "event_ts", "close_price", *carried
    ).count()


def _pair_count() -> Column:
    """Return how many original pairs a pair of ``_deduplicate_with_counts`` rows represents."""
    return col("count_a") * col("count_b")


def with_spreads(pairs: DataFrame) -> DataFrame:
    """Add the absolute and relative spread, using the opportunity table's column types."""
    price_a = col("price_a")
    price_b = col("price_b")
    return pairs.withColumns(
        {
            "spread_abs": spreads.abs_price_diff(price_a, price_b),
            "spread_pct": spreads.stored_spread_pct(price_a, price_b),
            "ts_diff_seconds": col("ts_diff_seconds").cast(SECONDS_TYPE),
        }
    )


def flagged_pairs(
    prices: DataFrame, rule: SpreadRule, carried: Sequence[str] = ()
) -> DataFrame:
    """Return pairs that meet the threshold, as opportunities without ``id`` and ``detected_at``.

    Pairs that do not fit the table schema have a rejection ``reason``. The lookback filter is
    left to the caller, who can push it down to the scan.
    """
    pairs = match_prices(prices, rule.tolerance_seconds, carried).filter(rule.is_met())
    rejection_reason = when(
        length("base_symbol") > MAX_COIN_LENGTH, "long_symbol"
    ).when(col("spread_pct").isNull(), "spread_overflow")
    return with_spreads(pairs).withColumns(
        {
            "exchange_a": lit(TICKER_EXCHANGE),
            "exchange_b": lit(CANDLE_EXCHANGE),
            "reason": rejection_reason,
        }
    )


def rejected_pair_summary(
    prices: DataFrame, rule: SpreadRule = SpreadRule()
) -> DataFrame:
    """Summarize pairs that do not fit the opportunity schema, by symbol pair and reason."""
    return (
        flagged_pairs(_deduplicate_with_counts(prices), rule, ["count"])
        .filter(col("reason").isNotNull())
        .groupBy("symbol_a", "symbol_b", "reason", "base_symbol")
        .agg(
            F.sum(_pair_count()).alias("pairs"),
            F.min("event_ts_a").alias("first_ts"),
            F.max("event_ts_a").alias("last_ts"),
        )
    )


def threshold_sweep(
    prices: DataFrame,
    tolerances: Sequence[int] = SWEEP_TOLERANCES,
    thresholds: Sequence[Percent] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Count all pairs, flagged pairs and flagged coins for each tolerance and threshold.

    One join at the largest tolerance covers all settings. Pairs are pre-aggregated by the smallest
    tolerance and highest threshold they meet, so only the counts are expanded over the grid.
    """
    levels = sorted({exact_percent(threshold) for threshold in thresholds})
    tolerances = sorted(set(tolerances))
    price_a = col("price_a")
    price_b = col("price_b")
    ts_diff = col("ts_diff_seconds")
    min_tolerance = coalesce(
        *(when(ts_diff <= seconds, seconds) for seconds in tolerances)
    )
    unmet_indexes = (
        when(~spreads.spread_meets_threshold(price_a, price_b, level), i)
        for i, level in enumerate(levels)
    )
    levels_met = coalesce(*unmet_indexes, lit(len(levels)))

    prices_by_second = prices.withColumn("event_ts", floor_time("event_ts", 1))
    pair_counts = (
        match_prices(
            _deduplicate_with_counts(prices_by_second), tolerances[-1], ["count"]
        )
        .groupBy(
            "base_symbol",
            min_tolerance.alias("tightest"),
            levels_met.alias("levels_met"),
        )
        .agg(F.sum(_pair_count()).alias("copies"))
    )
    zero_count_row = prices.sparkSession.range(1).select(lit(0).alias("copies"))
    parameter_grid = (
        struct(
            lit(seconds).alias("tolerance_seconds"),
            lit(level).cast(_threshold_type(levels)).alias("threshold_pct"),
            lit(i).alias("level"),
        )
        for seconds in tolerances
        for i, level in enumerate(levels)
    )
    within_tolerance = col("tightest") <= col("tolerance_seconds")
    is_flagged = within_tolerance & (col("levels_met") > col("level"))
    return (
        pair_counts.unionByName(zero_count_row, allowMissingColumns=True)
        .select("*", inline(array(*parameter_grid)))
        .groupBy("tolerance_seconds", "threshold_pct")
        .agg(
            F.sum(when(within_tolerance, col("copies")).otherwise(0)).alias("pairs"),
            F.sum(when(is_flagged, col("copies")).otherwise(0)).alias("flagged_pairs"),
            count_distinct(when(is_flagged, col("base_symbol"))).alias("flagged_coins"),
        )
    )


def _threshold_type(levels: Sequence[Decimal]) -> str:
    """Return ``decimal(4,2)``, widened if a threshold needs more precision or scale."""
    scale = max(2, *(-level.as_tuple().exponent for level in levels))
    return f"decimal({max(2, len(str(int(max(levels))))) + scale},{scale})"


def late_pair_summary(prices: DataFrame, rule: SpreadRule = SpreadRule()) -> DataFrame:
    """Count each coin's qualifying pairs that arrived too late for the lookback window."""
    price_counts = _deduplicate_with_counts(
        prices.filter(col("inserted_at").isNotNull()), "inserted_at"
    )
    delay = seconds_between(
        least("event_ts_a", "event_ts_b"), greatest("inserted_at_a", "inserted_at_b")
    )
    is_missed = (
        lit(False) if rule.lookback is None else delay > rule.lookback.total_seconds()
    )
    return (
        match_prices(price_counts, rule.tolerance_seconds, ["inserted_at", "count"])
        .filter(rule.is_met())
        .groupBy("base_symbol")
        .agg(
            F.sum(_pair_count()).alias("qualifying_pairs"),
            F.sum(when(is_missed, _pair_count()).otherwise(0)).alias("missed_pairs"),
            ceil(F.max(delay)).cast("bigint").alias("needed_lookback_seconds"),
        )
    )


def spread_quantiles(
    prices: DataFrame, tolerance_seconds: int = DEFAULT_TOLERANCE_SECONDS
) -> DataFrame:
    """Return the pair count and approximate p50, p90 and p99 spread for each coin."""
    quantile_levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    spread = spreads.spread_pct(col("price_a"), col("price_b"))
    return (
        match_prices(prices, tolerance_seconds)
        .groupBy("base_symbol")
        .agg(count("*").alias("pairs"), *quantiles(spread, quantile_levels))
    )
