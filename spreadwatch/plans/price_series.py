"""Price series statistics and correlations between products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from spreadwatch.functions import spreads, statistics
from spreadwatch.functions.costly import with_columns_no_pushdown
from spreadwatch.functions.spreads import Percent
from spreadwatch.functions.symbols import is_candle
from spreadwatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_utc_date,
    epoch_micros,
    floor_time,
    slot,
)
from spreadwatch.operators.decay import add_decayed_average
from spreadwatch.operators.dedup import top_n_per_key
from spreadwatch.operators.series import (
    fill_from_nearest,
    add_rolling_sums,
    with_neighbours,
)
from spreadwatch.operators.similarity import find_similar_pairs
from spreadwatch.plans.closes import (
    SERIES_KEY,
    compute_candle_returns,
    get_closes,
    filter_positive_closes,
    fit_price_blocks,
    deduplicate_prices,
)

# Default benchmark for measuring each product's market beta.
BENCHMARK_PRODUCT = "BTC-USD"


def hourly_candles(prices: DataFrame) -> DataFrame:
    """Aggregate one-minute candles into hourly candles with a volume-weighted average price.

    A missing open, high or low defaults to the close; a missing or negative volume counts as 0.
    """

    def coalesce_with_close(name: str) -> Column:
        return coalesce(name, "close_price")

    volume = greatest("volume", lit(0))
    turnover = col("close_price").cast("double") * volume.cast("double")
    return (
        deduplicate_prices(filter_positive_closes(prices).filter(is_candle()))
        .groupBy("symbol", floor_time("event_ts", HOUR).alias("hour_start"))
        .agg(
            min_by(coalesce_with_close("open_price"), "event_ts").alias("open_price"),
            F.max(coalesce_with_close("high_price")).alias("high_price"),
            F.min(coalesce_with_close("low_price")).alias("low_price"),
            max_by("close_price", "event_ts").alias("close_price"),
            F.sum(volume).alias("volume"),
            count("*").alias("candles"),
            try_divide(F.sum(turnover), F.sum(volume).cast("double")).alias("vwap"),
        )
    )


def rolling_volatility(prices: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Compute log returns, plus the rolling mean price and realized volatility over ``seconds``."""
    close = col("close")
    blocks = fit_price_blocks(prices)
    close_prices = get_closes(prices).select(
        *SERIES_KEY, "event_ts", col("close_price").cast("double").alias("close")
    )
    lagged = fill_from_nearest(
        close_prices, SERIES_KEY, "event_ts", {"previous": close}, blocks=blocks
    )
    returns = lagged.withColumn("log_return", spreads.log_ratio(close, col("previous")))
    squared_return = col("log_return") * col("log_return")
    sum_columns = {"window_rows": lit(1), "close": close, "variance": squared_return}
    return add_rolling_sums(
        returns, SERIES_KEY, "event_ts", sum_columns, seconds, blocks=blocks
    ).select(
        "exchange",
        "symbol",
        "event_ts",
        "log_return",
        "window_rows",
        (close / col("window_rows")).alias("mean_close"),
        sqrt("variance").alias("volatility"),
    )


def spikes(
    prices: DataFrame, limit_pct: Percent = 5, reach: int = 5, min_neighbours: int = 4
) -> DataFrame:
    """Find prices more than ``limit_pct`` percent from the lower median of their neighbours."""
    close = col("close_price")
    median = col("neighbour_median")
    neighbour_count = size("neighbours")
    median_expr = get(sort_array("neighbours"), shiftright(neighbour_count - 1, 1))
    windowed = with_neighbours(
        get_closes(prices),
        SERIES_KEY,
        "event_ts",
        "close_price",
        reach,
        blocks=fit_price_blocks(prices),
    )
    return (
        with_columns_no_pushdown(
            windowed,
            {"neighbour_median": when(neighbour_count >= min_neighbours, median_expr)},
        )
        .drop("neighbours")
        .filter(spreads.exceeds_deviation_limit(close, median, limit_pct))
        .withColumn("deviation_pct", spreads.percent_of(close - median, median))
    )


def smoothed(prices: DataFrame, half_life_seconds: int = 10 * MINUTE) -> DataFrame:
    """Return each price with the time-decayed moving average of its series."""
    blocks = fit_price_blocks(prices)
    return add_decayed_average(
        get_closes(prices),
        SERIES_KEY,
        "event_ts",
        "close_price",
        half_life_seconds,
        blocks=blocks,
    ).withColumnRenamed("average", "smoothed")


def top_movers(prices: DataFrame, limit: int = 20) -> DataFrame:
    """Return each exchange's daily top symbols by absolute percent change, first to last close."""
    first_close = col("first_close")
    last_close = col("last_close")
    daily_changes = (
        get_closes(prices)
        .groupBy(*SERIES_KEY, to_utc_date("event_ts").alias("event_date"))
        .agg(
            min_by("close_price", "event_ts").alias("first_close"),
            max_by("close_price", "event_ts").alias("last_close"),
            count("*").alias("closes"),
        )
        .filter(col("closes") > 1)
        .withColumn(
            "size",
            spreads.ratio_sort_key(
                spreads.abs_price_diff(last_close, first_close), first_close
            ),
        )
    )
    largest_first = [desc("size"), "symbol"]
    return top_n_per_key(
        daily_changes, ["exchange", "event_date"], largest_first, limit, "place"
    ).select(
        "exchange",
        "event_date",
        "place",
        "symbol",
        "first_close",
        "last_close",
        spreads.percent_of(last_close - first_close, first_close).alias("change_pct"),
    )


def downsample(prices: DataFrame, seconds: int = 15 * MINUTE) -> DataFrame:
    """Downsample each series to its first, last, lowest and highest price per time bucket.

    A line chart of these points looks like the full series (Jugel et al., "M4", 2014).
    """
    point = struct("event_ts", "close_price")
    m4_aggs = {
        "is_first": F.min(point),
        "is_last": F.max(point),
        "is_low": min_by(point, struct("close_price", "event_ts")),
        "is_high": min_by(point, struct(-col("close_price"), "event_ts")),
    }
    return (
        get_closes(prices)
        .groupBy(slot("event_ts", seconds), *SERIES_KEY)
        .agg(*(expr.alias(name) for name, expr in m4_aggs.items()))
        .withColumn("point", explode(array_distinct(array(*m4_aggs))))
        .select(
            "exchange",
            "symbol",
            "point.*",
            *(
                (col(f"{name}.event_ts") == col("point.event_ts")).alias(name)
                for name in m4_aggs
            ),
        )
    )


def market_beta(
    prices: DataFrame, benchmark: str = BENCHMARK_PRODUCT, min_matches: int = 3
) -> DataFrame:
    """Regress each product's one-minute returns on those of the ``benchmark``."""
    market_returns = compute_candle_returns(
        prices.filter(col("symbol") == benchmark)
    ).select("event_ts", col("log_return").alias("market_return"))
    return (
        compute_candle_returns(prices)
        .join(market_returns, "event_ts")
        .groupBy("symbol")
        .agg(
            count("*").alias("matches"),
            statistics.slope("log_return", "market_return").alias("beta"),
            statistics.correlation("log_return", "market_return").alias("correlation"),
        )
        .filter(col("matches") >= min_matches)
    )


def correlated_products(
    prices: DataFrame, min_similarity: float = 0.7, min_nonzero_returns: int = 30
) -> DataFrame:
    """Find pairs of products whose one-minute return vectors have high cosine similarity."""
    # Each "piece" groups a day's candles with the same offset within the minute (at most 1,440).
    minute_of_day = pmod(slot("event_ts", MINUTE), DAY // MINUTE)
    vector_entries = (
        compute_candle_returns(prices)
        .filter(col("log_return") != 0)
        .select(
            col("symbol").alias("item"),
            (epoch_micros("event_ts") - minute_of_day * MINUTE * 1_000_000).alias(
                "piece"
            ),
            minute_of_day.cast("smallint").alias("position"),
            col("log_return").alias("weight"),
        )
    )
    pairs = find_similar_pairs(vector_entries, min_similarity, min_nonzero_returns)
    return pairs.withColumnsRenamed({"item_a": "symbol_a", "item_b": "symbol_b"})
