"""Estimate the probability that each price is a feed error.

Each price is compared with two reference sources: its neighbours in the same series (``own``),
and the same coin's price on the other exchange in the same minute (``cross``). The typical
deviation from each is fitted per series, using quartiles for robustness to outliers. A real jump
agrees with the other exchange and a persistent spread agrees with the neighbours, so a price
gets the lower of the two error probabilities.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    shiftright,
    size,
    sort_array,
    when,
)

from spreadwatch.exchanges import CANDLE_EXCHANGE, DOLLAR_SUFFIX, TICKER_EXCHANGE
from spreadwatch.functions.spreads import log_ratio
from spreadwatch.functions.statistics import QUANTILE_ACCURACY
from spreadwatch.functions.symbols import is_ticker
from spreadwatch.functions.times import MINUTE, floor_time
from spreadwatch.operators.series import with_neighbours
from spreadwatch.plans.closes import SERIES_KEY, get_period_closes, fit_price_blocks
from spreadwatch.schemas import PRICE_KEY
from spreadwatch.sources.scratch import materialize

REFERENCE_SOURCES = ("own", "cross")

# The prior probability of an error, and the scale of the error distribution in log units.
_ERROR_PRIOR = 0.005
_ERROR_SCALE = 0.1

# Scatter is shrunk towards this prior with this pseudo-count; observed prices soon dominate.
_PRIOR_SCATTER = 0.001
_PRIOR_PRICES = 10

# Clamp the scatter so that a constant series tolerates small moves and a mostly corrupt series
# cannot mask its errors.
_MIN_SCATTER = 1e-4
_MAX_SCATTER = 0.01

# The interquartile range of Student's t distribution with four degrees of freedom.
_T4_IQR = 1.4814


def _other_exchange_prices(prices: DataFrame) -> DataFrame:
    """Return each minute's last dollar price, rekeyed to the coin's series on the other exchange."""
    other_exchange = when(is_ticker(), CANDLE_EXCHANGE).otherwise(TICKER_EXCHANGE)
    suffix = when(is_ticker(), DOLLAR_SUFFIX[CANDLE_EXCHANGE]).otherwise(
        DOLLAR_SUFFIX[TICKER_EXCHANGE]
    )
    return get_period_closes(prices, MINUTE).select(
        "period_start",
        concat("base_symbol", suffix).alias("symbol"),
        other_exchange.alias("exchange"),
        col("close_price").alias("other_price"),
    )


def compute_deviations(
    prices: DataFrame, window_radius: int = 5, min_neighbours: int = 4
) -> DataFrame:
    """Compute each distinct price's log deviation from both references; null where one is missing.

    ``own`` uses the nearer of the neighbours' lower and upper medians. At a level shift these lie
    on either side of the shift, so it is not flagged as an error.
    """
    close = col("close")
    neighbour_count = size("neighbours")
    distinct_prices = prices.select(*PRICE_KEY, "close_price").distinct()
    neighbours_df = with_neighbours(
        distinct_prices.withColumn("close", col("close_price").cast("double")),
        SERIES_KEY,
        "event_ts",
        "close",
        window_radius,
        blocks=fit_price_blocks(prices),
    )
    lower_dev, upper_dev = (
        log_ratio(close, get("neighbours", shiftright(n, 1)))
        for n in (neighbour_count - 1, neighbour_count)
    )
    own_dev = when(F.abs(lower_dev) < F.abs(upper_dev), lower_dev).otherwise(upper_dev)
    return (
        neighbours_df.withColumn("neighbours", sort_array("neighbours"))
        .withColumn("own", when(neighbour_count >= min_neighbours, own_dev))
        .withColumn("period_start", floor_time("event_ts", MINUTE))
        .join(_other_exchange_prices(prices), ["period_start", *SERIES_KEY], "left")
        .select(
            *distinct_prices.columns,
            "own",
            log_ratio(close, col("other_price")).alias("cross"),
        )
    )


def fit_profiles(deviations: DataFrame) -> DataFrame:
    """Fit the deviations' median (``offset``) and scale (``scatter``) per series and reference."""

    def build_profile_aggs(source: str) -> list[Column]:
        quartiles = percentile_approx(source, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
        count = F.count(source)
        sample_scatter = (quartiles[2] - quartiles[0]) / _T4_IQR
        scatter = (count * sample_scatter + _PRIOR_PRICES * _PRIOR_SCATTER) / (
            count + _PRIOR_PRICES
        )
        clamped = least(greatest(scatter, lit(_MIN_SCATTER)), lit(_MAX_SCATTER))
        return [
            quartiles[1].alias(f"{source}_offset"),
            clamped.alias(f"{source}_scatter"),
        ]

    return deviations.groupBy(*SERIES_KEY).agg(
        *(agg for s in REFERENCE_SOURCES for agg in build_profile_aggs(s))
    )


def score(deviations: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the posterior error probability and each reference's distance in units of scatter.

    Valid prices follow a heavy-tailed t distribution and errors a much wider Cauchy distribution.
    A non-positive close gets probability 1; a price with no reference gets the prior.
    """

    def residual(source: str) -> Column:
        return col(source) - col(f"{source}_offset")

    def z_score(source: str) -> Column:
        return residual(source) / col(f"{source}_scatter")

    def error_probability(source: str) -> Column:
        valid_likelihood = (
            0.375 * (1 + z_score(source) ** 2 / 4) ** -2.5 / col(f"{source}_scatter")
        )
        error_likelihood = 1 / (
            math.pi * _ERROR_SCALE * (1 + (residual(source) / _ERROR_SCALE) ** 2)
        )
        return 1 / (
            1
            + (1 - _ERROR_PRIOR) * valid_likelihood / (_ERROR_PRIOR * error_likelihood)
        )

    min_probability = coalesce(
        least(*map(error_probability, REFERENCE_SOURCES)), lit(_ERROR_PRIOR)
    )
    return deviations.join(profiles, list(SERIES_KEY), "left").select(
        "exchange",
        "symbol",
        "event_ts",
        "close_price",
        *(z_score(source).alias(f"{source}_distance") for source in REFERENCE_SOURCES),
        when(col("close_price") > 0, min_probability)
        .otherwise(1.0)
        .alias("error_probability"),
    )


def score_history(prices: DataFrame) -> DataFrame:
    """Fit profiles on ``prices`` and use them to score each distinct price."""
    deviations = materialize(compute_deviations(prices), "deviations")
    return score(deviations, materialize(fit_profiles(deviations), "price-profiles"))
