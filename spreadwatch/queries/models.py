"""Queries that train and apply models on the prices in a data directory."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from spreadwatch.models import bad_prices, liquidity, persistence, volatility
from spreadwatch.queries.folders import DEFAULT_AS_OF, open_lake
from spreadwatch.sources.scratch import scratch_folder


def spread_persistence_model(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    model_path: str | None = None,
) -> DataFrame:
    """Train on prior days and predict whether the as-of date's spreads last to the next poll."""
    return persistence.backtest(
        open_lake(spark, data_dir).prices.read(),
        datetime.combine(as_of, time.min),
        model_path or scratch_folder(spark, "persistence-model"),
    )


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    model_path: str | None = None,
) -> DataFrame:
    """Train on prior days and forecast 15-minute volatility for the as-of date."""
    return volatility.backtest(
        open_lake(spark, data_dir).prices.read(),
        datetime.combine(as_of, time.min),
        model_path or scratch_folder(spark, "volatility-model"),
    )


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four liquidity classes by turnover and price range."""
    return liquidity.cluster_products(open_lake(spark, data_dir).prices.read())


def bad_price_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct price with the probability that it is a feed error."""
    return bad_prices.score_history(open_lake(spark, data_dir).prices.read())
