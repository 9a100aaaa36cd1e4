"""Cluster products into liquidity classes by turnover and candle price range."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, log, stddev_pop

from spreadwatch.functions.symbols import is_candle
from spreadwatch.session import run_concurrently
from spreadwatch.sources.scratch import materialize

FEATURES = ("log_turnover", "log_range")

# A standard deviation below this is rounding noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def compute_product_features(prices: DataFrame) -> DataFrame:
    """Compute log turnover and log price range per product from valid candles with volume."""
    low, close, high, volume = map(
        col, ("low_price", "close_price", "high_price", "volume")
    )
    relative_range = (high - low).cast("double") / close.cast("double")
    return (
        prices.filter(is_candle() & (volume > 0) & (low > 0) & close.between(low, high))
        .groupBy("symbol")
        .agg(
            avg(log(close.cast("double") * volume.cast("double"))).alias(
                "log_turnover"
            ),
            log(1e-6 + avg(relative_range)).alias("log_range"),
        )
    )


def _standardize_features(products: DataFrame) -> list[Column]:
    """Scale each feature to mean 0 and variance 1, dropping constant features."""
    moments = products.agg(*(array(avg(n), stddev_pop(n)) for n in FEATURES)).first()
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments)
        if stddev is not None and stddev > _MIN_STDDEV
    ]


def cluster_products(
    prices: DataFrame, num_clusters: int = 4, num_runs: int = 6
) -> DataFrame:
    """Return each product's features and ``cluster`` from the lowest-cost k-means run.

    A single run can converge to a poor local optimum, especially when there are outliers.
    """
    products = materialize(compute_product_features(prices), "liquidity")
    scaled_features = _standardize_features(products)
    if not scaled_features:
        return products.withColumn("cluster", lit(0))
    features_df = products.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
        )
        return kmeans.fit(features_df)

    models = run_concurrently(prices.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
