"""Tests for model accuracy on held-out data and for data leakage."""

import math
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from spreadwatch.functions.times import timestamp_ntz_literal
from spreadwatch.models import bad_prices, liquidity, persistence, volatility
from spreadwatch.queries import models, sql_statement
from spreadwatch.schemas import PRICES
from spreadwatch.sources.lake import Lake
from tests.support.compare import assert_matches_sql, assert_same_rows, values
from tests.support.rows import at, candle_row, make_dataframe, ticker_row


@pytest.fixture(scope="module")
def history(samples) -> str:
    """Return the path to a sample dataset large enough to measure model accuracy."""
    return str(samples / "sf0.1")


def test_persistence_model_beats_best_constant_baseline_and_is_saved(
    spark, history, tmp_path
):
    path = str(tmp_path / "model")
    scored_df = models.spread_persistence_model(spark, history, model_path=path)
    assert_matches_sql(
        scored_df.drop("probability"), history, sql_statement("held_out_slots")
    )

    label, probability = np.array(values(scored_df, "label", "probability")).T
    assert 0 <= probability.min() and probability.max() <= 1
    assert np.mean((probability - label) ** 2) <= 0.9 * label.var()

    examples_df = persistence.examples(Lake(spark, history).prices.read())
    rescored_df = persistence.predict(PipelineModel.load(path), examples_df)
    held_out_df = rescored_df.join(
        scored_df, ["base_symbol", "slot_start"], "left_semi"
    )
    assert_same_rows(held_out_df.select(scored_df.columns), scored_df.collect())


def test_volatility_model_beats_previous_period_baseline_and_is_saved(
    spark, history, tmp_path
):
    path = str(tmp_path / "model")
    scored_df = models.volatility_forecast(spark, history, model_path=path)
    assert_matches_sql(
        scored_df.drop("forecast"), history, sql_statement("held_out_periods")
    )

    previous, actual, forecast = np.array(
        values(scored_df, "previous", "actual", "forecast")
    ).T
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    assert np.abs(forecast - actual).mean() <= 0.97 * np.abs(previous - actual).mean()
    assert PipelineModel.load(path).stages[0].getInputCols() == list(
        volatility.FEATURES
    )


@pytest.mark.parametrize(
    ("model", "time", "target", "last_known"),
    [
        (persistence, "slot_start", "label", "04:55"),
        (volatility, "period_start", "actual", "05:00"),
    ],
)
def test_features_do_not_leak_future_data(
    spark, folders, model, time, target, last_known
):
    prices_df = Lake(spark, folders["awkward"]).prices.read()
    full_df, truncated_df = (
        model.examples(df)
        .filter(col(time) <= timestamp_ntz_literal(at(last_known)))
        .drop(target)
        for df in (
            prices_df,
            prices_df.filter(col("event_ts") < timestamp_ntz_literal(at("05:00"))),
        )
    )
    assert_same_rows(truncated_df, full_df.collect())


def make_constant_prices(start: str, minutes: int) -> list[dict]:
    times = [at(start) + timedelta(minutes=n) for n in range(minutes)]
    return [
        row for time in times for row in (ticker_row(time, 100), candle_row(time, 101))
    ]


@pytest.mark.parametrize(
    "start", ["01:00", "2024-01-01 23:00"], ids=["no past", "constant past"]
)
def test_models_handle_empty_or_constant_training_data(spark, lake_of, start):
    lake_root = lake_of(prices=make_constant_prices(start, 120)).root
    assert set(
        values(models.spread_persistence_model(spark, lake_root), "probability")
    ) == {1.0}
    forecasts = values(models.volatility_forecast(spark, lake_root), "forecast")
    assert forecasts and max(forecasts) == pytest.approx(0)


@pytest.mark.parametrize(
    "query",
    [
        models.spread_persistence_model,
        models.volatility_forecast,
        models.product_clusters,
        models.bad_price_scores,
    ],
)
@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_predictions_are_finite_on_edge_case_data(spark, folders, query, data):
    predictions = [row[-1] for row in query(spark, folders[data]).collect()]
    assert bool(predictions) == (data == "awkward") and all(
        map(math.isfinite, predictions)
    )


def min_clustering_cost(
    points: np.ndarray, n_clusters: int, n_init: int = 300
) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = points[rng.choice(len(points), n_clusters, replace=False)]
        for _ in range(25):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_liquidity_clusters_converge_to_near_optimal_cost(spark, samples, size):
    lake_root = str(samples / size)
    clusters_df = models.product_clusters(spark, lake_root)
    assert_matches_sql(
        clusters_df.drop("cluster"), lake_root, sql_statement("liquidity_features")
    )
    matrix = np.array(values(clusters_df, "log_turnover", "log_range", "cluster"))
    points = (matrix[:, :2] - matrix[:, :2].mean(0)) / matrix[:, :2].std(0)
    labels = matrix[:, 2]

    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
    assert distances.min(axis=1).sum() <= 1.2 * min_clustering_cost(points, 4)


@pytest.mark.parametrize("volumes", [[5], [5, 5, 5], [5, 5, 7], [1, 2, 3, 3]])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, volumes):
    rows = [
        candle_row("05:00", 10, f"C{n}-USD", low_price=9, high_price=11, volume=volume)
        for n, volume in enumerate(volumes)
    ]
    actual = values(
        liquidity.cluster_products(make_dataframe(spark, PRICES, rows)),
        "log_turnover",
        "cluster",
    )
    assert (
        len(set(actual)) == len({cluster for _, cluster in actual}) == len(set(volumes))
    )
    assert [turnover for turnover, _ in actual] == pytest.approx(
        [math.log(10 * v) for v in volumes]
    )


def test_flags_injected_errors_but_not_real_jumps_or_persistent_spreads(spark):
    # Synthetic market: both exchanges share a random walk with a jump, a brief spike and a persistent spread.
    # A second coin, listed on only one exchange, shifts up and later reverts.
    rng = Random(8)
    price = 100.0
    rows = []
    injected_errors = set()
    for minute in range(600):
        time = at("2024-01-01 20:00") + timedelta(minutes=minute)
        jump = {200: 1.2, 304: 1.1, 305: 1 / 1.1}.get(minute, 1)
        price *= jump * math.exp(rng.gauss(0, 0.0005))
        premium = 1.01 if 400 <= minute < 450 else 1
        for row in (ticker_row(time, price * premium), candle_row(time, price)):
            if rng.random() < 0.02:
                row["close_price"] *= rng.choice([0, 0.1, 0.97, 1.03, 10])
                injected_errors.add((row["exchange"], time))
            rows.append({**row, "close_price": f"{row['close_price']:.4f}"})
        rows.append(candle_row(time, 12 if 100 <= minute < 300 else 10, "ALONE-USD"))

    scored_df = bad_prices.score_history(make_dataframe(spark, PRICES, rows))
    assert scored_df.count() == len(rows)
    assert (
        set(values(scored_df.filter("error_probability > 0.5"), "exchange", "event_ts"))
        == injected_errors
    )
