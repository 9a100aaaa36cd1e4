"""Forecast each product's volatility over the next 15 minutes.

A single regression is fitted across all products, on each product's log volatility over several
horizons (Corsi, "A simple approximate long-memory model of realized volatility", 2009).
Fitting in log space targets the median, which minimizes absolute error.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, lit, log, sqrt

from spreadwatch.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    timestamp_ntz_literal,
    seconds_between,
)
from spreadwatch.models import linear
from spreadwatch.operators.series import lag_by_time, add_rolling_sums
from spreadwatch.plans.closes import compute_candle_returns
from spreadwatch.sources.scratch import materialize

FEATURES = ("last_period", "last_minutes", "typical_move", "last_hours")

PERIOD_SECONDS = 15 * MINUTE
MIN_RETURNS = 5

# Added before taking logarithms to avoid log(0) for a product with a constant price.
_LOG_EPSILON = 5e-5


def _log_volatility(volatility: Column) -> Column:
    return log(volatility + _LOG_EPSILON)


def examples(prices: DataFrame) -> DataFrame:
    """Build lagged features and the ``actual``, if known, for the period after each observed one.

    A period's volatility is the mean absolute return of its candles.
    """
    abs_return = F.abs("log_return")
    recency_weight = seconds_between("period_start", "event_ts").cast("double") + MINUTE
    periods = (
        compute_candle_returns(prices)
        .withColumn("period_start", floor_time("event_ts", PERIOD_SECONDS))
        .groupBy("symbol", "period_start")
        .agg(
            count("*").alias("returns"),
            avg(abs_return).alias("volatility"),
            (F.sum(abs_return * recency_weight) / F.sum(recency_weight)).alias(
                "recent"
            ),
            avg(sqrt(abs_return)).alias("root"),
        )
        .filter(col("returns") >= MIN_RETURNS)
    )
    # Average square roots so that a single spike is not mistaken for sustained volatility.
    sum_exprs = {"periods": lit(1), "root_sum": col("root")}
    features_df = add_rolling_sums(
        periods, ["symbol"], "period_start", sum_exprs, 2 * HOUR
    ).select(
        "symbol",
        (col("period_start") + timedelta(seconds=PERIOD_SECONDS)).alias("period_start"),
        col("volatility").alias("previous"),
        _log_volatility(col("volatility")).alias("last_period"),
        _log_volatility(col("recent")).alias("last_minutes"),
        _log_volatility(col("root") ** 2).alias("typical_move"),
        _log_volatility((col("root_sum") / col("periods")) ** 2).alias("last_hours"),
    )
    label_exprs = {"actual": col("previous")}
    return lag_by_time(
        features_df, ["symbol"], "period_start", label_exprs, -PERIOD_SECONDS
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit the model in a single pass over ``examples`` with a non-null ``actual``."""
    regression = LinearRegression(solver="normal", regParam=1e-3)
    return linear.fit(regression, train_df, FEATURES, _log_volatility(col("actual")))


def predict(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add a ``forecast`` column to the output of ``examples``."""
    forecast = exp(linear.linear_score(model)) - _LOG_EPSILON
    return features_df.withColumn("forecast", greatest(forecast, lit(0.0)))


def backtest(prices: DataFrame, holdout_start: datetime, model_path: str) -> DataFrame:
    """Train on periods before ``holdout_start``, save the model, and forecast the holdout set.

    If the training set is empty, no model is saved and the forecast is the previous volatility.
    """
    labelled_df = materialize(
        examples(prices).filter(col("actual").isNotNull()), "volatility"
    )
    is_train = col("period_start") < timestamp_ntz_literal(holdout_start)
    train_df = labelled_df.filter(is_train)
    holdout_df = labelled_df.filter(~is_train)
    if train_df.isEmpty():
        predictions = holdout_df.withColumn("forecast", col("previous"))
    else:
        model = train(train_df)
        model.save(model_path)
        predictions = predict(model, holdout_df)
    return predictions.select(
        "symbol", "period_start", "previous", "actual", "forecast"
    )
