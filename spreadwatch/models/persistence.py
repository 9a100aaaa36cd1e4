"""Predict whether a coin's spread will reach the threshold at the next poll.

The model is a logistic regression on the current spread and the coin's trailing hour. It trains
on earlier data and scores later data. To avoid look-ahead bias, no feature uses a price from
after its own slot.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log1p

from spreadwatch.functions import spreads
from spreadwatch.functions.spreads import DEFAULT_THRESHOLD_PCT, Percent
from spreadwatch.functions.times import HOUR, timestamp_ntz_literal
from spreadwatch.models import linear
from spreadwatch.operators.series import lag_by_time, add_rolling_sums
from spreadwatch.plans.closes import POLL_SECONDS, build_poll_slots
from spreadwatch.sources.scratch import materialize

FEATURES = ("size", "size_squared", "is_wide", "wide_share", "usual_size", "usual_lean")

_SLOT_DURATION = timedelta(seconds=POLL_SECONDS)

# Clip gaps to this bound: anything wider is a feed error and adds no signal about the next poll.
_MAX_GAP_PCT = 0.5


def examples(
    prices: DataFrame, threshold_pct: Percent = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Build features per slot. ``label`` is the next slot's ``is_wide``, or null if it is missing."""
    key_cols = ["slot_start", "base_symbol"]
    price_a = col("price_a")
    price_b = col("price_b")
    gap = col("gap")
    slot_count = col("slots")

    def log_scale(percent: Column) -> Column:
        return log1p(F.abs(percent) / float(DEFAULT_THRESHOLD_PCT))

    slot_spreads = build_poll_slots(prices).select(
        *key_cols,
        spreads.spread_pct(price_a, price_b).alias("spread_pct"),
        spreads.clip(spreads.signed_spread_pct(price_a, price_b), _MAX_GAP_PCT).alias(
            "gap"
        ),
        spreads.spread_meets_threshold(price_a, price_b, threshold_pct).alias(
            "is_wide"
        ),
    )
    sum_exprs = {
        "slots": lit(1),
        "wide_slots": col("is_wide").cast("int"),
        "gap_sum": gap,
        "size_sum": F.abs(gap),
    }
    features_df = add_rolling_sums(
        slot_spreads, ["base_symbol"], "slot_start", sum_exprs, HOUR
    ).select(
        *key_cols,
        "spread_pct",
        "is_wide",
        log_scale(gap).alias("size"),
        (log_scale(gap) ** 2).alias("size_squared"),
        (col("wide_slots") / slot_count).alias("wide_share"),
        log_scale(col("size_sum") / slot_count).alias("usual_size"),
        log_scale(col("gap_sum") / slot_count).alias("usual_lean"),
    )
    label_exprs = {"label": col("is_wide")}
    return lag_by_time(
        features_df, ["base_symbol"], "slot_start", label_exprs, -POLL_SECONDS
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit the model to labelled ``examples``."""
    regression = LogisticRegression(
        regParam=0.002, maxIter=30, tol=1e-4, family="binomial"
    )
    return linear.fit(regression, train_df, FEATURES, col("label").cast("double"))


def predict(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add the ``probability`` that the next slot is wide to the output of ``examples``."""
    return features_df.withColumn(
        "probability", 1 / (1 + exp(-linear.linear_score(model)))
    )


def backtest(prices: DataFrame, holdout_start: datetime, model_path: str) -> DataFrame:
    """Train on labels known before ``holdout_start``, save the model, and score the holdout set.

    If the training set is empty, no model is saved and the prediction is the current ``is_wide``.
    """
    labelled_df = materialize(
        examples(prices).filter(col("label").isNotNull()), "spread-examples"
    )
    train_df = labelled_df.filter(
        col("slot_start") < timestamp_ntz_literal(holdout_start - _SLOT_DURATION)
    )
    holdout_df = labelled_df.filter(
        col("slot_start") >= timestamp_ntz_literal(holdout_start)
    )
    if train_df.isEmpty():
        predictions = holdout_df.withColumn(
            "probability", col("is_wide").cast("double")
        )
    else:
        model = train(train_df)
        model.save(model_path)
        predictions = predict(model, holdout_df)
    return predictions.select(
        "base_symbol", "slot_start", "spread_pct", "label", "probability"
    )
