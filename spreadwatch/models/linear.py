"""Shared helpers to fit linear models on named columns and score them as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def fit(
    estimator: Estimator,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
) -> PipelineModel:
    """Fit ``estimator`` in a pipeline, so that the feature names are saved with the model."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(
        train_df.withColumn("label", label)
    )


def linear_score(model: PipelineModel) -> Column:
    """Return the intercept plus the weighted sum of features for a model from ``fit``.

    Unlike ``transform``, this runs in generated code and does not ship the model to executors.
    """
    assembler, linear_model = model.stages
    weights = zip(
        assembler.getInputCols(), linear_model.coefficients.toArray().tolist()
    )
    return sum(
        (col(name).cast("double") * w for name, w in weights),
        lit(linear_model.intercept),
    )
