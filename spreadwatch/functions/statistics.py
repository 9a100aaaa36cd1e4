"""Linear regression and approximate quantile aggregates. All support partial aggregation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    percentile_approx,
    regr_slope,
    sqrt,
    try_divide,
    var_pop,
    when,
)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def is_non_constant(column: Column | str) -> Column:
    """Check whether a group's values differ. Uses min/max because variance has rounding error."""
    return F.min(column) < F.max(column)


def slope(y: Column | str, x: Column | str) -> Column:
    """Return the least-squares slope: null for a constant ``x``, else 0 for a constant ``y``."""
    return when(
        is_non_constant(x), when(is_non_constant(y), regr_slope(y, x)).otherwise(0.0)
    )


def intercept(y: Column | str, x: Column | str) -> Column:
    """Return the least-squares intercept corresponding to ``slope``."""
    return avg(y) - slope(y, x) * avg(x)


def correlation(y: Column | str, x: Column | str) -> Column:
    """Return Pearson's correlation; null if either input is constant (Spark's ``corr`` raises)."""
    pearson_r = try_divide(covar_pop(y, x), sqrt(var_pop(y) * var_pop(x)))
    return when(is_non_constant(x) & is_non_constant(y), pearson_r)


def quantiles(column: Column | str, levels: Mapping[str, float]) -> list[Column]:
    """Return a named approximate quantile for each level, using a single mergeable sketch."""
    estimates = percentile_approx(column, list(levels.values()), QUANTILE_ACCURACY)
    return [estimates[i].alias(name) for i, name in enumerate(levels)]
