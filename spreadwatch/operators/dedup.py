"""Deduplication and top-N row selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Column names in ``order_by`` sort ascending with nulls last. Spark also applies the limit
    before the shuffle, so a hot key shuffles at most ``limit`` rows per input task.
    """
    sort_cols = [asc_nulls_last(c) if isinstance(c, str) else c for c in order_by]
    window = Window.partitionBy(*key_cols).orderBy(*sort_cols)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order; see ``top_n_per_key``."""
    return top_n_per_key(df, key_cols, order_by, 1, "_place").drop("_place")
