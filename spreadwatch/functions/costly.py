"""Helpers for expensive expressions, like JSON parsing, whose cost the optimizer underestimates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

# Spark assigns at least 4 MB per scan task, but parsing just 100 KB justifies a separate task.
_SCAN_TASK_BYTES = 4 << 20
_PARSE_TASK_BYTES = 100 << 10


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add ``columns`` so that downstream filters do not re-evaluate their expressions.

    Predicate pushdown through a projection inlines a copy of each expression that the filter
    references. Filters on the output of a generator cannot be pushed down this way.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(c for c in df.columns if c not in columns), inline(array(struct_col))
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job; very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to use all cores. Larger inputs are not shuffled."""
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(num_cores, size_bytes // _PARSE_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _SCAN_TASK_BYTES // 2
        else df
    )
