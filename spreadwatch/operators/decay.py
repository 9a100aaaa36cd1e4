"""A time-based exponentially weighted moving average (EWMA), computed without a sequential scan.

The average is ``s = w * previous s + (1 - w) * value``, where ``w`` halves with each half-life
since the previous row. Unrolled, ``s`` is the sum of all earlier terms ``(1 - w) * value``, each
decayed by its age. To support series of any length, time is divided into eras, each a few
half-lives long and made up of one or more blocks. Scaling terms to the start of their era turns
``s`` into a running sum plus the decayed totals of earlier eras.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    exp,
    expm1,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    struct,
    when,
)

from spreadwatch.functions.times import seconds_between, slot_start
from spreadwatch.operators.blocks import BLOCK_COLUMN, TimeBlocks, assign_blocks

# Scale factors inside an era stay below two to this power.
_HALF_LIVES_PER_ERA = 6

# After this many eras, a value decays below the rounding error of one 1e28 times smaller.
_MAX_LOOKBACK_ERAS = 27


def _decay_exponent(start: Column, end: Column | str, half_life_seconds: int) -> Column:
    return seconds_between(start, end).cast("double") * (
        math.log(2) / half_life_seconds
    )


def _smoothing_factor(
    previous_time: Column, time: str, half_life_seconds: int
) -> Column:
    """Return ``1 - w``, using ``expm1`` to stay accurate even for rows a microsecond apart."""
    return -expm1(-_decay_exponent(previous_time, time, half_life_seconds))


def _compute_block_initial_state(
    terms: DataFrame, series_cols: Sequence[str], time: str, half_life_seconds: int
) -> DataFrame:
    """Compute each block's initial sum, and the minimum and maximum value of all earlier blocks."""
    series_window = Window.partitionBy(*series_cols).orderBy(BLOCK_COLUMN)
    era_window = Window.partitionBy(*series_cols, "era").orderBy(BLOCK_COLUMN)
    preceding_frame = (Window.unboundedPreceding, -1)
    block_stats = terms.groupBy(*series_cols, BLOCK_COLUMN).agg(
        F.min("_era").alias("era"),
        F.min(time).alias("first_at"),
        F.max(time).alias("last_at"),
        min_by("_scaled", time).alias("first_scaled"),
        coalesce(F.sum("_term"), lit(0.0)).alias("later_terms"),
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
    )
    alpha = _smoothing_factor(
        lag("last_at").over(series_window), "first_at", half_life_seconds
    )
    block_total = col("first_term") + col("later_terms")
    era_total = struct("era", (col("in_era") + col("later_terms")).alias("total"))
    prior_era_totals = collect_list(when(col("ends_era"), era_total)).over(
        Window.partitionBy(*series_cols)
        .orderBy("era")
        .rangeBetween(-_MAX_LOOKBACK_ERAS, -1)
    )
    prior_sum_in_era = coalesce(
        F.sum(block_total).over(era_window.rowsBetween(*preceding_frame)), lit(0.0)
    )

    def add_decayed_total(acc: Column, prior_era: Column) -> Column:
        half_lives = (col("era") - prior_era["era"]) * _HALF_LIVES_PER_ERA
        return acc + prior_era["total"] * F.pow(0.5, half_lives)

    return (
        block_stats.withColumn(
            "first_term", coalesce(alpha, lit(1.0)) * col("first_scaled")
        )
        .withColumn("in_era", prior_sum_in_era + col("first_term"))
        .withColumn("ends_era", lead(BLOCK_COLUMN).over(era_window).isNull())
        .withColumn("remembered", prior_era_totals)
        .select(
            *series_cols,
            BLOCK_COLUMN,
            aggregate("remembered", col("in_era"), add_decayed_total).alias("_opening"),
            F.min("low")
            .over(series_window.rowsBetween(*preceding_frame))
            .alias("_earlier_low"),
            F.max("high")
            .over(series_window.rowsBetween(*preceding_frame))
            .alias("_earlier_high"),
        )
    )


def add_decayed_average(
    df: DataFrame,
    series_cols: Sequence[str],
    time: str,
    value_col: str,
    half_life_seconds: int,
    *,
    blocks: TimeBlocks = TimeBlocks(),
) -> DataFrame:
    """Add the EWMA up to each row as ``average``. Timestamps must be unique within a series."""
    era_seconds = half_life_seconds * _HALF_LIVES_PER_ERA
    blocks = blocks | TimeBlocks(era_seconds)
    block_window = Window.partitionBy(*series_cols, BLOCK_COLUMN).orderBy(time)
    scale = exp(
        _decay_exponent(slot_start("_era", era_seconds), time, half_life_seconds)
    )
    # Null for a block's first row: its predecessor is across the block boundary, so that term is
    # computed with the block's initial state.
    term = _smoothing_factor(col("_previous_at"), time, half_life_seconds) * col(
        "_scaled"
    )
    terms = (
        assign_blocks(df, series_cols, time, blocks)
        .withColumn("_previous_at", lag(time).over(block_window))
        .withColumn("_era", floor(col(BLOCK_COLUMN) / era_seconds))
        .withColumns({"_value": col(value_col).cast("double"), "_scale": scale})
        .withColumn("_scaled", col("_value") * col("_scale"))
        .withColumn("_term", term)
    )
    running_aggs = {
        "_sum": coalesce(F.sum("_term").over(block_window), lit(0.0)),
        "_low": F.min("_value").over(block_window),
        "_high": F.max("_value").over(block_window),
    }
    # Clamp the average so that rounding error cannot push it outside the range of its inputs.
    average = (col("_opening") + col("_sum")) / col("_scale")
    min_value = least("_low", "_earlier_low")
    max_value = greatest("_high", "_earlier_high")
    return (
        terms.withColumns(running_aggs)
        .join(
            _compute_block_initial_state(terms, series_cols, time, half_life_seconds),
            [*series_cols, BLOCK_COLUMN],
        )
        .select(
            *df.columns, greatest(min_value, least(max_value, average)).alias("average")
        )
    )
