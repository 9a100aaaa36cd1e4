"""Ordered computations over time series of any length.

A window partitioned only by the series key would send the largest series to a single task. To
avoid that skew, these operators split each series into time blocks, apply windows within each
block, and correct the results at block boundaries using one summary row per block. Only the
summary rows of a series are processed in a single task. Results do not depend on the blocks,
which ``fit_blocks`` chooses from the data. Series key and time columns must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    first,
    flatten,
    floor,
    greatest,
    lag,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    struct,
    when,
)

from spreadwatch.functions.times import epoch_micros, slot
from spreadwatch.operators.blocks import BLOCK_COLUMN, TimeBlocks, assign_blocks

_STEPS_PER_BLOCK = 256


def lag_by_time(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Mapping[str, Column],
    seconds: int,
) -> DataFrame:
    """Add ``values`` from the row exactly ``seconds`` earlier (later if ``seconds`` is negative).

    The new columns are null if no such row exists. Timestamps must be unique within a series.
    Rows share a window partition only if they are a multiple of ``seconds`` apart, so each
    partition has at most ``_STEPS_PER_BLOCK`` rows plus one replicated from the adjacent block.
    """
    offset_micros = -seconds * 1_000_000
    block_seconds = abs(seconds) * _STEPS_PER_BLOCK
    target_block = slot(col(time) + timedelta(seconds=seconds), block_seconds)
    phase_window = Window.partitionBy(*keys, BLOCK_COLUMN, "_phase").orderBy("_micros")
    lag_window = phase_window.rangeBetween(offset_micros, offset_micros)
    return (
        df.withColumns(
            {"_own": slot(time, block_seconds), "_micros": epoch_micros(time)}
        )
        .withColumn("_phase", pmod("_micros", lit(abs(offset_micros))))
        .withColumn(BLOCK_COLUMN, explode(array_distinct(array("_own", target_block))))
        .withColumns(
            {name: first(value).over(lag_window) for name, value in values.items()}
        )
        .filter(col(BLOCK_COLUMN) == col("_own"))
        .drop(BLOCK_COLUMN, "_own", "_micros", "_phase")
    )


def fill_from_nearest(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Mapping[str, Column],
    *,
    backward: bool = False,
    tie_break: Sequence[str] = (),
    blocks: TimeBlocks = TimeBlocks(),
) -> DataFrame:
    """Add the nearest non-null value of each of ``values`` from the preceding rows of the series.

    With ``backward``, use the following rows instead. For a value that is never null, this is
    equivalent to ``lag`` or ``lead``. Rows where the same expression is non-null must have
    distinct ``time`` values.
    """
    sort_order, nearest_by = (desc, min_by) if backward else (asc, max_by)
    block_keys = [*keys, BLOCK_COLUMN]
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = Window.partitionBy(*block_keys).orderBy(sort_order(time), *tie_break)
    series_window = Window.partitionBy(*keys).orderBy(sort_order(BLOCK_COLUMN))

    def last_non_null(name: str, window: WindowSpec) -> Column:
        return last(name, ignorenulls=True).over(window.rowsBetween(*preceding_frame))

    blocked_df = assign_blocks(df, keys, time, blocks).withColumns(dict(values))
    block_summaries = blocked_df.groupBy(*block_keys).agg(
        *(nearest_by(n, when(col(n).isNotNull(), col(time))).alias(n) for n in values)
    )
    boundary_values = block_summaries.select(
        *block_keys,
        struct(*(last_non_null(n, series_window).alias(n) for n in values)).alias(
            "_seam"
        ),
    )
    return (
        blocked_df.withColumns(
            {name: last_non_null(name, block_window) for name in values}
        )
        .join(boundary_values, block_keys)
        .withColumns({name: coalesce(name, f"_seam.{name}") for name in values})
        .drop(BLOCK_COLUMN, "_seam")
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    radius: int,
    *,
    blocks: TimeBlocks = TimeBlocks(),
) -> DataFrame:
    """Add ``neighbours``: the values of up to ``radius`` rows before and after each row.

    ``value`` breaks timestamp ties, so it must differ between tied rows. It must not be null.
    """
    block_keys = [*keys, BLOCK_COLUMN]
    block_window = Window.partitionBy(*block_keys).orderBy(time, value)
    series_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)

    def head(values: Column) -> Column:
        return F.slice(values, 1, radius)

    def tail(values: Column) -> Column:
        return F.slice(values, greatest(size(values) - radius + 1, lit(1)), radius)

    windowed_df = assign_blocks(df, keys, time, blocks).withColumns(
        {
            "_before": collect_list(value).over(block_window.rowsBetween(-radius, -1)),
            "_after": collect_list(value).over(block_window.rowsBetween(1, radius)),
        }
    )
    is_first = size("_before") == 0
    is_last = size("_after") == 0
    block_summaries = (
        windowed_df.filter(is_first | is_last)
        .groupBy(*block_keys)
        .agg(
            F.max(when(is_first, concat(array(value), "_after"))).alias("_head"),
            F.max(when(is_last, concat("_before", array(value)))).alias("_tail"),
        )
    )
    # Every block has at least one row, so ``radius`` blocks on each side provide enough values.
    boundary_values = block_summaries.select(
        *block_keys,
        flatten(
            collect_list("_tail").over(series_window.rowsBetween(-radius, -1))
        ).alias("_tail"),
        flatten(collect_list("_head").over(series_window.rowsBetween(1, radius))).alias(
            "_head"
        ),
    ).withColumns({"_tail": tail(col("_tail")), "_head": head(col("_head"))})
    before = when(size("_before") < radius, tail(concat("_tail", "_before")))
    after = when(size("_after") < radius, head(concat("_after", "_head")))
    neighbours = concat(
        before.otherwise(col("_before")), after.otherwise(col("_after"))
    )
    return windowed_df.join(boundary_values, block_keys).select(
        *df.columns, neighbours.alias("neighbours")
    )


def _sum_non_null(*parts: Column) -> Column:
    """Sum the non-null ``parts``, returning null if all are null."""
    return when(coalesce(*parts).isNotNull(), sum(coalesce(p, lit(0)) for p in parts))


def add_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Mapping[str, Column],
    seconds: int,
    *,
    blocks: TimeBlocks = TimeBlocks(),
) -> DataFrame:
    """Add the rolling sum of each of ``values`` over the last ``seconds``, bounds inclusive.

    Spark recomputes a sliding frame for every row, which is quadratic for a dense series.
    Instead, time is split into periods of ``seconds``, so each frame is a prefix of the current
    period plus a suffix of the previous one. Adding a copy of each row shifted forward by one
    period turns both into running sums. Nothing is subtracted, so a very large value causes no
    floating-point error after it leaves the frame.
    """
    blocks = blocks.in_periods_of(seconds).repeated_after(seconds)
    block_keys = [*keys, BLOCK_COLUMN]
    is_shifted = col("_echo")
    effective_ts = when(is_shifted, col(time) + timedelta(seconds=seconds)).otherwise(
        col(time)
    )

    def sum_original(name: str) -> Column:
        return F.sum(when(~is_shifted, col(name)))

    def sum_shifted(name: str) -> Column:
        return F.sum(when(is_shifted, col(name)))

    values_df = df.withColumns(dict(values))
    replicated_df = values_df.withColumn("_echo", explode(lit([False, True])))
    blocked_df = assign_blocks(
        replicated_df.withColumn("_heard_at", effective_ts), keys, "_heard_at", blocks
    )
    asc_window, desc_window = (
        Window.partitionBy(*block_keys).orderBy(order("_heard_at"))
        for order in (asc, desc)
    )
    sums_df = (
        blocked_df.withColumns(
            {
                n: array(
                    sum_original(n).over(asc_window), sum_shifted(n).over(desc_window)
                )
                for n in values
            }
        )
        .filter(~is_shifted)
        .withColumns(
            {name: _sum_non_null(col(name)[0], col(name)[1]) for name in values}
        )
    )
    if blocks.cuts:
        period_window = Window.partitionBy(*keys, floor(col(BLOCK_COLUMN) / seconds))
        preceding, following = (
            period_window.orderBy(order(BLOCK_COLUMN)).rowsBetween(
                Window.unboundedPreceding, -1
            )
            for order in (asc, desc)
        )
        cross_block_exprs = (
            _sum_non_null(
                F.sum(sum_original(n)).over(preceding),
                F.sum(sum_shifted(n)).over(following),
            ).alias(n)
            for n in values
        )
        cross_block_sums = blocked_df.groupBy(*block_keys).agg(
            struct(*cross_block_exprs).alias("_others")
        )
        sums_df = sums_df.join(cross_block_sums, block_keys).withColumns(
            {name: _sum_non_null(col(name), col(f"_others.{name}")) for name in values}
        )
    return sums_df.select(*values_df.columns)


def sessionize(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, max_gap: timedelta
) -> DataFrame:
    """Add a ``session`` number per series, starting a new session when a gap exceeds ``max_gap``.

    Callers must pre-aggregate to one interval per tumbling window of ``max_gap``. Rows in such a
    window always share a session, and aggregating them avoids skew from high-volume series.
    """
    series_window = Window.partitionBy(*keys).orderBy(start)
    is_new_session = col(start) > lag(end).over(series_window) + max_gap
    return (
        intervals.withColumn("_opens", is_new_session)
        .withColumn("session", count_if("_opens").over(series_window))
        .drop("_opens")
    )
