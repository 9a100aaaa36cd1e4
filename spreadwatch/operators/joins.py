"""Band and as-of joins on time, which Spark would otherwise run as a nested loop per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence

from spreadwatch.operators.blocks import TimeBlocks
from spreadwatch.operators.series import fill_from_nearest


def band_bucket(position: Column, tolerance: int) -> Column:
    """Return the bucket of ``position``. Buckets are sized so that a band overlaps at most two."""
    return floor(position / max(2 * tolerance, 1))


def explode_band_buckets(position: Column, tolerance: int) -> Column:
    """Explode into one row per bucket that overlaps ``position`` plus or minus ``tolerance``."""
    min_bucket, max_bucket = (
        band_bucket(position + offset, tolerance) for offset in (-tolerance, tolerance)
    )
    return explode(sequence(min_bucket, max_bucket))


def band_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_position_col: str,
    right_position_col: str,
    tolerance: int,
) -> DataFrame:
    """Join rows that have equal ``on`` keys and integer positions within ``tolerance``.

    The bucket is part of the join key, so only nearby rows are compared and a hot key is spread
    across its buckets. Each right row has one bucket, so there are no duplicate pairs. If
    repeated values skew a single bucket, adaptive query execution splits it.
    """
    if tolerance < 0:
        raise ValueError(f"a tolerance cannot be negative: {tolerance}")
    left_pos = col(left_position_col)
    right_pos = col(right_position_col)
    return (
        left.withColumn("_bucket", explode_band_buckets(left_pos, tolerance))
        .join(
            right.withColumn("_bucket", band_bucket(right_pos, tolerance)),
            ["_bucket", *on],
        )
        .filter(F.abs(left_pos - right_pos) <= tolerance)
        .drop("_bucket")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time: str,
    *,
    backward: bool = False,
    blocks: TimeBlocks = TimeBlocks(),
) -> DataFrame:
    """Add to each left row the latest non-null value of each right column at or before its time.

    Lookback is unbounded, and the value is null if there is none. Each right column may have at
    most one value per key and time. The sides are unioned and forward-filled, so no row pairs are
    generated. ``backward`` back-fills instead, using the first value at or after the row's time.
    """
    value_exprs = {name: col(name) for name in right.columns if name not in (*on, time)}
    unioned_df = left.withColumn("_probe", lit(True)).unionByName(
        right.withColumn("_probe", lit(False)), allowMissingColumns=True
    )
    filled_df = fill_from_nearest(
        unioned_df,
        on,
        time,
        value_exprs,
        tie_break=["_probe"],
        backward=backward,
        blocks=blocks,
    )
    return filled_df.filter("_probe").drop("_probe")
