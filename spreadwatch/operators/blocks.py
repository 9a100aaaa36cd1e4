"""Partition time series into blocks small enough for a single task.

Blocks are fixed time periods, one hour by default. A period is split further only if some series
has too many rows in it, so a series has at most one block per period plus one per task's worth
of rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    pmod,
)

from spreadwatch.functions.costly import estimate_size_bytes
from spreadwatch.functions.times import HOUR, epoch_seconds, slot
from spreadwatch.sources.scratch import materialize

BLOCK_COLUMN = "_block"

# The block size limit is half the rows per core, clamped to these bounds.
_MIN_BLOCK_ROWS = 50_000
_MAX_BLOCK_ROWS = 1_000_000

# Split points are embedded in the query plan. Blocks grow as needed to stay within this many.
_MAX_CUTS = 100_000

# An input this small cannot produce an oversized block, so it is not scanned for skew.
_SMALL_INPUT_BYTES = 16 << 20


@dataclass(frozen=True)
class TimeBlocks:
    """Fixed periods of ``seconds``, plus extra split points (``cuts``) in epoch seconds."""

    seconds: int = HOUR
    cuts: frozenset[int] = frozenset()

    def __or__(self, other: TimeBlocks) -> TimeBlocks:
        return TimeBlocks(math.gcd(self.seconds, other.seconds), self.cuts | other.cuts)

    def in_periods_of(self, seconds: int) -> TimeBlocks:
        """Return blocks with the same split points and a period of ``seconds``."""
        return TimeBlocks(seconds, self.cuts)

    def repeated_after(self, seconds: int) -> TimeBlocks:
        """Return blocks with each split point repeated ``seconds`` later, to fit shifted rows too."""
        return TimeBlocks(
            self.seconds, self.cuts | {cut + seconds for cut in self.cuts}
        )

    def start(self, time: str) -> Column:
        """Return the start of the block containing ``time``, in epoch seconds."""
        period = slot(time, self.seconds)
        if not self.cuts:
            return period * self.seconds
        # Hash split points by period, so that each row scans few beyond those of its own period.
        buckets = [[] for _ in {cut // self.seconds for cut in self.cuts}]
        for cut in sorted(self.cuts):
            buckets[cut // self.seconds % len(buckets)].append(cut)
        cut_lookup = from_json(lit(json.dumps(buckets)), "array<array<bigint>>")
        bucket_cuts = get(cut_lookup, pmod(period, lit(len(buckets))).cast("int"))
        preceding_cuts = F.filter(bucket_cuts, lambda cut: cut <= epoch_seconds(time))
        return greatest(period * self.seconds, array_max(preceding_cuts))


def fit_blocks(df: DataFrame, series_cols: Sequence[str], time: str) -> TimeBlocks:
    """Return hourly blocks, split where a series has too many distinct timestamps for one task.

    For a large input, this scans the key columns once, and again for any oversized hours.
    """
    if estimate_size_bytes(df) <= _SMALL_INPUT_BYTES:
        return TimeBlocks()
    cores = df.sparkSession.sparkContext.defaultParallelism
    hour_key = [*series_cols, "_hour"]
    time_count = approx_count_distinct(time, rsd=0.15).alias("times")
    hourly_df = df.withColumn("_hour", slot(time, HOUR))
    hourly_counts = materialize(hourly_df.groupBy(*hour_key).agg(time_count), "hours")
    max_count, total = (
        n or 0 for n in hourly_counts.agg(F.max("times"), F.sum("times")).first()
    )
    limit = max(
        min(_MAX_BLOCK_ROWS, max(_MIN_BLOCK_ROWS, total / cores / 2)), total / _MAX_CUTS
    )
    if max_count <= limit:
        return TimeBlocks()
    running_count = F.sum("times").over(Window.partitionBy(*hour_key).orderBy("second"))
    block_ends = (
        hourly_df.join(
            hourly_counts.filter(col("times") > limit), hour_key, "left_semi"
        )
        .groupBy(*hour_key, epoch_seconds(time).alias("second"))
        .agg(time_count)
        .withColumn("fills", running_count % limit < col("times"))
        .filter("fills")
    )
    return TimeBlocks(
        cuts=frozenset(
            second + 1 for (second,) in block_ends.select("second").collect()
        )
    )


def assign_blocks(
    df: DataFrame, series_cols: Sequence[str], time: str, blocks: TimeBlocks
) -> DataFrame:
    """Add the block column and drop null series keys, so the optimizer knows no key is null.

    Otherwise it adds null filters to only one side of the block boundary join. The two plans then
    differ, and each recomputes the input instead of reusing one shuffle.
    """
    non_null_df = reduce(
        DataFrame.where, (col(name).isNotNull() for name in series_cols), df
    )
    return non_null_df.withColumn(BLOCK_COLUMN, coalesce(blocks.start(time), lit(0)))
