"""Exact medians without sorting a whole group in a single task."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, shiftright


def lower_median(
    histogram: DataFrame,
    group_col: str,
    value_col: str,
    count_col: str,
    bin_width: Decimal,
) -> DataFrame:
    """Return each group's lower ``median``, the value at ascending rank ``ceil(n / 2)``.

    ``histogram`` has one row per group and value. A first pass over coarse bins finds the bin
    containing the median, and a second ranks only the values in that bin. With a bin width near
    the square root of the value type's range, both passes stay small regardless of group size.
    """
    binned_df = histogram.withColumn("_bin", floor(col(value_col) / bin_width))
    group_window = Window.partitionBy(group_col)
    running_bin_count = F.sum(count_col).over(group_window.orderBy("_bin"))
    median_rank = shiftright(F.sum(count_col).over(group_window) + 1, 1)
    median_bins = (
        binned_df.groupBy(group_col, "_bin")
        .agg(F.sum(count_col).alias(count_col))
        .withColumn("_position", median_rank - (running_bin_count - col(count_col)))
        .filter(col("_position").between(1, col(count_col)))
        .drop(count_col)
    )
    running_value_count = F.sum(count_col).over(
        Window.partitionBy(group_col).orderBy(value_col)
    )
    return (
        binned_df.join(median_bins, [group_col, "_bin"])
        .withColumn("_reached", running_value_count >= col("_position"))
        .filter("_reached")
        .groupBy(group_col)
        .agg(F.min(value_col).alias("median"))
    )
