"""Traverse linked lists of rows by pointer jumping instead of one row at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spreadwatch.sources.scratch import materialize


def filter_reachable_rows(
    df: DataFrame,
    series_cols: Sequence[str],
    position_col: str,
    next_col: str,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Return the rows reachable from each series' lowest ``position_col`` via ``next_col``.

    Positions must be unique within a series, and ``next_col`` must be a later position or null.
    Each iteration doubles the jump length and drops unreached rows with no incoming link. Its
    result is materialized in ``scratch_dir``, which defaults to the shared scratch directory.
    """
    key_cols = [*series_cols, "_at"]
    links = df.select(
        *series_cols, col(position_col).alias("_at"), col(next_col).alias("_to")
    )
    starts = materialize(
        links.groupBy(*series_cols).agg(F.min("_at").alias("_start")),
        "starts",
        scratch_dir,
    )
    is_start = (col("_at") == col("_start")).alias("_reached")
    links = links.join(starts, list(series_cols)).select(*key_cols, "_to", is_start)
    while not links.filter("_reached AND _to IS NOT NULL").isEmpty():
        links_by_target = links.dropna(subset="_to").groupBy(
            *series_cols, col("_to").alias("_at")
        )
        next_links = links.select(*series_cols, col("_at").alias("_via"), "_to")
        doubled_links = (
            links.join(
                links_by_target.agg(F.max("_reached").alias("_arrived")),
                key_cols,
                "left",
            )
            .filter("_reached OR _arrived IS NOT NULL")
            .selectExpr(
                *key_cols,
                "coalesce(_to, _at) AS _via",
                "_reached OR _arrived AS _reached",
            )
            .join(next_links, [*series_cols, "_via"], "left")
        )
        links = materialize(doubled_links.drop("_via"), "links", scratch_dir)
    reachable_keys = links.filter("_reached").select(
        *series_cols, col("_at").alias(position_col)
    )
    return df.join(reachable_keys, [*series_cols, position_col], "left_semi")
