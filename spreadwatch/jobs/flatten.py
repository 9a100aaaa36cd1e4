"""Merge raw rows into the price table. The merge is insert-only: existing keys are not updated."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from spreadwatch.functions.times import timestamp_ntz_literal
from spreadwatch.jobs.reports import reported
from spreadwatch.operators.dedup import first_per_key
from spreadwatch.plans import payloads
from spreadwatch.schemas import PRICE_KEY, REJECTED_PAYLOADS
from spreadwatch.sources.lake import Lake
from spreadwatch.sources.scratch import cached
from spreadwatch.sources.tables import time_range_aggregates

# Sort orders for deduplicating pending rows by key.
FETCH_ORDER = ("fetched_at", "source_row_id")
LOAD_ORDER = ("source_row_id",)
CONTENT_ORDER = ("fetched_at", "close_price", *payloads.OHLCV_COLUMNS, "source_row_id")

# Run log message template, formatted with the seen and inserted row counts.
RUN_MESSAGE = "Stream had %d rows; inserted %d new rows"


class RejectedRowsError(ValueError):
    """Raised in strict mode when raw rows cannot be parsed into valid prices."""


@dataclass(frozen=True)
class FlattenReport:
    """Row counts for a run. Rows from unknown sources count as seen, not inserted or rejected."""

    rows_seen: int = 0
    rows_inserted: int = 0
    rows_rejected: int = 0

    @property
    def message(self) -> str:
        if not self.rows_seen:
            return "No new rows in stream"
        return RUN_MESSAGE % (self.rows_seen, self.rows_inserted)


@reported
def flatten(
    lake: Lake,
    pending: DataFrame,
    as_of: datetime,
    *,
    precedence: Sequence[str] = FETCH_ORDER,
    strict: bool = False,
) -> FlattenReport:
    """Parse the ``pending`` raw rows and insert prices whose keys are not already in the table.

    Invalid rows are quarantined; in ``strict`` mode they fail the run before anything is written.
    Payloads are parsed once, and only the affected date partitions of the price table are read.
    """
    rows_seen = pending.count()
    if not rows_seen:
        return FlattenReport()
    with cached(payloads.parse_payloads(pending)) as parsed_df:
        is_valid = col("reason").isNull()
        stats = parsed_df.agg(
            count("reason").alias("rejected"),
            F.min(when(~is_valid, col("fetched_at"))).alias("rejected_since"),
            *time_range_aggregates(when(is_valid, col("event_ts"))),
        ).first()
        if stats.rejected:
            rejected_df = payloads.rejected_payloads(parsed_df)
            if strict:
                example = rejected_df.orderBy("id").first()
                raise RejectedRowsError(
                    f"{stats.rejected} raw rows rejected, first id {example.id}: {example.reason}"
                )
            lake.table(REJECTED_PAYLOADS).insert_new(
                rejected_df, ["id"], stats.rejected_since
            )

        deduped_df = first_per_key(
            payloads.valid_prices(parsed_df), PRICE_KEY, precedence
        )
        prices_df = deduped_df.withColumn("inserted_at", timestamp_ntz_literal(as_of))
        rows_inserted = lake.prices.insert_new(
            prices_df, PRICE_KEY, stats.since, stats.days
        )
    return FlattenReport(rows_seen, rows_inserted, stats.rejected)
