"""Detect cross-exchange spreads and insert new ones into the opportunity table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from spreadwatch.functions.spreads import Percent
from spreadwatch.functions.times import timestamp_ntz_literal
from spreadwatch.jobs.reports import reported
from spreadwatch.operators.dedup import first_per_key
from spreadwatch.plans.pairs import SpreadRule, flagged_pairs
from spreadwatch.schemas import OPPORTUNITY_KEY, REJECTED_PAIRS
from spreadwatch.sources.lake import Lake
from spreadwatch.sources.scratch import cached

_PAIR_KEY_COLUMNS = (
    "event_ts_a",
    "event_ts_b",
    "symbol_a",
    "symbol_b",
    "price_a",
    "price_b",
)


@dataclass(frozen=True)
class DetectReport:
    """Counts of opportunities inserted and pairs quarantined by a detection run."""

    rows_inserted: int
    pairs_quarantined: int
    threshold_pct: Percent

    @property
    def message(self) -> str:
        return f"Inserted {self.rows_inserted} new opportunities (threshold={self.threshold_pct}%)"


def detect(
    lake: Lake, as_of: datetime, rule: SpreadRule = SpreadRule()
) -> DetectReport:
    """Record each new pair in the lookback window that meets the threshold.

    The threshold is not part of a pair's key, so rerunning with a lower one inserts only the
    additional pairs. Without a lookback, the run backfills all history.
    """
    since = rule.earliest(as_of)
    flagged = flagged_pairs(lake.prices.read(since), rule)
    return record_pairs(
        lake,
        flagged.withColumn("detected_at", timestamp_ntz_literal(as_of)),
        rule,
        since,
    )


@reported
def record_pairs(
    lake: Lake,
    flagged: DataFrame,
    rule: SpreadRule,
    since: datetime | None,
    precedence: Sequence[Column | str] = (),
) -> DetectReport:
    """Insert new ``flagged`` pairs and quarantine invalid ones. No pair may predate ``since``.

    If ``precedence`` is given, deduplicate by logical key and keep the first pair in that order.
    Each id hashes the key with a number unique within the run, so duplicates get distinct ids.
    """
    surrogate_id = xxhash64(*OPPORTUNITY_KEY, monotonically_increasing_id())
    with cached(flagged) as cached_df:
        pairs_df = cached_df.withColumn("id", surrogate_id)
        valid_df, rejected_df = pairs_df.filter("reason IS NULL"), pairs_df.filter(
            "reason IS NOT NULL"
        )
        if precedence:
            valid_df = first_per_key(valid_df, OPPORTUNITY_KEY, precedence)
        rows_inserted, pairs_quarantined = (
            lake.opportunities.insert_new(valid_df, OPPORTUNITY_KEY, since),
            0,
        )
        if not rejected_df.isEmpty():
            pairs_quarantined = lake.table(REJECTED_PAIRS).insert_new(
                rejected_df, _PAIR_KEY_COLUMNS, since
            )
    return DetectReport(rows_inserted, pairs_quarantined, rule.threshold_pct)
