"""Build every layer from captured responses in one run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from spreadwatch.exchanges import EXCHANGES
from spreadwatch.jobs.detect import detect
from spreadwatch.jobs.flatten import CONTENT_ORDER, flatten
from spreadwatch.jobs.ingest import ingest
from spreadwatch.jobs.load import load_files
from spreadwatch.jobs.reports import reported
from spreadwatch.plans.pairs import SpreadRule
from spreadwatch.schemas import FAILED_RESPONSES
from spreadwatch.sources.lake import Lake


@dataclass(frozen=True)
class RebuildReport:
    """Number of rows that this run added to each layer."""

    envelopes_landed: int
    raw_rows: int
    price_rows: int
    opportunity_rows: int


@reported
def rebuild(
    lake: Lake,
    captured: DataFrame,
    landing_zone: str,
    as_of: datetime,
    rule: SpreadRule = SpreadRule(lookback=None),
) -> RebuildReport:
    """Run the ingest, load, flatten and detect stages over the full history.

    Each stage inserts only missing records, so an interrupted run can safely be restarted.
    Duplicate prices are resolved by content, so the result does not depend on response order.
    """
    quarantine = lake.table(FAILED_RESPONSES)
    ingest_reports = [
        ingest(captured, source, landing_zone, quarantine=quarantine, skip_landed=True)
        for source in EXCHANGES
    ]
    load_report = load_files(lake, landing_zone, as_of)
    flatten_report = flatten(lake, lake.raw.read(), as_of, precedence=CONTENT_ORDER)
    detect_report = detect(lake, as_of, rule)
    return RebuildReport(
        sum(report.records_written for report in ingest_reports),
        load_report.rows_loaded,
        flatten_report.rows_inserted,
        detect_report.rows_inserted,
    )
