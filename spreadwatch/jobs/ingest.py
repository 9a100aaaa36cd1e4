"""Write captured responses to the landing zone as NDJSON files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, parse_json, to_json

from spreadwatch.functions.times import timestamp_ntz_literal, utc_now
from spreadwatch.jobs.reports import reported
from spreadwatch.plans import landing_files, responses
from spreadwatch.sources import files, landing
from spreadwatch.sources.scratch import cached
from spreadwatch.sources.tables import Table


class AbortedPollsError(ValueError):
    """Raised in strict mode when any poll returned no usable data."""


@dataclass(frozen=True)
class IngestReport:
    """Ingestion counts and output location. ``failed_responses`` includes skipped responses."""

    records_written: int
    location: str
    failed_responses: int
    skipped_responses: int
    aborted_polls: int


@dataclass(frozen=True)
class ExportReport:
    """Exported record count and output location."""

    records_written: int
    location: str


@reported
def ingest(
    captured: DataFrame,
    source: str,
    landing_zone: str | None,
    *,
    listed: responses.Symbols | None = None,
    quarantine: Table | None = None,
    notifications: Table | None = None,
    skip_landed: bool = False,
    strict: bool = False,
) -> IngestReport:
    """Append one exchange's response envelopes to its hourly landing folders.

    If ``listed`` is given, only those symbols are written; an empty list selects the five defaults.
    Each new file is recorded in ``notifications``, for storage without native event notifications.

    Failed responses are counted, and written to ``quarantine`` if provided. In ``strict`` mode,
    any aborted poll fails the run before anything is landed. ``skip_landed`` excludes records
    already in the landing zone, which makes reruns idempotent.
    """
    location = landing.source_folder(landing_zone, source)
    with cached(
        responses.decode(responses.filter_listed_responses(captured, source, listed))
    ) as decoded:
        envelopes = responses.build_envelopes(decoded, source, listed)
        stats = decoded.agg(
            count("reason").alias("failed"),
            count_if(col("effect") == responses.SKIPPED).alias("skipped"),
            responses.aborted_polls().alias("aborted"),
            F.min("fetched_at").alias("since"),
        ).first()
        if stats.failed and quarantine is not None:
            quarantine.insert_new(
                responses.get_failed_responses(decoded), ["response_id"], stats.since
            )
        if stats.aborted and strict:
            raise AbortedPollsError(f"{stats.aborted} polls of {source} were aborted")

        if (
            skip_landed
            and stats.since
            and files.exists(captured.sparkSession, location)
        ):
            envelopes = _exclude_already_landed(
                envelopes, landing_zone, source, stats.since
            )
        records_written, file_sizes = landing.write_envelopes(
            envelopes, location, by_hour=True
        )
    if file_sizes and notifications is not None:
        _append_file_notifications(
            notifications, f"{landing.RAW_FOLDER}/{source}", file_sizes
        )
    return IngestReport(
        records_written, location, stats.failed, stats.skipped, stats.aborted
    )


def _append_file_notifications(
    notifications: Table, folder: str, file_sizes: Mapping[str, int]
) -> None:
    file_info = {
        "file_name": [f"{folder}/{name}" for name in file_sizes],
        "size_bytes": [*file_sizes.values()],
    }
    event_columns = {
        "event_name": lit("ObjectCreated:Put"),
        "notified_at": timestamp_ntz_literal(utc_now()),
    }
    notifications.append(
        notifications.spark.createDataFrame(pa.table(file_info)).withColumns(
            event_columns
        )
    )


def _exclude_already_landed(
    envelopes: DataFrame, landing_zone: str, source: str, since: datetime
) -> DataFrame:
    """Remove already landed envelopes by multiset difference. Hours before ``since`` are not read."""
    folder = f"{landing.RAW_FOLDER}/{source}"
    lines = landing.read_lines(envelopes.sparkSession, landing_zone, folder)
    lines = lines.filter(
        col("file_name")
        >= landing.hour_folder(lit(source), timestamp_ntz_literal(since))
    )
    landed = landing_files.parse_lines(lines).filter(col("reason").isNull())
    # Apply the same JSON round trip as the landed payloads so that number formatting matches.
    normalized_payload = to_json(parse_json(to_json("payload"))).alias("payload")
    columns = "source", "fetched_at", normalized_payload
    new_envelopes = envelopes.select(*columns).exceptAll(landed.select(*columns))
    return new_envelopes.withColumn("payload", parse_json("payload"))


@reported
def export_listed(
    captured: DataFrame,
    folder: str | None,
    symbols: Sequence[str] | None = None,
    products: Sequence[str] | None = None,
) -> ExportReport:
    """Append envelopes for the listed ticker symbols and candle products to an unpartitioned folder."""
    location = landing.require_destination(folder)
    envelopes = responses.build_listed_envelopes(captured, symbols, products)
    return ExportReport(
        landing.write_envelopes(envelopes, location, by_hour=False)[0], location
    )
