"""Detect gaps in feeds, reporting each while it is ongoing and again when the feed resumes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lead
from pyspark.sql.streaming import StreamingQuery

from spreadwatch.functions.times import timestamp_ntz_literal, slot
from spreadwatch.plans.closes import POLL_SECONDS, SERIES_KEY
from spreadwatch.schemas import TIMESTAMP_TYPE, TableSpec
from spreadwatch.sources.changelog import Changelog
from spreadwatch.sources.lake import Lake
from spreadwatch.sources.tables import Table
from spreadwatch.streaming.sinks import for_each_batch, checkpoint_location

FEED_SILENCES = TableSpec(
    "feed_silences",
    {
        "exchange": "string",
        "symbol": "string",
        "last_seen": TIMESTAMP_TYPE,
        "resumed_at": TIMESTAMP_TYPE,
    },
    key=("last_seen", *SERIES_KEY),
)


def _find_feed_gaps(
    state_df: DataFrame, fetches_df: DataFrame, limit: timedelta
) -> DataFrame:
    """Return each feed's closed gaps, plus its latest fetch with a null ``resumed_at``.

    ``state_df`` holds each feed's latest fetch before this batch. A gap cannot fit inside a time
    bucket of length ``limit``, so only the first and last fetch of each bucket are shuffled.
    """
    buckets_df = fetches_df.groupBy(
        *SERIES_KEY, slot("fetched_at", int(limit.total_seconds()))
    ).agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )
    previous_df = state_df.select(*SERIES_KEY, col("last_seen").alias("known_until"))
    feed_window = Window.partitionBy(*SERIES_KEY)
    # Late rows older than the feed's last known fetch add no information.
    known_until = F.max("known_until").over(feed_window)
    resumed_at = col("resumed_at")
    return (
        buckets_df.unionByName(previous_df, allowMissingColumns=True)
        .withColumns(
            {
                bound: greatest(bound, known_until)
                for bound in ("first_seen", "last_seen")
            }
        )
        .withColumn(
            "resumed_at", lead("first_seen").over(feed_window.orderBy("last_seen"))
        )
        .filter(resumed_at.isNull() | (resumed_at > col("last_seen") + limit))
    )


def start_feed_silences(
    prices: DataFrame,
    lake: Lake,
    interval: str | None = None,
    *,
    limit: timedelta = timedelta(seconds=3 * POLL_SECONDS),
) -> StreamingQuery:
    """Upsert a row for each gap longer than ``limit`` between a feed's consecutive fetches.

    The current event time is the latest fetch across all feeds. Spark's state timeouts have only
    millisecond precision and lag by one batch, so each batch instead saves the latest fetch per
    feed to a small state table versioned by batch ID. A replayed batch reads the same prior state.
    """

    def get_state_table(batch_id: int) -> Table:
        return Table(
            lake.spark,
            FEED_SILENCES,
            checkpoint_location(lake, f"feed_pauses/{batch_id}"),
        )

    def upsert_gaps(fetches_df: DataFrame, batch_id: int) -> None:
        is_open = col("resumed_at").isNull()
        last_seen = col("last_seen")
        state_df = get_state_table(batch_id - 1).read().filter(is_open)
        get_state_table(batch_id).rewrite(_find_feed_gaps(state_df, fetches_df, limit))
        gaps_df = get_state_table(batch_id).read()

        event_times_df = gaps_df.unionByName(
            state_df.select(last_seen.alias("before")), True
        )
        current_time, previous_time = event_times_df.agg(
            F.max(last_seen), F.max("before")
        ).first()
        if current_time is None:
            return
        is_newly_stale = last_seen < timestamp_ntz_literal(current_time - limit)
        if previous_time is not None:
            is_newly_stale &= last_seen >= timestamp_ntz_literal(previous_time - limit)
        Changelog(lake, FEED_SILENCES).upsert(
            gaps_df.filter(~is_open | is_newly_stale), batch_id
        )

    fetch_times_df = prices.select(*SERIES_KEY, "fetched_at")
    return for_each_batch(
        fetch_times_df, lake, FEED_SILENCES.name, upsert_gaps, interval
    )
