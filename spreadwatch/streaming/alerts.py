"""Generate alerts from detections, suppressing repeats for a quiet period per coin.

Whether a detection alerts depends on the previous alert. Each detection timestamp is therefore
linked to the next one eligible to alert, and the chain is traversed to find the actual alerts.
Skewed coins are partitioned by time; only their alerts, one per quiet period, go to a single task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lead, lit, struct
from pyspark.sql.streaming import StreamingQuery

from spreadwatch.operators.blocks import fit_blocks
from spreadwatch.operators.chains import filter_reachable_rows
from spreadwatch.operators.joins import asof_join
from spreadwatch.schemas import PERCENT_TYPE, TIMESTAMP_TYPE, TableSpec
from spreadwatch.sources.lake import Lake
from spreadwatch.sources.scratch import materialize, temporary_folder
from spreadwatch.sources.tables import Table, time_range_aggregates
from spreadwatch.streaming.sinks import for_each_batch, checkpoint_location

_DETECTION_COLUMNS = {
    "id": "bigint",
    "base_symbol": "string",
    "detected_at": TIMESTAMP_TYPE,
    "spread_pct": PERCENT_TYPE,
}

SPREAD_ALERTS = TableSpec(
    "spread_alerts",
    {**_DETECTION_COLUMNS, "suppressed_before": "bigint"},
    dated_by="detected_at",
)

# A suppression window holds an alert and the detection count from that alert until the next one.
_SUPPRESSION_WINDOWS = TableSpec(
    "alert_spells",
    {
        **SPREAD_ALERTS.columns,
        "detections": "bigint",
        "is_new": "boolean",
        "is_last": "boolean",
    },
)
_COIN_KEY = ["base_symbol"]
_COIN_TIME_KEY = [*_COIN_KEY, "detected_at"]


def _aggregate_detections(open_windows: DataFrame, detections: DataFrame) -> DataFrame:
    """Count detections and select the candidate ``alert`` for each coin and timestamp.

    A coin's previous alert becomes its earliest row and suppresses late detections that predate it.
    """
    last_alerts = open_windows.select(
        *_COIN_KEY, col("detected_at").alias("alerted_at")
    )
    new_df = detections.join(last_alerts, _COIN_KEY, "left").withColumns(
        {
            "detected_at": greatest("detected_at", "alerted_at"),
            "detections": lit(1),
            "is_new": lit(True),
        }
    )
    return (
        new_df.unionByName(
            open_windows.withColumn("is_new", lit(False)), allowMissingColumns=True
        )
        .groupBy(*_COIN_TIME_KEY)
        .agg(
            F.min(struct("is_new", "id", "spread_pct", "detected_at")).alias("alert"),
            F.sum("detections").alias("detections"),
        )
    )


def _build_suppression_windows(
    candidates: DataFrame, quiet_period: timedelta, temp_dir: str
) -> DataFrame:
    """Build consecutive suppression windows, starting from each coin's earliest candidate."""
    time_col = col("detected_at")
    blocks = fit_blocks(candidates, _COIN_KEY, "detected_at")
    blocks = blocks.repeated_after(int(quiet_period.total_seconds()))
    ends = candidates.select(
        *_COIN_KEY,
        "alert",
        time_col.alias("alerted_at"),
        (time_col + quiet_period).alias("detected_at"),
    )
    starts = candidates.select(*_COIN_TIME_KEY, time_col.alias("next_at"))
    links = asof_join(
        ends, starts, _COIN_KEY, "detected_at", backward=True, blocks=blocks
    )
    triggered = filter_reachable_rows(
        materialize(links, "links", temp_dir),
        _COIN_KEY,
        "alerted_at",
        "next_at",
        temp_dir,
    )

    alerts = triggered.select(*_COIN_KEY, "alert.detected_at", "alert")
    window_spec = Window.partitionBy(*_COIN_KEY).orderBy(time_col)
    return (
        asof_join(
            candidates.drop("alert"), alerts, _COIN_KEY, "detected_at", blocks=blocks
        )
        .groupBy(*_COIN_KEY, "alert")
        .agg(F.sum("detections").alias("detections"))
        .select(*_COIN_KEY, "alert.*", "detections")
        .withColumn(
            "suppressed_before", lag("detections", default=1).over(window_spec) - 1
        )
        .withColumn("is_last", lead(time_col).over(window_spec).isNull())
    )


def start_alerts(
    opportunities: DataFrame,
    lake: Lake,
    interval: str | None = None,
    *,
    quiet_period: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Append an alert for each coin's first detection after its quiet period.

    Ties on coin and timestamp are broken by the lowest id. Each micro-batch saves its suppression
    windows to a small state table versioned by batch ID, so a replayed batch starts from the same
    state and writes no duplicate alerts.
    """
    if quiet_period <= timedelta(0):
        raise ValueError(f"the quiet period must be positive: {quiet_period}")

    def get_state_table(batch_id: int) -> Table:
        return Table(
            lake.spark,
            _SUPPRESSION_WINDOWS,
            checkpoint_location(lake, f"{_SUPPRESSION_WINDOWS.name}/{batch_id}"),
        )

    def process_batch(detections: DataFrame, batch_id: int) -> None:
        open_windows = get_state_table(batch_id - 1).read().filter("is_last")
        with temporary_folder(lake.spark, "alerts") as temp_dir:
            candidates = materialize(
                _aggregate_detections(open_windows, detections), "moments", temp_dir
            )
            get_state_table(batch_id).rewrite(
                _build_suppression_windows(candidates, quiet_period, temp_dir)
            )
        new_alerts = get_state_table(batch_id).read().filter("is_new")
        since, days = new_alerts.agg(*time_range_aggregates(col("detected_at"))).first()
        if days:
            lake.table(SPREAD_ALERTS).insert_new(
                new_alerts, _COIN_TIME_KEY, since, days
            )

    valid_detections = opportunities.filter(col("detected_at").isNotNull()).select(
        *_DETECTION_COLUMNS
    )
    return for_each_batch(
        valid_detections, lake, SPREAD_ALERTS.name, process_batch, interval
    )
