"""Test that streaming output is unaffected by micro-batch boundaries and mid-batch failures."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest

from spreadwatch import schemas
from spreadwatch.plans.pairs import SpreadRule
from spreadwatch.schemas import FILE_EVENTS, OPPORTUNITIES, PRICES, RAW_TICKS, TableSpec
from spreadwatch.sources.changelog import Changelog
from spreadwatch.sources.lake import Lake
from spreadwatch.streaming import (
    aggregates,
    alerts,
    layers,
    pair_join,
    raw_layer,
    silences,
)
from spreadwatch.streaming.replay import StartJob, run_ordered_stream, replay
from spreadwatch.streaming.sinks import await_completion, for_each_batch
from tests.support.compare import values
from tests.support.faults import stop_at_write
from tests.support.rows import (
    AS_OF,
    MICROSECOND,
    at,
    candle_row,
    envelope,
    make_dataframe,
    opportunity_row,
    raw_candle_row,
    raw_ticker_row,
    ticker_row,
)


def held_clock():
    return AS_OF


def run_batches(
    lake: Lake, spec: TableSpec, batches: Iterable[list[dict]], start_job: StartJob
) -> None:
    """Append each batch to the input directory and run the job to completion."""
    input_dir = f"{lake.root}/inbox"
    for rows in batches:
        make_dataframe(lake.spark, spec, rows).repartition(2).write.parquet(
            input_dir, mode="append"
        )
        await_completion(
            start_job(lake.spark.readStream.schema(spec.ddl).parquet(input_dir))
        )


@dataclass(frozen=True)
class Job:
    start: Callable
    source: TableSpec
    order: tuple[str, ...]
    target: TableSpec

    def feed(self, lake: Lake, *batches: list[dict], **options) -> None:
        run_batches(
            lake, self.source, batches, partial(self.start, lake=lake, **options)
        )

    def result(self, lake: Lake):
        if self.target.key:
            return Changelog(lake, self.target).read()
        return lake.table(self.target).read_written()


ARRIVAL_ORDER = ("inserted_at", "source_row_id", "fetched_at", "close_price")
START_FLATTEN_DETECT = partial(layers.start_flatten_detect, clock=held_clock)

# An empty `order` means that rows may arrive in any order.
JOBS = {
    "stream_file_ingest": Job(
        raw_layer.start_announced_ingest, FILE_EVENTS, (), schemas.LOADED_FILES
    ),
    "stream_raw_changes": Job(
        raw_layer.start_raw_changes, RAW_TICKS, (), raw_layer.deliveries_table_spec()
    ),
    "stream_flatten": Job(layers.start_flatten, RAW_TICKS, ("id",), PRICES),
    "stream_flatten_detect": Job(
        START_FLATTEN_DETECT, RAW_TICKS, ("id",), OPPORTUNITIES
    ),
    "stream_detect": Job(layers.start_detect, PRICES, ("inserted_at",), OPPORTUNITIES),
    "stream_dedup": Job(
        layers.start_dedup, PRICES, ARRIVAL_ORDER, layers.FIRST_ARRIVALS
    ),
    "stream_pair_join": Job(
        pair_join.start_pair_join, PRICES, ("event_ts",), pair_join.LIVE_PAIRS
    ),
    "stream_spread_board": Job(
        aggregates.start_spread_board, PRICES, (), aggregates.SPREAD_BOARD
    ),
    "stream_hourly_ingestion": Job(
        aggregates.start_ingestion_counts, RAW_TICKS, (), aggregates.INGESTION_COUNTS
    ),
    "stream_ticker_bars": Job(
        aggregates.start_ticker_bars, PRICES, ("event_ts",), aggregates.TICKER_BARS
    ),
    "stream_spread_trend": Job(
        aggregates.start_spread_windows,
        OPPORTUNITIES,
        ("detected_at",),
        aggregates.SPREAD_WINDOWS,
    ),
    "stream_spread_alerts": Job(
        alerts.start_alerts, OPPORTUNITIES, ("detected_at", "id"), alerts.SPREAD_ALERTS
    ),
    "stream_feed_silences": Job(
        silences.start_feed_silences,
        PRICES,
        ("fetched_at", "symbol"),
        silences.FEED_SILENCES,
    ),
}


def random_batches(
    rows: list[dict], order_by: tuple[str, ...], num_batches: int
) -> list[list[dict]]:
    """Split rows into consecutive batches, each shuffled. Ties on ``order_by`` share a batch."""
    rng = Random(11)

    def sort_key(row: dict) -> list:
        return [(row[column] is None, row[column]) for column in order_by]

    rows = sorted(rng.sample(rows, len(rows)), key=sort_key)
    split_points = [
        n
        for n in range(1, len(rows))
        if not order_by or sort_key(rows[n - 1]) != sort_key(rows[n])
    ]
    boundaries = [0, *sorted(rng.sample(split_points, num_batches - 1)), len(rows)]
    return [
        rng.sample(rows[start:end], end - start) for start, end in pairwise(boundaries)
    ]


def delete_last_commit(lake: Lake) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch's writes."""
    commit_file = max(
        Path(lake.root).glob("stream_state/*/commits/[0-9]*"), key=lambda p: int(p.name)
    )
    commit_file.unlink()
    commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)


def test_replay_delivers_all_rows_in_order_in_bounded_batches(
    spark, folders, lake_of, monkeypatch
):
    prices_df = Lake(spark, folders["awkward"]).prices.read()
    lake = lake_of()
    batches = []
    rows_per_core = prices_df.count() / 4.5 / spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "spreadwatch.streaming.replay.BATCH_ROWS_PER_CORE", rows_per_core
    )

    def record_batch(batch_df, _):
        batches.append(values(batch_df, "inserted_at"))

    replay(
        prices_df,
        "inserted_at",
        lambda df: for_each_batch(df, lake, "notes", record_batch, None),
    )
    assert len(batches) == 5 and sum(map(len, batches)) == prices_df.count()
    assert all(
        max(batch) < min(filter(None, next_batch))
        for batch, next_batch in pairwise(batches)
    )


def test_interrupted_backlog_resumes_in_order_then_switches_to_live_stream(
    spark, lake_of
):
    lake = lake_of(market_ticks_raw=[raw_ticker_row(n, "05:00") for n in (3, 1, 2)])
    seen_ids = []

    def process_batch(batch_df, _):
        seen_ids.extend(values(batch_df, "id"))
        if seen_ids == [1, 2] or seen_ids[-1] == 4:
            raise InterruptedError("stopped by the test")
        if seen_ids[-1] == 3:
            lake.raw.append(
                make_dataframe(spark, RAW_TICKS, [raw_ticker_row(4, "05:00")])
            )

    start_job = partial(
        for_each_batch, lake=lake, name="notes", action=process_batch, interval=None
    )
    for interval in (None, "100 milliseconds"):
        with pytest.raises(Exception, match="stopped by the test"):
            run_ordered_stream(
                lake.raw.stream(),
                "id",
                start_job,
                lake,
                "notes",
                interval,
                batch_rows=1,
            )
    assert seen_ids == [1, 2, 2, 3, 4] and not spark.streams.active


def test_failure_between_flatten_and_detection_loses_no_pairs(lake_of):
    job = JOBS["stream_flatten_detect"]
    lake = lake_of()
    job.feed(lake, [raw_ticker_row(1, "05:30"), raw_candle_row(2, "03:00")])
    with stop_at_write("arbitrage_opportunities"):
        job.feed(lake, [raw_candle_row(3, "05:30")])
    assert lake.prices.read().count() == 3 and lake.opportunities.read().isEmpty()

    job.feed(lake, [], clock=lambda: AS_OF + timedelta(hours=2))
    assert values(lake.opportunities.read(), "spread_pct") == [1]
    run_counts_df = lake.run_log.read().groupBy("name", "state").count()
    assert values(run_counts_df, "name", "state", "count") == [
        (schemas.DETECT_TASK, "FAILED", 1),
        (schemas.DETECT_TASK, "SUCCEEDED", 2),
        (schemas.FLATTEN_TASK, "SUCCEEDED", 3),
    ]


def test_detection_does_not_run_after_failed_flatten(lake_of):
    lake = lake_of()
    with stop_at_write("prices"):
        JOBS["stream_flatten_detect"].feed(lake, [raw_ticker_row(1, "05:30")])
    assert values(lake.run_log.read(), "name", "state") == [
        (schemas.FLATTEN_TASK, "FAILED")
    ]


def test_running_stream_reads_seed_data_and_appends(spark, lake_of):
    lake = lake_of(market_ticks_raw=[raw_ticker_row(1, "05:00")])
    query = layers.start_flatten(lake.raw.stream(), lake, "100 milliseconds")
    try:
        query.processAllAvailable()
        lake.raw.append(make_dataframe(spark, RAW_TICKS, [raw_ticker_row(2, "05:01")]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(lake.prices.read(), "source_row_id") == [1, 2]


def test_consumers_track_independent_offsets(spark, lake_of):
    lake = lake_of(market_ticks_raw=[raw_ticker_row(1, "05:00")])
    raw_layer.start_raw_changes(
        lake.raw.stream(), lake, consumer="eager"
    ).awaitTermination()
    lake.raw.append(make_dataframe(spark, RAW_TICKS, [raw_ticker_row(2, "05:00")]))
    assert [
        raw_layer.pending_rows(lake, name) for name in ("eager", "eager", "idle")
    ] == [1, 1, 2]

    raw_layer.start_raw_changes(
        lake.raw.stream(), lake, consumer="eager"
    ).awaitTermination()
    assert [raw_layer.pending_rows(lake, name) for name in ("eager", "idle")] == [0, 2]


def test_uncommitted_file_from_failed_task_is_ignored(lake_of):
    job, lake = JOBS["stream_raw_changes"], lake_of()
    job.feed(lake, [raw_ticker_row(1, "05:00")])
    for part_file in list(Path(lake.table(job.target).path).rglob("part-*.parquet")):
        part_file.with_name(f"uncommitted-{part_file.name}").write_bytes(
            part_file.read_bytes()
        )
    assert values(job.result(lake), "id") == [1]


def test_landing_zone_ingest_loads_each_file_once(lake_of, tmp_path):
    lake = lake_of()
    for new_file in (None, "a (1).jsonl", None, "b.jsonl", "_c.jsonl", "d:.jsonl"):
        if new_file:
            (tmp_path / "raw" / new_file).write_text(envelope())
        raw_layer.start_folder_ingest(str(tmp_path), lake).awaitTermination()
    loaded_files = [Path(name).stem for name in values(lake.raw.read(), "s3_file_name")]
    assert loaded_files == ["_c", "a (1)", "b", "d:"]


def test_pair_join_retains_state_for_one_hour_then_evicts_it(lake_of):
    job = JOBS["stream_pair_join"]
    lake = lake_of()
    queries = []

    def start_job(stream_df):
        queries.append(job.start(stream_df, lake))
        return queries[-1]

    def make_watermark_rows(time: str) -> list[dict]:
        return [ticker_row(time, 1, "AUSDT"), candle_row(time, 1, "B-USD")]

    late_row = candle_row("04:00:00.000001", 101)
    first_batch = [ticker_row("03:59", 100), *make_watermark_rows("05:00")]
    batches = [
        first_batch,
        make_watermark_rows("05:00"),
        [late_row],
        make_watermark_rows("09:00"),
        [],
    ]
    run_batches(lake, PRICES, batches, start_job)

    assert values(job.result(lake), "spread_pct") == [1.0]
    state_sizes = [
        query.lastProgress["stateOperators"][0]["numRowsTotal"] for query in queries
    ]
    assert state_sizes[-1] == 3 < state_sizes[0]


@pytest.mark.parametrize("side", ["a", "b"])
def test_duplicate_prices_of_skewed_coin_are_joined_by_multiple_tasks(
    spark, lake_of, side
):
    job, lake = JOBS["stream_pair_join"], lake_of()
    hot_rows = {
        "a": ticker_row("05:00", 100, "HOTUSDT"),
        "b": candle_row("05:00", 101, "HOT-USD"),
    }
    rows = [*hot_rows.values(), *[hot_rows[side]] * 199, ticker_row("05:00", 100)]
    skewed_coins = pair_join.find_skewed_coins(make_dataframe(spark, PRICES, rows))
    job.feed(lake, rows, busy_coins=skewed_coins)

    rows_per_file = values(
        job.result(lake).groupBy("_metadata.file_name").count(), "count"
    )
    assert (
        skewed_coins == {"HOT": side}
        and sum(rows_per_file) == 200
        and max(rows_per_file) < 80
    )


def test_detection_does_not_pair_two_prices_from_earlier_batches(lake_of):
    job, lake = JOBS["stream_detect"], lake_of()
    job.feed(
        lake,
        [ticker_row("05:00", 100), candle_row("05:00", 101)],
        rule=SpreadRule(threshold_pct=5),
    )
    delete_last_commit(lake)
    job.feed(lake, [], rule=SpreadRule(threshold_pct=5))
    job.feed(lake, [ticker_row("05:00:30", 99)])
    assert values(job.result(lake), "price_a", "price_b") == [(99, 101)]
    assert lake.table(layers.PAIRABLE_PRICES).read().count() == 3


def test_late_tick_within_watermark_updates_its_bar(lake_of):
    job, lake = JOBS["stream_ticker_bars"], lake_of()
    first_tick = ticker_row("04:00:30", 5)
    job.feed(lake, [first_tick, ticker_row("05:00", 1)], [ticker_row("05:00", 1)])
    job.feed(lake, [first_tick, ticker_row("04:00:00.000001", 7)])
    assert values(
        job.result(lake), "minute_start", "open_price", "close_price", "ticks"
    ) == [
        (at("04:00"), 7, 5, 2),
        (at("05:00"), 1, 1, 1),
    ]


def test_feed_silence_is_reported_while_open_and_closed_on_resume(lake_of):
    job = JOBS["stream_feed_silences"]
    lake = lake_of()

    def get_binance_silences() -> list:
        return values(
            job.result(lake).filter("exchange = 'binance'"), "last_seen", "resumed_at"
        )

    job.feed(lake, [ticker_row("05:00", 1), candle_row("05:15", 1)])
    assert get_binance_silences() == []
    job.feed(lake, [candle_row(at("05:15") + MICROSECOND, 1), ticker_row("03:00", 1)])
    assert get_binance_silences() == [(at("05:00"), None)]
    job.feed(lake, [ticker_row("05:20", 1)])
    assert get_binance_silences() == [(at("05:00"), at("05:20"))]


def test_alerts_break_timestamp_ties_by_lowest_id(lake_of):
    job = JOBS["stream_spread_alerts"]
    lake = lake_of()
    rows = [
        opportunity_row(n, at("03:00") + timedelta(minutes=n // 3)) for n in range(200)
    ]
    job.feed(lake, *random_batches(rows, job.order, 2))
    assert values(job.result(lake), "id", "suppressed_before") == [
        (0, 0),
        (90, 89),
        (180, 89),
    ]


def test_skewed_coin_alerts_are_unaffected_by_small_blocks_and_restart(
    lake_of, monkeypatch
):
    monkeypatch.setattr("spreadwatch.operators.blocks._SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr("spreadwatch.operators.blocks._MAX_BLOCK_ROWS", 50)
    job = JOBS["stream_spread_alerts"]
    lake = lake_of()
    rows = [
        opportunity_row(n, at("03:00") + timedelta(seconds=7 * n)) for n in range(900)
    ]
    late_row = opportunity_row(900, at("01:00"))
    with stop_at_write("spread_alerts", after=True):
        job.feed(lake, rows[:600])
    job.feed(lake, [late_row, *rows[600:]])
    emitted_alerts = values(job.result(lake), "id", "suppressed_before")
    assert emitted_alerts == [(0, 0), (258, 257), (516, 257), (774, 258)]
