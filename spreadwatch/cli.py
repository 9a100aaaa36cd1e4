"""Entry points for scheduled runs. A job prints its report as one line of JSON."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame

from spreadwatch import schemas
from spreadwatch.exchanges import EXCHANGES, TICKER_EXCHANGE
from spreadwatch.functions.spreads import DEFAULT_THRESHOLD_PCT, exact_percent
from spreadwatch.functions.times import as_utc, utc_now
from spreadwatch.jobs import (
    detect,
    flatten,
    ingest,
    load,
    maintenance,
    publish,
    rebuild,
    schedule,
)
from spreadwatch.jobs.runs import run_with_logging
from spreadwatch.plans.pairs import (
    DEFAULT_LOOKBACK,
    DEFAULT_TOLERANCE_SECONDS,
    SpreadRule,
)
from spreadwatch.queries import catalog
from spreadwatch.session import build_session
from spreadwatch.sources.lake import Lake
from spreadwatch.sources.landing import DEFAULT_FILE_PATTERN
from spreadwatch.streaming import (
    aggregates,
    alerts,
    layers,
    pair_join,
    raw_layer,
    silences,
)
from spreadwatch.streaming.replay import StreamReport, run_ordered_stream

_TABLES = {
    spec.name: spec
    for module in (schemas, layers, aggregates, silences)
    for spec in vars(module).values()
    if isinstance(spec, schemas.TableSpec)
}

# Stream name -> (start function, source table, column that orders the backlog).
_STREAMS = {
    "raw-changes": (raw_layer.start_raw_changes, schemas.RAW_TICKS, "id"),
    "flatten": (layers.start_flatten, schemas.RAW_TICKS, "id"),
    "flatten-detect": (layers.start_flatten_detect, schemas.RAW_TICKS, "id"),
    "ingestion-counts": (aggregates.start_ingestion_counts, schemas.RAW_TICKS, "id"),
    "dedup": (layers.start_dedup, schemas.PRICES, "inserted_at"),
    "detect": (layers.start_detect, schemas.PRICES, "inserted_at"),
    "pair-join": (pair_join.start_pair_join, schemas.PRICES, "event_ts"),
    "spread-board": (aggregates.start_spread_board, schemas.PRICES, "inserted_at"),
    "ticker-bars": (aggregates.start_ticker_bars, schemas.PRICES, "event_ts"),
    "feed-silences": (silences.start_feed_silences, schemas.PRICES, "fetched_at"),
    "spread-windows": (
        aggregates.start_spread_windows,
        schemas.OPPORTUNITIES,
        "detected_at",
    ),
    "alerts": (alerts.start_alerts, schemas.OPPORTUNITIES, "detected_at"),
}


def _parse_utc_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _parse_lookback(text: str) -> timedelta | None:
    return None if text == "all" else timedelta(minutes=float(text))


_OPTIONS = {
    "--responses": dict(help="Parquet capture to land (default: the lake's responses)"),
    "--source": dict(required=True, choices=EXCHANGES),
    "--landing-zone": dict(required=True, help="folder that holds raw/"),
    "--skip-landed": dict(
        action="store_true", help="for a retry: land only what is missing"
    ),
    "--announce": dict(
        action="store_true", help="add a notification for each landed file"
    ),
    "--folder": dict(required=True, help="folder to write to"),
    "--symbols": dict(
        nargs="*", help="only these ticker symbols (if none: five coins)"
    ),
    "--products": dict(
        nargs="*", help="only these candle products (if none: five coins)"
    ),
    "--pattern": dict(default=DEFAULT_FILE_PATTERN, help="glob for file names"),
    "--since": dict(
        type=_parse_utc_timestamp, help="take the raw rows loaded from this time on"
    ),
    "--strict": dict(
        action="store_true", help="fail on an aborted poll or a rejected row"
    ),
    "--threshold": dict(
        type=exact_percent, default=DEFAULT_THRESHOLD_PCT, help="in percent"
    ),
    "--tolerance": dict(type=int, default=DEFAULT_TOLERANCE_SECONDS, help="in seconds"),
    "--lookback": dict(
        type=_parse_lookback, default=DEFAULT_LOOKBACK, help="in minutes, or 'all'"
    ),
    "--days": dict(nargs="+", type=date.fromisoformat, help="ISO dates (default: all)"),
    "--every": dict(
        help="keep running at this interval, such as '1 minute' (default: catch up)"
    ),
    "--batch-rows": dict(
        type=int, help="rows per batch of a backlog (default: 500,000 per core)"
    ),
    "--output": dict(
        help="write all rows to this new Parquet folder instead of showing some"
    ),
    "--coin": dict(help="for a query about one coin"),
    "--model-path": dict(help="new folder for the model of a query that trains one"),
    "table": dict(choices=sorted(_TABLES)),
    "stream": dict(choices=sorted(_STREAMS)),
    "query": dict(choices=sorted(catalog()), metavar="query", help="%(choices)s"),
}

_RULE_OPTIONS = ("--threshold", "--tolerance", "--lookback")
_CAPTURE_OPTIONS = ("--responses", "--symbols", "--products")
_LANDING_OPTIONS = (
    "--source",
    "--landing-zone",
    "--announce",
    "--skip-landed",
    "--strict",
)


def _build_spread_rule(args: Namespace) -> SpreadRule:
    return SpreadRule(args.threshold, args.tolerance, args.lookback)


def _read_responses(lake: Lake, args: Namespace) -> DataFrame:
    if args.responses:
        return lake.spark.read.schema(schemas.RESPONSES.ddl).parquet(args.responses)
    return lake.table(schemas.RESPONSES).read()


def _filter_supported_kwargs(func: Callable, **kwargs: object) -> dict[str, object]:
    """Return the ``kwargs`` that ``func`` accepts, omitting None values."""
    params = signature(func).parameters
    return {
        name: value
        for name, value in kwargs.items()
        if name in params and value is not None
    }


def _ingest(lake: Lake, args: Namespace) -> ingest.IngestReport:
    """Land one exchange's captured responses in hourly partitions."""
    return ingest.ingest(
        _read_responses(lake, args),
        args.source,
        args.landing_zone,
        listed=args.symbols if args.source == TICKER_EXCHANGE else args.products,
        quarantine=lake.table(schemas.FAILED_RESPONSES),
        notifications=lake.table(schemas.FILE_EVENTS) if args.announce else None,
        skip_landed=args.skip_landed,
        strict=args.strict,
    )


def _export(lake: Lake, args: Namespace) -> ingest.ExportReport:
    """Export the envelopes for selected symbols to an unpartitioned directory."""
    return ingest.export_listed(
        _read_responses(lake, args), args.folder, args.symbols, args.products
    )


def _load(lake: Lake, args: Namespace) -> load.LoadReport:
    """Load new landed files into the raw table."""
    return load.load_files(lake, args.landing_zone, args.clock(), args.pattern)


def _flatten(lake: Lake, args: Namespace) -> flatten.FlattenReport:
    """Merge unprocessed raw rows into the price table."""
    as_of = args.clock()
    if args.since is None:
        return schedule.run_pending(lake, as_of, strict=args.strict)
    job = partial(
        flatten.flatten, lake, lake.raw.read(args.since), as_of, strict=args.strict
    )
    return run_with_logging(lake, schemas.FLATTEN_TASK, as_of, job)


def _detect(lake: Lake, args: Namespace) -> detect.DetectReport:
    """Record new spreads between the exchanges."""
    as_of = args.clock()
    job = partial(detect.detect, lake, as_of, _build_spread_rule(args))
    return run_with_logging(lake, schemas.DETECT_TASK, as_of, job)


def _flatten_detect(lake: Lake, args: Namespace) -> schedule.RunReport:
    """Merge the new raw rows and, if there were any, record new spreads."""
    return schedule.run_pending(
        lake, args.clock(), _build_spread_rule(args), strict=args.strict
    )


def _rebuild(lake: Lake, args: Namespace) -> rebuild.RebuildReport:
    """Land, load, flatten and detect over all history."""
    return rebuild.rebuild(
        lake, _read_responses(lake, args), args.landing_zone, args.clock()
    )


def _revise(lake: Lake, args: Namespace) -> maintenance.UpsertReport:
    """Update stored candles with more recently fetched versions."""
    changes = maintenance.find_candle_changes(lake, lake.raw.read(args.since))
    return maintenance.apply_candle_changes(lake, changes, args.clock())


def _compact(lake: Lake, args: Namespace) -> maintenance.CompactReport:
    """Deduplicate the price table by key and compact its files."""
    return maintenance.compact_prices(lake, args.days)


def _merge_files(lake: Lake, args: Namespace) -> maintenance.CompactReport:
    """Compact the small files that frequent runs leave in a table."""
    return maintenance.merge_files(lake, _TABLES[args.table], args.days)


def _publish(lake: Lake, args: Namespace) -> publish.PublishReport:
    """Publish the dashboard panels."""
    return publish.publish(lake, args.folder, args.clock())


def _watch(lake: Lake, args: Namespace) -> None:
    """Load landed files into the raw table as they appear."""
    raw_layer.start_folder_ingest(
        args.landing_zone, lake, args.every, pattern=args.pattern, clock=args.clock
    ).awaitTermination()


def _listen(lake: Lake, args: Namespace) -> None:
    """Load landed files into the raw table as file notifications arrive."""
    events_df = lake.table(schemas.FILE_EVENTS).stream()
    raw_layer.start_announced_ingest(
        events_df, lake, args.every, lines=args.landing_zone, clock=args.clock
    ).awaitTermination()


def _stream(lake: Lake, args: Namespace) -> StreamReport:
    """Run a streaming job that reads from a lake table."""
    start_fn, source_spec, order_col = _STREAMS[args.stream]
    job = partial(
        start_fn,
        lake=lake,
        **_filter_supported_kwargs(
            start_fn, rule=_build_spread_rule(args), clock=args.clock
        ),
    )
    source_df = lake.table(source_spec).stream()
    return run_ordered_stream(
        source_df, order_col, job, lake, args.stream, args.every, args.batch_rows
    )


def _query(lake: Lake, args: Namespace) -> None:
    """Run a named query without modifying the lake."""
    query = catalog()[args.query]
    query_kwargs = _filter_supported_kwargs(
        query, as_of=args.clock(), coin=args.coin, model_path=args.model_path
    )
    result_df = query(lake.spark, lake.root, **query_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(100, truncate=60)


_COMMANDS = {
    "ingest": (_ingest, *_LANDING_OPTIONS, *_CAPTURE_OPTIONS),
    "export": (_export, "--folder", *_CAPTURE_OPTIONS),
    "load": (_load, "--landing-zone", "--pattern"),
    "flatten": (_flatten, "--since", "--strict"),
    "detect": (_detect, *_RULE_OPTIONS),
    "flatten-detect": (_flatten_detect, "--strict", *_RULE_OPTIONS),
    "rebuild": (_rebuild, "--landing-zone", "--responses"),
    "revise": (_revise, "--since"),
    "compact": (_compact, "--days"),
    "merge-files": (_merge_files, "table", "--days"),
    "publish": (_publish, "--folder"),
    "watch": (_watch, "--landing-zone", "--pattern", "--every"),
    "listen": (_listen, "--landing-zone", "--every"),
    "stream": (_stream, "stream", "--every", "--batch-rows", *_RULE_OPTIONS),
    "query": (_query, "query", "--output", "--coin", "--model-path"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="spreadwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--lake", required=True, help="folder that holds the tables"
        )
        subparser.add_argument(
            "--as-of", type=_parse_utc_timestamp, help="ISO time to hold the clock at"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("spreadwatch").setLevel(logging.INFO)
    args.clock = (lambda: args.as_of) if args.as_of else utc_now
    report = args.run(Lake(build_session(), args.lake), args)
    if report is not None:
        print(json.dumps(asdict(report), default=str))
