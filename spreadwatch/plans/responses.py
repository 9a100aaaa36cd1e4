"""Transform captured API responses into envelopes, failed responses and poll summaries.

A poll is one collector run: a single ticker request, or one candle request per product. A
product that returns an HTTP error is skipped. Any other error aborts the candle poll, so
that a partially parsed batch is never written to the landing zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    lit,
    struct,
    to_variant_object,
    when,
)

from spreadwatch.exchanges import (
    CANDLE_EXCHANGE,
    CANDLE_POSITIONS,
    EXCHANGES,
    TICKER_EXCHANGE,
    default_symbols,
)
from spreadwatch.functions.documents import (
    field_string,
    get_json_member,
    with_parsed_json,
)
from spreadwatch.functions.times import HOUR, format_compact_timestamp, floor_time
from spreadwatch.schemas import FAILED_RESPONSES
from spreadwatch.sources.landing import FILE_SUFFIX, hour_folder

# A symbol allowlist for one exchange: a sequence or a single-column DataFrame.
Symbols = Sequence[str] | DataFrame

SKIPPED = "skipped"
ABORTED = "aborted"

_MIN_ERROR_STATUS = 400
_THROTTLED_STATUS = 429


def _is_from_exchange(exchange: str) -> Column:
    return col("source") == exchange


def aborted_polls() -> Column:
    """Return an aggregate expression that counts the aborted polls in decoded responses."""
    return count_distinct(when(col("effect") == ABORTED, col("poll_id")))


def decode(responses: DataFrame) -> DataFrame:
    """Parse responses from the two supported exchanges, replacing ``body`` with ``records``.

    A failed response has null ``records``, a failure ``reason`` and an ``effect`` on its poll.
    """
    status = col("status")
    records = col("records")
    reason = col("reason")
    last_index = len(CANDLE_POSITIONS) - 1
    has_short_candle = exists(
        records, lambda candle: get_json_member(candle, last_index).isNull()
    )
    failure_reason = (
        when(status.isNull(), "no_status")
        .when(status >= _MIN_ERROR_STATUS, "http_error")
        .when(records.isNull(), "bad_body")
        .when(_is_from_exchange(CANDLE_EXCHANGE) & has_short_candle, "short_candle")
    )
    effect = when(
        _is_from_exchange(CANDLE_EXCHANGE) & (reason == "http_error"), SKIPPED
    ).when(reason.isNotNull(), ABORTED)
    supported_responses = responses.filter(col("source").isin(*EXCHANGES))
    return (
        with_parsed_json(supported_responses, "body", "records", kind="array<variant>")
        .withColumn("reason", failure_reason)
        .withColumns({"effect": effect, "records": when(reason.isNull(), records)})
        .drop("body")
    )


def build_ticker_envelopes(decoded: DataFrame) -> DataFrame:
    """Build one envelope per record of each successful ticker response, with the record as is."""
    tickers = decoded.filter(_is_from_exchange(TICKER_EXCHANGE))
    return tickers.select("source", "fetched_at", explode("records").alias("payload"))


def build_candle_envelopes(decoded: DataFrame) -> DataFrame:
    """Build one envelope per candle with named payload fields, excluding aborted polls."""
    candles = decoded.filter(_is_from_exchange(CANDLE_EXCHANGE))
    aborted_poll_ids = (
        candles.filter(col("effect") == ABORTED).select("poll_id").distinct()
    )
    fields = (
        get_json_member(col("candle"), i).alias(name)
        for i, name in enumerate(CANDLE_POSITIONS)
    )
    payload = to_variant_object(struct("product_id", *fields))
    return (
        candles.join(aborted_poll_ids, "poll_id", "left_anti")
        .withColumn("candle", explode("records"))
        .select("source", "fetched_at", payload.alias("payload"))
    )


def build_envelopes(
    decoded: DataFrame, source: str, allowlist: Symbols | None = None
) -> DataFrame:
    """Build the envelopes for one exchange.

    Only tickers are filtered by ``allowlist`` here; see ``filter_listed_responses``.
    """
    if source not in EXCHANGES:
        raise ValueError(f"unknown exchange {source!r}; expected one of {EXCHANGES}")
    if source == CANDLE_EXCHANGE:
        return build_candle_envelopes(decoded)
    symbol = field_string(col("payload"), "symbol")
    return _filter_by_symbols(
        build_ticker_envelopes(decoded), symbol, source, allowlist
    )


def filter_listed_responses(
    responses: DataFrame, source: str, allowlist: Symbols | None
) -> DataFrame:
    """Return one exchange's responses, excluding candle products that are not in ``allowlist``.

    ``None`` selects all symbols, and an empty allowlist selects the defaults. An error for an
    excluded product does not abort its poll.
    """
    source_df = responses.filter(_is_from_exchange(source))
    return (
        _filter_by_symbols(source_df, col("product_id"), source, allowlist)
        if source == CANDLE_EXCHANGE
        else source_df
    )


def build_listed_envelopes(
    responses: DataFrame,
    symbols: Symbols | None = None,
    products: Symbols | None = None,
) -> DataFrame:
    """Build envelopes for the given ticker symbols and candle products, or for the defaults."""
    tickers, candles = (
        build_envelopes(
            decode(filter_listed_responses(responses, source, allowlist)),
            source,
            allowlist,
        )
        for source, allowlist in zip(EXCHANGES, (symbols or (), products or ()))
    )
    return tickers.unionByName(candles)


def _filter_by_symbols(
    df: DataFrame, symbol: Column, source: str, allowlist: Symbols | None
) -> DataFrame:
    if allowlist is None:
        return df
    if isinstance(allowlist, DataFrame):
        if not allowlist.isEmpty():
            return df.join(
                allowlist.toDF("_listed"), symbol == col("_listed"), "left_semi"
            )
        allowlist = ()
    return df.filter(symbol.isin(list(allowlist or default_symbols(source))))


def get_failed_responses(decoded: DataFrame) -> DataFrame:
    """Return the responses that produced no usable data."""
    return decoded.filter(col("reason").isNotNull()).select(*FAILED_RESPONSES.columns)


def summarize_polls(decoded: DataFrame) -> DataFrame:
    """Return each poll's success flag, record count and collector output path."""
    polls = decoded.groupBy("source", "poll_id").agg(
        (count_if(col("effect") == ABORTED) == 0).alias("succeeded"),
        F.sum(array_size("records")).alias("records"),
        count_if(col("effect") == SKIPPED).alias("skipped_responses"),
        F.max("fetched_at").alias("finished_at"),
    )
    source = col("source")
    finished_at = col("finished_at")
    succeeded = col("succeeded")
    file_name = concat(
        source, lit("_"), format_compact_timestamp(finished_at), lit(FILE_SUFFIX)
    )
    location = concat_ws("/", hour_folder(source, finished_at), file_name)
    return polls.select(
        "source",
        "poll_id",
        "succeeded",
        coalesce(when(succeeded, col("records")), lit(0)).alias("records_written"),
        "skipped_responses",
        when(succeeded, location).alias("location"),
    )


def collector_health(decoded: DataFrame) -> DataFrame:
    """Count polls, API calls, failures and received records per exchange and hour."""
    return decoded.groupBy(
        "source", floor_time("fetched_at", HOUR).alias("hour_start")
    ).agg(
        count_distinct("poll_id").alias("polls"),
        aborted_polls().alias("aborted_polls"),
        count("*").alias("calls"),
        count("reason").alias("failed_calls"),
        count_if(col("status") == _THROTTLED_STATUS).alias("throttled_calls"),
        coalesce(F.sum(array_size("records")), lit(0)).alias("records_received"),
    )
