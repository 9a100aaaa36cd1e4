"""Pair the two exchanges' live prices in a watermarked stream-stream join."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, explode, lit, rand, when
from pyspark.sql.streaming import StreamingQuery

from spreadwatch.functions.spreads import spread_pct
from spreadwatch.functions.symbols import coin, is_candle, is_ticker
from spreadwatch.functions.times import to_instant
from spreadwatch.operators.joins import band_join
from spreadwatch.plans.pairs import SpreadRule, select_pair_side
from spreadwatch.schemas import PRICE_TYPE, TIMESTAMP_TYPE, TableSpec
from spreadwatch.sources.bookmarks import Bookmark
from spreadwatch.sources.lake import Lake
from spreadwatch.streaming.sinks import ALLOWED_LATENESS, append_to

LIVE_PAIRS = TableSpec(
    "live_pairs",
    {
        "base_symbol": "string",
        "event_ts_a": TIMESTAMP_TYPE,
        "event_ts_b": TIMESTAMP_TYPE,
        "price_a": PRICE_TYPE,
        "price_b": PRICE_TYPE,
        "spread_pct": "double",
    },
)

# The busier side of a busy coin is dealt to this many lanes, and the other goes to all of them.
_NUM_SALT_BUCKETS = 16


def find_skewed_coins(prices: DataFrame, min_share: float = 0.05) -> dict[str, str]:
    """The coins with over ``min_share`` of the prices, each with its busier side, a or b."""
    side = when(count_if(is_ticker()) >= count_if(is_candle()), "a").otherwise("b")
    counts = prices.groupBy(coin()).agg(count("*"), side).toDF("coin", "rows", "side")
    busy = counts.dropna().filter(col("rows") > min_share * prices.count())
    return dict(busy.select("coin", "side").collect())


def start_pair_join(
    prices: DataFrame,
    lake: Lake,
    interval: str | None = None,
    *,
    rule: SpreadRule = SpreadRule(),
    busy_coins: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append each pair that reaches the threshold to ``live_pairs`` once both halves are there.

    Lateness is measured in event time here, not against a clock, so the rule's lookback plays
    no part. State is keyed by coin and time bucket. All live rows of a coin share a bucket, so
    the keys of ``busy_coins`` are salted too. These are found in the lake's prices unless given,
    and are remembered from the first start on, because the state depends on them.
    """
    bookmark = Bookmark(lake, "pair_join")
    if not bookmark.read():
        found = (
            find_skewed_coins(lake.prices.read()) if busy_coins is None else busy_coins
        )
        bookmark.save(busy=found)
    busy = bookmark.read()["busy"]

    def side(name: str) -> DataFrame:
        is_dealt = col("base_symbol").isin([key for key in busy if busy[key] == name])
        lanes = (
            when(is_dealt, array((rand(0) * _NUM_SALT_BUCKETS).cast("int")))
            .when(
                col("base_symbol").isin(list(busy)), lit(list(range(_NUM_SALT_BUCKETS)))
            )
            .otherwise(lit([0]))
        )
        timed = select_pair_side(prices, name).withColumns(
            {f"at_{name}": to_instant(f"event_ts_{name}"), "lane": lanes}
        )
        return timed.withWatermark(f"at_{name}", ALLOWED_LATENESS).withColumn(
            "lane", explode("lane")
        )

    tickers, candles = side("a"), side("b")
    tolerance = rule.tolerance_seconds
    # The band implies this range. Stated on the watermarked columns, it lets state expire.
    reach = timedelta(seconds=tolerance + 1)
    in_reach = col("at_b").between(col("at_a") - reach, col("at_a") + reach)
    pairs = (
        band_join(
            tickers, candles, ["base_symbol", "lane"], "second_a", "second_b", tolerance
        )
        .filter(in_reach & rule.is_met())
        .withColumn("spread_pct", spread_pct(col("price_a"), col("price_b")))
    )
    return append_to(pairs, lake, LIVE_PAIRS, interval)
