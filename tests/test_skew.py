"""Test that skewed data (a hot symbol or a heavily duplicated row) is spread across tasks."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    lit,
    spark_partition_id,
    when,
)

from spreadwatch.functions.times import from_epoch
from spreadwatch.operators import blocks
from spreadwatch.plans import cross_exchange, pairs, price_series
from tests.support.compare import assert_same_rows
from tests.support.rows import at, candle_row, ticker_row

# The test tables are tiny, so configure Spark to treat them as large.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    for name, value in LARGE_DATA_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_DATA_CONF:
        spark.conf.unset(name)


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize(
    "plan",
    [
        pairs.match_prices,
        cross_exchange.asof_spreads,
        price_series.rolling_volatility,
        price_series.smoothed,
        price_series.spikes,
    ],
)
def test_single_coin_burst_is_distributed_across_tasks(lake_of, plan, monkeypatch):
    times = [at("05:00") + timedelta(seconds=1.5 * n) for n in range(2400)]
    rows = [ticker_row(time, 100 if n % 7 else 200) for n, time in enumerate(times)]
    prices_df = lake_of(
        prices=rows + [candle_row(time, 101) for time in times[::40]]
    ).prices.read()
    single_block_rows = plan(prices_df).collect()

    monkeypatch.setattr(blocks, "_SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(blocks, "_MAX_BLOCK_ROWS", 50)
    multi_block_df = plan(prices_df)
    assert largest_task_share(multi_block_df) < 0.35
    assert_same_rows(multi_block_df, single_block_rows)


def test_burst_does_not_over_partition_long_steady_series(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(blocks, "_MAX_BLOCK_ROWS", 5000)
    steady_df, burst_df = (
        spark.range(100_000).select(
            lit(name).alias("key"),
            from_epoch(col("id") * step, "MICROSECOND").alias("time"),
        )
        for name, step in (("steady", 1_000_000), ("burst", 300))
    )
    df = steady_df.union(burst_df)
    blocked_df = blocks.assign_blocks(
        df, ["key"], "time", blocks.fit_blocks(df, ["key"], "time")
    )
    sizes_df = blocked_df.groupBy("key", blocks.BLOCK_COLUMN).count()
    for _, num_blocks, max_rows in (
        sizes_df.groupBy("key").agg(count("*"), F.max("count")).collect()
    ):
        assert num_blocks < 60 and max_rows <= 10_000


@pytest.fixture
def copies(lake_of) -> DataFrame:
    """Return one candle and 160,000 duplicates of one ticker across several input partitions."""
    prices_df = lake_of(
        prices=[candle_row("05:30", 101), *[ticker_row("05:30", 100)] * 8]
    ).prices.read()
    repeats = when(col("exchange") == "binance", 20_000).otherwise(1)
    return prices_df.repartition(8).withColumn(
        "copy", explode(array_repeat(lit(0), repeats))
    )


def test_join_bucket_skewed_by_duplicates_is_split(copies):
    assert largest_task_share(pairs.match_prices(copies)) < 0.5


def test_skewed_date_partition_is_written_by_multiple_tasks(lake_of, copies):
    table = lake_of().prices
    assert table.append(copies) == 160_001
    assert len(table.read_written().inputFiles()) > 3


def test_pair_summary_multiplies_duplicate_counts_from_both_sides(copies):
    candle_cols = {"exchange": lit("coinbase"), "symbol": lit("BTC-USD")}
    higher_priced_df = copies.withColumns(
        {**candle_cols, "close_price": col("close_price") * 2}
    )
    (summary,) = pairs.late_pair_summary(copies.unionByName(higher_priced_df)).collect()
    assert summary.qualifying_pairs == 160_000 * 160_002
