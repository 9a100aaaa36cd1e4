"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from spreadwatch.queries import catalog

QUERIES = catalog()

# Queries that build a single lazy plan from the stored tables to the result.
REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__.rpartition(".")[2] in ("monitor", "spreads", "series", "health")
]


@pytest.fixture
def plan_of(spark, folders, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, folders["awkward"]).explain("formatted")
        return capsys.readouterr().out

    # Disable automatic broadcast joins, so any remaining broadcast is forced on unknown-size data.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", REPORTS)
def test_no_cross_join_forced_broadcast_or_row_wise_python_udf(plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|BatchEvalPython", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("recent_prices", "GreaterThanOrEqual(event_ts"),
        ("symbol_history", "StringStartsWith(symbol,BTC)"),
        ("hourly_ingestion", "GreaterThanOrEqual(ingested_at"),
        ("spread_trend", "GreaterThanOrEqual(detected_at"),
        ("price_pairs", "EqualTo(exchange,binance)"),
        ("market_beta", "EqualTo(symbol,BTC-USD)"),
        ("quoted_liquidity", "EqualTo(source,binance)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert any(
        pushed in line for line in re.findall("PushedFilters: .*", plan_of(name))
    )


@pytest.mark.parametrize("name", ["kpis", "hourly_ingestion", "price_lineage"])
def test_unused_payload_column_is_pruned(plan_of, name):
    assert not re.search("ReadSchema: .*payload", plan_of(name))


@pytest.mark.parametrize("name", ["quoted_liquidity", "candle_revisions"])
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


@pytest.mark.parametrize("name", ["latest_prices", "hourly_candles", "top_movers"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize("name", ["recent_opportunities", "top_opportunities"])
def test_top_n_queries_avoid_shuffle(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
