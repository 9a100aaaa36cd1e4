"""Test the operators against brute-force results on series with dense bursts and long gaps."""

import math
import statistics
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from spreadwatch.operators import graph, series
from spreadwatch.operators.blocks import TimeBlocks
from spreadwatch.operators.chains import filter_reachable_rows
from spreadwatch.operators.decay import add_decayed_average
from spreadwatch.operators.joins import asof_join, band_join
from spreadwatch.operators.median import lower_median
from spreadwatch.operators.similarity import find_similar_pairs
from tests.support.compare import assert_same_rows, values

SERIES_SCHEMA = "key string, time timestamp_ntz, value double"
ENTRY_SCHEMA = "item int, piece bigint, position smallint, weight double"
EDGE_SCHEMA = "source string, target string, label string, rate double"

UNEVEN_BLOCKS = TimeBlocks(
    cuts=frozenset(Random(1).sample(range(-20_000, 4_000_000), 20_000))
)


def make_series(seed: int) -> list[list[tuple]]:
    rng = Random(seed)
    steps = [0.000001, 1, 60, 60, 600, 1800, 3600, 3600.000001, 40_000, 400_000]
    all_series = []
    for key, length in (("busy", 300), ("short", 3), ("single", 1)):
        time, rows = datetime(1969, 12, 31, 20), []
        for _ in range(length):
            time += timedelta(
                seconds=rng.choices(steps, [9, 9, 9, 9, 4, 2, 2, 1, 1, 1])[0]
            )
            rows.append(
                (key, time, rng.choice([1e-9, 1e15, *[rng.uniform(1, 2)] * 30]))
            )
        all_series.append(rows)
    return all_series


@pytest.fixture(scope="module")
def made() -> list[list[tuple]]:
    return make_series(3)


@pytest.fixture(scope="module")
def rows(spark, made):
    return spark.createDataFrame(
        [row for group in made for row in reversed(group)], SERIES_SCHEMA
    )


@pytest.mark.parametrize("tolerance", [0, 1, 7, 60])
def test_band_join_matches_nested_loop_join(spark, tolerance):
    rng = Random(tolerance)
    left, right = (
        [
            (rng.choice(["x", "x", "y", None]), rng.randrange(-150, 150))
            for _ in range(120)
        ]
        for _ in range(2)
    )
    joined_df = band_join(
        spark.createDataFrame(left, "key string, here bigint"),
        spark.createDataFrame(right, "key string, there bigint"),
        ["key"],
        "here",
        "there",
        tolerance,
    )
    expected = [
        (left_key, left_pos, right_pos)
        for left_key, left_pos in left
        for right_key, right_pos in right
        if left_key is not None
        and left_key == right_key
        and abs(left_pos - right_pos) <= tolerance
    ]
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize(
    "blocks", [TimeBlocks(1), TimeBlocks(), TimeBlocks(10**9), UNEVEN_BLOCKS]
)
def test_fill_from_nearest_spans_any_number_of_blocks(rows, made, backward, blocks):
    sparse_cols = {"carried": when(col("value") > 1.9, col("value"))}
    result_df = series.fill_from_nearest(
        rows, ["key"], "time", sparse_cols, backward=backward, blocks=blocks
    )
    expected = []
    for group in made:
        last_value = None
        for row in reversed(group) if backward else group:
            expected.append((*row, last_value))
            last_value = row[2] if row[2] > 1.9 else last_value
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("seconds", [1, 60, -60, 3600])
def test_lag_by_time_returns_value_at_exact_offset(rows, made, seconds, monkeypatch):
    monkeypatch.setattr(series, "_STEPS_PER_BLOCK", 3)
    lookup = {row[:2]: row[2] for group in made for row in group}
    result_df = series.lag_by_time(
        rows, ["key"], "time", {"then": col("value")}, seconds
    )
    expected = [
        (key, time, value, lookup.get((key, time - timedelta(seconds=seconds))))
        for (key, time), value in lookup.items()
    ]
    assert_same_rows(result_df, expected)


def test_asof_join_returns_latest_value_at_or_before_timestamp(spark, rows, made):
    probes = [row[:2] for group in make_series(4) + made for row in group] + [
        ("unknown", datetime.max)
    ]
    records = [row for group in made for row in group]
    result_df = asof_join(
        spark.createDataFrame(probes, "key string, time timestamp_ntz"),
        rows,
        ["key"],
        "time",
    )
    expected = [
        (
            key,
            time,
            max([r for r in records if r[0] == key and r[1] <= time], default=[None])[
                -1
            ],
        )
        for key, time in probes
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("blocks", [TimeBlocks(1), UNEVEN_BLOCKS, TimeBlocks(10**9)])
def test_neighbours_are_independent_of_block_boundaries(rows, made, blocks):
    result_df = series.with_neighbours(rows, ["key"], "time", "value", 5, blocks=blocks)
    expected = [
        (
            *row,
            [
                neighbour[2]
                for neighbour in group[max(0, i - 5) : i] + group[i + 1 : i + 6]
            ],
        )
        for group in made
        for i, row in enumerate(group)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("seconds", [60, 3600, 50_000])
@pytest.mark.parametrize("blocks", [TimeBlocks(), UNEVEN_BLOCKS])
def test_rolling_sums_include_bounds_and_keep_precision_after_spikes(
    rows, made, seconds, blocks
):
    sum_cols = {"count": lit(1), "total": col("value")}
    expected = []
    for group in made:
        for row in group:
            window_start = row[1] - timedelta(seconds=seconds)
            window_values = [
                value for _, time, value in group if window_start <= time <= row[1]
            ]
            expected.append((*row, len(window_values), math.fsum(window_values)))
    result_df = series.add_rolling_sums(
        rows, ["key"], "time", sum_cols, seconds, blocks=blocks
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("half_life", [5, 600])
@pytest.mark.parametrize("blocks", [TimeBlocks(), TimeBlocks(1), UNEVEN_BLOCKS])
def test_decayed_average_matches_recurrence(rows, made, half_life, blocks):
    expected = []
    for group in made:
        expected.append((*group[0], average := group[0][2]))
        for prev_row, row in pairwise(group):
            exponent = -math.log(2) * (row[1] - prev_row[1]).total_seconds() / half_life
            average = math.exp(exponent) * average - math.expm1(exponent) * row[2]
            expected.append((*row, average))
    result_df = add_decayed_average(
        rows, ["key"], "time", "value", half_life, blocks=blocks
    )
    assert_same_rows(result_df, expected)


def test_lower_median_is_exact(spark):
    rng = Random(5)
    groups = {
        size: [Decimal(rng.randrange(-300, 300)) / 100 for _ in range(size)]
        for size in (1, 2, 3, 10, 501)
    }
    counts = Counter(
        (group, value) for group, samples in groups.items() for value in samples
    )
    histogram_df = spark.createDataFrame(
        [(*key, count) for key, count in counts.items()],
        "size int, value decimal(10,6), n bigint",
    )
    assert_same_rows(
        lower_median(histogram_df, "size", "value", "n", Decimal("0.1")),
        [
            (group, round(statistics.median_low(samples), 6))
            for group, samples in groups.items()
        ],
    )


def make_bidirectional_edges(markets: list[tuple]) -> list[tuple]:
    sell_edges = [
        (base, quote, f"{base}-{quote}", rate) for base, quote, rate in markets
    ]
    return sell_edges + [
        (quote, base, label, 1 / rate) for base, quote, label, rate in sell_edges
    ]


def test_graph_search_finds_long_paths_and_valid_cycles(spark):
    ring = [f"R{n}" for n in range(9)]
    markets = [(a, b, 1.01) for a, b in pairwise([*ring, ring[0]])]
    markets += [("A", "USD", 2.0), ("USD", "A", 0.4), ("B", "A", 3.0), ("C", "B", 5.0)]
    markets += [("D", "B", 7.0), ("C", "D", 0.5)]
    edges = make_bidirectional_edges(markets)
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA)

    paths = {
        row.node: row for row in graph.find_shortest_paths(edges_df, "USD").collect()
    }
    assert set(paths) == {"USD", *"ABCD"}
    assert (paths["C"].hops, paths["C"].label, paths["C"].worth) == (3, "C-B", 30.0)

    rates = {edge[:3]: edge[3] for edge in edges}
    cycles = graph.find_profitable_cycles(edges_df).collect()
    assert sorted(len(cycle.labels) for cycle in cycles) == [2, 3, 9]
    for cycle in cycles:
        assert cycle.nodes[0] == cycle.nodes[-1] and len(set(cycle.nodes)) == len(
            cycle.labels
        )
        hop_rates = [
            rates[(*hop, label)]
            for hop, label in zip(pairwise(cycle.nodes), cycle.labels)
        ]
        assert cycle.rate == pytest.approx(math.prod(hop_rates))


def test_filter_reachable_rows_follows_links_and_drops_skipped_rows(spark):
    rng = Random(2)
    successors = {pos: pos + rng.randint(1, 4) for pos in range(100)}
    rows = [
        ("long", src, dst if dst in successors else None)
        for src, dst in successors.items()
    ]
    links_df = spark.createDataFrame(
        [*rows, ("single", 5, None)], "key string, at int, next int"
    )
    expected = [0]
    while successors[expected[-1]] in successors:
        expected.append(successors[expected[-1]])
    actual = values(filter_reachable_rows(links_df, ["key"], "at", "next"), "key", "at")
    assert actual == [*(("long", pos) for pos in expected), ("single", 5)]


def test_similar_pairs_returns_only_pairs_above_threshold_with_high_recall(spark):
    rng = np.random.default_rng(6)
    vectors = []
    for cosine in [0.705] * 150 + [0.695] * 30:
        base, orthogonal = np.linalg.qr(rng.standard_t(2, (60, 2)))[0].T
        vectors += [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    entries = [
        (item, i // 25, i % 25, float(weight))
        for item, vector in enumerate(vectors)
        for i, weight in enumerate(vector)
    ]
    actual = find_similar_pairs(
        spark.createDataFrame(entries, ENTRY_SCHEMA), 0.7
    ).collect()

    cosines = np.array(vectors) @ np.array(vectors).T
    expected = {
        pair for pair in combinations(range(len(vectors)), 2) if cosines[pair] >= 0.7
    }
    assert {(a, b) for a, b, _ in actual} <= expected
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected)
    assert [s for *_, s in actual] == pytest.approx(
        [cosines[a, b] for a, b, _ in actual]
    )


def test_similar_pairs_splits_skewed_bucket_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr("spreadwatch.operators.similarity._TILE_ROWS", 7)
    entries = [(item, 0, i, 1.0 + i) for item in range(40) for i in range(3)]
    result_df = find_similar_pairs(spark.createDataFrame(entries, ENTRY_SCHEMA), 0.9)
    assert values(result_df, "item_a", "item_b") == list(combinations(range(40), 2))
