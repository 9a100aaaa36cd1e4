"""Tests for column expressions, checked against exact fractions and handwritten cases."""

import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, parse_json

from spreadwatch.functions import display, documents, spreads, symbols, times
from spreadwatch.schemas import PRICE_TYPE
from tests.support.rows import at


def evaluate(spark, schema: str, rows: list, *columns) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    results = spark.createDataFrame(rows, schema).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in results]


def random_price(rng: Random) -> Decimal:
    return Decimal(f"{rng.randrange(1, 10 ** rng.randrange(1, 29))}e-12")


def test_time_functions_ignore_session_timezone(spark):
    # This timestamp falls in a daylight saving gap in the session time zone.
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 7, 120)
    columns = (
        times.floor_time("t", times.HOUR),
        times.format_iso("t"),
        times.format_compact_timestamp("t"),
        times.calendar_parts("t")["hour"],
        times.from_instant(times.to_instant("t")),
        times.parse_iso(times.format_iso("t")),
    )
    assert evaluate(spark, "t timestamp_ntz", [dst_gap_ts], *columns) == [
        (
            datetime(2024, 3, 10, 2),
            "2024-03-10T02:30:07.000120+00:00",
            "20240310_023007",
            "02",
            dst_gap_ts,
            dst_gap_ts,
        )
    ]


def test_seconds_are_floored_before_and_after_epoch(spark):
    timestamps = [
        at("1969-12-31 23:59:59.5"),
        at("1970-01-01 00:00:00.5"),
        datetime.max,
    ]
    actual = evaluate(spark, "t timestamp_ntz", timestamps, times.epoch_seconds("t"))
    assert actual == [-1, 0, 253402300799]


def test_format_iso_emits_six_fractional_digits_or_none(spark):
    actual = evaluate(
        spark, "t timestamp_ntz", [at("05:00"), at("05:00:00.1")], times.format_iso("t")
    )
    assert actual == ["2024-01-02T05:00:00+00:00", "2024-01-02T05:00:00.100000+00:00"]


def test_parsing_requires_exactly_one_json_value(spark):
    # The malformed inputs are synthetic.
    valid = ['{"a":1}', '{"a":1,"a":2}', " [1, 2]\n", "null", '"x"', "1.5"]
    malformed = [
        None,
        "",
        " ",
        '{"a":1} x',
        "{}{}",
        "1,2",
        "{}]",
        "{'a':1}",
        "[1,]",
        "NaN",
    ]
    df = spark.createDataFrame([(text,) for text in valid + malformed], "text string")
    parsed_df = documents.with_parsed_json(df, "text").filter(
        col("document").isNotNull()
    )
    assert [row.text for row in parsed_df.collect()] == valid


def test_numeric_fields_preserve_precision_and_round_half_up(spark):
    cases = {
        "9876543210987654.123456789012": "9876543210987654.123456789012",
        "31727.6900000000375": "31727.690000000038",
        '"-0.1234567890125"': "-0.123456789013",
        "1e-05": "0.00001",
        '"3.165424e+04"': "31654.24",
        "9999999999999999.9999999999995": None,
        '"1e-999999999"': "0",
        '"١٢"': None,
        '"1,204.50"': None,
        '""': None,
        "true": None,
        "null": None,
    }
    number_col = documents.parse_numeric_field(parse_json("text"), "n")
    actual = evaluate(
        spark, "text string", [f'{{"n":{text}}}' for text in cases], number_col
    )
    assert actual == [text and Decimal(text) for text in cases.values()]


def test_extracts_base_asset_from_symbol(spark):
    cases = {
        ("binance", "BTCUSDT"): ("BTC", "BTC"),
        ("binance", "USDTUSDT"): ("USDT", "USDT"),
        ("binance", "USDT"): ("", ""),
        ("binance", "ETHBTC"): ("ETHBTC", None),
        ("binance", "BTCUSDT\n"): ("BTCUSDT\n", None),
        ("coinbase", "BTC-USD"): ("BTC", "BTC"),
        ("coinbase", "BTC-EUR"): ("BTC", None),
        ("coinbase", "A-B-USD"): ("A", "A-B"),
        ("coinbase", "BTCUSD"): ("BTCUSD", None),
        ("Binance", "BTCUSDT"): (None, None),
    }
    schema = "exchange string, symbol string"
    actual = evaluate(
        spark, schema, list(cases), symbols.coin(), symbols.dollar_base_asset()
    )
    assert actual == list(cases.values())


def test_spreads_match_exact_fractions(spark):
    rng = Random(1)
    pairs = [(random_price(rng), random_price(rng)) for _ in range(300)]
    for ratio in ("1.0005", "1.000000005", "100.999999995"):
        for base in ("1000", "9876543210000"):
            boundary = Decimal(base) * Decimal(ratio)
            pairs += [
                (Decimal(base), boundary + step * Decimal("1e-12"))
                for step in (-1, 0, 1)
            ]

    def compute_expected(a: Decimal, b: Decimal) -> tuple:
        spread = 100 * abs(Fraction(a) - Fraction(b)) / Fraction(min(a, b))
        rounded = Decimal(math.floor(spread * 10**6 + Fraction(1, 2))).scaleb(-6)
        return rounded if rounded < 10000 else None, spread >= Fraction("0.05")

    a, b = col("a"), col("b")
    columns = spreads.stored_spread_pct(a, b), spreads.spread_meets_threshold(
        a, b, 0.05
    )
    actual = evaluate(spark, f"a {PRICE_TYPE}, b {PRICE_TYPE}", pairs, *columns)
    assert actual == [compute_expected(*pair) for pair in pairs]


def test_ratio_sort_key_matches_exact_fraction_order(spark):
    rng = Random(2)
    max_price = Decimal("9999999999999999.999999999999")
    step = Decimal("1e-12")
    ratios = [(random_price(rng), random_price(rng)) for _ in range(60)]
    ratios += [
        (Decimal(1), Decimal(10)),
        (Decimal("0.3"), Decimal(3)),
        (Decimal(0), step),
    ]
    ratios += [
        (max_price - step, max_price),
        (max_price - 2 * step, max_price - step),
        (max_price, step),
    ]
    sort_key = spreads.ratio_sort_key(col("a"), col("b"))
    keys = evaluate(spark, f"a {PRICE_TYPE}, b {PRICE_TYPE}", ratios, sort_key)
    exact = [Fraction(a) / Fraction(b) for a, b in ratios]
    assert [[x < y for y in keys] for x in keys] == [
        [x < y for y in exact] for x in exact
    ]


def test_product_spread_threshold_check_is_exact(spark):
    cases = {
        ("2001", "0.0625", "32000"): True,
        ("2000.999999999999", "0.0625", "32000"): False,
        ("2000", "0.0625", "32016"): True,
        ("2000", "0.0625", "32015.999999999999"): False,
        ("1", "1e15", "1e15"): True,
        ("1e15", "1e7", "1e8"): False,
        ("2001e12", "2e7", "1e8"): True,
        ("2000999999999999.999999999999", "2e7", "1e8"): False,
        ("2e15", "20010000", "1e8"): True,
        ("2e15", "20009999.999999999999", "1e8"): False,
    }
    rows = [tuple(map(Decimal, case)) for case in cases]
    meets_threshold = spreads.product_spread_meets_threshold(
        col("a"), col("b"), col("c"), "0.05"
    )
    actual = evaluate(
        spark, f"a {PRICE_TYPE}, b {PRICE_TYPE}, c {PRICE_TYPE}", rows, meets_threshold
    )
    assert actual == list(cases.values())


@pytest.mark.parametrize("threshold", [-1, "nan", "soon", 0.1 + 0.2])
def test_rejects_invalid_or_inexact_threshold(threshold):
    with pytest.raises(ValueError):
        spreads.exact_percent(threshold)


def test_display_text_rounds_half_to_even(spark):
    amounts = [Decimal(text) for text in ("31850.12", "0.00005", "0.00015", "-1234.5")]
    columns = display.format_dollars(col("a")), display.format_percent(col("a"), 4)
    assert evaluate(spark, f"a {PRICE_TYPE}", amounts, *columns) == [
        ("$31,850.1200", "31850.1200%"),
        ("$0.0000", "0.0000%"),
        ("$0.0002", "0.0002%"),
        ("$-1,234.5000", "-1234.5000%"),
    ]


def test_parse_number_handles_exponents_of_any_length(spark):
    cases = {
        "1e-00005": Decimal("0.00001"),
        "1E+000000000000015": 10**15,
        "7e-99999999999999999999": 0,
        "0e99999999999999999999": 0,
        "1e99999999999999999999": None,
        f"0.{'0' * 10_000}25e10001": Decimal("2.5"),
    }
    actual = evaluate(
        spark, "text string", list(cases), documents.parse_number(col("text"))
    )
    assert actual == list(cases.values())


def test_json_parsing_preserves_number_literals_and_types_and_rejects_malformed_input(
    spark,
):
    valid = [
        '{"a":1e5,"b":"1e5","c\\"1e5":[-2.50E-3,7,true]}',
        "1e999",
        f"[{'1e1,' * 50_000}1]",
    ]
    malformed = [
        '{},"end of document"',
        "{1e5:1}",
        "[01e5]",
        "[1.e5]",
        "[1e5.5]",
        "[--1e5]",
        "1e",
    ]
    df = spark.createDataFrame([(text,) for text in valid + malformed], "text string")
    parsed_df = documents.with_parsed_json(df, "text")
    document = col("document")
    serialized = dict(
        parsed_df.select("text", documents.to_json_lossless(document)).collect()
    )
    assert serialized == {**dict(zip(valid, valid)), **dict.fromkeys(malformed)}

    string_cols = (documents.field_string(document, name) for name in "ab")
    type_cols = (
        documents.json_type(documents.get_json_member(document, name)) for name in "ab"
    )
    fields = (
        parsed_df.filter(col("text") == valid[0])
        .select(*string_cols, *type_cols)
        .first()
    )
    assert fields == (None, "1e5", "number", "string")
