"""Spread arithmetic on ``decimal(28,12)`` prices.

A spread is the difference between two positive prices as a percentage of the lower one. Decimal
division is inexact, so threshold checks, ranking and rounding use cross-multiplication or integer
division. Doubles are used only for values that are reported unrounded.
"""

from __future__ import annotations

from decimal import Context, Decimal
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    zip_with,
)

from spreadwatch.schemas import PERCENT_TYPE, PRICE_TYPE

Percent = Decimal | float | str

# Minimum spread that counts as an opportunity (five basis points).
DEFAULT_THRESHOLD_PCT = Decimal("0.05")

_PRICE_SCALE = 10**12

# A price multiplied by a factor with this many digits still fits Spark's 38-digit precision.
_MAX_FACTOR_DIGITS = 9


def exact_percent(value: Percent) -> Decimal:
    """Validate and convert ``value`` to a decimal that can multiply prices without rounding."""
    percent = Context(traps=[]).create_decimal(str(value))
    digits = format(percent, "f").lstrip("0").replace(".", "")
    if not percent.is_finite() or percent < 0 or len(digits) > _MAX_FACTOR_DIGITS:
        raise ValueError(
            f"a threshold must be 0 or more, with at most {_MAX_FACTOR_DIGITS} digits: {value}"
        )
    return Decimal(format(percent, "f"))


def _decimal_literal(value: int) -> Column:
    return lit(Decimal(value))


def abs_price_diff(a: Column, b: Column) -> Column:
    """Return the absolute difference between two prices of the same sign."""
    return F.abs(a - b).try_cast(PRICE_TYPE)


def spread_meets_threshold(a: Column, b: Column, threshold_pct: Percent) -> Column:
    """Check whether the exact spread is at least the threshold."""
    return abs_price_diff(a, b) * _decimal_literal(100) >= least(a, b) * lit(
        exact_percent(threshold_pct)
    )


def exceeds_deviation_limit(
    price: Column, baseline: Column, limit_pct: Percent
) -> Column:
    """Check whether the exact deviation from ``baseline`` exceeds ``limit_pct`` percent."""
    return abs_price_diff(price, baseline) * _decimal_literal(100) > baseline * lit(
        exact_percent(limit_pct)
    )


def stored_spread_pct(a: Column, b: Column) -> Column:
    """Return the spread rounded once, half-up, to six decimal places; null if that is >= 10000."""
    diff = abs_price_diff(a, b)
    min_price = least(a, b)
    half_millionths = call_function(
        "div", diff * _decimal_literal(200_000_000), min_price
    )
    millionths = shiftright(half_millionths + 1, 1)
    return when(
        diff < min_price * _decimal_literal(100), millionths * Decimal("0.000001")
    ).try_cast(PERCENT_TYPE)


def percent_of(value: Column, base: Column) -> Column:
    """Return ``value`` as a percentage of ``base`` (double); null unless ``base`` is positive."""
    return when(base > 0, 100 * value.cast("double") / base.cast("double"))


def signed_spread_pct(a: Column, b: Column) -> Column:
    """Return the unrounded spread, negative if ``a < b``; null unless both prices are positive."""
    return percent_of(a - b, least(a, b))


def spread_pct(a: Column, b: Column) -> Column:
    """Return the unrounded spread; null unless both prices are positive."""
    return F.abs(signed_spread_pct(a, b))


def log_ratio(a: Column, b: Column) -> Column:
    """Return ``ln(a / b)`` for two positive prices."""
    return log(try_divide(a.cast("double"), b.cast("double")))


def clip(value: Column, limit: float) -> Column:
    """Clip a non-null ``value`` to ``[-limit, limit]``."""
    return greatest(lit(-limit), least(lit(limit), value))


def _to_unscaled_price(price: Column) -> Column:
    """Return the unscaled integer value of a decimal price."""
    return (price * _decimal_literal(_PRICE_SCALE)).cast("decimal(28,0)")


def ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an array sort key that preserves the exact ordering of price ratios.

    The key holds the integer part and first 60 decimal places, computed by long division. Distinct
    ratios of 28-digit numbers differ within 56 decimal places, and equal ratios get equal keys.
    """
    integer_type = "decimal(38,0)"
    divisor = _to_unscaled_price(denominator)

    def long_division_step(acc: Column, _: Column) -> Column:
        remainder = acc["rest"] % divisor
        quotient = ((acc["rest"] - remainder) / divisor).cast(integer_type)
        return struct(
            (remainder * _decimal_literal(10**10)).cast(integer_type).alias("rest"),
            array_append(acc["digits"], quotient).alias("digits"),
        )

    initial = struct(
        _to_unscaled_price(numerator).cast(integer_type).alias("rest"),
        array().cast(f"array<{integer_type}>").alias("digits"),
    )
    return aggregate(sequence(lit(0), lit(6)), initial, long_division_step)["digits"]


def exact_spread_pct(a: Column, b: Column) -> Column:
    """Return the uncapped spread of two positive prices, rounded half-even to four places."""
    diff = _to_unscaled_price(abs_price_diff(a, b))
    min_price = _to_unscaled_price(least(a, b))
    quotient = ((diff - diff % min_price) / min_price).cast("decimal(28,0)")
    scaled_remainder = diff % min_price * _decimal_literal(1_000_000)
    millionths = call_function("div", scaled_remainder, min_price)
    twice_remainder = scaled_remainder % min_price * _decimal_literal(2)
    rounds_up = (twice_remainder > min_price) | (
        (twice_remainder == min_price) & (millionths % 2 == 1)
    )
    fraction = (millionths + rounds_up.cast("int")).cast("decimal(7,0)") * Decimal(
        "0.0001"
    )
    return when((a > 0) & (b > 0), quotient * _decimal_literal(100) + fraction)


def _split_into_limbs(price: Column) -> list[Column]:
    """Split a positive price into 12-digit limbs, least significant first."""
    base = _decimal_literal(_PRICE_SCALE)
    unscaled = _to_unscaled_price(price)
    int_part = call_function("div", unscaled, base)
    limbs = (
        unscaled % base,
        int_part % _PRICE_SCALE,
        call_function("div", int_part, lit(_PRICE_SCALE)),
    )
    return [limb.cast("decimal(12,0)") for limb in limbs]


def product_spread_meets_threshold(
    price: Column, factor_a: Column, factor_b: Column, threshold_pct: Percent
) -> Column:
    """Check if the exact spread between ``price`` and ``factor_a * factor_b`` meets the threshold.

    The product can have up to 56 digits, so it is computed by long multiplication on limbs.
    """
    ratio = 1 + exact_percent(threshold_pct) / 100
    numerator, denominator = (_decimal_literal(n) for n in ratio.as_integer_ratio())
    base = _decimal_literal(_PRICE_SCALE)
    zero = _decimal_literal(0)
    carry_type = "decimal(38,0)"
    limb_pairs = list(
        product(
            enumerate(_split_into_limbs(factor_a)),
            enumerate(_split_into_limbs(factor_b)),
        )
    )
    limb_sums = (
        sum(x * y for (i, x), (j, y) in limb_pairs if i + j == pos) for pos in range(5)
    )
    implied = array(*(limb.cast("decimal(25,0)") for limb in limb_sums))
    direct = array(zero, *_split_into_limbs(price), zero)

    def propagate_carry(carry: Column, limb: Column) -> Column:
        return ((carry + limb - pmod(carry + limb, base)) / base).cast(carry_type)

    def meets_threshold(higher: Column, lower: Column) -> Column:
        diffs = zip_with(
            higher, lower, lambda high, low: high * denominator - low * numerator
        )
        return aggregate(diffs, zero.cast(carry_type), propagate_carry) >= 0

    return meets_threshold(direct, implied) | meets_threshold(implied, direct)
