"""Expressions that map exchange symbols to coins using the ``exchange`` and ``symbol`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, left, length, substring_index, when

from spreadwatch.exchanges import CANDLE_EXCHANGE, DOLLAR_SUFFIX, TICKER_EXCHANGE


def is_ticker() -> Column:
    """Check whether a price comes from the ticker exchange."""
    return col("exchange") == TICKER_EXCHANGE


def is_candle() -> Column:
    """Check whether a price comes from the candle exchange."""
    return col("exchange") == CANDLE_EXCHANGE


def strip_symbol_suffix(suffix: str) -> Column:
    """Remove one trailing ``suffix`` from the symbol; null if the suffix does not match."""
    symbol = col("symbol")
    return when(symbol.endswith(suffix), left(symbol, length(symbol) - len(suffix)))


def coin() -> Column:
    """Return the coin used as the join key in spread detection; null for unknown exchanges.

    The quote currency is ignored: ``SOL-EUR`` becomes ``SOL``, while ``ETHBTC`` is unchanged.
    """
    ticker_coin = coalesce(
        strip_symbol_suffix(DOLLAR_SUFFIX[TICKER_EXCHANGE]), "symbol"
    )
    return when(is_ticker(), ticker_coin).when(
        is_candle(), substring_index("symbol", "-", 1)
    )


def dollar_base_asset() -> Column:
    """Return the base asset of a USD-quoted market; null for all other markets."""
    return when(is_ticker(), strip_symbol_suffix(DOLLAR_SUFFIX[TICKER_EXCHANGE])).when(
        is_candle(), strip_symbol_suffix(DOLLAR_SUFFIX[CANDLE_EXCHANGE])
    )


def product_base() -> Column:
    """Return the base asset of a ``BASE-QUOTE`` product."""
    return substring_index("symbol", "-", 1)


def product_quote() -> Column:
    """Return the quote asset of a ``BASE-QUOTE`` product."""
    return substring_index("symbol", "-", -1)


def is_product() -> Column:
    """Check whether the symbol has the form ``BASE-QUOTE`` with two distinct, non-empty assets."""
    return col("symbol").rlike(r"^[^-]+-[^-]+\z") & (product_base() != product_quote())
