"""Number formatting for the dashboard. Uses half-even rounding on the exact decimal value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, format_number, lit


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``1,234``."""
    return format_number(count, 0)


def format_dollars(price: Column) -> Column:
    """Text like ``$31,850.1200``."""
    return concat(lit("$"), format_number(price, 4))


def format_decimal(value: Column, scale: int) -> Column:
    """Format a decimal with exactly ``scale`` decimal places and no thousands separators."""
    return bround(value, scale).cast("string")


def format_percent(value: Column, scale: int) -> Column:
    """Format a percentage, e.g. ``1234.500%``."""
    return concat(format_decimal(value, scale), lit("%"))
