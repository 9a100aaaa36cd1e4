"""Time arithmetic on UTC ``TIMESTAMP_NTZ`` values.

Spark's ``date_trunc``, ``date_format`` and ``timestamp_diff`` convert NTZ values through the
session time zone, which shifts values that fall in a daylight-saving gap. These expressions use
epoch offsets instead, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    lit,
    regexp_extract,
    rpad,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_micros,
    when,
)

from spreadwatch.schemas import TIMESTAMP_TYPE

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_TIME = (
    r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def as_utc(value: datetime) -> datetime:
    """Convert ``value`` to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal (``lit`` would create a ``TIMESTAMP_LTZ``)."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(value).isoformat()}'")


def _epoch() -> Column:
    return timestamp_ntz_literal(datetime(1970, 1, 1))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact signed seconds from ``start`` to ``end`` as a decimal."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def epoch_seconds(ts: Column | str) -> Column:
    """Return seconds since the epoch, rounded down."""
    return floor(seconds_between(_epoch(), ts)).cast("bigint")


def epoch_micros(ts: Column | str) -> Column:
    """Return microseconds since the epoch."""
    return unix_micros(to_instant(ts))


def from_epoch(offset: Column | str, unit: str = "SECOND") -> Column:
    """Convert an epoch offset in the given ``unit`` to a timestamp."""
    return timestamp_add(unit, offset, _epoch())


def slot(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket containing ``ts``."""
    return floor(epoch_seconds(ts) / bucket_seconds)


def slot_start(bucket_index: Column | str, bucket_seconds: int) -> Column:
    """Return the start timestamp for a bucket index produced by ``slot``."""
    return from_epoch(_to_column(bucket_index) * bucket_seconds)


def floor_time(ts: Column | str, bucket_seconds: int) -> Column:
    """Truncate ``ts`` to the start of its time bucket."""
    return slot_start(slot(ts, bucket_seconds), bucket_seconds)


def to_utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return _to_column(ts).cast("date")


def to_instant(ts: Column | str) -> Column:
    """Convert ``ts`` to ``TIMESTAMP_LTZ``, the only timestamp type that watermarks support."""
    return timestamp_seconds(seconds_between(_epoch(), ts))


def from_instant(instant: Column | str) -> Column:
    """Convert ``instant`` to a UTC ``TIMESTAMP_NTZ``; the inverse of ``to_instant``."""
    return from_epoch(unix_micros(instant), "MICROSECOND")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Extract the year, month, day and hour as zero-padded strings."""
    text = _to_column(ts).cast("string")
    return {
        "year": text.substr(1, 4),
        "month": text.substr(6, 2),
        "day": text.substr(9, 2),
        "hour": text.substr(12, 2),
    }


def format_compact_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyyMMdd_HHmmss``, e.g. ``20240101_090507``."""
    return translate(_to_column(ts).cast("string").substr(1, 19), " -:", "_")


def format_iso(ts: Column | str) -> Column:
    """Text like ``2024-01-01T09:05:07.000120+00:00``; a zero fraction is left out."""
    text = translate(_to_column(ts).cast("string"), " ", "T")
    padded = when(text.contains("."), rpad(text, 26, "0")).otherwise(text)
    return concat(padded, lit("+00:00"))


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, discarding any offset without applying it; null if invalid."""
    return regexp_extract(text, _ISO_TIME, 1).try_cast(TIMESTAMP_TYPE)
