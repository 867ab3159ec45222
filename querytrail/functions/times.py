"""UTC date and timestamp arithmetic based on epoch offsets, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    weekday,
    when,
)

from querytrail.clock import DAY, HOUR, MICROSECOND

_MAX_EPOCH_MS = (2**63 - 1) // 1000 - 86_400_000


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def is_impossible_ms(field: str) -> Column:
    """Check whether epoch milliseconds are outside the timestamp range, about 292,000 years either side of 1970."""
    return (col(field) < -_MAX_EPOCH_MS) | (col(field) > _MAX_EPOCH_MS)


def from_epoch_ms(field: str) -> Column:
    """Convert epoch milliseconds to a timestamp without losing precision. Out-of-range values become null."""
    return when(~is_impossible_ms(field), timestamp_millis(field))


def shift_timestamp(timestamp: Column | str, delta: timedelta) -> Column:
    """Shift ``timestamp`` by a fixed duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(delta))


def floor_to(timestamp: Column | str, width: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned bucket of size ``width``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(width))))


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        (unix_micros(floor_to(timestamp, DAY)) / to_micros(DAY)).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (pmod(unix_micros(timestamp), lit(to_micros(DAY))) / to_micros(HOUR)).cast(
        "int"
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))
