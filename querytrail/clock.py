"""Python datetime and period utilities. All datetimes are UTC, regardless of the system time zone."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from dateutil.relativedelta import relativedelta

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_PERIOD_PART = r"([0-9]+)\s+(second|minute|hour|day|week|month|year)s?"


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO 8601 string to a UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def midnight(moment: datetime) -> datetime:
    """Truncate ``moment`` to the start of its UTC day."""
    return utc(moment).replace(hour=0, minute=0, second=0, microsecond=0)


def parse_period(text: str) -> relativedelta:
    """Parse a period such as ``7 days``, ``24 hours`` or ``1 month 2 weeks``."""
    normalized = (text or "").strip().lower()
    if not re.fullmatch(rf"{_PERIOD_PART}(\s+{_PERIOD_PART})*", normalized):
        raise ValueError(
            f"cannot read the period {text!r}; write it like '7 days' or '24 hours'"
        )
    parts = (
        relativedelta(**{f"{unit}s": int(amount)})
        for amount, unit in re.findall(_PERIOD_PART, normalized)
    )
    return sum(parts, relativedelta())
