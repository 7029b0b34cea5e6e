"""Time bounds of the reports.

Report windows are stated relative to a moment ``as_of``.  Bounds are
computed on the driver as literals so that Catalyst folds them and pushes the
comparisons into the Parquet scan (row-group skipping, partition pruning).
"""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc


def to_instant(as_of: dt.datetime | str | None) -> dt.datetime:
    """An aware UTC datetime; naive input is taken as UTC, None is now."""
    if as_of is None:
        return dt.datetime.now(UTC)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=UTC)
    return as_of.astimezone(UTC)


def day_start(as_of: dt.datetime | str | None) -> dt.datetime:
    """UTC midnight of as_of's date."""
    t = to_instant(as_of)
    return t.replace(hour=0, minute=0, second=0, microsecond=0)


def recent_since(as_of: dt.datetime | str | None) -> dt.datetime:
    """Start of "recent" traffic: UTC midnight of the day before as_of's date."""
    return day_start(as_of) - dt.timedelta(days=1)


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def interval_seconds(interval: str) -> int:
    """Seconds in a window length such as ``"5 minutes"`` or ``"60 seconds"``."""
    value, unit = interval.split()
    return int(value) * _UNIT_SECONDS[unit.lower().rstrip("s")]
