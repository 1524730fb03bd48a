"""Bar intervals and date arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc, unix_date

from wickline.functions.values import quoted

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MONTH = 30 * DAY

# Bar intervals offered by providers. Case-sensitive: m is minutes, M is months.
INTERVALS = "1m 3m 5m 10m 15m 30m 1h 2h 4h 6h 12h 1d 3d 1w 1M".split()
_UNIT_MS = {"m": MINUTE, "h": HOUR, "d": DAY, "w": WEEK, "M": MONTH}
INTERVAL_MS = {name: int(name[:-1]) * _UNIT_MS[name[-1]] for name in INTERVALS}

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_FIRST_MONDAY_MS = 4 * DAY

# Sort keys for the rows within a series.
TIME_ORDER = ("start_time", "row_id")

DatetimeLike = datetime | str


def to_utc(value: DatetimeLike) -> datetime:
    """Convert a datetime or ISO string to an aware UTC datetime, treating naive values as UTC."""
    parsed = datetime.fromisoformat(value) if isinstance(value, str) else value
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def epoch_ms(value: DatetimeLike) -> int:
    """Convert a datetime or ISO string to milliseconds since 1970-01-01 UTC."""
    return (to_utc(value) - _EPOCH) // timedelta(milliseconds=1)


def timestamp_ntz_literal(value: DatetimeLike) -> Column:
    """Build a TIMESTAMP_NTZ literal for comparison with the raw tables' naive UTC timestamps."""
    return expr(f"timestamp_ntz '{to_utc(value).replace(tzinfo=None).isoformat(' ')}'")


def interval_length_ms(
    col_name: str, lengths: Mapping[str, int] = INTERVAL_MS
) -> Column:
    """Map a column of interval names to lengths in milliseconds, or null if unknown."""
    cases = " ".join(
        f"when '{interval}' then {length}L" for interval, length in lengths.items()
    )
    return expr(f"case {quoted(col_name)} {cases} end")


def utc_date(col_name: str) -> Column:
    """Convert a column of epoch milliseconds to a UTC date."""
    ts = quoted(col_name)
    return expr(f"date_from_unix_date(int(({ts} - pmod({ts}, {DAY})) div {DAY}))")


def period_start(col_name: str, interval: str) -> Column:
    """Truncate epoch milliseconds to `interval`. Weeks start on Monday; 1M is a calendar month."""
    if interval not in INTERVAL_MS:
        raise ValueError(f"Unknown interval {interval!r}; choose from {INTERVALS}")
    if interval == "1M":
        return unix_date(trunc(utc_date(col_name), "month")).cast("long") * DAY
    ts = quoted(col_name)
    origin = _FIRST_MONDAY_MS if interval == "1w" else 0
    return expr(f"{ts} - pmod({ts} - {origin}, {INTERVAL_MS[interval]})")


def hour_start_of_timestamp(col_name: str) -> Column:
    """Truncate a naive UTC timestamp column to the hour and return epoch milliseconds."""
    ts = quoted(col_name)
    return expr(f"(24L * unix_date(date({ts})) + hour({ts})) * {HOUR}")
