"""Local-calendar helpers.  Stored instants are UTC; jobs run with a UTC session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MOSCOW = "Europe/Moscow"


def local_date(ts: Column | str, tz: str = MOSCOW) -> Column:
    """Calendar date of an instant in zone ``tz``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.from_utc_timestamp(c, tz))


def local_day_start(day: Column, tz: str = MOSCOW) -> Column:
    """The instant at which local date ``day`` begins in zone ``tz``."""
    return F.to_utc_timestamp(day.cast("timestamp"), tz)


def instant(ts: str) -> Column:
    """A literal instant given as UTC wall time, e.g. '2024-03-20 00:00:00'."""
    return F.to_utc_timestamp(F.lit(ts).cast("timestamp"), "UTC")


def month_start(as_of: Column, tz: str = MOSCOW) -> Column:
    """Start instant of the local calendar month containing ``as_of``."""
    local = F.from_utc_timestamp(as_of, tz)
    return F.to_utc_timestamp(F.date_trunc("month", local), tz)


def day_bounds(as_of: Column, days_back: int = 0, tz: str = MOSCOW) -> tuple[Column, Column]:
    """Half-open instant bounds of the local day ``days_back`` days before the day of ``as_of``."""
    day = F.date_sub(local_date(as_of, tz), days_back)
    return local_day_start(day, tz), local_day_start(F.date_add(day, 1), tz)
