"""SQL expression builders for UTC dates and durations, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

MICROS_PER_DAY = 86_400_000_000

# Jobs never read the system clock, so reruns are deterministic. These defaults apply when no timestamp is passed.
DEFAULT_AS_OF = datetime(2024, 7, 1, tzinfo=timezone.utc)
DEFAULT_RUN_TIME = datetime(2024, 7, 16, tzinfo=timezone.utc)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> str:
    """Format a datetime as a SQL timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return f"TIMESTAMP_LTZ '{aware_dt.isoformat()}'"


def days_before(dt: datetime, days: int) -> datetime:
    """Subtract ``days`` 24-hour periods from ``dt``, regardless of daylight saving transitions."""
    return (dt.astimezone(timezone.utc) if dt.tzinfo else dt) - timedelta(days)


def utc_date(timestamp: str) -> str:
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}))"


def utc_month(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its UTC month, which is cheaper to group by than the month label."""
    return f"trunc({utc_date(timestamp)}, 'month')"


def month_label(date: str) -> str:
    return f"date_format({date}, 'yyyy-MM')"


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def days_between(start: str, end: str) -> str:
    """Compute the elapsed time in fractional 24-hour days, as a double."""
    return f"({micros_between(start, end)} / {MICROS_PER_DAY})"
