"""Date arithmetic for job parameters, and column expressions independent of the session time zone.

All table timestamps are stored in UTC without a time zone. Several Spark built-ins convert such
values using the session time zone, so these expressions avoid those functions.
"""

import calendar
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_format,
    datediff,
    expr,
    extract,
    hour,
    lit,
    make_timestamp_ntz,
    minute,
    second,
    sequence,
    transform,
    when,
)

ONE_DAY = timedelta(days=1)
_EPOCH = date(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def as_time(value: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a naive UTC datetime. Naive input is treated as UTC."""
    timestamp = datetime.fromisoformat(value) if isinstance(value, str) else value
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def as_date(value: date | str | None) -> date:
    """Convert a date, datetime or ISO string to a UTC date, defaulting to today for ``None``."""
    if value is None:
        return utc_now().date()
    return as_time(value).date() if isinstance(value, datetime | str) else value


def add_months(day: date, months: int) -> date:
    """Shift ``day`` by ``months``, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def trailing_window(run_date: date, lookback: int = 30) -> tuple[date, date]:
    """Return the inclusive bounds of the ``lookback + 1`` days before ``run_date``."""
    if lookback < 0:
        raise ValueError(f"lookback must not be negative, got {lookback}")
    end_date = run_date - ONE_DAY
    return end_date - timedelta(days=lookback), end_date


def month_window(end_date: date, months: int = 6) -> tuple[date, date]:
    """Return the first and last of the ``months`` month-ends before the month of ``end_date``."""
    if months < 0:
        raise ValueError(f"months must not be negative, got {months}")
    return month_end(add_months(end_date, -months)), month_end(add_months(end_date, -1))


def date_range(start: date, end: date, grain: str) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive, at daily or monthly intervals."""
    if grain == "day":
        return [start + ONE_DAY * step for step in range((end - start).days + 1)]
    if grain == "month":
        n_months = (end.year - start.year) * 12 + end.month - start.month
        return [
            day
            for step in range(n_months + 1)
            if (day := add_months(start, step)) <= end
        ]
    raise ValueError(f"grain must be 'day' or 'month', got {grain!r}")


def date_literal(day: date) -> Column:
    """Build a date literal that is exact for any year."""
    return lit(day.isoformat()).cast("date")


def is_in_dates(col_name: str, dates: Iterable[date]) -> Column:
    """Check whether the value of a date column is in ``dates``. Exact for any year."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"`{col_name}` IN ({literals})") if literals else lit(False)


def time_literal(value: datetime | str) -> Column:
    """Build a UTC ``timestamp_ntz`` literal for comparison with table timestamps."""
    return lit(as_time(value).isoformat()).cast("timestamp_ntz")


def month_label(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def days_between(start: Column | date, end: Column | date) -> Column:
    """Return an array of dates from ``start`` to ``end``, inclusive, or null if ``end < start``."""
    start, end = lit(start), lit(end)
    offsets = sequence(lit(0), datediff(end, start))
    return when(
        start <= end, transform(offsets, lambda offset: date_add(start, offset))
    )


def seconds_into_day(time: Column, day: Column) -> Column:
    """Return seconds from the start of ``day`` to ``time``, rounded down; negative if earlier."""
    days = datediff(time.cast("date"), day).cast("bigint")
    return days * 86400 + hour(time) * 3600 + minute(time) * 60 + second(time)


def start_of_hour(time: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    day = time.cast("date")
    parts = F.year(day), F.month(day), F.day(day), hour(time), lit(0), lit(0)
    return make_timestamp_ntz(*parts)


def microseconds(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    subsecond_micros = (extract(lit("SECOND"), time) % 1 * 10**6).cast("bigint")
    return seconds_into_day(time, date_literal(_EPOCH)) * 10**6 + subsecond_micros
