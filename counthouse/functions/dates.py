"""Date and time helpers. Dates are in UTC, and a month-end is the last calendar day of a month."""

import calendar
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    explode,
    last_day,
    sequence,
    to_date,
    trunc,
)

from counthouse.functions.columns import ColumnOrName, as_column

# Placeholder that the source systems use for a missing date.
SENTINEL_DATE = date(1900, 1, 1)

# The dates that a job processes; None means every month-end.
type ReportingDates = Sequence[date] | None


def is_month_end(day: ColumnOrName) -> Column:
    return as_column(day) == last_day(day)


def is_reporting_date(day: ColumnOrName, dates: ReportingDates) -> Column:
    return is_month_end(day) if dates is None else as_column(day).isin(list(dates))


def month_end_after(day: ColumnOrName, months: int) -> Column:
    """Return the month-end after shifting `day` by `months`, which may be negative."""
    return last_day(add_months(day, months))


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries from `start` to `end`."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def year_month(day: ColumnOrName) -> Column:
    """Return the year and month as a YYYYMM integer."""
    return F.year(day) * 100 + F.month(day)


def week_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(to_date(timestamp), "week")


def next_midnight(timestamp: ColumnOrName) -> Column:
    """Return the first midnight after the timestamp."""
    return date_add(to_date(timestamp), 1).cast("timestamp")


def explode_days_within(timestamp: ColumnOrName, tolerance: timedelta) -> Column:
    """Generate one row per date from `timestamp - tolerance` to `timestamp + tolerance`, inclusive."""
    timestamp = as_column(timestamp)
    return explode(
        sequence(to_date(timestamp - tolerance), to_date(timestamp + tolerance))
    )


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are interpreted as UTC, not local time."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def month_end(day: date, month_offset: int = 0) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def month_ends(start: date, end: date) -> list[date]:
    """List the month-ends from `start` to `end`, inclusive."""
    months = (end.year - start.year) * 12 + end.month - start.month
    return [
        day for offset in range(months + 1) if (day := month_end(start, offset)) <= end
    ]
