"""Date and timestamp helpers that always use UTC.

Spark's ``to_date``, ``hour`` and ``date_trunc`` depend on the session time zone. These helpers use epoch time instead,
so a table is partitioned the same way regardless of who runs the job.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    struct,
    timestamp_seconds,
    to_csv,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    year,
)

from tillhouse.functions import ColumnOrName

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def to_utc_datetime(value: date | datetime) -> datetime:
    """Convert a value to a UTC datetime. Dates map to midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time(), UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def utc_literal(value: date | datetime) -> Column:
    """Return ``to_utc_datetime(value)`` as a literal column."""
    return lit(to_utc_datetime(value))


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def add_days(day: date, days: int) -> date:
    """Add a positive or negative number of days, clamping the result to the supported date range."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def next_month(day: date) -> date:
    """Return the first day of the month after ``day``."""
    return add_days(day.replace(day=1), 31).replace(day=1)


def previous_month(day: date) -> date:
    """Return the first day of the month before ``day``."""
    return add_days(day.replace(day=1), -1).replace(day=1)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(
        pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def day_start(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def utc_format(timestamp: ColumnOrName, pattern: str) -> Column:
    """Format a timestamp in UTC. Uses ``to_csv`` because, unlike ``date_format``, it accepts an explicit time zone."""
    return to_csv(struct(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"})


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def month_index(day: ColumnOrName) -> Column:
    """Return the number of months since year 0, for computing differences between calendar months."""
    return year(day) * 12 + month(day) - 1


def is_later_than(
    timestamp: ColumnOrName, start: ColumnOrName, threshold: timedelta
) -> Column:
    """Check whether the elapsed time from ``start`` to ``timestamp`` strictly exceeds ``threshold``."""
    return unix_micros(timestamp) - unix_micros(start) > threshold // timedelta(
        microseconds=1
    )
