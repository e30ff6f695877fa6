"""Date and time expressions. Timestamps are always interpreted in UTC, regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return a timestamp's bucket index, counting intervals of `bucket_seconds` from the Unix epoch."""
    return floor(unix_seconds(instant) / bucket_seconds)


def created_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: Column | date) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(lit(day)).cast("long") * SECONDS_PER_DAY)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, rounded down."""
    micros = unix_micros(end) - unix_micros(start)
    return unix_seconds(timestamp_micros(micros))


def post_year(day: Column | str) -> Column:
    """Return the calendar year of a date."""
    return year(day)


def post_month(day: Column | str) -> Column:
    """Return the month of a date, from 1 to 12."""
    return month(day)


def post_day(day: Column | str) -> Column:
    """Return the day of the month of a date."""
    return dayofmonth(day)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return month_start(created_date(instant))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def next_month(day: date) -> date:
    """Return the first day of the month following `day`."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def list_month_starts(start_date: date, end_date: date) -> list[date]:
    """List the month start dates between `start_date` and `end_date`, inclusive."""
    month_starts = []
    day = start_date if start_date.day == 1 else next_month(start_date)
    while day <= end_date:
        month_starts.append(day)
        day = next_month(day)
    return month_starts
