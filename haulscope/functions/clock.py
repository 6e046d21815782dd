"""UTC date and time arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MICROS_PER_SECOND = 1_000_000


def day_number(day: date) -> int:
    """Return the number of days from the Unix epoch to ``day``."""
    return (day - date(1970, 1, 1)).days


def date_literal(day: date | None) -> Column:
    """Build a date literal. ``lit`` fails on dates before year 1000, e.g. from a zeroed clock."""
    return date_from_unix_date(lit(None if day is None else day_number(day)))


def start_of_day(day: date) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return timestamp_seconds(lit(day_number(day) * DAY))


def add_seconds(moment: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return timestamp_micros(unix_micros(moment) + seconds * _MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds as a double, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_SECOND


def floor_time(moment: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    micros = unix_micros(moment)
    return timestamp_micros(micros - pmod(micros, lit(seconds * _MICROS_PER_SECOND)))


def ceil_time(moment: Column | str, seconds: int) -> Column:
    """Round a timestamp up to a multiple of ``seconds`` since the epoch."""
    micros = unix_micros(moment)
    return timestamp_micros(micros + pmod(-micros, lit(seconds * _MICROS_PER_SECOND)))


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(moment) / DAY).cast("int"))


def utc_week_start(moment: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    day = utc_day(moment)
    return date_sub(day, weekday(day))


def utc_hour_of_day(moment: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(pmod(unix_seconds(moment), lit(DAY)) / HOUR).cast("int")


def is_utc_weekend(moment: Column | str) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday in UTC."""
    return weekday(utc_day(moment)) >= 5
