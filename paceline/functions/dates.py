"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    pmod,
    trunc,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def utc_epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole days since 1970-01-01."""
    return floor(unix_seconds(timestamp) / _SECONDS_PER_DAY)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(utc_epoch_day(timestamp).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), _SECONDS_PER_DAY) / 3600).cast("int")


def format_utc_time(timestamp: Column | str) -> Column:
    """Format the UTC time of day as `HH:mm:ss`."""
    seconds = pmod(unix_seconds(timestamp), 3600)
    return format_string(
        "%02d:%02d:%02d", utc_hour(timestamp), floor(seconds / 60), seconds % 60
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return trunc(date, "month")
