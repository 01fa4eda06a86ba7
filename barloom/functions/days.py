"""Calendar days of instants, independent of the session's time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, month, unix_seconds, year

EXCHANGE_UTC_OFFSET = timedelta(hours=5, minutes=30)
_SECONDS_PER_DAY = 86_400


def _date_at_offset(instant: Column | str, offset: timedelta) -> Column:
    local_seconds = unix_seconds(instant) + int(offset.total_seconds())
    return date_from_unix_date(floor(local_seconds / _SECONDS_PER_DAY).cast("int"))


def utc_date(instant: Column | str) -> Column:
    """The day in UTC on which the instant falls."""
    return _date_at_offset(instant, timedelta(0))


def utc_year(instant: Column | str) -> Column:
    """The year in UTC in which the instant falls."""
    return year(utc_date(instant))


def exchange_local_date(instant: Column | str) -> Column:
    """The day at the exchange on which the instant falls."""
    return _date_at_offset(instant, EXCHANGE_UTC_OFFSET)


def exchange_today() -> date:
    """Today's date at the exchange."""
    return datetime.now(timezone(EXCHANGE_UTC_OFFSET)).date()


def month_index(day: Column | str) -> Column:
    """A number that grows by one with each calendar month."""
    return year(day) * 12 + month(day)
