"""Parsers for string fields in raw files.

Leading and trailing spaces are ignored. Empty or malformed fields parse as null. The regex patterns reject values
that Spark's casts would accept, such as ``1e3``, ``2024-1-5`` or a timestamp without a UTC offset.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    format_number,
    left,
    length,
    substring,
    trim,
    try_to_date,
    upper,
    when,
)

from barloom.schemas import DATE, TIMESTAMP, LONG, PRICE

_YEAR_PATTERN = "(?:19|2[0-9])[0-9]{2}"
_NUMBER_PATTERN = r"[+-]?[0-9]{1,11}+(?:\.[0-9]++)?"
_INTEGER_PATTERN = "[+-]?[0-9]{1,15}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_EXCHANGE_DATE_PATTERN = "[0-9]{2}-[A-Za-z]{3}-" + _YEAR_PATTERN
_TIMESTAMP_PATTERN = (
    _ISO_DATE_PATTERN + "[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:Z|[+-][0-9]{2}:[0-9]{2})"
)


def _match_or_null(field: Column | str, pattern: str) -> Column:
    column = col(field) if isinstance(field, str) else field
    return when(column.rlike(rf"\A *+{pattern} *+\z"), trim(column))


def text(field: Column | str) -> Column:
    """Trim a string, returning null if it is blank."""
    trimmed = trim(field)
    return when(trimmed != "", trimmed)


def code(field: Column | str) -> Column:
    """Trim and uppercase a case-insensitive code, such as a symbol or trade side."""
    return upper(text(field))


def number(field: Column | str) -> Column:
    """Parse a fixed-point number to eight decimal places, rounding half away from zero."""
    return _match_or_null(field, _NUMBER_PATTERN).try_cast(PRICE)


def whole_number(field: Column | str) -> Column:
    """Parse an integer of up to 15 digits."""
    return _match_or_null(field, _INTEGER_PATTERN).try_cast(LONG)


def iso_date(field: Column | str) -> Column:
    """Parse an ISO date such as ``2024-01-31``."""
    return _match_or_null(field, _ISO_DATE_PATTERN).try_cast(DATE)


def leading_date(field: Column | str) -> Column:
    """Parse the ISO date prefix of a timestamp string, ignoring the time and offset."""
    return iso_date(substring(trim(field), 1, 10))


def exchange_date(field: Column | str) -> Column:
    """Parse a date such as ``31-Jan-2024``. The month is case-insensitive."""
    return try_to_date(_match_or_null(field, _EXCHANGE_DATE_PATTERN), "dd-MMM-yyyy")


def instant(field: Column | str) -> Column:
    """Parse a timestamp. It must end in ``Z`` or a UTC offset so that the time zone is unambiguous."""
    return _match_or_null(field, _TIMESTAMP_PATTERN).try_cast(TIMESTAMP)


FIELD_PARSERS: dict[str, Callable[[Column | str], Column]] = {
    parser.__name__: parser
    for parser in (
        text,
        code,
        number,
        whole_number,
        iso_date,
        leading_date,
        exchange_date,
        instant,
    )
}


def strip_suffix(value: Column, suffix: str) -> Column:
    """Remove ``suffix`` from a string, returning null if the string does not end with it."""
    return when(value.endswith(suffix), left(value, length(value) - len(suffix)))


def plain_decimal(value: Column | str) -> Column:
    """Format a price with eight decimal places. Outside ANSI mode, a plain cast renders tiny values like ``1E-8``."""
    column = col(value) if isinstance(value, str) else value
    as_string = column.cast("string")
    return when(as_string.contains("E"), format_number(column, 8)).otherwise(as_string)
