"""Column expressions for price returns and return statistics."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    rint,
    stddev_samp,
    try_divide,
    when,
)

from barloom.schemas import PRICE

SESSIONS_PER_YEAR = 252


def rounded_return(end_price: Column, start_price: Column) -> Column:
    """Compute ``end_price / start_price - 1`` to eight decimal places, rounding half away from zero.

    Return null if the result exceeds 12 integer digits. Doubles are used as a fast path because decimal division is
    much slower. For returns below 1000x, their error is under 1e-4 of the last decimal place, so only larger returns
    and those near a rounding tie fall back to decimal arithmetic.
    """
    scaled = (end_price.cast("double") / start_price.cast("double") - 1) * 1e8
    rounded = rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.499) & (F.abs(scaled) < 1e11)
    as_decimal = (
        rounded.cast("long").cast("decimal(12,0)") * lit(Decimal("0.00000001"))
    ).cast(PRICE)
    return when(use_fast_path, as_decimal).otherwise(
        _exact_return(end_price, start_price)
    )


def _exact_return(end_price: Column, start_price: Column) -> Column:
    # Avoid double rounding: decimal division could round a value just below a tie up to it. Subtracting the remainder
    # truncates the quotient to nine decimal places, so only the final cast rounds.
    change = end_price - start_price
    remainder = change % (start_price * lit(Decimal("0.000000001")))
    return ((change - remainder) / start_price).try_cast(PRICE)


def to_price_ticks(price: Column | str) -> Column:
    """Convert a price to an integer number of 1e-8 ticks, stored as a double.

    Doubles represent these integers exactly, so equal price ratios give equal returns and a constant growth rate gives
    zero return variance.
    """
    column = col(price) if isinstance(price, str) else price
    return rint(column.cast("double") * 1e8)


def exact_mean(column: Column | str) -> Column:
    """Return a group's mean as a double. Decimals are summed exactly, so the result is independent of row order."""
    return try_divide(F.sum(column).cast("double"), count(column))


def has_variation(column: Column | str) -> Column:
    """Return whether a group has more than one distinct non-null value."""
    return F.min(column) < F.max(column)


def annualise_volatility(daily_stddev: Column) -> Column:
    """Annualise the standard deviation of daily returns."""
    return daily_stddev * math.sqrt(SESSIONS_PER_YEAR)


def sharpe_ratio(daily_return: Column | str) -> Column:
    """Return a group's annualised mean return divided by its annualised volatility, or null for constant returns."""
    ratio = try_divide(
        avg(daily_return) * SESSIONS_PER_YEAR,
        annualise_volatility(stddev_samp(daily_return)),
    )
    return when(has_variation(daily_return), ratio)
