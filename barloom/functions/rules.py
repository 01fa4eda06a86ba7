"""Row-level validation rules, expressed as SQL predicates that are true for invalid rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

NON_POSITIVE_PRICE = "least(open_price, high_price, low_price, close_price) <= 0"
HIGH_TOO_LOW = "high_price < greatest(open_price, low_price, close_price)"
LOW_TOO_HIGH = "low_price > least(open_price, close_price)"


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL expressions and ``col``."""
    return "`" + name.replace("`", "``") + "`"


def any_null(columns: Iterable[str]) -> str:
    """Build a SQL predicate that is true if any of the columns is null."""
    return " OR ".join(f"{quoted(name)} IS NULL" for name in columns)


def any_blank(columns: Iterable[str]) -> str:
    """Build a SQL predicate that is true if any of the string columns is null, empty or only spaces."""
    return " OR ".join(f"coalesce(trim({quoted(name)}), '') = ''" for name in columns)


def first_match(
    conditions: Mapping[str, str | Column], default: str | None = None
) -> Column:
    """Return the name of the first matching condition, or ``default`` if none matches."""
    (name, condition), *rest = [
        (name, expr(condition) if isinstance(condition, str) else condition)
        for name, condition in conditions.items()
    ]
    label = when(condition, name)
    for name, condition in rest:
        label = label.when(condition, name)
    return label.otherwise(default)
