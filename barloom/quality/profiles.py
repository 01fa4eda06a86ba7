"""Data profiling: summary counts for a table, without threshold checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    grouping,
    lit,
    signum,
    sort_array,
    struct,
    to_json,
    when,
)

from barloom.errors import QualityGateError
from barloom.functions import fields
from barloom.functions.rules import first_match
from barloom.operators.columns import explode_structs, alias_columns
from barloom.operators.findings import as_findings, raise_on_findings
from barloom.operators.keys import union_all

_PROBLEM_COUNTS = ("missing_count", "unreadable_count", "negative_count")


def profile_numeric_fields(
    raw_df: DataFrame, by: str, formats: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Count missing, unparseable and negative values per group and raw numeric field in a single pass.

    ``formats`` maps each field to its format. In strict mode, any such value raises ``QualityGateError``.
    """
    # Encode each field as null if missing, 2 if unparseable, and its sign otherwise.
    signs = {
        name: when(
            fields.text(name).isNotNull(),
            coalesce(signum(fields.FIELD_PARSERS[fmt](name)), lit(2)),
        )
        for name, fmt in formats.items()
    }
    field_stats = [
        expr(
            f"struct('{name}' AS column_name, count(*) AS row_count, count_if({name} IS NULL) AS missing_count,"
            f" count_if({name} = 2) AS unreadable_count, count_if({name} = -1) AS negative_count)"
        ).alias(name)
        for name in formats
    ]
    counts = (
        raw_df.select(by, *alias_columns(**signs))
        .groupBy(by)
        .agg(*field_stats)
        .select(by, explode_structs(*formats))
        .withColumn("passes", greatest(*_PROBLEM_COUNTS) == 0)
    )
    if strict:
        problems_json = to_json(
            sort_array(collect_list(struct("column_name", *_PROBLEM_COUNTS)))
        )
        failed_groups = (
            counts.filter("NOT passes").groupBy(by).agg(problems_json.alias("problems"))
        )
        raise_on_findings(
            as_findings(failed_groups, "BAD_VALUES", col(by), col("problems")),
            QualityGateError,
        )
    return counts


def profile_table(bars: DataFrame) -> DataFrame:
    """Return a price table's row count and date range at the TOTAL, SYMBOL and DATE grains in a single scan."""
    grain = first_match(
        {"SYMBOL": grouping("symbol") == 0, "DATE": grouping("trade_date") == 0},
        "TOTAL",
    )
    group_stats = (
        bars.withColumn("day", col("trade_date"))
        .groupingSets([["symbol"], ["trade_date"], []], "symbol", "trade_date")
        .agg(
            *alias_columns(
                grain=grain, rows=count("*"), first=F.min("day"), last=F.max("day")
            )
        )
    )
    # Grouping sets return no rows for an empty table, so union in a TOTAL row with a zero count.
    zero_total = bars.sparkSession.sql("SELECT 'TOTAL' AS grain, 0L AS rows")
    agg_exprs = alias_columns(
        row_count=F.sum("rows"),
        first_trade_date=F.min("first"),
        last_trade_date=F.max("last"),
    )
    return (
        union_all(group_stats, zero_total)
        .groupBy("grain", "symbol", "trade_date")
        .agg(*agg_exprs)
    )
