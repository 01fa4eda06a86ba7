"""Default check suites for each dataset, used unless overridden by a configuration file."""

from barloom.ingest.history import NUMBER_CASTS
from barloom.schemas import EXCHANGE_MEASURES

HISTORY_CHECKS = (
    {
        "check": "not_null",
        "columns": ["trade_date", *NUMBER_CASTS],
        "per_column": False,
        "mostly": 0,
    },
    {"check": "value_range", "column": "volume_qty", "above": 0, "mostly": 0.94},
    {"check": "ohlc_invariant", "mostly": 0.995, "severity": "FAIL"},
    {
        "check": "uniqueness",
        "columns": ["symbol", "trade_date"],
        "mostly": 0.8,
        "severity": "FAIL",
    },
)


def build_exchange_suite(date_col: str = "trade_date") -> tuple[dict, ...]:
    """Build the check suite for exchange data, whose date column is named differently in source files and tables."""
    key = [date_col, "symbol", "series"]
    return (
        {"check": "not_null", "columns": [*key, *EXCHANGE_MEASURES], "mostly": 0},
        {"check": "value_range", "column": "ttl_trd_qnty", "above": 0, "mostly": 0.98},
        {"check": "ohlc_invariant", "mostly": 0.97, "on_warn": "QUARANTINE"},
        {
            "check": "uniqueness",
            "columns": key,
            "mostly": 0.8,
            "on_warn": "CLEAN",
            "on_fail": "CLEAN",
        },
    )


EXCHANGE_CHECKS = build_exchange_suite()

EXCHANGE_RANGE_CHECKS = (
    {
        "check": "value_range",
        "name": "delivery_share",
        "where": "series = 'EQ'",
        "column": "deliv_per",
        "at_least": 0,
        "at_most": 100,
        "mostly": 0.98,
    },
    {
        "check": "value_range",
        "name": "minor_volume",
        "where": "series != 'EQ'",
        "column": "ttl_trd_qnty",
        "above": 0,
        "allow_null": True,
        "mostly": 0.98,
    },
    {
        "check": "value_range",
        "name": "turnover",
        "where": "ttl_trd_qnty > 0",
        "column": "turnover_lacs",
        "at_least": 0,
    },
)
