"""Tests for field parsing, return calculations and typed JSON parsing. The malformed values are synthetic."""

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from barloom.functions import fields
from barloom.functions.days import exchange_local_date, utc_date
from barloom.functions.returns import rounded_return
from barloom.monitoring.runs import parse_run_contexts
from tests.builders import make_df
from tests.support import collect_records, settings, collect_tuples

PARSING_CASES = {
    "text": {" a b ": "a b", "\ta": "\ta", " ": None, None: None},
    "code": {" straße ": "STRASSE", "écru": "ÉCRU", "": None},
    "number": {
        " 15.412372589111326": Decimal("15.41237259"),
        "-0.000000005": Decimal("-0.00000001"),
        "+7": Decimal(7),
        "1." + "9" * 500: Decimal(2),
        **dict.fromkeys(
            ["-", "NaN", "1,250.00", "1e3", ".5", "5.", "7\n", "123456789012", "١٢"]
        ),
    },
    "whole_number": {" -12 ": -12, "9" * 15: 10**15 - 1, "9" * 16: None, "1.0": None},
    "iso_date": {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2023-02-29", "2024-2-9", "1899-12-31", "2024-01"]),
    },
    "leading_date": {" 2024-01-05 whatever": date(2024, 1, 5), "05/01/2024": None},
    "exchange_date": {
        " 01-jAN-2024": date(2024, 1, 1),
        **dict.fromkeys(["31-Feb-2024", "1-Jan-2024", "01-Foo-2024"]),
    },
    "instant": {
        "2024-01-01 00:00:00+05:30": datetime(2023, 12, 31, 18, 30, tzinfo=UTC),
        "2024-01-01T00:00:00Z": datetime(2024, 1, 1, tzinfo=UTC),
        **dict.fromkeys(["2024-01-01 00:00:00", "2024-01-01", "2024-01-01 24:00:00Z"]),
    },
}


@pytest.mark.parametrize("name", fields.FIELD_PARSERS)
def test_field_parser_returns_expected_values(spark, name):
    df = make_df(spark, "field string", [(text,) for text in PARSING_CASES[name]])
    assert (
        dict(
            collect_tuples(df.withColumn("value", fields.FIELD_PARSERS[name]("field")))
        )
        == PARSING_CASES[name]
    )


def test_utc_and_exchange_dates_use_their_own_time_zones(spark):
    timestamps = [
        datetime(1969, 12, 31, 18, 29, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 18, 30, tzinfo=UTC),
    ]
    df = make_df(spark, "ts timestamp", zip(timestamps)).select(
        utc_date("ts").alias("utc"), exchange_local_date("ts").alias("local")
    )
    assert collect_tuples(df) == [
        (date(1969, 12, 31), date(1969, 12, 31)),
        (date(1969, 12, 31), date(1970, 1, 1)),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_formats_small_prices_without_scientific_notation(spark, ansi):
    expected = ["-0.00000001", "0.00000000", "0.50000000", "1234.00000000"]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = make_df(spark, "price decimal(20,8)", zip(map(Decimal, expected)))
        assert collect_tuples(
            df.select(fields.plain_decimal("price").alias("text"))
        ) == list(zip(expected))


def test_rounded_return_equals_exact_arithmetic(spark):
    unit, rng = Decimal("1e-8"), random.Random(0)
    price_pairs = [
        (rng.randrange(1, 10**14) * unit, rng.randrange(10**6, 10**14) * unit)
        for _ in range(500)
    ]
    midpoint_cases = [("200.000001", "200"), ("199.999999", "200")]
    near_midpoint_cases = [
        ("20000000100.00000001", "20000000000.00000001"),
        ("19999999900.00000001", "20000000000"),
    ]
    price_pairs += [
        tuple(map(Decimal, pair)) for pair in midpoint_cases + near_midpoint_cases
    ]
    df = make_df(spark, "later decimal(20,8), earlier decimal(20,8)", price_pairs)
    for end_price, start_price, actual in collect_tuples(
        df.withColumn("r", rounded_return(col("later"), col("earlier")))
    ):
        scaled_return = (Fraction(end_price) / Fraction(start_price) - 1) * 10**8
        assert (
            actual
            == int(scaled_return + Fraction(1 if scaled_return > 0 else -1, 2)) * unit
        )


def test_json_type_mismatch_nulls_only_affected_column(spark):
    cases = {
        '{"inputs": "a", "limits": {"n": 1}, "scheduler": [], "is_backfill": "true"}': (
            None,
            {"n": 1},
            None,
            None,
        ),
        '{"inputs": ["\\u00e9", null], "limits": {"n": "1"}, "is_backfill": true}': (
            ["é", None],
            None,
            None,
            True,
        ),
        '{"inputs": [1], "limits": {"n": 1.5}, "is_backfill": 1}': (
            None,
            None,
            None,
            None,
        ),
        '{"inputs": {}, "limits": {"n": 3000000000}, "is_backfill": false}': (
            None,
            None,
            None,
            False,
        ),
        '{"inputs": [], "limits": {}, "scheduler": {"other": 1}}': (
            [],
            {},
            {"task": None, "attempt": None},
            None,
        ),
        '{"limits": [1], "scheduler": {"task": "t", "attempt": 2}}': (
            None,
            None,
            {"task": "t", "attempt": 2},
            None,
        ),
        '{"inputs": ["a"], "is_backfill": true}, "x": 1': (None,) * 4,
        '{"is_backfill": true}, "complete": true}': (None,) * 4,
        '{"is_backfill": true}]': (None,) * 4,
        '{"is_backfill": true} and more': (None,) * 4,
        '{"is_backfill": true, "inputs": ["cut': (None,) * 4,
        '{"is_backfill": true': (None,) * 4,
        '[{"is_backfill": true}]': (None,) * 4,
        "{'is_backfill': true}": (None,) * 4,
    }
    events_df = make_df(
        spark,
        "event_id long, run_id string, context_json string",
        [(0, text, text) for text in cases],
    )
    assert {
        row["run_id"]: tuple(row.values())[2:]
        for row in collect_records(parse_run_contexts(events_df))
    } == cases
