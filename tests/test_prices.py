"""Tests for price operators that have no exact reference SQL query."""

from barloom.ingest import uploads
from barloom.prices.versions import split_duplicates
from barloom.queries.prices import approx_price_coverage
from barloom.sources.datasets import read_input
from tests.support import collect_records, run_sql, collect_tuples


def test_union_of_deduplicated_and_duplicate_rows_equals_input(
    spark, odd_dir, both_plans
):
    prices_df = read_input(spark, str(odd_dir), "daily_prices")
    deduplicated_df, duplicates_df = split_duplicates(prices_df)
    assert collect_tuples(
        deduplicated_df.union(duplicates_df), *prices_df.columns
    ) == collect_tuples(prices_df)
    key_columns = ("exchange", "dataset_version", "symbol", "trade_date")
    assert collect_tuples(deduplicated_df, *key_columns) == collect_tuples(
        prices_df.select(*key_columns).distinct()
    )


def test_union_of_valid_and_rejected_uploads_equals_input(spark, odd_dir):
    raw_df = read_input(spark, str(odd_dir), "price_uploads")
    key_columns = ("upload_file", "line_number")
    valid, rejected = (
        collect_tuples(df, *key_columns)
        for df in uploads.split_valid_and_rejected(raw_df)
    )
    assert (
        valid
        and rejected
        and sorted(valid + rejected) == collect_tuples(raw_df, *key_columns)
    )


def test_approximate_coverage_is_within_tolerance_of_exact_counts(spark, data_dir):
    expected = run_sql(
        """SELECT exchange, dataset_version, period, count(*) AS total, count(DISTINCT symbol) AS symbols,
            count(DISTINCT (symbol, trade_date)) AS keys
        FROM (SELECT *, unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'ALL']) AS period
            FROM daily_prices)
        GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    actual = collect_records(
        approx_price_coverage(spark, str(data_dir)).orderBy(
            "exchange", "dataset_version", "period"
        )
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert (actual_row["period"], actual_row["total_rows"]) == (
            expected_row["period"],
            expected_row["total"],
        )
        for name in ("symbols", "keys"):
            assert abs(actual_row[f"approx_{name}"] - expected_row[name]) <= max(
                2, 0.05 * expected_row[name]
            )
