"""Tests for the raw CSV readers. All files are synthetic, and some are intentionally corrupted."""

import gzip
import hashlib
from itertools import groupby

import pytest

from barloom.errors import EmptyInputError, InvalidDataError, SchemaError
from barloom.plans import lakehouse, reports
from barloom.schemas import TRADE_FIELDS
from barloom.sources import csv_files
from barloom.sources.datasets import read_input
from tests.builders import (
    EXCHANGE_HEADER,
    HISTORY_HEADER,
    TRADE_HEADER,
    make_exchange_line,
    make_history_line,
    write_csv,
)
from tests.support import assert_same_rows, collect_records, collect_tuples


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    first_path = write_csv(
        tmp_path / "M&M +1%.NS.csv.gz",
        HISTORY_HEADER,
        "d1,1,2,3,4,5,6,7",
        "",
        'd2,"1,250.00",2',
    )
    second_path = write_csv(
        tmp_path / "B.NS.csv.gz", '﻿"Close",Extra,Date, close', "9,x,d3,8"
    )
    df = csv_files.read_history_files(spark, str(tmp_path)).rows
    assert collect_tuples(
        df, "source_file", "line_number", "raw_date", "open_price", "close_price"
    ) == [
        (second_path.name, 2, "d3", None, "9"),
        (first_path.name, 2, "d1", "1", "4"),
        (first_path.name, 4, "d2", "1,250.00", None),
    ]
    expected_hashes = {
        path.name: hashlib.sha256(path.read_bytes()).hexdigest()
        for path in (first_path, second_path)
    }
    assert dict(collect_tuples(df, "source_file", "source_hash")) == expected_hashes


def test_derives_feed_from_directory_and_preserves_whitespace(spark, tmp_path):
    for feed in ("east", "west"):
        write_csv(
            tmp_path / feed / "day.csv.gz",
            EXCHANGE_HEADER,
            make_exchange_line("A", "01-Jan-2024"),
        )
    df = csv_files.read_exchange_files(spark, str(tmp_path)).rows
    assert collect_tuples(df, "feed", "source_file", "series") == [
        ("east", "day.csv.gz", " EQ"),
        ("west", "day.csv.gz", " EQ"),
    ]


def test_round_trip_preserves_fields_and_line_numbers(spark, tmp_path, data_root):
    original = collect_records(
        read_input(spark, str(data_root / "sf0.001"), "portfolio_trades").orderBy(
            "source_file", "line_number"
        )
    )
    for name, rows in groupby(original, key=lambda row: row["source_file"]):
        lines = [
            ",".join(
                "" if row[field] is None else f'"{row[field]}"'
                for field in TRADE_FIELDS
            )
            for row in rows
        ]
        write_csv(tmp_path / name, TRADE_HEADER, *lines)
    actual_df = csv_files.read_trade_files(spark, str(tmp_path)).rows.drop(
        "surplus_cells"
    )
    assert_same_rows(
        collect_records(actual_df),
        [{name: value or None for name, value in row.items()} for row in original],
    )


def test_reports_empty_and_unreadable_files(spark, tmp_path):
    valid_path = write_csv(
        tmp_path / "A.NS.csv.gz",
        HISTORY_HEADER,
        *[make_history_line("2020-01-01", n) for n in range(100)],
    )
    (tmp_path / "CUT.NS.csv.gz").write_bytes(valid_path.read_bytes()[:-20])
    (tmp_path / "NOTHING.NS.csv.gz").touch()
    write_csv(tmp_path / "HEADER.NS.csv.gz", HISTORY_HEADER, "")
    result = csv_files.read_history_files(spark, str(tmp_path))
    assert result.rows.count() == 100
    errors = {
        name.partition(".")[0]: error for name, error in collect_tuples(result.rowless)
    }
    assert errors == {"CUT": "UNREADABLE", "HEADER": "EMPTY", "NOTHING": "EMPTY"}
    with pytest.raises(InvalidDataError, match="CUT"):
        result.refusing("UNREADABLE")


def test_large_truncated_gzip_is_hashed_but_yields_no_rows(spark, tmp_path):
    valid_path = write_csv(
        tmp_path / "A.NS.csv.gz",
        HISTORY_HEADER,
        *[make_history_line("2020-01-01", n) for n in range(50_000)],
    )
    truncated_path = tmp_path / "CUT.NS.csv.gz"
    truncated_path.write_bytes(valid_path.read_bytes()[:-20])
    result = csv_files.read_history_files(spark, str(tmp_path))
    assert collect_tuples(result.rows.groupBy("source_file").max("line_number")) == [
        (valid_path.name, 50_001)
    ]
    expected_hashes = [
        (path.name, hashlib.sha256(path.read_bytes()).hexdigest())
        for path in (valid_path, truncated_path)
    ]
    assert collect_tuples(result.files, "source_file", "source_hash") == expected_hashes


def test_matches_extensions_case_insensitively_and_reports_skipped_files(
    spark, tmp_path
):
    names = ["B.NS.CSV.GZ", "C.NS.Csv.gz", "_D.NS.csv.gz"]
    for name in (*names, "notes.txt.gz"):
        (tmp_path / name).write_bytes(
            gzip.compress(
                f"{HISTORY_HEADER}\n{make_history_line('2020-01-01')}".encode()
            )
        )
    result = csv_files.read_history_files(spark, str(tmp_path))
    assert collect_tuples(result.rows, "source_file") == list(zip(names))
    assert collect_tuples(result.with_passed_over()) == [
        ("SKIPPED_FILE", "notes.txt.gz", "NOT_CSV")
    ]


def test_row_with_extra_fields_is_malformed(spark, tmp_path):
    trades_path = write_csv(
        tmp_path / "book.csv", TRADE_HEADER, "t1,acct,AAA,2024-01-15,BUY,1,250,99.50,0"
    )
    positions = reports.portfolio_positions(spark, str(trades_path))
    assert positions.rows.isEmpty() and collect_tuples(positions.findings) == [
        ("REFUSED_FILE", "book.csv", "line 2: SURPLUS_CELLS")
    ]
    history_path = write_csv(
        tmp_path / "A.NS.csv.gz",
        HISTORY_HEADER,
        make_history_line("2020-01-01", "1,250"),
    )
    bronze_df = lakehouse.transform_bronze_history(
        csv_files.read_history_files(spark, str(history_path)).rows
    )
    assert collect_tuples(bronze_df, "line_number", "open_price") == [(2, None)]


def test_parses_multiline_fields_and_rejects_file_with_unclosed_quote(spark, tmp_path):
    multiline_path = write_csv(
        tmp_path / "noted.csv",
        '\N{ZERO WIDTH NO-BREAK SPACE}"symbol",note',
        'A,"first',
        'second"',
        "B,",
    )
    universe_df = csv_files.read_universe_files(spark, str(multiline_path)).rows
    assert collect_tuples(universe_df, "line_number", "symbol") == [(2, "A"), (3, "B")]
    with pytest.raises(InvalidDataError, match="UNREADABLE"):
        csv_files.read_universe_files(
            spark,
            str(write_csv(tmp_path / "open.csv", "symbol,note", 'A,"first', "B,")),
        )


def test_rejects_path_with_no_matching_files(spark, tmp_path):
    with pytest.raises(EmptyInputError):
        csv_files.read_history_files(spark, str(tmp_path / "*.csv.gz"))


def test_rejects_duplicate_file_names(spark, tmp_path):
    for subdir in ("a", "b"):
        write_csv(tmp_path / subdir / "book.csv", TRADE_HEADER)
    with pytest.raises(InvalidDataError, match="book.csv"):
        csv_files.read_trade_files(spark, str(tmp_path))


def test_rejects_trade_file_with_missing_and_extra_columns(spark, tmp_path):
    path = write_csv(
        tmp_path / "book.csv",
        TRADE_HEADER.replace("fees", "note"),
        "t,a,s,2024-01-01,BUY,1,1,x",
    )
    with pytest.raises(
        SchemaError,
        match=r'book.csv.*"missing_columns":\["fees"\],"extra_columns":\["note"\]',
    ):
        csv_files.read_trade_files(spark, str(path))


def test_allowlist_requires_symbol_column_and_at_least_one_row(spark, tmp_path):
    valid_path = write_csv(tmp_path / "good.csv", "sector,symbol", "bank, abc")
    assert collect_tuples(
        csv_files.read_universe_files(spark, str(valid_path)).rows
    ) == [("good.csv", 2, " abc")]
    with pytest.raises(SchemaError):
        csv_files.read_universe_files(
            spark, str(write_csv(tmp_path / "other.csv", "ticker", "A"))
        )
    with pytest.raises(InvalidDataError, match="EMPTY"):
        csv_files.read_universe_files(
            spark, str(write_csv(tmp_path / "empty.csv", "symbol"))
        )
