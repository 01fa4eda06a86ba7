"""Test data builders. All symbols, accounts and prices are synthetic."""

import gzip
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom.schemas import (
    DAILY_PRICES,
    OHLC,
    PORTFOLIO_TRADES,
    TRADE_FIELDS,
    UNIVERSE_ROWS,
    UPLOAD_FIELDS,
)
from barloom.sources.datasets import create_local_df

FIRST_DAY = date(2024, 1, 1)
HISTORY_HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits"
EXCHANGE_HEADER = (
    "SYMBOL, SERIES, DATE1, PREV_CLOSE, OPEN_PRICE, HIGH_PRICE, LOW_PRICE, LAST_PRICE, CLOSE_PRICE, AVG_PRICE,"
    " TTL_TRD_QNTY, TURNOVER_LACS, NO_OF_TRADES, DELIV_QTY, DELIV_PER"
)
TRADE_HEADER = ",".join(TRADE_FIELDS)
UPLOAD_HEADER = ",".join(UPLOAD_FIELDS)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(offset)


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_local_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def make_bar(symbol: str, trade_date: date, close: object, **overrides: object) -> dict:
    return {
        **dict.fromkeys(OHLC, Decimal(str(close))),
        **dict.fromkeys(("source_name", "source_file", "run_id"), "test"),
        "exchange": "MAIN",
        "symbol": symbol,
        "trade_date": trade_date,
        "volume_qty": 100,
        "currency": "INR",
        "price_basis": "raw",
        "ingested_at": datetime(2024, 1, 1, tzinfo=UTC),
        "dataset_version": "eod-v1",
        **overrides,
    }


def prices(
    spark: SparkSession, *extra_bars: dict, **closes: Iterable[object]
) -> DataFrame:
    """Build a price DataFrame with each symbol's closes on consecutive days starting at ``FIRST_DAY``."""
    bars = [
        make_bar(symbol, day(offset), close)
        for symbol, series in closes.items()
        for offset, close in enumerate(series)
    ]
    return create_local_df(spark, [*bars, *extra_bars], DAILY_PRICES)


def make_trade_rows(spark: SparkSession, **files: Iterable[str]) -> DataFrame:
    """Build a DataFrame of raw trades from CSV lines keyed by file name."""
    rows = [
        {
            "source_file": file_name,
            "line_number": line_number,
            **dict(zip(TRADE_FIELDS, line.split(","))),
        }
        for file_name, lines in files.items()
        for line_number, line in enumerate(lines, 2)
    ]
    return create_local_df(spark, rows, PORTFOLIO_TRADES)


def universe_rows(spark: SparkSession, **files: Iterable[str]) -> DataFrame:
    rows = [
        {"universe_file": file_name, "line_number": line_number, "symbol": symbol}
        for file_name, symbols in files.items()
        for line_number, symbol in enumerate(symbols, 2)
    ]
    return create_local_df(spark, rows, UNIVERSE_ROWS)


def write_csv(path: Path, *lines: str) -> Path:
    """Write the lines to a file, gzipped if its suffix is ``.gz``, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(line + "\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return path


def make_history_line(trade_date: str, close: object = 100, high: object = 200) -> str:
    return f"{trade_date} 00:00:00+05:30,{close},{high},1,{close},1000,0.0,0.0"


def make_exchange_line(
    symbol: str, trade_date: str, close: object = 100, series: str = "EQ"
) -> str:
    return f"{symbol}, {series}, {trade_date}, 99, {close}, 200, 1, {close}, {close}, 100, 1000, 1.5, 50, 600, 60.00"


def make_upload_line(
    symbol: str, trade_date: object, close: object = 100, version: str = "eod-v1"
) -> str:
    lineage = f"desk,notice.csv,,2024-03-01T00:00:00Z,fix,{version}"
    return f"MAIN,{symbol},{trade_date},{close},{close},{close},{close},5,INR,raw,{lineage}"
