"""Streaming price jobs: bar ingestion, latest prices and current momentum signals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, year

from barloom.ingest import exchange, lines
from barloom.momentum.strategy import (
    BASELINE_STRATEGY,
    SIGNAL_COLUMNS,
    MomentumStrategy,
)
from barloom.operators.keys import last_per_key
from barloom.prices.closes import MAIN_PRICES, SERIES_KEY, PriceDataset, closes
from barloom.schemas import OHLCV
from barloom.sources.datasets import read_or_empty
from barloom.streaming.sinks import LiveTable, SinkConfig, deduplicate_stream


def ingest_exchange_rows(sinks: SinkConfig, raw: DataFrame) -> LiveTable:
    """Append valid, deduplicated equity bars to ``live_bars`` and malformed rows to ``live_rejected_bars``."""
    validated_df = exchange.validate_equities(raw)
    warehouse = sinks.warehouse
    bars_df = deduplicate_stream(
        lines.valid(validated_df).select("symbol", "trade_date", *OHLCV)
    )
    bars_df = bars_df.withColumn("trade_year", year("trade_date"))
    rejected_df = lines.rejected(validated_df).select(
        *exchange.LINE_KEY, "reason", "raw_row_json"
    )
    queries = [
        sinks.append("live_bars", bars_df, "trade_year"),
        sinks.append("live_rejected_bars", rejected_df),
    ]
    return LiveTable(
        queries,
        lambda: read_or_empty(
            warehouse.spark, warehouse.path("live_bars"), bars_df.schema
        ),
    )


def track_latest_prices(sinks: SinkConfig, prices: DataFrame) -> LiveTable:
    """Upsert each series' latest positive close into ``latest_prices``. Corrections replace it; older bars do not."""
    quotes_df = prices.selectExpr(
        *SERIES_KEY, "trade_date AS price_date", "close_price", "ingested_at"
    )
    latest_df = last_per_key(
        quotes_df.filter("close_price > 0"),
        SERIES_KEY,
        ["price_date", "ingested_at", -col("close_price")],
    )
    return LiveTable(
        [sinks.upsert("latest_prices", latest_df)],
        lambda: sinks.warehouse.read("latest_prices"),
    )


def track_momentum_signals(
    sinks: SinkConfig,
    prices: DataFrame,
    dataset: PriceDataset = MAIN_PRICES,
    strategy: MomentumStrategy = BASELINE_STRATEGY,
) -> LiveTable:
    """Upsert each symbol's current signal into ``live_signals``.

    Each row stores the recent closes used to compute its signal. No other state is needed, because a date never
    re-enters the lookback window. Each micro-batch is merged with those closes, and only changed rows are written.
    """

    def compute_changed_signals(batch_df: DataFrame) -> DataFrame:
        state_df = sinks.warehouse.read("live_signals").select(
            "symbol", "recent_closes"
        )
        state_df = state_df.join(
            batch_df.select("symbol").distinct(), "symbol", "left_semi"
        )
        signals_df = strategy.latest_signals(
            closes(batch_df.union(state_df.select("symbol", inline("recent_closes"))))
        )
        return signals_df.join(state_df, state_df.columns, "left_anti")

    def read_signals() -> DataFrame:
        signals_df = sinks.warehouse.read("live_signals").filter(
            "base_date IS NOT NULL"
        )
        return signals_df.select("symbol", "price_date", "base_date", *SIGNAL_COLUMNS)

    bars_df = dataset.bars(prices).select("symbol", "trade_date", "close_price")
    return LiveTable(
        [sinks.upsert("live_signals", bars_df, compute_changed_signals)], read_signals
    )
