"""Streaming aggregation of trades into net positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barloom.functions.rules import first_match
from barloom.ingest import lines, trades
from barloom.operators.columns import alias_columns
from barloom.schemas import TRADE_FIELDS
from barloom.streaming.sinks import LiveTable, SinkConfig, deduplicate_stream


def track_positions(sinks: SinkConfig, raw: DataFrame) -> LiveTable:
    """Update ``live_positions`` from deduplicated trades and append malformed rows to ``live_rejected_trades``."""
    validated_df = trades.validate_rows(raw)
    aggregates = alias_columns(
        quantity=F.sum(trades.signed_quantity()),
        trade_count=count("*"),
        last_trade_date=F.max("trade_date"),
    )
    positions_df = (
        deduplicate_stream(lines.valid(validated_df).select(*TRADE_FIELDS))
        .groupBy(*trades.POSITION_KEY)
        .agg(*aggregates)
        .withColumn(
            "status",
            first_match({"OPEN": "quantity > 0", "OVERSOLD": "quantity < 0"}, "CLOSED"),
        )
    )
    rejected_df = lines.rejected(validated_df).select(
        "source_file", "line_number", "reason", "raw_row_json"
    )
    queries = [
        sinks.upsert("live_positions", positions_df),
        sinks.append("live_rejected_trades", rejected_df),
    ]
    return LiveTable(queries, lambda: sinks.warehouse.read("live_positions"))
