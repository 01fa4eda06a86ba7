"""Positions and cost basis computed from ordered trades. Trades may be arbitrarily skewed towards one position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    format_string,
    struct,
    try_divide,
    when,
)

from barloom.functions.rules import first_match
from barloom.ingest.trades import POSITION_KEY, TRADE_ORDER, Trades, signed_quantity
from barloom.operators.columns import alias_columns
from barloom.operators.findings import as_findings
from barloom.operators.ordered import (
    OrderedGroups,
    GroupAggregate,
    running_product,
    running_sum,
)


def positions(trades: Trades) -> DataFrame:
    """Return OPEN and OVERSOLD positions. A position is OVERSOLD if its running quantity was ever negative."""
    quantity_changes = trades.rows.select(
        *POSITION_KEY, *TRADE_ORDER, signed_quantity().alias("change")
    )
    ordered_changes = OrderedGroups.slicing(
        quantity_changes, POSITION_KEY, TRADE_ORDER, trades.large_positions()
    )
    first_oversell = F.min(when(col("held") < 0, struct(*TRADE_ORDER)))[
        "transaction_id"
    ]
    return (
        ordered_changes.with_totals(held=running_sum("change"))
        .rows.groupBy(*POSITION_KEY)
        .agg(
            *alias_columns(
                quantity=F.sum("change"),
                trade_count=count("*"),
                first_oversell_id=first_oversell,
            )
        )
        .withColumn(
            "status",
            first_match(
                {"OVERSOLD": "first_oversell_id IS NOT NULL", "OPEN": "quantity > 0"}
            ),
        )
        .filter("status IS NOT NULL")
    )


def find_oversold_positions(account_positions: DataFrame) -> DataFrame:
    """Return a finding for each oversold position."""
    detail = format_string(
        "transaction %s sells more than is held", "first_oversell_id"
    )
    return as_findings(
        account_positions.filter("status = 'OVERSOLD'"),
        "OVERSOLD",
        concat_ws(":", *POSITION_KEY),
        detail,
    )


def compute_average_costs(trades: Trades) -> DataFrame:
    """Compute the moving-average cost basis and cost of sales for positions that were never oversold.

    No iteration is needed because each sale reduces all earlier purchases by the same fraction. A purchase's remaining
    cost is its original cost times the fractions retained after later sales: a running product in reverse trade order.
    """
    notional = col("quantity").cast("double") * col("unit_price").cast("double")
    is_buy = col("side") == "BUY"
    flow_columns = alias_columns(
        change=signed_quantity(),
        paid=when(is_buy, notional + col("fees")).otherwise(0.0),
        received=when(~is_buy, notional - col("fees")).otherwise(0.0),
    )
    trades_desc = OrderedGroups.slicing(
        trades.rows.select(*POSITION_KEY, *TRADE_ORDER, *flow_columns),
        POSITION_KEY,
        [desc(name) for name in TRADE_ORDER],
        trades.large_positions(),
    )
    quantity_before = col("final") - col("since")
    quantity_after = quantity_before + col("change")
    retained_fraction = try_divide(
        quantity_after.cast("double"), quantity_before.cast("double")
    )
    running_totals = trades_desc.with_totals(
        since=running_sum("change"), final=GroupAggregate("change", F.sum)
    ).with_totals(
        kept=running_product(when(col("change") < 0, retained_fraction).otherwise(1.0))
    )
    position_totals = running_totals.rows.groupBy(*POSITION_KEY).agg(
        *alias_columns(
            lowest=F.min(quantity_after),
            quantity=F.sum("change"),
            cost_basis=F.sum(col("paid") * col("kept")),
            cost_of_sales=F.sum(col("paid") * (1 - col("kept"))),
            sale_proceeds=F.sum("received"),
        )
    )
    average_cost = try_divide("cost_basis", "quantity").alias("average_cost")
    valid_positions = position_totals.filter("lowest >= 0")
    return valid_positions.select(
        *POSITION_KEY,
        "quantity",
        "cost_basis",
        average_cost,
        "cost_of_sales",
        "sale_proceeds"
    )
