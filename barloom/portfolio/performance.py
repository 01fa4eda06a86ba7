"""Money-weighted returns per account."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    lit,
    sort_array,
    struct,
    when,
)

from barloom.ingest.trades import signed_quantity
from barloom.operators.columns import alias_columns
from barloom.operators.tasks import register_pickle_by_value
from barloom.portfolio.valuation import market_value, with_latest_close

register_pickle_by_value(__name__)

MIN_RATE = -0.99
MAX_RATE = 10.0
TOLERANCE = 1e-7
_BISECTION_STEPS = math.ceil(math.log2((MAX_RATE - MIN_RATE) / TOLERANCE))


def money_weighted_returns(
    trades: DataFrame, bars: DataFrame, as_of: date
) -> DataFrame:
    """Compute each account's annual internal rate of return (IRR) from its cash flows and market value at ``as_of``.

    Cash flows are netted per day, so each account's array has at most one element per date. The rate is null unless
    the account's net future value changes sign between ``MIN_RATE`` and ``MAX_RATE``.
    """
    cash_flow = -signed_quantity().cast("double") * col("unit_price").cast(
        "double"
    ) - col("fees").cast("double")
    # Grouping sets produce each account's per-symbol and per-day totals in a single pass over the trades.
    trade_totals = (
        trades.filter(col("trade_date") <= as_of)
        .groupingSets(
            [["account_id", "symbol"], ["account_id", "trade_date"]],
            "account_id",
            "symbol",
            "trade_date",
        )
        .agg(
            *alias_columns(
                trades=count("*"),
                quantity=F.sum(signed_quantity()),
                amount=F.sum(cash_flow),
            )
        )
    )
    is_daily_total = col("trade_date").isNotNull()
    dated_cash_flow = struct(
        (datediff(lit(as_of), "trade_date") / 365).alias("years"), "amount"
    )
    accounts = (
        with_latest_close(trade_totals, bars, as_of)
        .groupBy("account_id")
        .agg(
            *alias_columns(
                trade_count=F.sum(when(is_daily_total, col("trades"))),
                final_value=coalesce(F.sum(market_value()), lit(0.0)),
                flows=sort_array(collect_list(when(is_daily_total, dated_cash_flow))),
            )
        )
    )
    irr = arrow_udf(_solve_irr, "double")("flows", "final_value")
    return accounts.withColumn("annual_return", irr).selectExpr(
        "account_id",
        "trade_count",
        "final_value",
        "annual_return IS NOT NULL AS solved",
        "annual_return",
    )


def _solve_irr(flows: pa.Array, final_values: pa.Array) -> pa.Array:
    """Solve for the IRR of every account in a batch using vectorised bisection."""
    years, amounts = (field.to_numpy() for field in flows.flatten().flatten())
    account_indices = np.repeat(np.arange(len(flows)), flows.value_lengths())

    def compute_net_value_signs(rates: np.ndarray) -> np.ndarray:
        future_values = amounts * np.exp(np.log1p(rates)[account_indices] * years)
        return np.sign(
            final_values.to_numpy()
            + np.bincount(account_indices, future_values, len(flows))
        )

    low = np.full(len(flows), MIN_RATE)
    step = MAX_RATE - MIN_RATE
    low_signs = compute_net_value_signs(low)
    is_bracketed = low_signs * compute_net_value_signs(low + step) < 0
    for _ in range(_BISECTION_STEPS):
        step /= 2
        low = np.where(
            compute_net_value_signs(low + step) == low_signs, low + step, low
        )
    return pa.array(low + step / 2, mask=~is_bracketed)
