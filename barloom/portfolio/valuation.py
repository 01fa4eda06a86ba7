"""Mark-to-market valuation of holdings, as of a single date or at every month end."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from barloom.errors import require
from barloom.functions.days import month_index
from barloom.ingest.trades import POSITION_KEY, signed_quantity
from barloom.operators.checkpoints import (
    MeasuredCheckpoint,
    checkpoint_and_measure,
    checkpoint_to_parquet,
)
from barloom.operators.columns import alias_columns
from barloom.operators.findings import as_findings
from barloom.operators.joins import skew_aware_join
from barloom.operators.keys import last_per_key
from barloom.prices.closes import MAX_PRICE_AGE_DAYS, filter_as_of
from barloom.prices.lookups import price_status


def market_value() -> Column:
    """Return ``quantity`` times ``close_price`` as a double."""
    return col("quantity").cast("double") * col("close_price").cast("double")


def _get_latest_closes(bars: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return the latest positive close per key. Map-side aggregation avoids shuffling the full price history."""
    valid_closes = bars.filter("close_price > 0").selectExpr(
        *key_columns, "trade_date AS price_date", "close_price"
    )
    return last_per_key(valid_closes, key_columns, ["price_date", -col("close_price")])


def with_latest_close(holdings: DataFrame, bars: DataFrame, as_of: date) -> DataFrame:
    """Add ``price_date`` and ``close_price`` from each symbol's latest close on or before ``as_of``."""
    return skew_aware_join(
        holdings, _get_latest_closes(filter_as_of(bars, as_of), ["symbol"]), ["symbol"]
    )


def value_holdings(
    holdings: DataFrame,
    bars: DataFrame,
    as_of: date,
    max_age_days: int = MAX_PRICE_AGE_DAYS,
) -> DataFrame:
    """Value each holding at its latest close. ``market_value`` is null if the price is MISSING or STALE."""
    require(max_age_days >= 0, "the maximum price age must not be negative")
    return (
        with_latest_close(holdings.select(*POSITION_KEY, "quantity"), bars, as_of)
        .withColumn("status", price_status(lit(as_of), max_age_days, "VALUED"))
        .withColumn("market_value", when(col("status") == "VALUED", market_value()))
    )


def find_unpriced_holdings(valuations: DataFrame) -> DataFrame:
    """Return a finding for each holding with a missing or stale price."""
    detail = expr(
        "coalesce('the latest close is of ' || price_date, 'there is no close')"
    )
    finding_type = expr("status || '_PRICE'")
    return as_findings(
        valuations.filter("status != 'VALUED'"),
        finding_type,
        concat_ws(":", *POSITION_KEY),
        detail,
    )


def compute_month_end_values(
    trades: DataFrame, bars: DataFrame, max_age_days: int = MAX_PRICE_AGE_DAYS
) -> DataFrame:
    """Count each account's open positions at every month's last session and value those with a recent close.

    Each position is shuffled as a single row and only exploded into months in the task that aggregates its account.
    """
    calendar = checkpoint_and_measure(
        _build_valuation_calendar(bars), start=F.min("month"), periods=F.max("period")
    )
    month_ends = calendar.lookup.filter(col("month") == month_index("valuation_date"))
    candidate_months = sequence(
        month_index("trade_date"), month_index(date_add("trade_date", max_age_days))
    )
    eligible_bars = (
        bars.withColumn("month", explode(candidate_months))
        .join(month_ends, "month")
        .filter(datediff("valuation_date", "trade_date").between(0, max_age_days))
    )
    aggregations = alias_columns(
        open_positions=count("*"),
        unpriced_positions=count_if(isnull("worth")),
        market_value=coalesce(F.sum("worth"), lit(0.0)),
    )
    # The join may sample the positions to detect skewed symbols, so checkpoint them to avoid rescanning the trades.
    positions = checkpoint_to_parquet(_build_holding_intervals(trades, calendar))
    return (
        skew_aware_join(
            positions, _closes_by_period(eligible_bars, calendar), ["symbol"]
        )
        .select(
            "account_id", transform("spells", _value_holding_interval).alias("spells")
        )
        .hint("rebalance", "account_id")
        .select("account_id", inline("spells"))
        .select("account_id", "since", posexplode("worths").alias("later", "worth"))
        .groupBy("account_id", expr("since + later AS period"))
        .agg(*aggregations)
        .join(broadcast(month_ends), "period")
        .select(
            "account_id",
            "valuation_date",
            "open_positions",
            "unpriced_positions",
            "market_value",
        )
    )


def _closes_by_period(
    eligible_bars: DataFrame, calendar: MeasuredCheckpoint
) -> DataFrame:
    """Build a ``closes`` array per symbol in period order, with nulls for periods that have no close."""
    entries = collect_list(struct("period", col("close_price").cast("double")))
    symbol_closes = _get_latest_closes(eligible_bars, ["symbol", "period"]).groupBy(
        "symbol"
    )
    symbol_closes = symbol_closes.agg(map_from_entries(entries).alias("found"))
    periods = sequence(lit(1), lit(calendar.measures["periods"] or 1))
    return symbol_closes.select(
        "symbol",
        transform(periods, lambda period: col("found")[period]).alias("closes"),
    )


def _value_holding_interval(spell: Column) -> Column:
    """Return a holding interval's first period (``since``) and per-period market values (``worths``) at ``closes``."""
    num_periods = spell["until"] - spell["since"] + 1
    closes = coalesce(
        F.slice("closes", spell["since"], num_periods),
        array_repeat(lit(None).cast("double"), num_periods),
    )
    market_values = transform(closes, lambda close: spell["quantity"] * close)
    return struct(*alias_columns(since=spell["since"], worths=market_values))


def _build_valuation_calendar(bars: DataFrame) -> DataFrame:
    """Map each ``month`` from the first close to the last to its next ``valuation_date`` and 1-based ``period``."""
    closes = bars.filter("close_price > 0")
    month_ends = closes.groupBy(month_index("trade_date").alias("month")).agg(
        F.max("trade_date").alias("day")
    )
    return (
        month_ends.agg(sort_array(collect_list(struct("month", "day"))).alias("ends"))
        .select("ends", posexplode("ends").alias("index", "last"))
        .selectExpr(
            "explode(sequence(coalesce(get(ends, index - 1).month + 1, last.month), last.month)) AS month",
            "last.day AS valuation_date",
            "index + 1 AS period",
        )
    )


def _build_holding_intervals(
    trades: DataFrame, calendar: MeasuredCheckpoint
) -> DataFrame:
    """Build each position's ``spells``: period intervals (``since`` to ``until``) with a constant positive ``quantity``.

    Trades are pre-aggregated by period, so the number of periods bounds the window partition and array sizes.
    """
    last_period = calendar.measures["periods"] or 0
    quantity_changes = (
        trades.withColumn(
            "month",
            greatest(month_index("trade_date"), lit(calendar.measures["start"] or 0)),
        )
        .join(calendar.lookup, "month")
        .groupBy(
            *POSITION_KEY,
            expr("if(trade_date > valuation_date, period + 1, period) AS since")
        )
        .agg(F.sum(signed_quantity()).alias("change"))
        .filter(col("since") <= last_period)
    )
    window = Window.partitionBy(*POSITION_KEY).orderBy("since")
    interval_columns = alias_columns(
        quantity=F.sum("change").over(window),
        until=lead("since", 1, last_period + 1).over(window) - 1,
    )
    holding_intervals = quantity_changes.select(
        *POSITION_KEY, "since", *interval_columns
    ).filter("quantity > 0")
    interval_array = collect_list(
        struct("since", "until", col("quantity").cast("double").alias("quantity"))
    )
    return holding_intervals.groupBy(*POSITION_KEY).agg(interval_array.alias("spells"))
