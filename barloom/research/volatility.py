"""Forecast a symbol's future volatility from its trailing volatility."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lead,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from barloom.functions.returns import has_variation
from barloom.operators.checkpoints import checkpoint
from barloom.operators.columns import alias_columns
from barloom.prices.closes import symbol_date_window
from barloom.research.features import VOLATILITY_SESSIONS, with_rolling_stddev
from barloom.research.models import FitResult, build_market_model_summary


def fit_volatility_forecast(
    closes: DataFrame, split_date: date, sessions: int = VOLATILITY_SESSIONS
) -> FitResult:
    """Fit a least-squares linear regression and evaluate it using a time-based train/test split.

    Training examples have a label window that ends before ``split_date``; test examples are dated on or after it.
    Examples that span the split are excluded from both sets, so test returns never leak into training.
    """
    examples_df = checkpoint(
        with_rolling_stddev(closes, sessions)
        .select(
            "symbol",
            *alias_columns(
                as_of_date=col("trade_date"),
                trailing_volatility=col("deviation"),
                future_volatility=lead("deviation", sessions).over(
                    symbol_date_window()
                ),
                is_training=lead("trade_date", sessions).over(symbol_date_window())
                < split_date,
            ),
        )
        .dropna()
        .filter(col("is_training") | (col("as_of_date") >= split_date))
    )
    x = col("trailing_volatility")
    y = col("future_volatility")
    regression_exprs = alias_columns(
        intercept=when(has_variation(x), regr_intercept(y, x)),
        slope=when(has_variation(x), regr_slope(y, x)),
        training_examples=count("*"),
    )
    model = examples_df.filter("is_training").agg(*regression_exprs).first()
    prediction = _double_literal(model.intercept) + _double_literal(model.slope) * x
    predictions_df = (
        examples_df.filter("NOT is_training")
        .drop("is_training")
        .withColumn("predicted_volatility", prediction)
    )
    metric_exprs = alias_columns(
        held_out_examples=count("*"),
        held_out_mse=avg((col("predicted_volatility") - y) ** 2),
        no_change_mse=avg((x - y) ** 2),
    )
    metrics = {
        "training_examples": model.training_examples,
        **predictions_df.agg(*metric_exprs).first().asDict(),
    }
    parameters = {
        "intercept": model.intercept,
        "slope": model.slope,
        "sessions": sessions,
    }
    return FitResult(
        "volatility_forecast",
        predictions_df,
        build_market_model_summary(closes.sparkSession, parameters, metrics),
    )


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")
