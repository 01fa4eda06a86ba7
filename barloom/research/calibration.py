"""Calibrate recommendation scores to the probability of a subsequent price increase."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from barloom.momentum.outcomes import completed, with_future_close
from barloom.operators.checkpoints import checkpoint
from barloom.research.logistic import fit_logistic
from barloom.research.models import FitResult

STRATEGY_KEY = ["strategy_name", "strategy_version"]


def fit_score_calibration(
    recommendations_df: DataFrame, prices_df: DataFrame, as_of: date
) -> FitResult:
    """Fit an unregularised logistic regression per strategy that predicts a price increase from the score.

    Under perfect separation the maximum likelihood estimate does not exist, so the model columns are null.
    """
    examples_df = completed(
        with_future_close(
            recommendations_df.filter("score BETWEEN 0 AND 1"), prices_df, as_of
        )
    )
    score_counts_df = checkpoint(
        examples_df.groupBy(*STRATEGY_KEY, col("score").cast("double").alias("x")).agg(
            expr("count(*) AS trials"),
            expr("count_if(future_close_price > reference_price) AS rises"),
        )
    )
    fitted_df = fit_logistic(score_counts_df, STRATEGY_KEY)
    calibration_df = fitted_df.selectExpr(
        *STRATEGY_KEY,
        "trials AS example_count",
        "rises AS rose_count",
        "1 / (1 + exp(-intercept)) AS probability_at_0",
        "1 / (1 + exp(-intercept - slope)) AS probability_at_1",
        "log_loss",
    )
    models_df = fitted_df.selectExpr(
        "concat_ws(':', strategy_name, strategy_version) AS subject",
        "map('intercept', intercept, 'slope', slope) AS parameters",
        "map('examples', trials, 'log_loss', log_loss) AS metrics",
    )
    return FitResult("score_calibration", calibration_df, models_df)
