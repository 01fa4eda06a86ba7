"""Distributed logistic regression that fits one model per group in parallel.

Each Newton iteration is a single aggregation, so neither group size nor group count is limited by one machine. Each
group's state holds its linear predictor, ``level + slope * (x - centre)``, and the step to try in the next iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from barloom.errors import InvalidDataError
from barloom.operators.checkpoints import checkpoint_and_measure
from barloom.operators.columns import alias_columns
from barloom.operators.keys import join_by_key

_MAX_ITERATIONS = 200
_STEP_TOLERANCE = 1e-5


def fit_logistic(counts_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Fit ``rises`` out of ``trials`` on ``x`` by maximum likelihood, returning ``intercept``, ``slope``, ``log_loss``.

    All three are null for groups whose outcomes are separable by ``x``. ``counts_df`` is scanned on every iteration
    and should be checkpointed.
    """
    positive_class_x = when(col("rises") > 0, col("x"))
    negative_class_x = when(col("rises") < col("trials"), col("x"))
    totals_df = counts_df.groupBy(*group_cols).agg(
        *alias_columns(
            trials=F.sum("trials"),
            rises=F.sum("rises"),
            centre=F.sum(col("x") * col("trials")) / F.sum("trials"),
            overlaps=(F.min(positive_class_x) < F.max(negative_class_x))
            & (F.max(positive_class_x) > F.min(negative_class_x)),
        )
    )
    initial_state_df = totals_df.filter("overlaps").selectExpr(
        *group_cols,
        "centre",
        "ln(rises / (trials - rises)) AS level",
        *[f"0D AS {name}" for name in ("slope", "level_step", "slope_step")],
        "double('inf') AS loss",
        "false AS settled",
    )
    return (
        totals_df.drop("centre")
        .join(
            _iterate_until_converged(counts_df, initial_state_df, group_cols),
            group_cols,
            "left",
        )
        .selectExpr(
            *group_cols,
            "trials",
            "rises",
            "level + level_step - (slope + slope_step) * centre AS intercept",
            "slope + slope_step AS slope",
            "loss / trials AS log_loss",
        )
    )


def _iterate_until_converged(
    counts_df: DataFrame, active_df: DataFrame, group_cols: list[str]
) -> DataFrame:
    converged_df = active_df.limit(0)
    for _ in range(_MAX_ITERATIONS):
        state_df = _compute_newton_steps(
            _evaluate_steps(counts_df, active_df, group_cols), group_cols
        ).unionByName(converged_df)
        state_checkpoint = checkpoint_and_measure(
            state_df, moving=count_if(~col("settled"))
        )
        active_df = state_checkpoint.lookup.filter("NOT settled")
        converged_df = state_checkpoint.rows.filter("settled")
        if not state_checkpoint.measures["moving"]:
            return converged_df
    raise InvalidDataError(f"some fits did not settle within {_MAX_ITERATIONS} passes")


def _evaluate_steps(
    counts_df: DataFrame, state_df: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Compute each model's loss, gradient (``g_*``) and Hessian (``h_*``) after applying its proposed step."""
    dx = col("dx")
    positives = col("rises")
    negatives = col("trials") - col("rises")
    positive_loss = col("rise_loss")
    negative_loss = col("other_loss")
    residual = positives * exp(-negative_loss) - negatives * exp(-positive_loss)
    weight = col("trials") * exp(-positive_loss - negative_loss)
    agg_exprs = alias_columns(
        new_loss=F.sum(positives * positive_loss + negatives * negative_loss),
        g_level=F.sum(residual),
        g_slope=F.sum(residual * dx),
        h_level=F.sum(weight),
        h_both=F.sum(weight * dx),
        h_slope=F.sum(weight * dx * dx),
    )
    return (
        join_by_key(counts_df, state_df, group_cols, "inner")
        .withColumn("dx", expr("x - centre"))
        .withColumn("logit", expr("level + level_step + (slope + slope_step) * dx"))
        .withColumns(
            {
                "rise_loss": _softplus(-col("logit")),
                "other_loss": _softplus(col("logit")),
            }
        )
        .groupBy(*state_df.columns)
        .agg(*agg_exprs)
    )


def _softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def _compute_newton_steps(evaluated_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Accept the step and propose the next Newton step if the loss did not increase; otherwise reject and halve it.

    Recentring on the weighted mean decouples level and slope, which keeps steep fits numerically accurate.
    """
    update_branches = {
        "centre": ("centre + shift", "centre"),
        "level": ("level + level_step + (slope + slope_step) * shift", "level"),
        "slope": ("slope + slope_step", "slope"),
        "level_step": ("try_divide(g_level, h_level)", "level_step / 2"),
        "slope_step": (
            "try_divide(g_slope - g_level * shift, h_slope - h_both * shift)",
            "slope_step / 2",
        ),
        "loss": ("new_loss", "loss"),
    }
    update_exprs = [
        f"if(taken, {if_accepted}, {if_rejected}) AS {name}"
        for name, (if_accepted, if_rejected) in update_branches.items()
    ]
    step_size = expr("greatest(abs(level_step), abs(slope_step) / (1 + abs(slope)))")
    return (
        evaluated_df.withColumn("taken", expr("new_loss <= loss * (1 + 1e-12)"))
        .withColumn("shift", try_divide("h_both", "h_level"))
        .selectExpr(*group_cols, *update_exprs)
        .fillna(0.0, ["level_step", "slope_step"])
        .withColumn("settled", step_size < _STEP_TOLERANCE)
    )
