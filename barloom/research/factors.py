"""The market's dominant risk factor: the first principal component of daily returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    inline,
    lit,
    size,
    struct,
    unix_date,
    when,
)

from barloom.functions.returns import has_variation
from barloom.operators.checkpoints import checkpoint
from barloom.operators.columns import alias_columns
from barloom.prices.closes import daily_returns

_LANCZOS_BLOCK_SIZE = 128
_TOLERANCE = 1e-11


def build_return_series(closes_df: DataFrame, min_returns: int) -> DataFrame:
    """Collect ``returns`` and epoch ``days`` as parallel arrays per symbol with at least ``min_returns`` returns."""
    entry = struct(unix_date("trade_date").alias("day"), "daily_return")
    # Averaging identical doubles can introduce rounding error, which would give a constant series nonzero variance.
    mean = when(has_variation("daily_return"), avg("daily_return")).otherwise(
        F.min("daily_return")
    )
    series_df = (
        daily_returns(closes_df)
        .groupBy("symbol")
        .agg(*alias_columns(entries=collect_list(entry), mean=mean))
    )
    return series_df.filter(size("entries") >= min_returns).selectExpr(
        "symbol", "entries.day AS days", "entries.daily_return AS returns", "mean"
    )


def market_factor_loadings(closes_df: DataFrame, min_returns: int = 40) -> DataFrame:
    """Compute each symbol's ``loading`` on the market factor and the factor's explained variance ratio.

    Symbols far outnumber sessions, so the eigenproblem is solved in the session dimension. Each symbol's centred
    returns are then projected onto the resulting factor time series.
    """
    series_df = checkpoint(build_return_series(closes_df, min_returns))
    centred_df = series_df.select(
        "symbol", "mean", inline(arrays_zip("days", "returns"))
    ).selectExpr("symbol", "days AS day", "returns - mean AS excess")
    session_stats = (
        centred_df.groupBy("day")
        .agg(F.sum("excess"), F.sum(col("excess") ** 2))
        .toArrow()
        .sort_by("day")
    )
    days, market_excess, sum_squares = (
        column.to_numpy() for column in session_stats.columns
    )
    if not sum_squares.any():
        null_exprs = ("double(NULL) AS loading", "double(NULL) AS explained_share")
        return series_df.selectExpr(
            "symbol", "bigint(size(days)) AS return_count", *null_exprs
        )
    eigenvalue, eigenvector = _compute_top_eigenpair(series_df, days)
    weights = (
        eigenvector
        / np.sqrt(eigenvalue)
        * (-1 if eigenvector @ market_excess < 0 else 1)
    )
    weights_df = closes_df.sparkSession.createDataFrame(
        pa.table({"day": days, "weight": weights})
    )
    return (
        centred_df.join(broadcast(weights_df), "day")
        .groupBy("symbol")
        .agg(
            *alias_columns(
                return_count=count("*"), loading=F.sum(col("excess") * col("weight"))
            )
        )
        .withColumn("explained_share", lit(float(eigenvalue / sum_squares.sum())))
    )


def _compute_top_eigenpair(
    series_df: DataFrame, days: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the top eigenvalue and eigenvector of the session covariance matrix using the block Lanczos method.

    Each pass over the data expands the Krylov subspace. A few passes usually suffice, even when the leading
    eigenvalues are close. In the worst case, the basis grows to span the full space and the result is exact.
    """
    basis = cov_times_basis = np.zeros((len(days), 0))
    directions = np.random.default_rng(0).standard_normal(
        (len(days), _LANCZOS_BLOCK_SIZE)
    )
    while True:
        basis_block = np.linalg.qr(np.hstack([basis, directions]))[0][
            :, basis.shape[1] :
        ]
        directions = _multiply_covariance(series_df, days, basis_block)
        basis = np.hstack([basis, basis_block])
        cov_times_basis = np.hstack([cov_times_basis, directions])
        ritz_values, ritz_coefficients = np.linalg.eigh(basis.T @ cov_times_basis)
        eigenvalue = ritz_values[-1]
        eigenvector = basis @ ritz_coefficients[:, -1]
        has_converged = (
            np.linalg.norm(
                cov_times_basis @ ritz_coefficients[:, -1] - eigenvalue * eigenvector
            )
            <= _TOLERANCE * eigenvalue
        )
        if has_converged or basis.shape[1] == len(days):
            return eigenvalue, eigenvector


def _multiply_covariance(
    series_df: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply the sum of per-symbol outer products by ``basis``, aggregating a partial sum from each partition."""

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(basis)
        for chunk in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_LANCZOS_BLOCK_SIZE)
        ):
            row_indices = np.repeat(
                np.arange(len(chunk)), chunk["days"].value_lengths()
            )
            day_indices = np.searchsorted(days, chunk["days"].flatten())
            centred = np.zeros((len(chunk), len(days)))
            centred[row_indices, day_indices] = (
                chunk["returns"].flatten().to_numpy()
                - chunk["mean"].to_numpy()[row_indices]
            )
            total += centred.T @ (centred @ basis)
        yield pa.record_batch({"session": np.arange(len(days)), "sums": list(total)})

    partial_sums_df = series_df.mapInArrow(
        compute_partial_sum, "session long, sums array<double>"
    )
    sums_df = partial_sums_df.groupBy("session").agg(
        vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    )
    return np.stack(sums_df.toArrow().sort_by("session")["sums"].to_numpy())
