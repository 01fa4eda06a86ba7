"""Detect market regimes by clustering sessions on mean return and mean absolute return."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, avg, col, count, lit

from barloom.operators.checkpoints import checkpoint
from barloom.operators.columns import alias_columns
from barloom.prices.closes import daily_returns
from barloom.research.models import FitResult, build_market_model_summary

FEATURES = ("mean_return", "mean_abs_return")
_NUM_RANDOM_INITS = 20
_MAX_ITERATIONS = 300


def fit_market_regimes(
    closes_df: DataFrame, num_regimes: int = 3, min_symbols: int = 5, seed: int = 0
) -> FitResult:
    """Assign each session a ``regime`` using k-means, with regimes numbered from least to most volatile.

    Spark aggregates the returns into two features per session. Only these aggregates, a few thousand points for
    decades of history, are collected to the driver to fit the centroids.
    """
    daily_return = col("daily_return")
    sessions_df = checkpoint(
        daily_returns(closes_df)
        .groupBy("trade_date")
        .agg(
            *alias_columns(
                symbol_count=count("*"),
                mean_return=avg(daily_return),
                mean_abs_return=avg(F.abs(daily_return)),
            )
        )
        .filter(col("symbol_count") >= min_symbols)
    )
    points = np.array(
        [
            row[1:]
            for row in sorted(sessions_df.select("trade_date", *FEATURES).collect())
        ]
    )
    parameters = {"regimes": num_regimes, "seed": seed}
    metrics = {"sessions": len(points)}
    regime = lit(None)
    if len(np.unique(points, axis=0)) >= num_regimes:
        mean = points.mean(axis=0)
        scale = np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), 1.0)
        centroids, metrics["inertia"] = _fit_best_centroids(
            (points - mean) / scale, num_regimes, seed
        )
        centroids = centroids[np.lexsort(centroids.T)] * scale + mean
        regime = _find_nearest_centroid(centroids, scale)
        parameters |= {f"scale:{name}": value for name, value in zip(FEATURES, scale)}
        parameters |= {
            f"{index}:{FEATURES[axis]}": value
            for (index, axis), value in np.ndenumerate(centroids)
        }
    regimes_df = sessions_df.withColumn("regime", regime.cast("int"))
    return FitResult(
        "market_regime",
        regimes_df,
        build_market_model_summary(closes_df.sparkSession, parameters, metrics),
    )


def _find_nearest_centroid(centroids: np.ndarray, scale: np.ndarray) -> Column:
    def squared_distance(centroid: np.ndarray) -> Column:
        return sum(
            ((col(name) - float(coordinate)) / float(feature_scale)) ** 2
            for name, coordinate, feature_scale in zip(FEATURES, centroid, scale)
        )

    distances = array(*map(squared_distance, centroids))
    return array_position(distances, array_min(distances)) - 1


def _fit_best_centroids(
    points: np.ndarray, num_clusters: int, seed: int
) -> tuple[np.ndarray, float]:
    """Run k-means from several initialisations and return the fit with the lowest inertia.

    One initialisation uses equal-frequency volatility bins, so the result is never worse than that baseline.
    """
    volatility_bins = np.array_split(points[np.lexsort(points.T)], num_clusters)
    initial_centroids = [
        np.array([bin_points.mean(axis=0) for bin_points in volatility_bins])
    ]
    rng = np.random.default_rng(seed)
    unique_points = np.unique(points, axis=0)
    initial_centroids += [
        rng.choice(unique_points, num_clusters, replace=False)
        for _ in range(_NUM_RANDOM_INITS)
    ]
    return min(
        (_run_kmeans(points, centroids) for centroids in initial_centroids),
        key=lambda result: round(result[1], 9),
    )


def _run_kmeans(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm, reseeding empty clusters with the point farthest from its nearest centroid."""
    for _ in range(_MAX_ITERATIONS):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels, min_distances = distances.argmin(axis=1), distances.min(axis=1)
        clusters = [points[labels == index] for index in range(len(centroids))]
        new_centroids = np.array(
            [
                cluster.mean(axis=0) if len(cluster) else points[min_distances.argmax()]
                for cluster in clusters
            ]
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids, float(min_distances.sum())
