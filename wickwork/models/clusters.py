"""Clustering of symbols by intraday trading activity.

k-means only converges to a local optimum, so a good result takes many restarts. The restarts run
on a bounded-size grid summary of the symbols, and Spark then refines the best result on the full
dataset. Results do not depend on how the input is partitioned.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    struct,
)

from wickwork.functions.times import utc_hour_of_day
from wickwork.functions.validity import is_valid_for_analytics

MIN_TRADES = 20
NUM_CLUSTERS = 3
HOURS_PER_SHARE = 6
SHARE_COLUMNS = tuple(f"share_{hour:02}" for hour in range(0, 24, HOURS_PER_SHARE))

# The shares sum to 1, so the grid summary has O(GRID_STEPS^3) cells.
GRID_STEPS = 24
NUM_RESTARTS = 40
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-4


def activity_shares(trades: DataFrame, min_trades: int = MIN_TRADES) -> DataFrame:
    """Compute the fraction of trades in each quarter of the UTC day, per symbol with at least ``min_trades``."""
    quarter = floor(utc_hour_of_day("ts") / HOURS_PER_SHARE)
    shares = (
        (count_if(quarter == index) / count("*")).alias(name)
        for index, name in enumerate(SHARE_COLUMNS)
    )
    activity = (
        trades.filter(is_valid_for_analytics())
        .groupBy("currency")
        .agg(count("*").alias("trades"), *shares)
    )
    return activity.filter(col("trades") >= min_trades)


def fit_centroids(shares: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Fit k-means and return each ``cluster`` ID with its centroid. ``shares`` is scanned several times."""
    centroids = _initialize_centroids(*_aggregate_to_grid(shares), num_clusters)
    for _ in range(MAX_ITERATIONS if len(centroids) else 0):
        updated = _update_centroids(shares, centroids, num_clusters)
        if (
            updated.shape == centroids.shape
            and np.abs(updated - centroids).max() < CONVERGENCE_TOLERANCE
        ):
            break
        centroids = updated
    rows = [
        (cluster_id, *centroid)
        for cluster_id, centroid in enumerate(sorted(centroids.tolist()))
    ]
    return shares.sparkSession.createDataFrame(
        rows, ", ".join(["cluster int", *(f"{name} double" for name in SHARE_COLUMNS)])
    )


def assign(shares: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add a ``cluster`` column with the ID of the nearest centroid."""
    points = np.array(
        [
            row[1:]
            for row in centroids.select("cluster", *SHARE_COLUMNS)
            .orderBy("cluster")
            .collect()
        ]
    )
    return shares.withColumn(
        "cluster", _nearest_centroid(points)["cluster"] if len(points) else lit(0)
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster`` ID."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids.tolist()):
        distance = sum(
            F.pow(col(name) - value, 2) for name, value in zip(SHARE_COLUMNS, centroid)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(cluster_id).alias("cluster"))
        )
    return array_min(array(*candidates))


def _update_centroids(
    shares: DataFrame, centroids: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run one Lloyd iteration. If a cluster is missing, seed it with the symbol farthest from its centroid."""
    clusters = (
        shares.withColumn("nearest", _nearest_centroid(centroids))
        .groupBy("nearest.cluster")
        .agg(
            array(*(avg(name) for name in SHARE_COLUMNS)).alias("mean"),
            F.max(
                struct("nearest.distance", array(*SHARE_COLUMNS).alias("point"))
            ).alias("worst"),
            (F.min(array(*SHARE_COLUMNS)) < F.max(array(*SHARE_COLUMNS))).alias(
                "is_mixed"
            ),
        )
    )
    clusters = sorted(clusters.collect())
    means = [cluster.mean for cluster in clusters]
    outliers = [cluster.worst for cluster in clusters if cluster.is_mixed]
    if len(means) < num_clusters and outliers:
        means.append(max(outliers).point)
    return np.array(means)


def _aggregate_to_grid(shares: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bin symbols into a grid and return each cell's mean shares and symbol count."""
    ranges = (F.max(name) - F.min(name) for name in SHARE_COLUMNS)
    step = (shares.agg(greatest(*ranges)).first()[0] or 1.0) / GRID_STEPS
    cells = shares.groupBy(
        array(*(floor(col(name) / step) for name in SHARE_COLUMNS)).alias("cell")
    )
    cells = sorted(
        cells.agg(array(*(avg(name) for name in SHARE_COLUMNS)), count("*")).collect()
    )
    return np.array([cell[1] for cell in cells]), np.array(
        [cell[2] for cell in cells], float
    )


def _initialize_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the lowest-cost centroids from several weighted k-means++ runs (Arthur and Vassilvitskii, 2007)."""
    if len(points) <= num_clusters:
        return points
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centroids) < num_clusters:
            costs = weights * squared_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
        for _ in range(MAX_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            means = np.array(
                [
                    np.average(points[labels == n], 0, weights[labels == n])
                    for n in np.unique(labels)
                ]
            )
            if np.array_equal(means, centroids):
                break
            centroids = means
        return centroids

    return min(
        (run_kmeans() for _ in range(NUM_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
