"""Deterministic spherical k-means, independent of row order and partitioning.

MLlib's k-means is seeded per partition, so its result changes with the file layout.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorline.functions.geo import AXES
from tremorline.session import materialize

_CANDIDATES_PER_CENTROID = 40
_MAX_ITERATIONS = 100
# Sums of decimals, unlike sums of doubles, do not depend on row order.
_EXACT_DECIMAL_TYPE = "decimal(28, 16)"


class KMeansResult(NamedTuple):
    centres: np.ndarray
    sizes: np.ndarray


def spherical_kmeans(
    points: DataFrame, k: int, tolerance: float = 0.01
) -> KMeansResult:
    """Find ``k`` centroids for unit vectors ``x``, ``y``, ``z``, or one per distinct point if there are fewer.

    Each iteration assigns all points and collects one row per cluster. The algorithm converges when
    another update would reduce the sum of squared distances by a fraction of at most ``tolerance``.
    """
    weighted_points = materialize(
        points.groupBy(*AXES).agg(F.count("*").alias("weight"))
    )
    # Weighted sampling without replacement: keep the points with the smallest exponential keys.
    uniform = (F.pmod(F.xxhash64(*AXES), F.lit(2**52)) + 0.5) / 2**52
    sample = (
        weighted_points.orderBy(-F.log(uniform) / F.col("weight"), *AXES)
        .limit(k * _CANDIDATES_PER_CENTROID)
        .collect()
    )
    candidates = np.array(sample, dtype=float).reshape(-1, 4)
    if len(candidates) <= k:
        return KMeansResult(candidates[:, :3], np.array([row.weight for row in sample]))

    centroids = _init_centroids(candidates[:, :3], k)
    for _ in range(_MAX_ITERATIONS):
        assignments = _assign_clusters(weighted_points, centroids)
        sizes, sums, cost = _aggregate_clusters(assignments, k)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        new_centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        if empty_clusters := np.flatnonzero(sizes == 0).tolist():
            new_centroids[empty_clusters] = (
                assignments.orderBy(F.desc("cost"), *AXES)
                .limit(len(empty_clusters))
                .select(*AXES)
                .collect()
            )
        elif (norms * (new_centroids - centroids) ** 2).sum() <= tolerance * cost:
            return KMeansResult(centroids, sizes)
        centroids = new_centroids
    raise RuntimeError(f"K-means did not settle in {_MAX_ITERATIONS} passes")


def _init_centroids(candidates: np.ndarray, k: int) -> np.ndarray:
    """Initialize with greedy k-means++: sample points by squared distance and keep the one that minimizes cost."""
    rng = np.random.default_rng(0)
    centroid_indices = [0]
    min_sq_distances = ((candidates - candidates[0]) ** 2).sum(axis=1)
    while len(centroid_indices) < k:
        trials = rng.choice(
            len(candidates), size=32, p=min_sq_distances / min_sq_distances.sum()
        )
        trial_sq_distances = np.minimum(
            min_sq_distances, ((candidates - candidates[trials, None]) ** 2).sum(axis=2)
        )
        best_trial = trial_sq_distances.sum(axis=1).argmin()
        centroid_indices.append(trials[best_trial])
        min_sq_distances = trial_sq_distances[best_trial]
    return candidates[centroid_indices]


def _assign_clusters(weighted_points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the index of each point's nearest centroid (``centre``) and the squared distance to it (``cost``)."""

    def assign_partition(batches):
        for batch in batches:
            costs = sum(
                (batch[axis].to_numpy()[:, None] - coords) ** 2
                for axis, coords in zip(AXES, centroids.T)
            )
            yield batch.append_column("centre", costs.argmin(axis=1)).append_column(
                "cost", costs.min(axis=1)
            )

    return weighted_points.mapInArrow(
        assign_partition,
        "x double, y double, z double, weight bigint, centre bigint, cost double",
    )


def _aggregate_clusters(
    assignments: DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each cluster's size and vector sum, and the total cost."""
    clusters = assignments.groupBy("centre").agg(
        F.sum("weight"),
        F.array(
            *(
                F.sum((F.col(axis) * F.col("weight")).cast(_EXACT_DECIMAL_TYPE))
                for axis in AXES
            )
        ),
        F.sum(F.col("cost") * F.col("weight")),
    )
    sizes = np.zeros(k, dtype=np.int64)
    sums = np.zeros((k, len(AXES)))
    costs = np.zeros(k)
    for cluster_id, *totals in clusters.collect():
        sizes[cluster_id], sums[cluster_id], costs[cluster_id] = totals
    return sizes, sums, costs.sum()
