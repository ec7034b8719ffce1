"""Reproducible k-means.

MLlib's KMeans uses a single initialization that depends on partitioning. Segments stored as a dimension must be
deterministic and robust to poor initialization. This module compares several initializations on a bounded grid
summary, refines the best one over all rows, and uses fixed-point arithmetic to keep sums exact.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_min,
    count,
    count_if,
    expr,
    lit,
)

MAX_SUMMARY_CELLS = 4096
NUM_INITIALIZATIONS = 16
CONVERGENCE_TOLERANCE = 0.005
MAX_ITERATIONS = 200
_GRID_RESOLUTIONS = (2, 4, 6, 8, 12, 16, 24, 32, 48)


@dataclass(frozen=True)
class KMeansResult:
    """The centroids used to assign points (``anchors``), and the ``means`` and ``sizes`` of the resulting clusters."""

    columns: Sequence[str]
    anchors: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the 1-based cluster id as ``segment_id`` and the distance to the cluster mean as ``centre_distance``."""
        assigned = points.withColumn(
            "segment_id", _nearest_centroid(self.columns, self.anchors)
        )
        squared_distance = f"element_at({_squared_distances_sql(self.columns, self.means)}, segment_id)"
        return assigned.withColumn("centre_distance", expr(f"sqrt({squared_distance})"))


def fit_kmeans(points: DataFrame, columns: Sequence[str], k: int) -> KMeansResult:
    """Fit ``k`` clusters, or one per distinct point if there are fewer. Feature values must be finite."""
    features = array(*columns)
    low, high = points.agg(
        F.min(array_min(features)), F.max(array_max(features))
    ).first()
    if low is None:
        return KMeansResult(
            columns,
            np.empty((0, len(columns))),
            np.empty((0, len(columns))),
            np.empty(0, int),
        )
    aggregations = [
        *(_exact_mean(name, max(abs(low), abs(high))) for name in columns),
        count("*"),
    ]

    cells = _collect_group_aggregates(
        points,
        _assign_grid_cell(points, columns, low, (high - low) or 1.0),
        aggregations,
    )
    centroids = _select_initial_centroids(cells[:, :-1], cells[:, -1], k)
    previous = None
    for _ in range(MAX_ITERATIONS):
        centroids = _add_missing_centroids(points, columns, centroids, k)
        cluster_id = _nearest_centroid(columns, centroids)
        is_reassigned = (
            cluster_id != _nearest_centroid(columns, previous.anchors)
            if previous
            else lit(True)
        )
        summary = _collect_group_aggregates(
            points, cluster_id, [*aggregations, count_if(is_reassigned)]
        )
        means = summary[:, :-2]
        sizes = summary[:, -2].astype(int)
        num_reassigned = summary[:, -1].sum()
        if num_reassigned <= CONVERGENCE_TOLERANCE * sizes.sum():
            return previous
        no_empty_clusters = len(means) == len(centroids)
        centroids, previous = means, (
            KMeansResult(columns, centroids, means, sizes)
            if no_empty_clusters
            else None
        )
    raise RuntimeError(f"the segments haven't settled after {MAX_ITERATIONS} passes")


def _exact_mean(column: str, max_abs_value: float) -> Column:
    """Compute the mean with a fixed-point sum, so the result is independent of row order."""
    scale = 2.0 ** (52 - math.frexp(max(max_abs_value, 1.0))[1])
    return expr(
        f"double(sum(cast(bigint({column} * {scale}D) AS decimal(20)))) / {scale}D / count(*)"
    )


def _collect_group_aggregates(
    points: DataFrame, group_key: Column, aggregations: Sequence[Column]
) -> np.ndarray:
    """Collect each group's aggregates to the driver, sorted by group key. The number of groups must be bounded."""
    rows = points.groupBy(group_key.alias("group")).agg(*aggregations).collect()
    return np.array([row[1:] for row in sorted(rows)], dtype=float)


def _squared_distances_sql(columns: Sequence[str], centroids: np.ndarray) -> str:
    sums = (
        " + ".join(f"pow({c} - ({float(x)}D), 2)" for c, x in zip(columns, centroid))
        for centroid in centroids
    )
    return f"array({', '.join(sums) or 'double(NULL)'})"


def _nearest_centroid(columns: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _squared_distances_sql(columns, centroids)
    return expr(f"int(array_position({distances}, array_min({distances})))")


def _assign_grid_cell(
    points: DataFrame, columns: Sequence[str], low: float, span: float
) -> Column:
    """Return each point's cell in the finest grid with at most ``MAX_SUMMARY_CELLS`` non-empty cells (estimated)."""
    grids = [
        expr(
            f"xxhash64({', '.join(f'floor(({c} - ({low}D)) / {span / resolution}D)' for c in columns)})"
        )
        for resolution in _GRID_RESOLUTIONS
    ]
    cell_counts = points.agg(*map(approx_count_distinct, grids)).first()
    eligible_grids = [
        grid
        for grid, num_cells in zip(grids, cell_counts)
        if num_cells <= MAX_SUMMARY_CELLS
    ]
    return eligible_grids[-1] if eligible_grids else lit("all")


def _select_initial_centroids(
    cells: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Run weighted k-means on the cell means several times and return the lowest-cost centroids, sorted."""
    if len(cells) <= k:
        return np.unique(cells, axis=0)
    rng = np.random.default_rng(0)
    results = (
        _run_weighted_kmeans(
            cells, weights, _init_kmeans_plus_plus(cells, weights, k, rng)
        )
        for _ in range(NUM_INITIALIZATIONS)
    )
    return np.unique(
        min(
            results,
            key=lambda centroids: weights @ _min_squared_distances(cells, centroids),
        ),
        axis=0,
    )


def _min_squared_distances(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((cells[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)


def _init_kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centroids with k-means++ (Arthur and Vassilvitskii, 2007), favouring cells far from those chosen."""
    centroids = np.empty((0, cells.shape[1]))
    scores = weights
    while len(centroids) < k:
        centroids = np.vstack(
            [centroids, cells[rng.choice(len(cells), p=scores / scores.sum())]]
        )
        scores = weights * _min_squared_distances(cells, centroids)
    return centroids


def _run_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm: update each centroid to the weighted mean of its assigned cells until convergence."""
    for _ in range(MAX_ITERATIONS):
        labels = ((centroids**2).sum(axis=1) - 2 * cells @ centroids.T).argmin(axis=1)
        member_weights = (labels == np.arange(len(centroids))[:, None]) * weights
        new_centroids = (
            member_weights
            @ cells
            / np.maximum(member_weights.sum(axis=1, keepdims=True), 1)
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids


def _add_missing_centroids(
    points: DataFrame, columns: Sequence[str], centroids: np.ndarray, k: int
) -> np.ndarray:
    """Add the farthest point as a new centroid until there are ``k`` centroids or no distinct points remain."""
    while len(centroids) < k:
        min_distance_sql = f"array_min({_squared_distances_sql(columns, centroids)})"
        squared_distance, *farthest = points.selectExpr(
            f"max(struct({min_distance_sql}, {', '.join(columns)}))"
        ).first()[0]
        if squared_distance < 1e-24 * max(1.0, (centroids**2).max()):
            break
        centroids = np.vstack([centroids, farthest])
    return centroids
