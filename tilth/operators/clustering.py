"""K-means for low-dimensional points with bounded coordinates.

A single run of Spark ML's k-means can converge to a poor local optimum, and its initialisation
depends on partitioning. This module initialises from the best of many runs on a coarse grid of
counts, so the full-data iterations start near the optimum and are independent of partitioning.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
)

from tilth.functions.columns import nested_literal

_N_INITIALISATIONS = 20
_MOST_PASSES = 100
# Stop iterating when at most this fraction of the points would be reassigned.
_CONVERGENCE_TOLERANCE = 0.001


def _find_nearest_centre(centres: np.ndarray, coordinate_cols: Sequence[str]) -> Column:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    centres_lit = nested_literal(centres.tolist(), "array<array<double>>")

    def build_sort_key(index: int) -> Column:
        deltas = [
            col(name) - centres_lit[index][axis]
            for axis, name in enumerate(coordinate_cols)
        ]
        squared_distance = sum(delta * delta for delta in deltas)
        return struct(squared_distance.alias("distance"), lit(index).alias("number"))

    return array_min(array(*map(build_sort_key, range(len(centres)))))["number"]


def _init_centres_from_grid(
    cells: np.ndarray, counts: np.ndarray, clusters: int
) -> np.ndarray:
    """Return the lowest-cost centres from several k-means++ runs on weighted grid cells."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    def run_k_means() -> np.ndarray:
        centres = cells[rng.choice(len(cells), 1, p=counts / counts.sum())]
        while (
            len(centres) < clusters
            and (cost := counts * squared_distances(centres).min(axis=1)).any()
        ):
            centres = np.vstack(
                [centres, cells[rng.choice(len(cells), p=cost / cost.sum())]]
            )
        for _ in range(_MOST_PASSES):
            labels = squared_distances(centres).argmin(axis=1)
            weights = (labels == np.unique(labels)[:, None]) * counts
            previous = centres
            centres = weights @ cells / weights.sum(axis=1, keepdims=True)
            if np.array_equal(previous, centres):
                break
        return centres

    candidates = (run_k_means() for _ in range(_N_INITIALISATIONS))
    best = min(
        candidates, key=lambda centres: counts @ squared_distances(centres).min(axis=1)
    )
    return np.array(sorted(best.tolist()))


def _update_centres(stats: list[Row], clusters: int) -> np.ndarray:
    """Return the cluster means. If too few remain, split the widest into its min and max points."""
    centres = [row.lowest if row.lowest == row.highest else row.mean for row in stats]
    widths = [np.abs(np.subtract(row.highest, row.lowest)).max() for row in stats]
    if len(stats) < clusters and max(widths) > 0:
        widest = int(np.argmax(widths))
        centres[widest : widest + 1] = stats[widest].lowest, stats[widest].highest
    return np.array(centres)


def k_means(
    points: DataFrame, coordinate_cols: Sequence[str], clusters: int, cell_size: float
) -> DataFrame:
    """Add a zero-based ``cluster_no``. No cluster is empty, given enough distinct points.

    One row per non-empty grid cell is collected to the driver, so choose a ``cell_size`` that gives
    at most a few thousand cells. The input is scanned several times; materialise it first. Raises
    ``ArithmeticError`` if the clusters do not converge.
    """
    mean = array(*map(avg, coordinate_cols)).alias("mean")
    size = count("*").alias("size")
    grid_keys = [floor(col(name) / cell_size) for name in coordinate_cols]
    cells = sorted(points.groupBy(*grid_keys).agg(mean, size).collect())
    if not cells:
        return points.withColumn("cluster_no", lit(0))
    counts = np.array([cell.size for cell in cells])
    centres = _init_centres_from_grid(
        np.array([cell.mean for cell in cells]), counts, clusters
    )

    position = array(*coordinate_cols)
    extrema = F.min(position).alias("lowest"), F.max(position).alias("highest")
    # Each iteration checks the previous assignment against its own means, so return that one.
    previous, previous_count = lit(-1), 0
    for _ in range(_MOST_PASSES):
        current = _find_nearest_centre(centres, coordinate_cols)
        assigned = points.withColumns({"cluster_no": current, "previous_no": previous})
        reassigned_count = count_if(col("cluster_no") != col("previous_no")).alias(
            "moved"
        )
        stats = sorted(
            assigned.groupBy("cluster_no")
            .agg(mean, reassigned_count, *extrema)
            .collect()
        )
        within_tolerance = (
            sum(row.moved for row in stats) <= _CONVERGENCE_TOLERANCE * counts.sum()
        )
        if within_tolerance and len(centres) == previous_count:
            return points.withColumn("cluster_no", previous)
        previous = current
        previous_count = len(stats)
        centres = _update_centres(stats, clusters)
    raise ArithmeticError(f"the clusters did not settle in {_MOST_PASSES} passes")
