"""Deterministic k-means whose result is independent of row order and partitioning.

MLlib initializes from per-partition random samples and runs a single start, which can converge to a poor local
optimum. Here multiple starts share each pass over the data. They are initialized with k-means++, the worse half is
pruned every few Lloyd iterations (successive halving), and the remaining start runs until convergence.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.execution import materialize_and_count, ship_package

NUM_STARTS = 32
STEPS_PER_HALVING = 2

# Coordinates are summed as fixed-point integers or decimals so that the sums are order-independent.
_FIXED_POINT_SCALE = 2**32
_EXACT_DECIMAL_TYPE = "decimal(22,16)"


class _IterationResult(NamedTuple):
    """The result of one iteration for a single start."""

    empty_clusters: int
    cost: float
    next_centres: np.ndarray


def cluster(points: DataFrame, features_col: str, dimensions: int, k: int) -> DataFrame:
    """Add the ``cluster`` of each array in ``features_col`` and its ``distance`` from the cluster centroid.

    Coordinates must be small in magnitude, such as proportions or z-scores.
    There are fewer than ``k`` clusters only if there are fewer than ``k`` distinct points.
    """
    ship_package(points.sparkSession)
    points, num_points = materialize_and_count(points)
    if not num_points:
        return points.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    point = F.col(features_col)
    centres = _fit_centres(
        points.select(point.alias("point"), F.xxhash64(point).alias("lot")),
        dimensions,
        k,
    )
    assigned = points.withColumn("cluster", _nearest_centre(point, centres.tolist()))
    mean = F.array(
        *(
            F.avg(F.get(point, axis).cast(_EXACT_DECIMAL_TYPE)).cast("double")
            for axis in range(dimensions)
        )
    )
    means = [
        centre for _, centre in sorted(assigned.groupBy("cluster").agg(mean).collect())
    ]
    return assigned.withColumn(
        "distance", F.sqrt(_squared_distance(point, F.get(F.lit(means), "cluster")))
    )


def _fit_centres(points: DataFrame, dimensions: int, k: int) -> np.ndarray:
    """Fit the cluster centres. All begin at infinity, so initialization is the same as reseeding empty clusters."""
    seeds, starts = count(), [np.full((k, dimensions), np.inf)] * NUM_STARTS
    for _ in range(k):
        starts = [
            result.next_centres
            for result in _run_iteration(points, starts, next(seeds), move=False)
        ]
    while len(starts) > 1:
        for _ in range(STEPS_PER_HALVING):
            results = _run_iteration(points, starts, next(seeds))
            starts = [
                result.next_centres
                for result in sorted(results, key=lambda result: result[:2])
            ]
        starts = starts[: len(starts) // 2]

    centres, visited = starts[0], {}
    while centres.tobytes() not in visited:
        (result,) = _run_iteration(points, [centres], next(seeds))
        visited[centres.tobytes()] = (result.empty_clusters, -len(visited), centres)
        centres = result.next_centres
    *_, best_centres = min(visited.values())
    return best_centres[np.isfinite(best_centres[:, 0])]


def _run_iteration(
    points: DataFrame, starts: list[np.ndarray], seed: int, move: bool = True
) -> list[_IterationResult]:
    """Run one iteration for all starts in a single pass.

    Centres are updated to their cluster means if ``move`` is set. The first empty cluster is reseeded with a
    sampled point.
    """
    dimensions = starts[0].shape[1]
    compute_stats = partial(_compute_cluster_stats, starts=starts, seed=seed)
    batch_stats = points.mapInArrow(
        compute_stats,
        "start int, wait double, drawn array<double>, cluster int, sums array<bigint>",
    )
    sums = F.array(
        *(
            F.sum(F.get("sums", i).cast("decimal(28,0)")).cast("double")
            for i in range(dimensions + 2)
        )
    )
    stats_df = batch_stats.groupBy("start", "cluster").agg(
        sums.alias("sums"), F.min(F.struct("wait", "drawn")).alias("draw")
    )
    cluster_stats = sorted(stats_df.collect())

    def update_centres(start_idx: int) -> _IterationResult:
        start_stats = [row for row in cluster_stats if row.start == start_idx]
        centres = starts[start_idx].copy()
        sizes, costs, *coord_sums = np.array([row.sums for row in start_stats]).T
        empty_clusters = np.flatnonzero(sizes == 0)
        # A zero-cost cluster already has its exact centre, so leave it unchanged.
        update_mask = (costs > 0) & move
        centres[update_mask], centres[empty_clusters] = (
            np.column_stack(coord_sums)[update_mask] / sizes[update_mask, None],
            np.inf,
        )
        sampling_key, sampled_point = min(row.draw for row in start_stats)
        if np.isfinite(sampling_key):
            centres[empty_clusters[:1]] = sampled_point
        return _IterationResult(len(empty_clusters), costs.sum(), centres)

    return [update_centres(start_idx) for start_idx in range(len(starts))]


def _compute_cluster_stats(
    batches: Iterator[pa.RecordBatch], starts: list[np.ndarray], seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield fixed-point sums (count, squared distance, coordinates) and a candidate centre per start and cluster.

    Each point's hash gives an exponential variate whose rate is the squared distance to its nearest centre. Taking the
    minimum samples a point in proportion to that squared distance, as k-means++ requires, and never picks a centre.
    """
    multipliers = np.random.PCG64(seed).random_raw(len(starts)) | 1
    for batch in batches:
        points = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
        rows = []
        for start_idx, (centres, multiplier) in enumerate(zip(starts, multipliers)):
            sq_dists = ((points[:, None] - centres) ** 2).sum(axis=2)
            assignments = sq_dists.argmin(axis=1)
            min_sq_dist = np.nan_to_num(sq_dists.min(axis=1), posinf=1)
            uniform = (
                (batch["lot"].to_numpy().view(np.uint64) * multiplier >> 12) + 0.5
            ) / 2**52
            sampling_keys = np.log(-np.log(uniform)) - np.log(
                min_sq_dist,
                out=np.full(len(min_sq_dist), -np.inf),
                where=min_sq_dist > 0,
            )
            terms = np.rint(
                np.column_stack([np.ones(len(points)), min_sq_dist, points])
                * _FIXED_POINT_SCALE
            ).astype(np.int64)
            candidate = {
                "start": np.int32(start_idx),
                "wait": sampling_keys.min(),
                "drawn": points[sampling_keys.argmin()],
            }
            for cluster_id in np.arange(len(centres), dtype=np.int32):
                rows.append(
                    candidate
                    | {
                        "cluster": cluster_id,
                        "sums": terms[assignments == cluster_id].sum(axis=0),
                    }
                )
        yield pa.RecordBatch.from_pylist(rows)


def _nearest_centre(point: Column, centres: list[list[float]]) -> Column:
    def build_sort_key(centre: Column, cluster_id: Column) -> Column:
        return F.struct(_squared_distance(point, centre), cluster_id.alias("number"))

    return F.array_min(F.transform(F.lit(centres), build_sort_key))["number"]


def _squared_distance(point: Column, centre: Column) -> Column:
    squared_diffs = F.zip_with(point, centre, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
