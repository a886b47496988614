"""Partition each group of embeddings into spherical k-means cells, and select the cells to probe for similar vectors.

Two exact pruning rules limit the number of probes. First, the distances of two matching vectors from the boundary
between their cells sum to at most the match distance. That distance is split between the two sides, and a vector
probes across the boundary only if it lies within its side's share. Second, a vector skips any cell whose members are
all further away than the threshold angle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from math import acos, ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.arrays import list_array
from erario.llm.frames import draw
from erario.llm.vectors import embeddings_to_matrix, normalize_rows

# Fraction of the match distance assigned to one side of each boundary. 0.5 suits small cells; with 1.0, only one
# of two large cells probes the other.
CROSSING_FACTORS = (0.5, 1.0)

_PRODUCTS_PER_BATCH = 2**20
_FIXED_POINT_SCALE = 2**20
_ROUNDING_TOLERANCE = 1e-7
# Centroids are broadcast, so cap the number of groups, cells and total centroid values.
_MAX_GROUPS = 2**12
_MAX_CELLS = 2**16
_MAX_CENTROID_VALUES = 2**22


@dataclass(frozen=True)
class Cells:
    """The k-means cells of one group.

    ``centres`` holds the unit centroids, and ``radii`` the maximum angle from each centroid to a member of its cell
    (NaN for an empty cell). ``lean`` is one of ``CROSSING_FACTORS``.
    """

    centres: np.ndarray
    radii: np.ndarray | float = np.pi
    lean: float = CROSSING_FACTORS[0]

    def visits(
        self, points: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's nearest cell and a mask of the cells it probes, always including the nearest."""
        cosines = points @ self.centres.T
        nearest = cosines.argmax(axis=1)
        index_diff = np.arange(len(self.centres)) - nearest[:, None]
        # Index parity decides which cell of a pair gets the crossing factor, so each gets it for half of its pairs.
        share = np.where(
            (index_diff > 0) == (index_diff % 2 == 0), self.lean, 1 - self.lean
        )
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * self.centres[nearest] @ self.centres.T, 0)
        )
        margin = share * sqrt(2 - 2 * threshold) * centroid_distances
        within_margin = (
            cosines.max(axis=1, keepdims=True) - cosines <= margin + _ROUNDING_TOLERANCE
        )
        within_radius = (
            cosines
            >= np.cos(np.minimum(self.radii + acos(threshold), np.pi))
            - _ROUNDING_TOLERANCE
        )
        return nearest, within_margin & within_radius | (index_diff == 0)


def fit_cells(
    vectors: DataFrame, threshold: float, cell_rows: int, passes: int
) -> dict[int, Cells]:
    """Fit cells of about ``cell_rows`` rows for each ``group`` large enough to need more than one.

    Runs Lloyd's algorithm over all of the group's vectors. A final pass computes the radii and selects the crossing
    factor with fewer probes. Shuffling a vector to a cell costs as much as a thousand dot products within the cell,
    so much smaller cells would not pay off.
    """
    cells = _init_centroids(vectors, cell_rows)
    if not cells:
        return cells
    embeddings = vectors.select("group", "embedding")
    broadcast = vectors.sparkSession.sparkContext.broadcast
    for _ in range(passes):
        partials = embeddings.mapInArrow(
            partial(_compute_cell_sums, cells=broadcast(cells)),
            "place bigint, total bigint",
        )
        totals = partials.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        flat, sums = _zero_sums(cells)
        flat[totals["place"].to_numpy()] = totals["total"].to_numpy()
        updated = (
            np.where(
                cell_sums.any(axis=1, keepdims=True), cell_sums, cells[group].centres
            )
            for group, cell_sums in sums.items()
        )
        cells = {
            group: Cells(normalize_rows(centroids))
            for group, centroids in zip(sums, updated)
        }

    compute_stats = partial(
        _compute_cell_stats, cells=broadcast(cells), threshold=threshold
    )
    partials = embeddings.mapInArrow(
        compute_stats, "group bigint, cell bigint, cosine double, saved bigint"
    )
    stats = (
        partials.groupBy("group", "cell").agg(F.min("cosine"), F.sum("saved")).toArrow()
    )
    groups, cell_ids, min_cosines, probes_saved = (
        column.to_numpy() for column in stats.columns
    )
    for group, rows in _group_indices(groups):
        radii = np.full(len(cells[group].centres), np.nan)
        radii[cell_ids[rows]] = np.arccos(min_cosines[rows].clip(-1, 1))
        cells[group] = replace(
            cells[group],
            radii=radii,
            lean=(
                CROSSING_FACTORS[1]
                if probes_saved[rows].sum() > 0
                else CROSSING_FACTORS[0]
            ),
        )
    return cells


def assign_cells(
    vectors: DataFrame, cells: Mapping[int, Cells], threshold: float
) -> DataFrame:
    """Add each vector's nearest cell (``home``) and the ``cells`` it probes. A group without centroids is one cell."""
    cells_broadcast = vectors.sparkSession.sparkContext.broadcast(cells)

    @F.arrow_udf("struct<home: int, cells: array<int>>")
    def find_cells(groups: pa.Array, embeddings: pa.Array) -> pa.Array:
        unclustered = np.flatnonzero(
            ~np.isin(groups.to_numpy(), np.fromiter(cells_broadcast.value, np.int64))
        )
        nearest = np.zeros(len(groups), np.int32)
        probe_rows = [unclustered]
        probe_cells = [np.zeros_like(unclustered)]
        for group, rows, points in _iter_group_batches(
            groups, embeddings, cells_broadcast.value
        ):
            nearest[rows], probe_mask = cells_broadcast.value[group].visits(
                points, threshold
            )
            point_indices, cell_ids = np.nonzero(probe_mask)
            probe_rows.append(rows[point_indices])
            probe_cells.append(cell_ids)
        probe_rows = np.concatenate(probe_rows)
        probe_cells = np.concatenate(probe_cells).astype(np.int32)
        cell_lists = list_array(
            probe_cells[np.argsort(probe_rows, kind="stable")],
            np.bincount(probe_rows, minlength=len(nearest)),
        )
        return pa.StructArray.from_arrays([nearest, cell_lists], ["home", "cells"])

    return vectors.withColumn("place", find_cells("group", "embedding")).select(
        *vectors.columns, "place.*"
    )


def _init_centroids(vectors: DataFrame, cell_rows: int) -> dict[int, Cells]:
    """Sample initial centroids for the largest groups, scaling all cells up equally if the broadcast caps apply."""
    sizes = vectors.groupBy("group", F.size("embedding").alias("length")).agg(
        F.count("*").alias("rows")
    )
    largest = (
        sizes.filter(F.col("rows") > cell_rows)
        .orderBy(F.desc("rows"), "group")
        .take(_MAX_GROUPS)
    )
    total_rows = sum(size.rows for size in largest)
    total_values = sum(size.rows * size.length for size in largest)
    cell_rows = max(
        cell_rows, 2 * total_rows / _MAX_CELLS, 2 * total_values / _MAX_CENTROID_VALUES
    )
    quotas = [
        (size.group, size.rows, ceil(size.rows / cell_rows))
        for size in largest
        if size.rows > cell_rows
    ]
    if not quotas:
        return {}
    quotas = vectors.sparkSession.createDataFrame(
        pa.table(list(zip(*quotas)), ["group", "rows", "quota"])
    )
    sampled = vectors.join(F.broadcast(quotas), "group").withColumn(
        "lot", draw("digest")
    )
    sampled = sampled.filter(F.col("lot") < (2 * F.col("quota") + 20) / F.col("rows"))
    ranked = sampled.withColumn(
        "rank", F.row_number().over(Window.partitionBy("group").orderBy("lot"))
    )
    seeds = (
        ranked.filter(F.col("rank") <= F.col("quota"))
        .select("group", "embedding")
        .toArrow()
    )
    seed_groups = _group_indices(seeds["group"].to_numpy())
    return {
        group: Cells(
            normalize_rows(embeddings_to_matrix(seeds["embedding"].take(rows)))
        )
        for group, rows in seed_groups
    }


def _group_indices(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(groups, kind="stable")
    distinct, starts = np.unique(groups[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def _iter_group_batches(
    groups: pa.Array, embeddings: pa.Array, cells: Mapping[int, Cells]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield size-limited batches of (group, row indices, unit vectors) for each group that has cells."""
    for group, group_rows in _group_indices(groups.to_numpy()):
        if group in cells:
            batch_size = ceil(_PRODUCTS_PER_BATCH / max(cells[group].centres.shape))
            for rows in np.array_split(group_rows, ceil(len(group_rows) / batch_size)):
                yield group, rows, normalize_rows(
                    embeddings_to_matrix(embeddings.take(rows))
                )


def _zero_sums(cells: Mapping[int, Cells]) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return a flat, zero-filled buffer for all centroid sums, and a view of it for each group."""
    ends = list(accumulate(group_cells.centres.size for group_cells in cells.values()))
    flat = np.zeros(ends[-1], np.int64)
    return flat, {
        group: part.reshape(cells[group].centres.shape)
        for group, part in zip(cells, np.split(flat, ends))
    }


def _compute_cell_sums(
    batches: Iterator[pa.RecordBatch], cells: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's unit vectors per cell. Fixed-point arithmetic makes the sums order-independent."""
    flat, sums = _zero_sums(cells.value)
    for batch in batches:
        for group, _, points in _iter_group_batches(*batch.columns, cells.value):
            nearest = (points @ cells.value[group].centres.T).argmax(axis=1)
            np.add.at(
                sums[group],
                nearest,
                np.rint(points * _FIXED_POINT_SCALE).astype(np.int64),
            )
    yield pa.record_batch({"place": np.flatnonzero(flat), "total": flat[flat != 0]})


def _compute_cell_stats(
    batches: Iterator[pa.RecordBatch], cells: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the minimum member ``cosine`` and the probes ``saved`` by one-sided crossing, per batch and cell."""
    for batch in batches:
        for group, _, points in _iter_group_batches(*batch.columns, cells.value):
            group_cells = cells.value[group]
            (nearest, two_sided), (_, one_sided) = (
                replace(group_cells, lean=factor).visits(points, threshold)
                for factor in CROSSING_FACTORS
            )
            probes_saved = np.bincount(
                nearest,
                two_sided.sum(axis=1) - one_sided.sum(axis=1),
                len(group_cells.centres),
            ).astype(np.int64)
            cosines = points @ group_cells.centres.T
            # Rounding can assign a vector on a boundary to either cell, so include it in both.
            min_cosines = np.where(
                cosines >= cosines.max(axis=1, keepdims=True) - _ROUNDING_TOLERANCE,
                cosines,
                np.inf,
            ).min(axis=0)
            cell_ids = np.flatnonzero(np.isfinite(min_cosines))
            columns = [
                np.full(len(cell_ids), group),
                cell_ids,
                min_cosines[cell_ids],
                probes_saved[cell_ids],
            ]
            yield pa.record_batch(columns, ["group", "cell", "cosine", "saved"])
