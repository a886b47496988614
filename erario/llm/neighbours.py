"""Approximate nearest neighbour search over multiple shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

Each curve orders all vectors and is partitioned into key ranges of roughly equal size. On every curve, a query
searches the window of ranges around its own key. Adjacent ranges are grouped into a *stretch*, which is processed by
one task and receives each query only once. Each stretch returns its nearest vectors by exact distance, and these
candidates are merged and ranked.

The required window width depends on the data: a range or two if the vectors are clustered or have low intrinsic
dimensionality, and a large part of the curve if they are spread evenly over many dimensions. The width is therefore
calibrated by running a brute-force search for a sample of queries and measuring how far along the curves their true
neighbours lie. The same calibration determines how many curves to search: each one reduces the number of distance
computations, but costs a shuffle of all vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.execution import store
from erario.llm.arrays import list_array_to_matrix, row_slices, matrix_to_list_array
from erario.llm.frames import (
    bounded_sample,
    compare_in_tiles,
    draw,
    prepare_workers,
    top_per_group,
)
from erario.llm.hilbert import Curve
from erario.llm.vectors import (
    BLOCK_VALUES,
    most_common_dimensions,
    is_valid_embedding,
    embeddings_to_matrix,
    count_shuffle_passes,
)

_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SAMPLE_ROWS_PER_RANGE = 8
_MIN_CURVES = 3
_MIN_BLOCK_ROWS = 256
_PRODUCTS_PER_BATCH = 2**20
_PAIRS_PER_BATCH = 8192
# Shuffling one vector takes about as long as this many distance computations.
_DISTANCES_PER_MOVE = 500


@dataclass(frozen=True)
class SearchWindows:
    """Search parameters: use the first ``curves`` curves, and ``reach`` ranges on either side of the query's range."""

    curves: int
    reach: int


@dataclass(frozen=True)
class CurveIndex:
    """Materialized ``vectors`` of one dimension, with a ``ranges`` column holding their range id on each curve."""

    vectors: DataFrame
    rows: int
    curves: list[Curve]
    dimension: int
    k: int

    def candidates(
        self, queries: DataFrame, recall: float, probes: int
    ) -> list[DataFrame]:
        """For each query of this dimension, return the nearest vectors in every stretch that its windows cover."""
        queries = store(
            _assign_ranges(
                queries.filter(F.size("embedding") == self.dimension), self.curves
            ),
            "located-queries",
        )
        num_queries = queries.count()
        return (
            [self._visit(queries, num_queries, self.windows(queries, recall, probes))]
            if num_queries
            else []
        )

    def windows(self, queries: DataFrame, recall: float, probes: int) -> SearchWindows:
        """Choose the cheapest windows that meet the target recall and cover less than a full scan.

        Falls back to the windows with the lowest coverage. The queries must already have their ranges assigned.
        """
        num_queries = queries.count()

        def estimate_cost(windows: SearchWindows) -> tuple[float, float]:
            coverage = self.coverage(windows)
            return (
                max(coverage, 1),
                coverage * num_queries + windows.curves * _DISTANCES_PER_MOVE,
            )

        choices = [
            SearchWindows(*choice)
            for choice in enumerate(self.reaches(queries, recall, probes), start=1)
        ]
        return min(choices[min(_MIN_CURVES, len(choices)) - 1 :], key=estimate_cost)

    def coverage(self, windows: SearchWindows) -> float:
        """Estimate the number of distance computations a query needs per indexed vector."""
        return windows.curves * min((2 * windows.reach + 1) / self._ranges, 1)

    def reaches(self, queries: DataFrame, recall: float, probes: int) -> list[int]:
        """Estimate the window radius needed for the target recall with one curve, two curves, and so on.

        The queries must already have their ranges assigned.
        """
        sample = bounded_sample(
            queries, queries.count(), probes, draw("vec_id", "embedding")
        ).toArrow()
        scan = partial(
            _scan, probes=queries.sparkSession.sparkContext.broadcast(sample), k=self.k
        )
        neighbours_df = self.vectors.mapInArrow(
            scan, f"{_NEIGHBOUR_SCHEMA}, apart array<int>"
        )
        range_gaps = (
            top_per_group(neighbours_df, ["query_id"], ["score", "vec_id"], self.k)
            .select("apart")
            .toArrow()["apart"]
        )
        if not len(range_gaps):
            return [1] * len(self.curves)
        min_gaps = np.minimum.accumulate(
            list_array_to_matrix(range_gaps, len(self.curves), np.int32), axis=1
        )
        return (
            np.quantile(min_gaps, recall, axis=0, method="higher").clip(min=1).tolist()
        )

    @property
    def _ranges(self) -> int:
        return len(self.curves[0].boundaries) + 1

    def _visit(
        self, queries: DataFrame, num_queries: int, windows: SearchWindows
    ) -> DataFrame:
        """Search the windows, rounded to whole stretches so that a tile computes no unused distances."""
        range_rows = ceil(self.rows / self._ranges)
        max_block_rows = ceil(BLOCK_VALUES / self.dimension)
        ranges_per_stretch = max(
            min(windows.reach // 2, max_block_rows // range_rows), 1
        )

        def explode_by_curve(df: DataFrame, is_query: bool, curves: range) -> DataFrame:
            curve_ranges = (
                F.struct(
                    F.lit(curve).alias("curve"), F.col("ranges")[curve].alias("range")
                )
                for curve in curves
            )
            return df.select(
                "vec_id",
                "embedding",
                F.lit(is_query).alias("guest"),
                F.inline(F.array(*curve_ranges)),
            )

        def get_stretch_id(offset: float) -> Column:
            return F.floor((F.col("range") + offset) / ranges_per_stretch)

        def search_curves(curves: range) -> DataFrame:
            radius = windows.reach - (ranges_per_stretch - 1) / 2
            stretch_ids = F.explode(
                F.sequence(get_stretch_id(-radius), get_stretch_id(radius))
            )
            indexed_df = explode_by_curve(self.vectors, False, curves).withColumn(
                "stretch", get_stretch_id(0)
            )
            combined_df = indexed_df.unionByName(
                explode_by_curve(queries, True, curves).withColumn(
                    "stretch", stretch_ids
                )
            )
            block_rows = min(
                max(2 * ranges_per_stretch * range_rows, _MIN_BLOCK_ROWS),
                max_block_rows,
            )
            return _search_in_tiles(
                combined_df,
                ["curve", "stretch"],
                self.k,
                block_rows,
                ceil(num_passes / windows.curves),
            )

        # Each shuffle pass handles a subset of the curves, or part of a single curve.
        replication_factor = windows.curves * (
            1 + num_queries * (2 * windows.reach + 1) / ranges_per_stretch / self.rows
        )
        num_passes = count_shuffle_passes(
            replication_factor, self.rows * self.dimension
        )
        curve_groups = (
            range(first, windows.curves, num_passes)
            for first in range(min(num_passes, windows.curves))
        )
        return reduce(DataFrame.unionByName, map(search_curves, curve_groups))


@dataclass(frozen=True)
class NeighbourIndex:
    """One index for each of the most common vector dimensions, with the few remaining vectors in ``others``."""

    by_length: dict[int, CurveIndex]
    others: DataFrame | None
    k: int

    def search(
        self, queries: DataFrame, recall: float = 0.95, probes: int = 256
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query's ``embedding``, excluding its own ``vec_id``.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the Euclidean distance in double
        precision; ties go to the smaller id. Uses the narrowest windows that achieve the target ``recall`` on a
        sample of ``probes`` queries. A query is only compared with vectors of the same dimension. Invalid queries (see
        :func:`build_index`) and an empty table produce no rows. Queries and neighbours are deduplicated by id,
        keeping the minimum distance.
        """
        queries = _filter_valid_vectors(queries).distinct()
        candidates = [
            df
            for index in self.by_length.values()
            for df in index.candidates(queries, recall, probes)
        ]
        if self.others is not None:
            combined_df = self.others.withColumn("guest", F.lit(False)).union(
                queries.withColumn("guest", F.lit(True))
            )
            combined_df = combined_df.withColumn("length", F.size("embedding"))
            candidates.append(
                _search_in_tiles(combined_df, ["length"], self.k, 4 * _MIN_BLOCK_ROWS)
            )
        candidates = reduce(
            DataFrame.unionByName,
            candidates or [queries.sparkSession.createDataFrame([], _NEIGHBOUR_SCHEMA)],
        )
        deduplicated_df = candidates.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return deduplicated_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= self.k)


def build_index(
    vectors: DataFrame,
    k: int = 10,
    num_curves: int = 24,
    range_rows: int = 32,
    max_sample_values: int = 2**21,
) -> NeighbourIndex:
    """Build a ``k``-nearest-neighbour index on the ``embedding`` column, whose vectors may differ in dimension.

    Rows are skipped if their ``vec_id`` is null, or if their vector is null, zero or contains a null or non-finite
    value. Other columns are ignored, and an empty table produces an index that returns no results. Curves and their
    ranges of about ``range_rows`` rows are fitted on a sample of at most ``max_sample_values`` values. If the sample
    is too small for the table, ranges are larger and are split at search time.
    """
    prepare_workers(vectors.sparkSession)
    valid_df = _filter_valid_vectors(vectors)
    rng = np.random.default_rng(0)
    dimensions, has_others = most_common_dimensions(valid_df)

    def build_curve_index(dimension: int) -> CurveIndex:
        subset_df = valid_df.filter(F.size("embedding") == dimension)
        sample_key = draw("vec_id", "embedding")
        num_rows, num_distinct = subset_df.agg(
            F.count("*"), F.approx_count_distinct(F.xxhash64("embedding"))
        ).first()
        sample = bounded_sample(
            subset_df, num_rows, max(max_sample_values // dimension, 1), sample_key
        ).toArrow()
        points = np.unique(embeddings_to_matrix(sample["embedding"]), axis=0)
        num_ranges = max(
            min(
                num_distinct // max(range_rows, k + 1),
                len(points) // _SAMPLE_ROWS_PER_RANGE,
            ),
            1,
        )
        curves = [Curve.fit(points, num_ranges, rng) for _ in range(num_curves)]
        indexed_df = store(
            _assign_ranges(_limit_duplicates(subset_df, k), curves), "curve-index"
        )
        return CurveIndex(indexed_df, indexed_df.count(), curves, dimension, k)

    others_df = _limit_duplicates(
        valid_df.filter(~F.size("embedding").isin(dimensions)), k
    )
    indexes = {dimension: build_curve_index(dimension) for dimension in dimensions}
    return NeighbourIndex(
        indexes, store(others_df, "other-vectors") if has_others else None, k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(is_valid_embedding()).select(
        F.col("vec_id").cast("bigint"), "embedding"
    )


def _limit_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per embedding. Ties go to the smaller id, so the rest can never be neighbours."""
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    return (
        vectors.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
        .distinct()
    )


def _assign_ranges(vectors: DataFrame, curves: list[Curve]) -> DataFrame:
    @F.arrow_udf("array<int>")
    def compute_range_ids(embeddings: pa.Array) -> pa.Array:
        points = embeddings_to_matrix(embeddings)
        return matrix_to_list_array(
            np.column_stack([curve.ranges(points) for curve in curves])
        )

    return vectors.withColumn("ranges", compute_range_ids("embedding"))


def _search_in_tiles(
    df: DataFrame, keys: list[str], k: int, block_rows: int, num_passes: int = 1
) -> DataFrame:
    return compare_in_tiles(
        df,
        keys,
        "vec_id",
        partial(_search_tile, k=k),
        _NEIGHBOUR_SCHEMA,
        block_rows,
        num_passes,
    )


def _search_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    dimension = len(max(queries, vectors, key=len)["embedding"][0])
    vectors = vectors.sort_by("vec_id")
    points = list_array_to_matrix(vectors["embedding"], dimension)
    ids = vectors["vec_id"].to_numpy()
    results = []
    for batch in row_slices(queries, ceil(_PRODUCTS_PER_BATCH / max(len(vectors), 1))):
        query_ids = batch["vec_id"].to_numpy()
        query_points = list_array_to_matrix(batch["embedding"], dimension)
        query_idx, vector_idx, distances = _find_k_nearest(
            query_points, points, ids, query_ids[:, None] != ids, k
        )
        results.append(
            pa.table(
                {
                    "query_id": query_ids[query_idx],
                    "vec_id": ids[vector_idx],
                    "score": distances,
                }
            )
        )
    return pa.concat_tables(results)


def _scan(
    batches: Iterator[pa.RecordBatch], probes: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each probe query's nearest vectors per batch. ``apart`` is the pair's distance in ranges on each curve."""
    queries = probes.value
    num_curves = len(queries["ranges"][0])
    query_ids = queries["vec_id"].to_numpy()
    query_ranges = list_array_to_matrix(queries["ranges"], num_curves, np.int32)
    query_points = embeddings_to_matrix(queries["embedding"])
    for batch in (unsorted.sort_by("vec_id") for unsorted in batches):
        ids = batch["vec_id"].to_numpy()
        points = embeddings_to_matrix(batch["embedding"])
        query_idx, vector_idx, distances = _find_k_nearest(
            query_points, points, ids, query_ids[:, None] != ids, k
        )
        range_gaps = matrix_to_list_array(
            np.abs(
                query_ranges[query_idx]
                - list_array_to_matrix(batch["ranges"], num_curves, np.int32)[
                    vector_idx
                ]
            )
        )
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx],
                "vec_id": ids[vector_idx],
                "score": distances,
                "apart": range_gaps,
            }
        )


def _find_k_nearest(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and distances for each query's ``k`` nearest vectors allowed by ``mask``.

    A matrix product selects candidates, with a tolerance for rounding error; exact distances are then computed from
    the vector differences. The vectors must be sorted by ``ids``, and only the nearest vector per id is kept.
    """
    id_starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    if len(id_starts) > k:
        sq_norm_sums = (queries**2).sum(axis=1)[:, None] + np.einsum(
            "ij,ij->i", vectors, vectors
        )
        approx_sq_dists = np.where(mask, sq_norm_sums - 2 * queries @ vectors.T, np.inf)
        tolerance = 1e-12 * sq_norm_sums
        upper_bounds = approx_sq_dists + tolerance
        if len(id_starts) < len(ids):
            upper_bounds = np.minimum.reduceat(upper_bounds, id_starts, axis=1)
        mask = mask & ~(
            approx_sq_dists - tolerance
            > np.partition(upper_bounds, k - 1, axis=1)[:, k - 1 : k]
        )
    query_idx, vector_idx = np.nonzero(mask)
    distances = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
        pairs = slice(start, start + _PAIRS_PER_BATCH)
        distances[pairs] = np.linalg.norm(
            queries[query_idx[pairs]] - vectors[vector_idx[pairs]], axis=1
        )
    order = np.lexsort((vector_idx, distances, query_idx))
    dedup_keys = query_idx[order] * len(ids) + np.searchsorted(
        ids, ids[vector_idx[order]]
    )
    order = order[np.sort(np.unique(dedup_keys, return_index=True)[1])]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[top_k], vector_idx[top_k], distances[top_k]
