import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from erario.llm import vectors as vector_rules
from erario.llm.cells import CROSSING_FACTORS, Cells, fit_cells, assign_cells
from erario.llm.frames import compare_in_tiles
from erario.llm.hilbert import hilbert_keys
from erario.llm.neighbours import build_index
from erario.llm.queries import duplicate_embeddings, nearest_embeddings
from erario.llm.semantic_duplicates import semantic_duplicates
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    brute_force_components,
    write_data_dir,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, values
from tests.support.tables import make_df

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def make_embeddings_df(spark, points, labels=None):
    rows = [
        (n, point, 0 if labels is None else labels[n])
        for n, point in enumerate(points.tolist())
    ]
    return with_conflicting_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA))


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("own_dimensions, widest_reach", [(3, 1), (32, 12)])
def test_recall_generalizes_beyond_probes_and_windows_adapt_to_data(
    spark, own_dimensions, widest_reach
):
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(32, own_dimensions)))[0]
    points = (
        (rng.normal(size=(4000, own_dimensions)) @ basis.T)
        .astype(np.float32)
        .astype(np.float64)
    )
    index = build_index(make_embeddings_df(spark, points))
    queries_df = make_embeddings_df(spark, points).filter("vec_id % 10 = 0")
    actual = np.array(values(index.search(queries_df, probes=100))).reshape(400, 10, 4)

    distances = np.linalg.norm(points[::10, None] - points, axis=2)
    exact_ids = np.argsort(distances, axis=1)[:, 1:11]
    ids = actual[:, :, 2].astype(int)
    assert (
        np.mean(
            [np.isin(approx, exact).mean() for approx, exact in zip(ids, exact_ids)]
        )
        >= 0.9
    )
    assert (actual[:, :, 1] == np.arange(1, 11)).all() and (
        np.diff(actual[:, :, 3]) >= 0
    ).all()
    assert actual[:, :, 3] == pytest.approx(
        np.take_along_axis(distances, ids, axis=1), rel=1e-14
    )
    index = index.by_length[32]
    assert index.coverage(index.windows(index.vectors, recall=0.95, probes=100)) < 1
    reaches = index.reaches(index.vectors, recall=0.9, probes=100)
    assert reaches == sorted(reaches, reverse=True) and reaches[-1] <= widest_reach


def test_uses_more_curves_only_when_query_count_amortizes_shuffle(spark):
    index = build_index(
        make_embeddings_df(spark, np.random.default_rng(5).normal(size=(4000, 6))),
        range_rows=16,
    ).by_length[6]
    large_df = index.vectors.withColumn(
        "vec_id", F.explode(F.sequence("vec_id", F.lit(400_000), F.lit(4000)))
    )
    small_plan, large_plan = (
        index.windows(df, 0.97, 100)
        for df in (index.vectors.filter("vec_id < 50"), large_df)
    )
    assert small_plan.curves < large_plan.curves and small_plan.reach > large_plan.reach


@pytest.mark.parametrize("waves", [1, 3])
def test_tiling_compares_each_same_key_pair_once_with_bounded_tile_size(spark, waves):
    rows = [(n, max(n % 12 - 5, 0), n % 5 < 2) for n in range(240)] + [
        (240, 7, True),
        (241, 8, False),
    ]

    def cross_join(left, right):
        a, b = np.meshgrid(left["id"].to_numpy(), right["id"].to_numpy())
        return pa.table(
            {
                "a": a.ravel(),
                "b": b.ravel(),
                "size": np.full(a.size, len(left) + len(right)),
            }
        )

    df = make_df(spark, rows, "id bigint, key int, guest boolean")
    pairs_df = compare_in_tiles(
        df, ["key"], "id", cross_join, "a bigint, b bigint, size bigint", 10, waves
    )
    expected = [
        (a, b)
        for a, a_key, a_left in rows
        if a_left
        for b, b_key, b_left in rows
        if a_key == b_key and not b_left
    ]
    assert values(pairs_df, "a", "b") == expected
    assert pairs_df.filter("size > 40").isEmpty()


def test_ties_among_duplicate_vectors_break_by_smallest_id(spark):
    points = np.random.default_rng(2).normal(size=(900, 8))
    points[::3], points[1::3] = points[0], points[1] + 1e-5 * points[1::3]
    vectors_df = make_embeddings_df(spark, points)
    actual = values(
        build_index(vectors_df, k=3, range_rows=16).search(
            vectors_df.filter("vec_id IN (3, 600, 601)")
        )
    )
    assert [row[2:] for row in actual[:6]] == [
        (vec_id, 0) for vec_id in (0, 6, 9, 0, 3, 6)
    ]
    stored = points.astype(np.float32).astype(np.float64)
    assert [row[2] for row in actual[6:]] == np.argsort(
        np.linalg.norm(stored - stored[601], axis=1)
    )[1:4].tolist()


def test_neighbours_are_deduplicated_by_id(spark, tmp_path):
    rows = [(0, [1.0, 0.0]), *((7, [1.0, n / 32]) for n in range(30, 0, -1))]
    rows += [(n, [1.0, float(n)]) for n in range(10, 30)]
    result_df = nearest_embeddings(spark, write_data_dir(tmp_path, embeddings=rows))
    assert values(result_df, "vec_id", "score") == [
        (7, 1 / 32),
        *((n, n) for n in range(10, 19)),
    ]


def test_invalid_vectors_are_excluded_from_queries_and_results(spark, tmp_path):
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (2, [4.0, 5.0]),
        (1, [5.0, 4.0]),
        (1, [5.0, 4.0]),
        (None, [1.0, 2.0]),
    ]
    rows += [(100 * n, vector) for n, vector in enumerate(INVALID_VECTORS, start=1)]
    assert values(
        nearest_embeddings(spark, write_data_dir(tmp_path, embeddings=rows))
    ) == [(0, 1, 1, 5), (0, 2, 2, 5)]


def test_search_and_deduplication_run_per_vector_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_rules, "MOST_FITTED_LENGTHS", 2)
    rows = [
        (100 * length + n, [1.0 + n] * length, 7)
        for length in (1, 4, 9, 16)
        for n in range(2)
    ]
    input_dir = write_data_dir(
        tmp_path, embeddings=[*rows, (102, [-5.0], 7), (0, [1.0, 1.0], 7)]
    )
    pairs = [(100 * root**2, 1, 100 * root**2 + 1, root) for root in (1, 2, 3, 4)]
    assert values(nearest_embeddings(spark, input_dir)) == [
        pairs[0],
        (100, 2, 102, 6),
        *pairs[1:],
    ]
    duplicates = [
        (vec_id, 1, vec_id - vec_id % 2, vec_id % 2 == 0) for vec_id, *_ in rows
    ]
    assert values(duplicate_embeddings(spark, input_dir)) == sorted(
        [(0, 0, 0, True), (102, 0, 102, True), *duplicates]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)]], ids=["empty", "alone"])
def test_empty_or_single_row_table_has_no_neighbours_or_links(spark, tmp_path, rows):
    input_dir = write_data_dir(tmp_path, embeddings=rows)
    assert values(nearest_embeddings(spark, input_dir)) == []
    assert values(duplicate_embeddings(spark, input_dir)) == [(0, 0, 0, True)] * len(
        rows
    )


@pytest.mark.parametrize("block_rows", [1024, 20], ids=["whole cells", "split cells"])
def test_duplicate_clusters_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(3)
    seeds = rng.normal(size=(150, 64))
    perturbed = seeds + 0.38 * rng.normal(size=seeds.shape)
    cluster = seeds[0] + 0.27 * rng.normal(size=(150, 64))
    chain = np.outer(np.cos(np.arange(12) / 3), seeds[1]) + np.outer(
        np.sin(np.arange(12) / 3), seeds[2]
    )
    points = rng.permutation(
        np.vstack([seeds, 9 * perturbed, cluster, chain, [seeds[3]] * 40])
    ).astype(np.float32)
    labels = rng.choice([1, 1, 1, 2], len(points)).tolist()
    unit_vectors = points / np.linalg.norm(
        points.astype(np.float64), axis=1, keepdims=True
    )
    is_similar = unit_vectors @ unit_vectors.T >= 0.93
    expected = brute_force_components(
        range(len(points)), lambda a, b: labels[a] == labels[b] and is_similar[a, b]
    )
    result_df = semantic_duplicates(
        make_embeddings_df(spark, points, labels), cell_rows=50, block_rows=block_rows
    )
    assert values(result_df) == [
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, min_id, n_links in expected
    ]


def test_finds_all_links_with_low_intrinsic_dimension(spark):
    rng = np.random.default_rng(7)
    basis = np.linalg.qr(rng.normal(size=(768, 4)))[0]
    points = (rng.normal(size=(300, 4)) @ basis.T).astype(np.float32)
    unit_vectors = points / np.linalg.norm(
        points.astype(np.float64), axis=1, keepdims=True
    )
    link_counts = (unit_vectors @ unit_vectors.T >= 0.93).sum(axis=1) - 1
    result_df = semantic_duplicates(make_embeddings_df(spark, points), cell_rows=20)
    assert values(result_df, "vec_id", "n_links") == list(enumerate(link_counts))


@pytest.mark.parametrize("lean", CROSSING_FACTORS)
@pytest.mark.parametrize(
    "dimension, threshold", [(2, 0.999), (3, 0.93), (8, 0.7), (3, -0.5)]
)
def test_one_vector_of_each_similar_pair_probes_primary_cell_of_the_other(
    lean, dimension, threshold
):
    points = vector_rules.normalize_rows(
        np.random.default_rng(dimension).normal(size=(1500, dimension))
    )
    centroids = points[[0, *range(30)]]
    cosines = points @ centroids.T
    radii = np.full(len(centroids), np.nan)
    np.fmax.at(
        radii, cosines.argmax(axis=1), np.arccos(cosines.max(axis=1).clip(-1, 1))
    )
    primary, probed = Cells(centroids, radii, lean).visits(points, threshold)
    a, b = np.nonzero(points @ points.T >= threshold)
    assert (primary[a] != primary[b]).any() and (
        probed[a, primary[b]] | probed[b, primary[a]]
    ).all()
    assert not probed[:, 1].any()


def test_boundary_vector_skips_cell_ruled_out_by_radius():
    point = vector_rules.normalize_rows(np.array([[1.0, 0.99]]))
    tight, wide = (
        Cells(np.eye(2), np.array([0.8, radius])).visits(point, 0.93)[1]
        for radius in (0.3, 0.5)
    )
    assert tight.tolist() == [[True, False]] and wide.tolist() == [[True, True]]


def test_fits_cells_per_large_group_with_crossing_factor_that_minimizes_probes(spark):
    rng = np.random.default_rng(8)
    groups = {
        1: rng.normal(size=(800, 256)),
        2: rng.normal(size=(4000, 6)),
        3: rng.normal(size=(90, 2)),
    }
    rows = [
        (n, point, group)
        for group, points in groups.items()
        for n, point in enumerate(points.tolist())
    ]
    vectors_df = make_df(spark, rows, EMBEDDINGS_SCHEMA).toDF(
        "digest", "embedding", "group"
    )
    cells = fit_cells(vectors_df, 0.93, cell_rows=100, passes=2)
    assert {
        group: (len(model.centres), model.lean) for group, model in cells.items()
    } == {1: (8, 1.0), 2: (40, 0.5)}
    avg_probes = dict(
        values(
            assign_cells(vectors_df, cells, 0.93)
            .groupBy("group")
            .agg(F.avg(F.size("cells")))
        )
    )
    assert avg_probes[1] < 5 and avg_probes[2] < 8 and avg_probes[3] == 1


def test_large_cell_is_linked_across_comparison_chunks(spark):
    rng = np.random.default_rng(6)
    angles = rng.uniform(0, 2, 5000) + np.pi * (np.arange(5000) % 2)
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    unit_vectors = points / np.linalg.norm(
        points.astype(np.float64), axis=1, keepdims=True
    )
    link_counts = (unit_vectors @ unit_vectors.T >= 0.93).sum(axis=1) - 1
    result_df = semantic_duplicates(make_embeddings_df(spark, points), passes=1)
    assert values(result_df) == [(n, link_counts[n], n % 2, n < 2) for n in range(5000)]


def test_semantic_duplicates_handles_null_duplicate_and_invalid_rows(spark):
    rows = [
        (1, [1.0, 0.0], 7),
        (1, [1.0, 0.0], 7),
        (2, [3e38, 1e30], 7),
        (None, [1.0, 0.0], 7),
    ]
    rows += [
        (3, [1.0, 0.0], None),
        (4, [1.0, 0.0], None),
        *((n, v, 7) for n, v in enumerate(INVALID_VECTORS * 2, start=5)),
    ]
    assert values(semantic_duplicates(make_df(spark, rows, EMBEDDINGS_SCHEMA))) == [
        (None, 0, None, True),
        *[(1, 2, 1, True)] * 2,
        (2, 2, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(3, 17)),
    ]


def test_duplicate_embeddings_matches_reference_sql(spark, tmp_path):
    points = np.random.default_rng(4).normal(size=(200, 4)).tolist()
    rows = [
        (n, point, [None, 1, 2][n % 3])
        for n, point in enumerate([*points, *INVALID_VECTORS, *[[1.0, 2.0, 3.0]] * 6])
    ]
    input_dir = write_data_dir(tmp_path, embeddings=rows)
    result_df = duplicate_embeddings(spark, input_dir)
    assert not result_df.filter("NOT kept").isEmpty()
    assert_matches_sql(result_df, "duplicate_embeddings", input_dir)
