"""Tests that evaluate the models on held-out data."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from erario.models import forecast, line_codes, peer_groups, recovery
from erario.sources.tables import read_table
from erario.statements import BALANCE, EXPENDITURE, REVENUE
from tests.support.compare import run_sql_file, values
from tests.support.sheets import (
    EARMARKED_TITLE_ROW,
    make_line,
    make_sheet_rows,
    make_title_rows,
)
from tests.support.tables import append_rows, make_df, make_spending_line


def test_predicted_codes_match_printed_codes(spark, data_dir):
    predictions = line_codes.predict_line_codes(spark, data_dir).toPandas()
    labeled = predictions.dropna(subset="printed_code")
    assert (labeled.printed_code == labeled.predicted_code).mean() >= 0.95
    assert predictions.predicted_code.notna().all()
    assert predictions.confidence.between(0, 1).all()


def test_codes_are_predicted_from_description_only(spark):
    training_examples = [
        ("A1", "Sueldos base"),
        ("A1", "SUELDOS"),
        ("B2", "Papelería y útiles"),
    ]
    lines = [
        make_spending_line("town", 2024, code, 1, concepto=f"{code}) {text}")
        for code, text in training_examples
    ]
    grid = [
        *make_title_rows(8),
        make_line("b2) Sueldso base"),
        make_line("papeleria"),
        make_line("b2)"),
        make_line(" "),
        EARMARKED_TITLE_ROW,
    ]
    predictions = line_codes.predict_codes(
        make_df(spark, lines, "expenditure_lines"),
        make_df(spark, make_sheet_rows("d", EXPENDITURE, grid), "sheet_rows"),
    )
    actual = values(predictions, "row_idx", "printed_code", "predicted_code")
    assert actual == [(8, "B2", "A1"), (9, None, "B2"), (10, "B2", "A1")]


def test_forecast_outperforms_median_rate_baseline(spark, data_dir):
    lines = run_sql_file("expenditure_in_force", data_dir).to_pandas()
    is_valid = (lines.aprobado > 0) & (lines.devengado >= 0)
    is_latest = lines.fiscal_year == lines.groupby("entity").fiscal_year.transform(
        "max"
    )
    rate = lines.devengado / lines.aprobado
    baseline_mae = (
        (rate[is_valid & is_latest] - rate[is_valid & ~is_latest].median()).abs().mean()
    )

    predictions = forecast.forecast_accrued_spending(spark, data_dir).toPandas()
    assert len(predictions) == (is_valid & is_latest).sum()
    assert (
        (predictions.predicted - predictions.devengado).abs() / predictions.aprobado
    ).mean() <= 0.75 * baseline_mae


def test_forecast_has_no_target_leakage(spark):
    def predict(latest_accrued):
        train_rows = [
            ("town", 2022, "A1", 50),
            ("town", 2023, "A1", 60),
            ("town", 2023, "A2", math.nan),
        ]
        test_rows = [
            (entity, 2024, code, latest_accrued)
            for entity in ("town", "new")
            for code in ("A1", "Z9")
        ]
        lines = make_df(
            spark,
            [make_spending_line(*row, aprobado=100) for row in train_rows + test_rows],
            "expenditure_lines",
        )
        return values(
            forecast.forecast_latest_year(lines), "entity", "codigo", "predicted"
        )

    predictions = predict(0)
    assert predictions == predict(1e9)
    assert [predicted for *_, predicted in predictions] == pytest.approx([55] * 4)


def test_peer_clusters_are_deterministic_and_compact(spark, data_dir):
    profiles = peer_groups.spending_profiles(
        read_table(spark, data_dir, "expenditure_lines").repartition(7)
    )
    result = peer_groups.cluster_profiles(profiles).toArrow()
    points = np.array(result["profile"].to_pylist())
    clusters = result["cluster"].to_numpy()
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert result["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(points)), clusters]
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert result["top_chapter"].to_pylist() == [
        peer_groups.CHAPTERS[index] for index in points.argmax(axis=1)
    ]
    rerun = peer_groups.spending_profile_clusters(spark, data_dir)
    assert values(rerun, "entity", "fiscal_year", "cluster") == values(
        result, "entity", "fiscal_year", "cluster"
    )


@pytest.mark.parametrize(
    "shares",
    [[5, 6, 20, 45, 50, 80, 99], [30, 30, 30, 70]],
    ids=["spread", "two profiles"],
)
def test_peer_cluster_inertia_is_near_optimal(spark, shares):
    lines = [
        make_spending_line(f"body-{n}", 2024, code, amount)
        for n, share in enumerate(shares)
        for code, amount in [
            ("A1", share),
            ("B1", 100 - share),
            ("C1", math.nan),
            ("Z1", 7),
        ]
    ]
    profiles = peer_groups.spending_profiles(make_df(spark, lines, "expenditure_lines"))
    actual = values(peer_groups.cluster_profiles(profiles), "cluster", "distance")

    def compute_inertia(assignment):
        groups = [
            [s / 100 for s, label in zip(shares, assignment) if label == cluster]
            for cluster in set(assignment)
        ]
        return sum(
            2 * (share - sum(group) / len(group)) ** 2
            for group in groups
            for share in group
        )

    min_inertia = min(map(compute_inertia, product(range(5), repeat=len(shares))))
    assert {cluster for cluster, _ in actual} == set(range(min(5, len(set(shares)))))
    assert sum(distance**2 for _, distance in actual) <= 2 * min_inertia + 1e-12


def corrupt_row(row):
    """Apply synthetic corruption so the sheet fails validation but its accrued amounts stay intact."""
    cells = list(row["cells"])
    if row["dataset"] == BALANCE.name:
        cells.insert(3, None)
    elif row["dataset"] == EXPENDITURE.name:
        cells = [
            None,
            *(
                cell and cell.replace("Gasto Etiquetado", "Con destino")
                for cell in cells
            ),
        ]
    else:
        cells[3:4] = [cells[3] if row["row_idx"] < 7 else None, None]
    return row | {"cells": cells}


def test_recovers_corrupted_sheets(spark, data_dir, tmp_path):
    layouts = (
        run_sql_file("revenue_columns", data_dir)
        .to_pandas()
        .groupby("doc_id")
        .amount_cols
    )
    standard_layout_ids = {
        doc_id for doc_id, columns in layouts if set(columns) == {"2,3,4,5,6,7"}
    }
    expected, holdout_ids = set(), set()
    for statement in (BALANCE, EXPENDITURE, REVENUE):
        lines = run_sql_file(f"{statement.name}_statement", data_dir).to_pylist()
        doc_ids = {row["doc_id"] for row in lines}
        holdout_ids |= set(
            sorted(doc_ids & standard_layout_ids if statement is REVENUE else doc_ids)[
                ::4
            ]
        )
        for row in lines:
            if (
                row["doc_id"] in holdout_ids
                and row.get("type", "devengado") == "devengado"
            ):
                code = row.get("concept", row.get("codigo"))
                accrued = row.get("devengado", row.get("amount"))
                expected.add((row["doc_id"], row.get("seccion"), code, accrued))
    rows = read_table(spark, data_dir, "sheet_rows").toArrow().to_pylist()
    rows = [corrupt_row(row) if row["doc_id"] in holdout_ids else row for row in rows]

    predictions = recovery.recover_rejected_sheets(
        spark, append_rows(tmp_path, "sheet_rows", rows)
    )
    accrued = predictions.where(
        (F.col("measure") == "devengado") & F.col("doc_id").isin(holdout_ids)
    )
    actual = set(values(accrued, "doc_id", "seccion", "code", "amount"))
    assert len(actual & expected) >= 0.95 * len(expected)
    assert len(actual & expected) >= 0.95 * len(actual)
