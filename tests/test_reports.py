"""Tests for reports with no reference SQL query and for edge cases missing from the shared test tables."""

import math
import string
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise, product

from erario.quality.filings import balance_history
from erario.quality.formulas import formula_totals
from erario.reports.labels import distinct_label_counts
from erario.reports.runs import arrival_load_delay, run_stage_timings
from erario.reports.spending import amount_quantiles, budget_execution_rollup
from erario.statements import BALANCE
from tests.support.compare import run_sql_file, values
from tests.support.sheets import (
    make_line,
    make_workbook_path,
    make_sheet_rows,
    make_upload_message,
)
from tests.support.tables import append_rows, timestamp_at_minute, make_spending_line


def test_formulas_resolve_at_any_depth_and_in_any_order(spark, tmp_path):
    def make_row(label, accrued=None):
        return make_line(label, 0, accrued, 0)

    grid = [
        make_row("II. Neto (II = I - A1 - A1)", 1),
        make_row("I. Suma (de todo)\n(I = A + B1)", "9.999"),
        make_row("A. Entradas (A=A1+A2)", "(1)"),
        make_row("A. Otra vez (A=B1)"),
        make_row("A1. x", "1.005"),
        make_row("A2. x"),
        make_row("B1. x", 9),
        make_row("P. Ciclo (P=Q+A1)"),
        make_row("Q. Ciclo (Q=P)", 5),
        make_row("R. Falta (R=A+C1)"),
        make_row("S. Otro nombre (T=A1)"),
    ]
    chain = [
        make_row(f"{'X' * n}. Paso ({'X' * n}={'X' * (n - 1) or 'A1'}+A1)")
        for n in range(40, 0, -1)
    ]
    rows = make_sheet_rows("d", BALANCE, grid) + make_sheet_rows(
        "chain", BALANCE, [*chain, make_row("A1. x", 1)]
    )
    rows += make_sheet_rows("wide", BALANCE, [cells + [None] for cells in grid])
    totals = values(formula_totals(spark, append_rows(tmp_path, "sheet_rows", rows)))
    assert totals[:40] == [
        ("chain", "X" * n, 40 - n, n, n + 1, None, None) for n in range(1, 41)
    ]
    assert totals[40:] == [
        ("d", "A", 2, 1, 1.01, -1.0, -2.01),
        ("d", "I", 1, 2, 10.01, 10.0, -0.01),
        ("d", "II", 0, 3, 7.99, 1.0, -6.99),
        ("d", "P", 7, None, None, None, None),
        ("d", "Q", 8, None, None, 5.0, None),
        ("d", "R", 9, None, None, None, None),
    ]


def test_long_formula_dependency_chain_is_evaluated_exactly(spark, tmp_path):
    names = ["".join(letters) for letters in product(string.ascii_uppercase, repeat=3)][
        :5000
    ]
    chain = [
        make_line(f"{name}. Paso ({name}={term}+A1)", 0, 0, 0)
        for term, name in pairwise(["B1", *names])
    ]
    grid = [
        make_line("A1. x", 0, 0.01, 0),
        make_line("B1. x", 0, "1e30", 0),
        *chain[::-1],
        make_line(f"Z. Fin (Z={names[-1]}-B1)"),
    ]
    totals_df = formula_totals(
        spark, append_rows(tmp_path, "sheet_rows", make_sheet_rows("d", BALANCE, grid))
    )
    assert values(totals_df.filter("depth >= 5000"), "depth", "computed") == [
        (5000, 1e30),
        (5001, 50),
    ]


def test_history_closes_version_when_filing_omits_line(spark, tmp_path):
    filings = {
        "a": (0, "A1", 1),
        "b": (1, "A1", 9),
        "c": (1, "A1", 1),
        "d": (2, "B1", 1),
        "e": (3, "A1", 1),
    }
    rows = [
        row
        for doc_id, (received, code, amount) in filings.items()
        for row in make_sheet_rows(
            doc_id, BALANCE, [make_line(f"{code}. x", 0, amount, 0)], received=received
        )
    ]
    history_df = balance_history(spark, append_rows(tmp_path, "sheet_rows", rows))
    versions_df = history_df.filter("concept = 'A1' AND type = 'devengado'")
    assert values(versions_df, "doc_id", "valid_from", "valid_to", "filings") == [
        ("a", timestamp_at_minute(0), timestamp_at_minute(2), 2),
        ("e", timestamp_at_minute(3), None, 1),
    ]


def test_upload_matches_run_started_at_same_timestamp(spark, tmp_path):
    message = make_upload_message(make_workbook_path(BALANCE, "town", 2024))
    append_rows(
        tmp_path,
        "notifications",
        [
            (1, timestamp_at_minute(10), message),
            (1, timestamp_at_minute(10), message),
            (2, timestamp_at_minute(11), message),
        ],
    )
    runs = [
        ("balance_cp_single", 10, "success"),
        ("balance_cp_bulk", 10, "success"),
        ("balance_cp_bulk", 12, "fail"),
    ]
    entries = [
        (
            2 * n + step,
            "town",
            job,
            n,
            timestamp_at_minute(start + step),
            status,
            None,
            None,
        )
        for n, (job, start, outcome) in enumerate(runs)
        for step, status in enumerate(["start", outcome])
    ]
    delays_df = arrival_load_delay(
        spark, append_rows(tmp_path, "ledger_entries", entries)
    )
    assert values(delays_df, "event_id", "job_name", "delay_seconds") == [
        (1, "balance_cp_bulk", 60),
        (2, None, None),
    ]


def test_stage_timings_ignore_invalid_log_lines(spark, tmp_path):
    # Synthetic log with an invalid date and a line that starts after a carriage return.
    log = (
        "2026-03-01 23:59:59,900 - job - INFO - 100 | start\n"
        "2026-02-30 00:00:00,000 - job - INFO - 200 | never\n"
        "  trace\r2026-03-02 00:00:00,000 - job - INFO - 300 | inside a line\n"
        "2026-03-02 00:00:01,000 - job - ERROR - 500 | stop"
    )
    entries = [
        (n, "town", "job", 1, timestamp_at_minute(0), "fail", None, text)
        for n, text in enumerate([log, "", None])
    ]
    timings_df = run_stage_timings(
        spark, append_rows(tmp_path, "ledger_entries", entries)
    )
    assert values(timings_df) == [
        ("job", 100, 1, 1100, 1100, 1),
        ("job", 500, 1, 0, 0, 0),
    ]


def test_sums_are_exact_in_cents_and_skip_non_finite_values(spark, tmp_path):
    amounts = [0.1, 0.2, 1.005, 1e15, -1e15, math.nan, math.inf, None]
    lines = [
        make_spending_line("town", 2024, f"A{n}", amount, load=2)
        for n, amount in enumerate(amounts)
    ]
    folder = append_rows(
        tmp_path,
        "expenditure_lines",
        [*lines, make_spending_line("town", 2024, "B1", 5)],
    )
    totals = values(
        budget_execution_rollup(spark, folder),
        "level",
        "lines",
        "devengado",
        "execution_rate",
    )
    assert totals == [(level, 8, 1.31, None) for level in range(5)]


def test_quantiles_are_within_rank_error_tolerance(spark, tmp_path):
    amounts = {
        "A": [(n * 7919) % 10_007 - 300.0 for n in range(30_000)],
        "B": [0.0] * 9 + [5.0],
        "C": [2.5],
    }
    lines = [
        make_spending_line(f"b{n}", 2024, f"{c}1", x)
        for c, xs in amounts.items()
        for n, x in enumerate(xs)
    ]
    lines += [
        make_spending_line("odd", 2024, f"B{n}", x)
        for n, x in enumerate([None, math.nan, math.inf])
    ]
    estimates = values(
        amount_quantiles(spark, append_rows(tmp_path, "expenditure_lines", lines))
    )
    assert len(estimates) == 18
    for _, chapter, percent, n, estimate in estimates:
        ordered = sorted(amounts[chapter])
        target_rank = percent * n / 100
        tolerance = 0.005 * n + 1
        assert n == len(ordered) and estimate in ordered
        assert (
            bisect_left(ordered, estimate) + 1 - tolerance
            <= target_rank
            <= bisect_right(ordered, estimate) + tolerance
        )


def test_distinct_labels_are_estimated_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for dataset, year, label in values(run_sql_file("label_cells", data_dir)):
        for group in [(2, dataset, year), (1, dataset, None), (0, None, None)]:
            groups[group].append(label)
    estimates = {
        row[:3]: row[3:] for row in values(distinct_label_counts(spark, data_dir))
    }
    assert estimates.keys() == groups.keys()
    for group, (cell_count, estimate) in estimates.items():
        exact = len(set(groups[group]))
        assert cell_count == len(groups[group])
        assert abs(estimate - exact) <= max(2, 0.05 * exact)
