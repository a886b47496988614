"""Small test cases with hand-computed results, covering ties, missing values and boundaries.

All entities and amounts are synthetic.
"""

import math
from datetime import date

import pytest

from erario.models.peer_groups import spending_profile_clusters
from erario.plans.maintenance import loaded_table_scan
from erario.quality import files, filings, lines, sheets
from erario.reports import balance, labels, revenue, spending
from erario.sources.catalog import available_years
from erario.sources.tables import SCHEMAS
from erario.statements import BALANCE, EXPENDITURE, REVENUE, STATEMENTS
from erario.streaming.health import stream_job_health
from erario.streaming.spending import stream_spending_totals
from erario.streaming.uploads import stream_filing_completeness
from tests.support.compare import assert_same_rows, values
from tests.support.sheets import (
    EARMARKED_TITLE_ROW,
    make_line,
    make_workbook_path,
    make_sheet_rows,
    make_simple_grid,
    make_workbook_row,
    make_title_rows,
    make_upload_message,
)
from tests.support.tables import append_rows, timestamp_at_minute, make_spending_line


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a query on the given tables, all others being empty, and return some or all of its columns."""

    def run_query(query, *columns, **tables):
        data_dir = tmp_path_factory.mktemp("example")
        for table_name in SCHEMAS:
            append_rows(data_dir, table_name, tables.get(table_name, []))
        return values(query(spark, str(data_dir)), *columns)

    return run_query


def make_balance_line(concept, amount, year=2024, **overrides):
    row = {
        "entity": "town",
        "fiscal_year": year,
        "concept": concept,
        "type": "devengado",
        "load_id": 1,
    }
    return row | {"surrogate_key": f"{concept}-{year}", "amount": amount} | overrides


def make_revenue_line(key, label, **overrides):
    row = {"entity": "town", "fiscal_year": 2024, "seccion": "I", "load_id": 1}
    return (
        row
        | {"surrogate_key": f"{key}{label}", "clave_primaria": key, "concepto": label}
        | overrides
    )


def make_six_amount_line(label, amount):
    return make_line(label, *[amount] * 6)


def test_available_years_deduplicates_years_and_counts_gaps(run):
    workbooks = [
        make_workbook_row(BALANCE, "town", year, None, subdir)
        for year, subdir in [(2024, ""), (2024, "b/"), (2020, "")]
    ]
    assert run(available_years, workbooks=workbooks) == [
        ("balance", "town", "2020,2024", 2020, 2024, 2, 3)
    ]


def test_ignored_files_reports_first_matching_reason(run):
    valid_path = make_workbook_path(BALANCE, "town", 2024)
    paths = [valid_path, "loose", valid_path.replace("raw", "RAW"), valid_path + ".bak"]
    paths.append(valid_path.replace(BALANCE.file_stem, REVENUE.file_stem))
    assert run(files.ignored_files, workbooks=[(path,) for path in paths]) == [
        ("loose", "loose", None, "outside_prefix"),
        (paths[2], "town", None, "outside_prefix"),
        (paths[3], "town", "balance", "bad_name"),
        (paths[4], "town", "balance", "other_statement"),
    ]


def test_identical_workbooks_breaks_timestamp_ties_by_min_name_and_skips_empty_files(
    run,
):
    workbooks = [
        make_workbook_row(BALANCE, "town", 2020 + i, b"x", modified=minute)
        for i, minute in enumerate([9, 1, 1])
    ]
    workbooks += [
        make_workbook_row(REVENUE, "town", *args)
        for args in enumerate([b"", b"", None, None, b"y"], 2020)
    ]
    actual = run(
        files.identical_workbooks,
        "first_doc_id",
        "copies",
        "spans_years",
        workbooks=workbooks,
    )
    assert actual == [(workbooks[1][0], 3, True)] * 3


def test_load_coverage_prioritizes_missing_file_over_repeated_loads(run):
    workbooks = [
        make_workbook_row(BALANCE, "town", year, None) for year in (2021, 2022, 2023)
    ]
    loads = [(2020, 1), (2020, 2), (2022, 1), (2022, 2), (2023, 1)]
    balance_lines = [
        make_balance_line("B1", 1, 2023),
        *(make_balance_line("A1", 1, year, load_id=load_id) for year, load_id in loads),
    ]
    assert [
        row[2:]
        for row in run(
            files.load_coverage, workbooks=workbooks, balance_lines=balance_lines
        )
    ] == [
        (2020, 0, 2, 2, "no_file"),
        (2021, 1, 0, 0, "not_loaded"),
        (2022, 1, 2, 2, "loaded_repeatedly"),
        (2023, 1, 1, 2, "loaded"),
    ]


def test_unnotified_files_excludes_file_notified_at_modification_time(run):
    workbooks = [
        make_workbook_row(BALANCE, "town", year, None, modified=10)
        for year in (2021, 2022, 2023)
    ]
    messages = [
        (1, timestamp_at_minute(10), make_upload_message(workbooks[0][0])),
        (2, timestamp_at_minute(9), make_upload_message(workbooks[1][0])),
    ]
    actual = run(
        files.unnotified_files,
        "fiscal_year",
        "last_notified_at",
        workbooks=workbooks,
        notifications=messages,
    )
    assert actual == [(2022, timestamp_at_minute(9)), (2023, None)]


def test_table_scan_repairs_only_invalid_dates(run):
    revenue_lines = [
        make_revenue_line(
            None, "nan", fecha="2023-02-29", estimado=math.nan, load_id=1
        ),
        make_revenue_line(None, " nan", fecha="2020-02-29", estimado=0, load_id=2),
    ]
    columns = ["load_id", "concepto", "estimado", "fecha", "date_repaired"]
    assert run(loaded_table_scan, *columns, revenue_lines=revenue_lines) == [
        (1, None, None, date(2024, 12, 31), True),
        (2, " nan", 0, date(2020, 2, 29), False),
    ]


def test_layout_drift_compares_across_year_gaps_and_breaks_ties_by_max_doc_id(run):
    base_grid = make_simple_grid(REVENUE, 1)
    shifted_grid = [[None, *cells] for cells in base_grid]
    documents = [
        ("a", base_grid, 2019),
        ("b", shifted_grid, 2022),
        ("c", base_grid, 2022),
        ("d", shifted_grid, 2023),
    ]
    rows = [
        row
        for doc_id, grid, year in documents
        for row in make_sheet_rows(doc_id, REVENUE, grid, year=year)
    ]
    assert run(
        filings.layout_drift,
        "doc_id",
        "width",
        "label_col",
        "previous_year",
        "changes",
        sheet_rows=rows,
    ) == [
        ("a", 8, 1, None, None),
        ("c", 8, 1, 2019, ""),
        ("d", 9, 2, 2022, "width,label_col"),
    ]


def test_unparsed_amounts_includes_dashes_but_not_blanks_or_dropped_rows(run):
    grid = [
        make_line("A1. x", " - ", "\xa0", "$(7.10)"),
        make_line("A2. x", "$(1,250.00)", None, 3),
        make_line("A1. y", "?"),
    ]
    assert run(
        sheets.unparsed_amounts, sheet_rows=make_sheet_rows("d", BALANCE, grid)
    ) == [
        ("balance", "$(9)", 2, 1, 1, "$(1,250.00)"),
        ("balance", "-", 1, 1, 1, "-"),
    ]


def test_repeated_codes_conflict_on_difference_above_half_cent_or_null_amount(run):
    grid = [
        make_line("A3. x", 0, 0, 5),
        make_line("A3. y", 0.005, 0.006, None),
        make_line("A3. z", 0, 0, "$5"),
        make_line("A3.1 x", 9),
    ]
    actual = run(
        sheets.repeated_code_conflicts, sheet_rows=make_sheet_rows("d", BALANCE, grid)
    )
    assert actual == [
        ("d", 1, 3, "balance", "A3", 0, 0, 0.006),
        ("d", 1, 4, "balance", "A3", 0, 5, None),
    ]


def test_chapter_total_tolerance_is_one_unit_inclusive(run):
    amounts = {
        "d1) x": 4,
        "A. x": 11,
        "a1) x": 10,
        "a2) x": None,
        "B. x": 5,
        "b1) x": 6.005,
        "C. x": None,
        "c1) x": 1,
    }
    grid = [
        *make_title_rows(8),
        *(make_six_amount_line(*row) for row in amounts.items()),
        EARMARKED_TITLE_ROW,
        make_six_amount_line("A. x", 2),
        make_six_amount_line("a1) x", "1e28"),
    ]
    assert [
        row[2:]
        for row in run(
            sheets.chapter_total_checks,
            sheet_rows=make_sheet_rows("d", EXPENDITURE, grid),
        )
    ] == [
        ("I", "A", 2, 11, 10, 1, True),
        ("I", "B", 1, 5, 6.01, -1.01, False),
        ("I", "C", 1, None, 1, None, None),
        ("II", "A", 1, 2, 1e28, -1e28, False),
    ]


def test_arithmetic_checks_fail_beyond_one_unit_and_upper_bounds_are_one_sided(run):
    expenditure_lines = [
        make_spending_line(
            "town",
            2024,
            "A1",
            11,
            modificado=10,
            pagado=2,
            subejercicio=math.nan,
            surrogate_key="edge",
        ),
        make_spending_line(
            "town",
            2024,
            "A2",
            11.01,
            modificado=10,
            subejercicio=-3,
            surrogate_key="over",
        ),
    ]
    revenue_lines = [
        make_revenue_line(
            "k", "", estimado=5, ampliaciones_reducciones=1e28, modificado=1e28
        )
    ]
    columns = ["surrogate_key", "rule", "gap"]
    actual = run(
        lines.line_arithmetic_checks,
        *columns,
        expenditure_lines=expenditure_lines,
        revenue_lines=revenue_lines,
    )
    assert actual == [
        ("k", "modified", -5),
        ("over", "overspent", 1.01),
        ("over", "underspend", -1.99),
    ]


def test_reconciliation_uses_only_non_total_headings(run):
    balance_lines = [
        make_balance_line(concept, amount)
        for concept, amount in [("A1", 8), ("A2", 1), ("B1", 1), ("B2", math.nan)]
    ]
    key_label_pairs = [
        ("A.", "Impuestos"),
        ("I.", "SubTOTAL"),
        ("B.", None),
        (None, "a1) x"),
    ]
    revenue_lines = [
        make_revenue_line(key, label, devengado=7) for key, label in key_label_pairs
    ]
    expenditure_lines = [
        make_spending_line("town", 2024, "A1", 2.01),
        make_spending_line("town", 2024, "A1", 1e28, seccion="II"),
    ]
    tables = {
        "balance_lines": balance_lines,
        "revenue_lines": revenue_lines,
        "expenditure_lines": expenditure_lines,
    }
    assert [row[2:] for row in run(lines.cross_statement_reconciliation, **tables)] == [
        ("A1", 8, 7, 1, "agrees"),
        ("A2", 1, None, None, "missing"),
        ("B1", 1, 2.01, -1.01, "differs"),
        ("B2", None, 1e28, None, "missing"),
    ]


def test_restatements_break_timestamp_ties_by_doc_id_and_ignore_formatting(run):
    first_grid = [
        *make_title_rows(8),
        make_six_amount_line("a1) x", 1000),
        make_six_amount_line("a2) x", 0),
        make_six_amount_line("a3) x", 3),
        EARMARKED_TITLE_ROW,
    ]
    second_grid = [
        *make_title_rows(8),
        make_line("a2) y", None, 0.005, 0, 0.01, 0, 0),
        make_six_amount_line("a1) y", "$1,000"),
        EARMARKED_TITLE_ROW,
        make_six_amount_line("a3) x", 3),
    ]
    rows = make_sheet_rows("b", EXPENDITURE, second_grid) + make_sheet_rows(
        "a", EXPENDITURE, first_grid
    )
    assert run(filings.expenditure_restatements, sheet_rows=rows) == [
        ("b", "I", "A2", "town", 2024, "a", "restated", 2, 0, 0.01),
        ("b", "I", "A3", "town", 2024, "a", "removed", None, 3, None),
        ("b", "II", "A3", "town", 2024, "a", "added", None, None, 3),
    ]


def test_outlier_detection_requires_five_peers(run):
    """The five log2 shares are 0, 1, 2, 3 and 20 above the minimum: median 2, median absolute deviation 1."""
    expenditure_lines = []
    for code, exponents in [("A1", [0, 1, 2, 3, 20]), ("B1", [0, 1, 2, 20])]:
        for n in exponents:
            expenditure_lines.append(
                make_spending_line(f"{code}-{n}", 2024, code, 2**n)
            )
            expenditure_lines.append(
                make_spending_line(f"{code}-{n}", 2024, f"Z{code}{n}", 2**21 - 2**n)
            )
    actual = run(
        lines.spending_outliers,
        "entity",
        "share",
        "peers",
        "score",
        expenditure_lines=expenditure_lines,
    )
    assert_same_rows(actual, [("A1-20", 0.5, 5, 0.6745 * 18)])


def test_yearly_change_skips_year_gaps_and_growth_requires_positive_baseline(run):
    amounts = [
        (2020, "A1", 4),
        (2020, "A2", 0),
        (2020, "A3", 1e28),
        (2021, "A1", 5),
        (2021, "A2", 1),
    ]
    expenditure_lines = [
        make_spending_line("town", *row)
        for row in [*amounts, (2021, "A4", None), (2023, "A1", 9)]
    ]
    assert [
        row[1:]
        for row in run(
            spending.spending_yearly_change, expenditure_lines=expenditure_lines
        )
    ] == [
        (2021, "A1", "continued", 5, 4, 1, 0.25),
        (2021, "A2", "continued", 1, 0, 1, None),
        (2021, "A3", "discontinued", 0, 1e28, -1e28, -1),
        (2021, "A4", "new", 0, 0, 0, None),
    ]


def test_revenue_mix_sums_duplicate_headings(run):
    revenue_lines = [
        *[make_revenue_line("A.", "Impuestos", estimado=6, recaudado=3)] * 2,
        make_revenue_line("A.", "Fondos", estimado=math.nan, recaudado=2, seccion="II"),
        make_revenue_line("I.", "Total", estimado=12, recaudado=8),
    ]
    assert [
        row[2:] for row in run(revenue.revenue_mix, revenue_lines=revenue_lines)
    ] == [
        ("I", "A.", 12, 6, 0.5, 0.75, 0.25),
        ("II", "A.", 0, 2, None, 0.25, 0.25),
    ]


HIERARCHY_AMOUNTS = {
    "a9) Suelto": 1,
    "A. Uno": 8,
    "a1) x": 2,
    "a1) y": 5,
    "c1) x": 4,
    "B. Dos": 0,
    "b1) x": 1.01,
}


def test_revenue_outline_assigns_details_to_preceding_heading_in_section(run):
    grid = [
        *make_title_rows(7),
        *(make_six_amount_line(*row) for row in HIERARCHY_AMOUNTS.items()),
        make_line("II."),
        make_six_amount_line("b2) x", 3),
    ]
    columns = ["row_idx", "heading_key", "heading_share", "letter_matches"]
    assert run(
        revenue.revenue_outline,
        *columns,
        sheet_rows=make_sheet_rows("d", REVENUE, grid),
    ) == [
        (7, None, None, False),
        (9, "A.", 0.25, True),
        (10, "A.", 0.625, True),
        (11, "A.", 0.5, False),
        (13, "B.", None, True),
        (15, None, None, False),
    ]


def test_heading_checks_sum_only_details_with_matching_letter(run):
    rows = make_sheet_rows(
        "d",
        REVENUE,
        [
            *make_title_rows(7),
            *(make_six_amount_line(*row) for row in HIERARCHY_AMOUNTS.items()),
        ],
    )
    actual = run(revenue.revenue_heading_checks, sheet_rows=rows)
    assert actual == [
        ("d", 8, "I", "A.", 2, 8, 7, 1, True),
        ("d", 12, "I", "B.", 1, 0, 1.01, -1.01, False),
    ]


def test_top_underspent_lines_breaks_ties_by_entity_and_limits_to_ten(run):
    expenditure_lines = [
        make_spending_line(entity, 2024, "A1", 1, modificado=3)
        for entity in "kjihgfedcbZ"
    ]
    expenditure_lines += [
        make_spending_line("m", 2024, f"B{i}", 1, modificado=budget)
        for i, budget in enumerate([1.004, math.nan, None, 1e28])
    ]
    actual = run(
        spending.top_underspent_lines,
        "chapter",
        "place",
        "entity",
        "unspent",
        expenditure_lines=expenditure_lines,
    )
    assert actual == [
        *(("A", rank, entity, 2) for rank, entity in enumerate("Zbcdefghij", 1)),
        ("B", 1, "m", 1e28),
    ]


def test_tied_peers_have_same_rank(run):
    entity_attrs = {
        "a": ("town", 1),
        "b": ("town", 1),
        "c": ("town", 2),
        "d": ("town", 4),
        "e": ("town", 0),
        "f": (None, 1),
    }
    entities = [
        (entity, None, kind, None, population)
        for entity, (kind, population) in entity_attrs.items()
    ]
    expenditure_lines = [
        make_spending_line(entity, 2024, "A1", 8) for entity in "abcdefg"
    ]
    columns = ["entity", "peers", "place", "peer_median"]
    actual = run(
        spending.peer_spending_ranks,
        *columns,
        entities=entities,
        expenditure_lines=expenditure_lines,
    )
    assert actual == [("a", 4, 1, 6), ("b", 4, 1, 6), ("c", 4, 3, 6), ("d", 4, 4, 6)]


def test_deficit_streak_ends_on_null_balanced_or_missing_year(run):
    amounts_by_year = {
        2016: (1, 3),
        2017: (1, 3),
        2018: (None, 9),
        2019: (1, 1.01),
        2020: (1, 1.004),
    }
    amounts_by_year |= {2021: (0, 1), 2023: (0, 1e28)}
    balance_lines = [
        make_balance_line(concept, amount, year)
        for year, amounts in amounts_by_year.items()
        for concept, amount in zip(("A1", "B1"), amounts)
    ]
    assert [
        row[1:] for row in run(balance.deficit_streaks, balance_lines=balance_lines)
    ] == [
        (2016, 2017, 2, 4, 2016),
        (2019, 2019, 1, 0.01, 2019),
        (2021, 2021, 1, 1, 2021),
        (2023, 2023, 1, 1e28, 2023),
    ]


def test_frequent_label_threshold_is_one_in_250_inclusive(run):
    grid = [["Gasto  Total", " gasto total"], ["raro", "1e5", "12"], *[["común"]] * 497]
    actual = run(
        labels.frequent_labels,
        "label",
        "estimate",
        "label_cells",
        sheet_rows=make_sheet_rows("d", BALANCE, grid),
    )
    assert actual == [("común", 497, 500), ("gasto total", 2, 500)]


def test_filing_completion_time_is_latest_first_upload_across_statements(run):
    uploads = [
        *zip(STATEMENTS, [2024] * 3, (5, 9, 7)),
        (EXPENDITURE, 2024, 2),
        (BALANCE, 2024, 30),
        (REVENUE, 2023, 1),
    ]
    messages = [
        (
            minute,
            timestamp_at_minute(minute),
            make_upload_message(make_workbook_path(statement, "town", year)),
        )
        for statement, year, minute in uploads
    ] * 2
    assert run(stream_filing_completeness, notifications=messages) == [
        ("town", 2023, None, None, timestamp_at_minute(1), None),
        (
            "town",
            2024,
            timestamp_at_minute(5),
            timestamp_at_minute(2),
            timestamp_at_minute(7),
            timestamp_at_minute(7),
        ),
    ]


def test_job_health_alert_counts_only_failures_strictly_after_last_success(run):
    events = [
        ("a", 1, 5, "success"),
        ("a", 2, 5, "fail"),
        ("a", 3, 6, "fail"),
        ("a", 4, 7, "start"),
    ]
    events += [("b", 1, 1, "fail"), ("b", 2, 2, "success"), ("b", 2, 3, "fail")]
    entries = [
        (i, entity, "job", run_id, timestamp_at_minute(minute), status)
        for i, (entity, run_id, minute, status) in enumerate(events)
    ]
    actual = run(stream_job_health, ledger_entries=entries)
    assert actual == [
        ("a", "job", 1, 2, 1, timestamp_at_minute(5), 1, False),
        ("b", "job", 0, 2, 0, None, 2, True),
    ]


@pytest.mark.parametrize(
    "query, column",
    [
        (spending.budget_execution_rollup, "devengado"),
        (spending.consolidated_spending, "group_devengado"),
        (stream_spending_totals, "devengado"),
    ],
)
def test_amounts_beyond_decimal_range_sum_and_cancel_without_losing_cents(
    run, query, column
):
    amounts = [
        (2023, "A1", 1e28),
        (2023, "A2", 5),
        (2024, "A1", 1e300),
        (2024, "A2", 0.05),
        (2024, "A3", -1e300),
    ]
    totals = run(
        query,
        "fiscal_year",
        column,
        expenditure_lines=[make_spending_line("town", *row) for row in amounts],
    )
    assert {total for total in totals if total[0]} == {(2023, 1e28), (2024, 0.05)}


def test_balance_summary_is_exact_for_large_amounts(run):
    balance_lines = [
        make_balance_line(*row)
        for row in [("A1", 1e28), ("A2", 5), ("B1", 1e28), ("E1", 0.25)]
    ]
    actual = run(
        balance.balance_summary,
        "revenue",
        "balance",
        "primary_balance",
        balance_lines=balance_lines,
    )
    assert actual == [(1e28, 5, 5.25)]


def test_spending_profile_clusters_handles_extreme_magnitudes(run):
    amounts = {
        "huge": {"B1": 1e20},
        "mixed": {"A1": 5, "D1": 1e25},
        "tiny": {"C1": 1e-13},
    }
    amounts |= {"vast": {"F1": 1e308, "E1": 1e308}}
    expenditure_lines = [
        make_spending_line(entity, 2024, *item)
        for entity, amounts_by_code in amounts.items()
        for item in amounts_by_code.items()
    ]
    actual = run(
        spending_profile_clusters,
        "entity",
        "top_chapter",
        "cluster",
        expenditure_lines=expenditure_lines,
    )
    assert [row[:2] for row in actual] == [
        ("huge", "B"),
        ("mixed", "D"),
        ("tiny", "C"),
        ("vast", "E"),
    ]
    assert sorted(cluster for *_, cluster in actual) == [0, 1, 2, 3]
