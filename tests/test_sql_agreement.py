"""Check that each query with a SQL equivalent matches the result of that SQL in DuckDB."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from erario.plans import audit, catch_up, dispatch, maintenance, reconciled
from erario.quality import files, filings, lines, sheets
from erario.reports import balance as balance_reports
from erario.reports import labels, runs, spending
from erario.reports import revenue as revenue_reports
from erario.sources import catalog, notifications
from erario.sources.tables import SCHEMAS
from erario.statements import balance, cells, expenditure, revenue
from erario.streaming import health, uploads
from erario.streaming import spending as spending_stream
from tests.support.compare import assert_matches_sql
from tests.support.tables import append_rows

QUERIES = [
    cells.parse_amounts,
    cells.label_codes,
    cells.header_quarters,
    cells.closing_dates,
    balance.balance_statement,
    expenditure.expenditure_sections,
    expenditure.expenditure_statement,
    revenue.revenue_sections,
    revenue.revenue_columns,
    revenue.revenue_statement,
    catalog.file_catalog,
    catalog.file_resolve,
    catalog.latest_files,
    catalog.available_years,
    notifications.route_arrivals,
    dispatch.dispatch_invocations,
    audit.next_run_ids,
    catch_up.load_backlog,
    catch_up.close_abandoned_runs,
    reconciled.reconciled_year_load,
    maintenance.loaded_table_scan,
    maintenance.rekey_loaded_lines,
    maintenance.fiscal_facts_export,
    files.ignored_files,
    files.identical_workbooks,
    files.load_coverage,
    files.unnotified_files,
    sheets.sheet_rejects,
    sheets.dropped_rows,
    sheets.unparsed_amounts,
    sheets.repeated_code_conflicts,
    sheets.chapter_total_checks,
    filings.layout_drift,
    filings.expenditure_restatements,
    filings.balance_history,
    filings.copied_filings,
    lines.line_arithmetic_checks,
    lines.cross_statement_reconciliation,
    lines.spending_outliers,
    balance_reports.balance_summary,
    balance_reports.deficit_streaks,
    spending.budget_execution_rollup,
    spending.spending_yearly_change,
    spending.top_underspent_lines,
    spending.peer_spending_ranks,
    spending.consolidated_spending,
    revenue_reports.revenue_mix,
    revenue_reports.revenue_outline,
    revenue_reports.revenue_heading_checks,
    labels.frequent_labels,
    labels.label_families,
    runs.run_outcomes,
    runs.run_stage_timings,
    runs.arrival_load_delay,
    uploads.stream_arrival_counts,
    uploads.stream_filing_completeness,
    uploads.stream_upload_bursts,
    health.stream_job_health,
    spending_stream.stream_spending_totals,
]


# Synthetic edge cases that replace a small sample of the stored values.
EDGE_CASE_CELLS = [
    *(
        None,
        "",
        "\u3000",
        "nan",
        "None",
        "e",
        "1e308",
        "(1e-3)",
        "1.005",
        "-0",
        "😀) x",
    ),
    *(
        "II.",
        "A. x",
        "a1) y",
        "A1. z\r\nq",
        "G2.",
        "(H =x",
        "Ingresos de libre disposición",
    ),
    *(
        "II. Gasto Etiquetado",
        "Transferencias federales etiquetadas.",
        "derivados de\nfinanciamientos",
    ),
    *("al 31 de Junio de 2020", "AL 1 DE AÑO DE 0001"),
]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    1.005,
    2.675,
    1e-9,
    -1e12,
]


@pytest.fixture(scope="module")
def odd_dir(data_dir, tmp_path_factory):
    """Copy the shared tables, injecting edge-case values, ragged and missing sheet rows, and duplicate messages."""
    output_dir = tmp_path_factory.mktemp("odd")
    rng = random.Random(10)

    def inject_edge_cases(value):
        if isinstance(value, list):
            row = value[: rng.randint(0, 4)] if rng.random() < 0.02 else value
            return [
                rng.choice(EDGE_CASE_CELLS) if rng.random() < 0.01 else cell
                for cell in row
            ]
        return (
            rng.choice(EDGE_CASE_AMOUNTS)
            if isinstance(value, float) and rng.random() < 0.03
            else value
        )

    for name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        rows = [
            {column: inject_edge_cases(value) for column, value in row.items()}
            for row in table.to_pylist()
        ]
        if name == "sheet_rows":
            rows = [row for row in rows if rng.random() > 0.01]
        elif name == "notifications":
            rows += rows[::5]
        append_rows(output_dir, name, pa.Table.from_pylist(rows, table.schema))
    return str(output_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), query.__name__, odd_dir)
