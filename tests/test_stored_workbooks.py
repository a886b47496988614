"""Compare job output for the stored workbooks with DuckDB results for the same sheets."""

from collections import defaultdict

import pytest

from erario.plans import extract, loads
from erario.statements import STATEMENTS
from erario.streaming import ingest
from tests.support.compare import assert_same_rows, sort_rows, run_sql_file, values
from tests.support.tables import append_rows, timestamp_at_minute


@pytest.fixture(scope="module")
def lines_by_file(spark, data_dir, tmp_path_factory):
    """Compute each loadable workbook's expected lines by running its statement's SQL on the scanned cells."""
    grids = {}
    for *file_key, row_idx, col_idx, cell, height, width in values(
        extract.workbook_scan(spark, data_dir)
    ):
        if tuple(file_key) not in grids:
            grids[tuple(file_key)] = [[None] * width for _ in range(height)]
        grids[tuple(file_key)][row_idx][col_idx] = cell
    rows = [
        (*file_key, timestamp_at_minute(0), *row)
        for file_key, grid in grids.items()
        for row in enumerate(grid)
    ]
    scanned_dir = append_rows(tmp_path_factory.mktemp("scanned"), "sheet_rows", rows)
    lines = defaultdict(list)
    for statement in STATEMENTS:
        for line in run_sql_file(
            f"{statement.name}_statement", scanned_dir
        ).to_pylist():
            lines[line.pop("doc_id")].append(line)
    return dict(lines)


@pytest.fixture(scope="module")
def filing_of(data_dir):
    files = values(
        run_sql_file("file_catalog", data_dir),
        "doc_id",
        "dataset",
        "entity",
        "fiscal_year",
    )
    return {file[0]: file[1:] for file in files}


def summarize_lines(lines):
    accrued = [
        line["amount"] if line.get("type") == "devengado" else line.get("devengado")
        for line in lines
    ]
    non_null_amounts = [amount for amount in accrued if amount is not None]
    return len(lines), sum(non_null_amounts) if non_null_amounts else None


@pytest.mark.parametrize("statement", STATEMENTS, ids=lambda statement: statement.name)
def test_full_reload_stores_lines_from_resolved_files(
    spark, data_dir, lines_by_file, statement
):
    resolved_files = values(run_sql_file("file_resolve", data_dir), "dataset", "doc_id")
    file_lines = [
        lines_by_file.get(doc_id, [])
        for dataset, doc_id in resolved_files
        if dataset == statement.name
    ]
    expected = [
        tuple(line[name] for name in statement.table.columns)
        for lines in file_lines
        for line in lines
    ]
    assert expected
    assert values(
        getattr(loads, f"{statement.name}_full_reload")(spark, data_dir)
    ) == sort_rows(expected)


def test_rejected_files_match_files_without_lines(
    spark, data_dir, lines_by_file, filing_of
):
    rejected = [
        doc_id
        for (doc_id,) in values(extract.workbook_rejects(spark, data_dir), "doc_id")
    ]
    assert rejected == sorted(filing_of.keys() - lines_by_file.keys())


def test_streaming_ingest_keeps_latest_loadable_file_per_filing(
    spark, data_dir, lines_by_file, filing_of
):
    expected = {
        filing_of[doc_id]: (
            *filing_of[doc_id],
            doc_id,
            *summarize_lines(lines_by_file[doc_id]),
        )
        for _, doc_id in values(
            run_sql_file("file_catalog", data_dir), "modified_at", "doc_id"
        )
        if doc_id in lines_by_file
    }
    assert_same_rows(
        values(ingest.stream_workbook_ingest(spark, data_dir)),
        sort_rows(expected.values()),
    )


def test_notification_ingest_keeps_last_notified_loadable_file_per_filing(
    spark, data_dir, lines_by_file, filing_of
):
    columns = ["sent_at", "event_id", "record_idx", "entity", "object_key"]
    expected = {
        filing_of[doc_id]: (
            *filing_of[doc_id],
            doc_id,
            event_id,
            *summarize_lines(lines_by_file[doc_id]),
        )
        for _, event_id, _, entity, key in values(
            run_sql_file("routed_records", data_dir), *columns
        )
        if (doc_id := f"{entity}/{key}") in lines_by_file
    }
    assert_same_rows(
        values(ingest.stream_notified_load(spark, data_dir)),
        sort_rows(expected.values()),
    )
