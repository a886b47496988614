"""Tests for shuffles during file selection in notification-driven loads. All test data is synthetic."""

from erario.plans import extract
from erario.sinks.parquet import ParquetTable
from erario.sources import catalog
from erario.statements import BALANCE, EXPENDITURE, STATEMENTS
from erario.streaming.ingest import stream_notified_load
from tests.support.compare import values
from tests.support.plans import get_shuffled_columns, spy_on, without_broadcasts
from tests.support.sheets import make_workbook_row, make_upload_message
from tests.support.tables import append_rows, make_df, timestamp_at_minute


def test_selected_files_are_decoded_and_stored_without_shuffling_sheet_rows(
    spark, monkeypatch
):
    # Simulate a Bloom filter false positive for every unselected file.
    monkeypatch.setattr(extract, "probably_among", lambda df, keys_df, key: df)
    store_calls = spy_on(monkeypatch, extract, "store_briefly")
    files = [
        make_workbook_row(s, entity, 2024, [1, 2])
        for s in STATEMENTS
        for entity in ("town", "city")
    ]
    selected_ids = [file[:1] for file in files[::2]]
    selected_df = make_df(
        spark,
        [*selected_ids, *selected_ids, (None,), ("town/absent",)],
        "doc_id string",
    )

    with without_broadcasts(spark):
        extraction = extract.extract(
            catalog.catalog(make_df(spark, files, "workbooks")), selected_df
        )
        ((sheets, _, *partition_columns),) = store_calls
        assert not any("row_idx" in columns for columns in get_shuffled_columns(sheets))
        assert not partition_columns

    assert values(extraction.files(), "doc_id") == sorted(selected_ids)
    for statement in STATEMENTS:
        assert (
            values(extraction.lines(statement), "entity")
            == [("town",)] * 2 * statement.lines_per_row
        )
        assert extraction.totals[statement].files == 1


def test_files_are_deduplicated_before_surrogate_key_generation(
    spark, tmp_path, monkeypatch
):
    merge_calls = spy_on(monkeypatch, ParquetTable, "merge")
    v1_file, v2_file = (
        make_workbook_row(EXPENDITURE, "town", 2024, [n] * n, f"v{n}/") for n in (1, 2)
    )
    rejected_file = make_workbook_row(EXPENDITURE, "town", 2024, None)
    balance_file = make_workbook_row(BALANCE, "city", 2024, [5])
    notified_files = [v2_file, v1_file, balance_file, v2_file, rejected_file]
    messages = [
        (n, timestamp_at_minute(n), make_upload_message(file[0]))
        for n, file in enumerate(notified_files)
    ]
    append_rows(tmp_path, "workbooks", [v1_file, v2_file, rejected_file, balance_file])
    input_dir = append_rows(
        tmp_path,
        "notifications",
        [*messages, *messages, (9, timestamp_at_minute(9), None)],
    )

    with without_broadcasts(spark):
        filings = values(stream_notified_load(spark, input_dir))
        line_dfs = [df for _, df, *_ in merge_calls if "surrogate_key" in df.columns]
        assert len(line_dfs) == 2
        assert not any(
            "surrogate_key" in columns
            for df in line_dfs
            for columns in get_shuffled_columns(df)
        )

    assert filings == [
        ("balance", "city", 2024, balance_file[0], 2, 3, 5),
        ("expenditure", "town", 2024, v2_file[0], 3, 2, 4),
    ]
