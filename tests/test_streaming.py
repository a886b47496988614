"""Check that streaming results are independent of input order, batch boundaries and restarts."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from erario.plans.extract import open_file_reports
from erario.sinks.parquet import ParquetTable
from erario.sinks.warehouse import Warehouse
from erario.sources.tables import look_up_workbooks, stream_table
from erario.statements import BALANCE, EXPENDITURE, REVENUE
from erario.streaming import health, ingest, spending, uploads
from erario.streaming.runner import StreamConfig
from tests.support.compare import assert_matches_sql, values
from tests.support.sheets import (
    make_workbook_path,
    make_workbook_row,
    make_upload_message,
    write_file_tree,
)
from tests.support.tables import append_rows, timestamp_at_minute, make_spending_line

MONITORS = {
    "arrival_counts": ("notifications", uploads.count_arrivals, uploads.ARRIVAL_COUNTS),
    "filing_completeness": (
        "notifications",
        uploads.track_completeness,
        uploads.FILING_COMPLETENESS,
    ),
    "upload_bursts": ("notifications", uploads.track_bursts, uploads.UPLOAD_BURSTS),
    "job_health": ("ledger_entries", health.watch_jobs, health.JOB_HEALTH),
    "spending_totals": (
        "expenditure_lines",
        spending.total_spending,
        spending.SPENDING_TOTALS,
    ),
}


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Append rows to an input table, then restart the job from its checkpoint and process pending input."""

    def run(job, table_name, rows=None):
        if rows is not None:
            append_rows(tmp_path, table_name, rows)
        config = StreamConfig(str(tmp_path / "checkpoint"))
        job(
            stream_table(spark, str(tmp_path), table_name), warehouse, config
        ).awaitTermination()

    return run


@pytest.fixture
def fail_next_merge(monkeypatch):
    """Simulate a mid-batch crash by failing the next merge into a table with the given definition."""

    def inject_failure(definition):
        original_merge = ParquetTable.merge

        def failing_merge(table, *args):
            if table.definition.columns == definition.columns:
                monkeypatch.undo()
                raise OSError("power cut")
            original_merge(table, *args)

        monkeypatch.setattr(ParquetTable, "merge", failing_merge)

    return inject_failure


@pytest.mark.parametrize("name", MONITORS)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    data_dir, warehouse, deliver, fail_next_merge, name
):
    table_name, job, definition = MONITORS[name]
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    first_batch, second_batch = map(
        rows.take,
        np.array_split(np.random.default_rng(3).permutation(rows.num_rows), 2),
    )
    deliver(job, table_name, first_batch)
    fail_next_merge(definition)
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(job, table_name, second_batch)
    deliver(job, table_name)
    assert_matches_sql(
        warehouse.table(name, definition).read(), f"stream_{name}", data_dir
    )


def test_missing_input_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), "notifications")


def test_late_upload_merges_two_bursts(warehouse, deliver):
    def make_upload_events(*minutes):
        return [
            (
                int(minute * 1000),
                timestamp_at_minute(minute),
                make_upload_message(make_workbook_path(BALANCE, "town", 2024)),
            )
            for minute in minutes
        ]

    bursts = warehouse.table("upload_bursts", uploads.UPLOAD_BURSTS)
    deliver(
        uploads.track_bursts, "notifications", make_upload_events(-31, 0, 60, 90.001)
    )
    assert bursts.read().count() == 4
    deliver(uploads.track_bursts, "notifications", make_upload_events(30, 0))
    assert values(bursts.read()) == [
        ("town", timestamp_at_minute(-31), timestamp_at_minute(-31), 1, 1),
        ("town", timestamp_at_minute(0), timestamp_at_minute(60), 3, 1),
        ("town", timestamp_at_minute(90.001), timestamp_at_minute(90.001), 1, 1),
    ]


def test_newer_load_retracts_chapter_and_stale_load_is_ignored(warehouse, deliver):
    for load, code in [(2, "A1"), (3, "B1"), (1, "C1")]:
        deliver(
            spending.total_spending,
            "expenditure_lines",
            [make_spending_line("town", 2024, code, load, load)],
        )
    totals_df = warehouse.table("spending_totals", spending.SPENDING_TOTALS).read()
    assert values(totals_df) == [(2024, "I", "B", 1, 1, 0, 3)]


def test_single_entity_batch_reads_and_rewrites_one_history_bucket(
    warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(ParquetTable, "rows_per_bucket", 1)
    runs = warehouse.table("runs", health.RUNS)
    deliver(
        health.watch_jobs,
        "ledger_entries",
        [
            (n, f"body-{n}", "job", 1, timestamp_at_minute(0), "start")
            for n in range(30)
        ],
    )
    files_before = set(runs.read().inputFiles())
    (entity_file,) = values(
        runs.read().filter("entity = 'body-7'"), F.input_file_name()
    )
    # Corrupt the other buckets so the batch fails if it reads any of them.
    for file in files_before - set(entity_file):
        Path.from_uri(file).write_bytes(b"made unreadable by the test")
    deliver(
        health.watch_jobs,
        "ledger_entries",
        [(30, "body-7", "job", 1, timestamp_at_minute(1), "fail")],
    )
    assert len(files_before) > 15 and files_before - set(
        runs.read().inputFiles()
    ) == set(entity_file)


@pytest.fixture
def arrive(warehouse, tmp_path):
    """Write files to the watched directory, then restart the ingest stream and process pending files."""

    def run(*files):
        config = StreamConfig(str(tmp_path / "tree checkpoint"))
        ingest.ingest_folders(
            write_file_tree(tmp_path / "in box", files), warehouse, config
        ).awaitTermination()

    return run


def test_folder_ingest_matches_table_ingest_for_overwritten_empty_and_hidden_files(
    spark, warehouse, tmp_path, arrive
):
    other_files = [
        make_workbook_row(BALANCE, "city", 2024, [2], "_old/"),
        make_workbook_row(BALANCE, "port", 2024, b""),
    ]
    corrected_file = make_workbook_row(BALANCE, "town", 2024, [99], modified=5)
    arrive(make_workbook_row(BALANCE, "town", 2024, [1, 1]), *other_files)
    arrive(corrected_file)
    assert values(ingest.get_current_filings(warehouse), "entity", "devengado") == [
        ("city", 2),
        ("town", 99),
    ]

    reference_warehouse = Warehouse(spark, str(tmp_path / "by table"))
    stream_df = stream_table(
        spark,
        append_rows(tmp_path, "workbooks", [corrected_file, *other_files]),
        "workbooks",
    )
    ingest.ingest_files(
        stream_df, reference_warehouse, StreamConfig(str(tmp_path / "checkpoint"))
    ).awaitTermination()
    assert values(warehouse.lines(BALANCE).read()) == values(
        reference_warehouse.lines(BALANCE).read()
    )
    assert values(open_file_reports(warehouse, BALANCE).read()) == values(
        open_file_reports(reference_warehouse, BALANCE).read()
    )


def test_folder_ingest_keeps_latest_loadable_file(warehouse, arrive, fail_next_merge):
    arrive(
        make_workbook_row(BALANCE, "town", 2024, [1, 2], modified=10),
        make_workbook_row(BALANCE, "city", 2024, [3], modified=10),
    )
    fail_next_merge(ingest.CURRENT_FILES)
    with pytest.raises(StreamingQueryException, match="power cut"):
        arrive(
            make_workbook_row(BALANCE, "town", 2024, [4], "corrección 1/", modified=20),
            make_workbook_row(
                BALANCE, "town", 2024, b"junk", "corrección 2/", modified=30
            ),
            make_workbook_row(BALANCE, "city", 2024, [5], "older/", modified=5),
            make_workbook_row(BALANCE, "city", 2016, [6], modified=-500_000),
        )
    arrive()
    assert values(
        ingest.get_current_filings(warehouse), "doc_id", "lines", "devengado"
    ) == [
        (make_workbook_path(BALANCE, "city", 2016), 3, 6),
        (make_workbook_path(BALANCE, "city", 2024), 3, 3),
        (make_workbook_path(BALANCE, "town", 2024, "corrección 1/"), 3, 4),
    ]
    rejects_df = open_file_reports(warehouse, BALANCE).read().dropna()
    assert values(rejects_df, "doc_id", "reason") == [
        (make_workbook_path(BALANCE, "town", 2024, "corrección 2/"), "unreadable")
    ]


def test_modification_time_ties_resolve_to_highest_doc_id(spark, tmp_path):
    files = [
        make_workbook_row(REVENUE, "town", 2024, [amount], f"{amount}/")
        for amount in (1, 2)
    ]
    stored_df = ingest.stream_workbook_ingest(
        spark, append_rows(tmp_path, "workbooks", files)
    )
    assert values(stored_df) == [("revenue", "town", 2024, files[1][0], 1, 2)]


def test_keeps_last_notified_file_and_quarantines_invalid_records(
    spark, warehouse, tmp_path, deliver
):
    contents = {"a/": [1, 2], "b/": [4], "c/": [8], "d/": b"junk"}
    path_a, path_b, path_c, corrupt_path = (
        make_workbook_path(EXPENDITURE, "town", 2024, subfolder)
        for subfolder in contents
    )
    files = [
        make_workbook_row(EXPENDITURE, "town", 2024, content, subfolder)
        for subfolder, content in contents.items()
    ]
    job = partial(
        ingest.ingest_notified, look_up=partial(look_up_workbooks, str(tmp_path))
    )

    append_rows(tmp_path, "workbooks", files[:1])
    early_events = [
        (1, timestamp_at_minute(10), make_upload_message(path_a)),
        (2, timestamp_at_minute(11), "{"),
    ]
    deliver(job, "notifications", early_events)
    append_rows(tmp_path, "workbooks", files[1:])
    missing_path = make_workbook_path(EXPENDITURE, "city", 2024)
    late_events = [
        (
            3,
            timestamp_at_minute(20),
            make_upload_message(
                path_c, path_b, corrupt_path, missing_path, path_a + ".pdf"
            ),
        ),
        (4, timestamp_at_minute(5), make_upload_message(path_c)),
    ]
    deliver(job, "notifications", late_events + early_events)

    assert values(
        ingest.get_current_filings(warehouse),
        "doc_id",
        "event_id",
        "lines",
        "devengado",
    ) == [(path_b, 3, 1, 4)]
    assert values(
        warehouse.table("set_aside", ingest.QUARANTINE).read().drop("doc_id")
    ) == [
        (2, -1, "unroutable", timestamp_at_minute(11)),
        (3, 2, "unreadable", timestamp_at_minute(20)),
        (3, 3, "missing_object", timestamp_at_minute(20)),
        (3, 4, "not_a_statement", timestamp_at_minute(20)),
    ]
    single_batch_df = ingest.stream_notified_load(spark, str(tmp_path))
    assert values(single_batch_df) == [("expenditure", "town", 2024, path_b, 3, 1, 4)]
