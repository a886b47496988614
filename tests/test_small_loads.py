"""Tests for data skipping in small loads. Data that must be skipped is corrupted, so any job that reads it fails."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from erario import cli
from erario.filesystem import FileSystem
from erario.plans import audit, loads
from erario.plans.extract import read_sheets
from erario.sinks.parquet import ParquetTable
from erario.sinks.warehouse import Warehouse
from erario.sources import catalog, parts, row_groups
from erario.sources.tables import read_table, read_workbooks
from erario.statements import BALANCE, EXPENDITURE, STATEMENTS
from erario.streaming.ingest import stream_notified_load
from tests.support.compare import values
from tests.support.sheets import (
    make_workbook_path,
    make_workbook_row,
    make_upload_message,
)
from tests.support.tables import append_rows, make_df, timestamp_at_minute, write_part

ENTITIES = [f"body-{n:02}" for n in range(12)]


@pytest.fixture(scope="module")
def by_year(spark, tmp_path_factory):
    """Write one part file per year, each also holding one much older workbook. Only the latest has readable contents."""
    folder = tmp_path_factory.mktemp("stores") / "by year"
    for year in range(2018, 2025):
        files = [
            make_workbook_row(EXPENDITURE, entity, year, [year]) for entity in ENTITIES
        ]
        write_part(
            folder,
            f"año {year}",
            (
                [*files, make_workbook_row(EXPENDITURE, ENTITIES[0], year - 50, [1])],
                year == 2024,
            ),
        )
    return append_rows(folder, "expenditure_lines", [])


@pytest.fixture(params=["fetched by tasks", "scanned by Spark"])
def address(request, mounted):
    return str if request.param == "fetched by tasks" else mounted


@pytest.fixture
def unsorted(tmp_path):
    """Write one part file whose row groups all span the same ids, so min/max statistics cannot prune them."""
    groups = [
        [make_workbook_row(BALANCE, entity, year, [year]) for entity in ENTITIES]
        for year in (2022, 2024, 2021, 2023)
    ]
    write_part(
        tmp_path, "a+b 100% [año]", *((files, n == 1) for n, files in enumerate(groups))
    )
    return append_rows(tmp_path, "balance_lines", [])


def test_upsert_reads_only_row_groups_with_selected_files_without_listing_them(
    spark, unsorted, monkeypatch
):
    monkeypatch.setattr(parts, "MAX_LISTED", 0)
    result_df = loads.balance_latest_upsert(spark, unsorted).filter(
        "type = 'devengado'"
    )
    assert values(result_df, "entity", "amount") == [
        (entity, 2024) for entity in ENTITIES
    ]


def test_notification_batch_reads_only_referenced_row_groups(spark, unsorted):
    message = make_upload_message(
        *(make_workbook_path(BALANCE, entity, 2024) for entity in ENTITIES[::5])
    )
    stored_df = stream_notified_load(
        spark,
        append_rows(
            Path(unsorted), "notifications", [(1, timestamp_at_minute(0), message)]
        ),
    )
    assert values(stored_df, "entity", "devengado") == [
        (entity, 2024) for entity in ENTITIES[::5]
    ]


def test_locations_are_partitioned_contiguously_by_size_without_content(
    spark, unsorted, monkeypatch
):
    workbooks_df = read_workbooks(spark, unsorted)
    monkeypatch.setattr(
        parts,
        "WORKBOOK_BYTES_PER_TASK",
        workbooks_df.agg(F.sum("size_bytes")).first()[0] // 12,
    )
    locations_df = parts.partition_by_location(workbooks_df, workbooks_df)
    assert "content" not in locations_df.columns
    assert values(locations_df, parts.PART_ROW, F.spark_partition_id()) == [
        (row, row // 4) for row in range(48)
    ]


def make_location_batches(part, rows):
    locations = {
        "doc_id": [f"file-{row}" for row in rows],
        parts.PART: [part.as_uri()] * len(rows),
        parts.PART_ROW: rows,
    }
    return pa.table(locations).to_batches(7)


@settings(deadline=None, database=None, max_examples=50)
@given(
    rows=st.lists(st.integers(0, 99), min_size=1),
    group_rows=st.integers(1, 120),
    max_bytes=st.integers(1, 500),
)
def test_fetching_rows_in_any_order_matches_full_part_read(
    tmp_path_factory, rows, group_rows, max_bytes
):
    part = tmp_path_factory.mktemp("part") / "rows.parquet"
    contents = [bytes([row]) * (row % 50) if row % 9 else None for row in range(100)]
    pq.write_table(
        pa.table(
            {"Content": contents, "doc_id": [f"file-{row}" for row in range(100)]}
        ),
        part,
        group_rows,
    )
    batches = [
        batch["content"].to_pylist()
        for batch in row_groups.fetch(make_location_batches(part, rows), max_bytes)
    ]
    assert [content for batch in batches for content in batch] == [
        contents[row] for row in rows
    ]
    assert all(
        sum(len(content or b"") for content in batch[:-1]) < max_bytes
        for batch in batches
    )


@pytest.mark.parametrize("row", [1, 2], ids=["another file", "past the end"])
def test_fetch_fails_when_part_is_replaced_after_lookup(tmp_path, row):
    part = tmp_path / "rows.parquet"
    pq.write_table(pa.table({"doc_id": ["file-0", "newcomer"]}), part)
    assert next(row_groups.fetch(make_location_batches(part, [0]))).to_pylist() == [
        {"doc_id": "file-0", "content": None}
    ]
    with pytest.raises(row_groups.PartChangedError):
        next(row_groups.fetch(make_location_batches(part, [row])))


@pytest.mark.parametrize(
    "max_listed", [parts.MAX_LISTED, 3], ids=["files listed", "only parts listed"]
)
def test_upsert_reads_content_only_from_parts_with_selected_files(
    spark, by_year, address, monkeypatch, max_listed
):
    monkeypatch.setattr(parts, "MAX_LISTED", max_listed)
    result_df = loads.expenditure_latest_upsert(spark, address(by_year))
    assert values(result_df, "entity", "devengado") == [
        (entity, 2024) for entity in ENTITIES
    ]


def test_full_reload_does_not_skip_parts(spark, by_year, mounted):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        loads.expenditure_full_reload(spark, mounted(by_year))
    with pytest.raises(Exception, match="Cannot read body-.* from file:"):
        loads.expenditure_full_reload(spark, by_year)


def test_unselected_files_in_selected_part_are_filtered_before_shuffle(
    spark, by_year, mounted, capsys
):
    catalog_df = catalog.catalog(read_workbooks(spark, mounted(by_year)))
    read_sheets(
        catalog_df, loads.LatestUpsert(EXPENDITURE).choose(catalog_df)
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi, BuildRight")
        < plan.index("FileScan")
    )


def test_load_misses_no_files_when_part_count_exceeds_listing_limit(
    spark, tmp_path, address, monkeypatch
):
    for entity in ENTITIES[:3]:
        append_rows(
            tmp_path,
            "workbooks",
            [
                make_workbook_row(EXPENDITURE, entity, year, [year])
                for year in (2023, 2024)
            ],
        )
    monkeypatch.setattr(parts, "MAX_LISTED", 2)
    result_df = loads.expenditure_latest_upsert(
        spark, address(append_rows(tmp_path, "expenditure_lines", []))
    )
    assert values(result_df, "entity", "devengado") == [
        (entity, 2024) for entity in ENTITIES[:3]
    ]


def test_notification_batch_skips_row_groups_between_notified_entities(
    spark, tmp_path, address
):
    notified_entities = [ENTITIES[0], ENTITIES[5], ENTITIES[-1]]
    groups = [
        (
            [make_workbook_row(BALANCE, entity, year, [year]) for year in (2023, 2024)],
            entity in notified_entities,
        )
        for entity in ENTITIES
    ]
    write_part(tmp_path, "sorted", *groups)
    message = make_upload_message(
        *(
            make_workbook_path(BALANCE, entity, 2024)
            for entity in [*notified_entities, "body-03 that is gone"]
        )
    )
    stored_df = stream_notified_load(
        spark,
        address(
            append_rows(
                tmp_path, "notifications", [(1, timestamp_at_minute(0), message)]
            )
        ),
    )
    assert values(stored_df, "entity", "devengado") == [
        (entity, 2024) for entity in notified_entities
    ]


@settings(deadline=None, database=None)
@given(rows=st.sets(st.integers(0, 199), max_size=30), limit=st.integers(1, 8))
def test_id_ranges_cover_requested_ids_with_fewest_extras_within_range_limit(
    rows, limit
):
    rows = sorted(rows)
    columns = [
        pa.array([f"{row:03}" for row in rows], pa.string()),
        pa.array([7] * len(rows), pa.int64()),
    ]
    ranges = parts.compute_id_ranges(
        pa.table(
            [*columns, pa.array(rows, pa.int64())], ["doc_id", *parts.LOCATION_COLUMNS]
        ),
        limit,
    )
    covered = {
        row for first, last in ranges for row in range(int(first), int(last) + 1)
    }
    gaps = sorted(
        (next_row - prev_row - 1 for prev_row, next_row in zip(rows, rows[1:])),
        reverse=True,
    )
    assert len(ranges) <= limit and covered >= set(rows)
    assert len(covered) == len(rows) + sum(gaps[limit - 1 :])


def test_single_entity_run_reads_one_bucket_per_table(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(ParquetTable, "rows_per_bucket", 4)
    files = [
        make_workbook_row(statement, entity, 2023, [1])
        for statement in STATEMENTS
        for entity in ENTITIES
    ]
    common_args = [
        "--tables",
        append_rows(tmp_path, "workbooks", files),
        "--warehouse",
        warehouse.location,
    ]
    assert cli.main(["reload-all", *common_args]) == 0
    for table in map(warehouse.lines, STATEMENTS):
        entity_files = values(
            table.read().filter("entity = 'body-07'"), F.input_file_name()
        )[0]
        other_files = set(table.read().inputFiles()) - set(entity_files)
        assert len(other_files) > 1
        for file in other_files:
            Path.from_uri(file).write_bytes(b"made unreadable by the test")

    append_rows(
        tmp_path,
        "workbooks",
        [
            make_workbook_row(statement, "body-07", 2024, [2, 3])
            for statement in STATEMENTS
        ],
    )
    assert cli.main(["upsert-all", "--entity", "body-07", *common_args]) == 0
    success_entries_df = (
        audit.open_ledger(warehouse)
        .read()
        .filter("job_name LIKE '%single' AND status = 'success'")
    )
    assert values(success_entries_df, "entity", "rows_stored") == [
        ("body-07", 3),
        ("body-07", 3),
        ("body-07", 9),
    ]


def test_max_entry_id_is_found_without_reading_data_pages(spark, warehouse):
    ledger = audit.open_ledger(warehouse)
    assert ledger.greatest("entry_id") is None
    for ids in ([3, 41, 7], [], [12]):
        ledger.append(
            make_df(
                spark,
                [(n, "town", "job", n, timestamp_at_minute(n), "start") for n in ids],
                "ledger_entries",
            )
        )
    for path in map(Path.from_uri, ledger.read().inputFiles()):
        file_bytes = path.read_bytes()
        data_size = len(file_bytes) - pq.read_metadata(path).serialized_size - 12
        path.write_bytes(
            file_bytes[:4] + b"\xff" * data_size + file_bytes[4 + data_size :]
        )
        path.with_name(f".{path.name}.crc").write_bytes(b"")
    assert ledger.greatest("entry_id") == 41


def test_max_entry_id_is_found_in_session_with_launch_time_config(spark, tmp_path):
    session = spark.newSession()
    session._jconf.setConfString("spark.executor.memory", "3g")
    ledger = audit.open_ledger(Warehouse(session, str(tmp_path)))
    ledger.append(
        make_df(
            session,
            [(7, "town", "job", 1, timestamp_at_minute(0), "start")],
            "ledger_entries",
        )
    )
    assert ledger.greatest("entry_id") == 7


def test_ledger_append_is_atomic(spark, warehouse, monkeypatch):
    ledger = audit.open_ledger(warehouse)
    original_rename = FileSystem.rename
    row_counts = []
    ledger.append(
        make_df(
            spark,
            [(0, "town", "job", 1, timestamp_at_minute(0), "start")],
            "ledger_entries",
        )
    )

    def rename_and_record_counts(*args):
        row_counts.append(
            read_table(spark, warehouse.location, "ledger_entries").count()
        )
        original_rename(*args)
        row_counts.append(
            spark.read.parquet(f"{warehouse.location}/ledger_entries.parquet").count()
        )

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", 2)
    monkeypatch.setattr(FileSystem, "rename", rename_and_record_counts)
    ledger.append(
        make_df(
            session,
            [
                (n, "city", "job", n, timestamp_at_minute(n), "start")
                for n in range(1, 7)
            ],
            "ledger_entries",
        )
    )
    assert row_counts == [1, 7] and len(ledger.read().inputFiles()) == 4
