import json

import pytest

from erario import cli
from erario.plans import audit
from erario.plans.extract import UNREADABLE_FILES
from erario.quality.sheets import dropped_rows
from erario.reports.runs import run_outcomes
from erario.sinks.jdbc import default_database
from erario.sinks.warehouse import Warehouse
from erario.sources.stores import open_store
from erario.statements import BALANCE, REVENUE, STATEMENTS
from erario.streaming.health import JOB_HEALTH
from erario.streaming.ingest import QUARANTINE, get_current_filings
from erario.streaming.uploads import ARRIVAL_COUNTS
from tests.support.compare import values
from tests.support.sheets import (
    make_workbook_path,
    make_workbook_row,
    make_upload_message,
    write_file_tree,
)
from tests.support.tables import append_rows, timestamp_at_minute


@pytest.fixture
def printed(capsys):
    return lambda: [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_run_loads_directory_tree_into_database(spark, tmp_path, printed):
    source_dir = write_file_tree(
        tmp_path,
        [
            make_workbook_row(REVENUE, "town", 2023, [1]),
            make_workbook_row(REVENUE, "town", 2024, [2, 3]),
        ],
    )
    database = Warehouse(spark, default_database(spark).url)
    common_args = ["--folder", source_dir, "--warehouse", database.location]

    assert cli.main(["run", "--job", "ingresos_cp_bulk", *common_args]) == 0
    write_file_tree(tmp_path, [make_workbook_row(REVENUE, "town", 2024, [4])])
    assert (
        cli.main(
            [
                "run",
                "--message",
                make_upload_message(make_workbook_path(REVENUE, "town", 2024)),
                *common_args,
            ]
        )
        == 0
    )
    assert cli.main(["run", "--job", "balance_cp_bulk", *common_args]) == 1
    with pytest.raises(SystemExit, match="Unknown job 'deuda'"):
        cli.main(["run", "--message", '{"pipeline": "deuda"}', *common_args])

    assert [(report["ok"], report["rows_out"]) for report in printed()] == [
        (True, 3),
        (True, 1),
        (False, 0),
    ]
    assert values(database.lines(REVENUE).read(), "fiscal_year", "devengado") == [
        (2023, 1),
        (2024, 4),
    ]
    statuses = values(audit.open_ledger(database).read(), "entry_id", "status")
    assert [status for _, status in statuses] == [
        "start",
        "success",
        "start",
        "success",
        "start",
        "fail",
    ]
    outcomes = values(run_outcomes(spark, database.location), "entity", "outcome")
    assert outcomes == [
        (cli.ANY_BODY, "fail"),
        ("town", "success"),
        ("town", "success"),
    ]


def test_failed_upserts_exit_nonzero_and_appear_in_job_health(
    spark, tmp_path, warehouse, printed
):
    files = [
        make_workbook_row(BALANCE, "town", 2024, b""),
        make_workbook_row(BALANCE, "city", 2024, [1]),
    ]
    source_dir = write_file_tree(tmp_path / "in", files)
    warehouse_args = ["--warehouse", warehouse.location]
    monitor_args = [
        "monitor",
        "job-health",
        "--tables",
        warehouse.location,
        "--checkpoint",
        f"{tmp_path}/progress",
        *warehouse_args,
    ]

    assert (
        cli.main(
            [
                "run",
                "--job",
                "balance_cp_single",
                "--folder",
                source_dir,
                *warehouse_args,
            ]
        )
        == 1
    )
    cli.main(monitor_args)
    assert (
        cli.main(
            ["upsert-all", "--entity", "town", "--folder", source_dir, *warehouse_args]
        )
        == 1
    )
    cli.main(monitor_args)

    reasons = ["unreadable", "unreadable", "no_file", "no_file"]
    assert [(report["ok"], report["failures"]) for report in printed()] == [
        (False, {"town": r}) for r in reasons
    ]
    assert values(
        warehouse.table("job_health", JOB_HEALTH).read(),
        "entity",
        "job_name",
        "failed",
        "alert",
    ) == [
        ("city", "balance_cp_single", 0, False),
        ("town", "balance_cp_single", 2, True),
        ("town", "egresos_cp_single", 1, False),
        ("town", "ingresos_cp_single", 1, False),
    ]


def test_load_year_from_flat_directory_replaces_only_that_year(
    spark, tmp_path, warehouse
):
    source_dir = write_file_tree(
        tmp_path / "tree",
        [make_workbook_row(REVENUE, "town", year, [1, 2]) for year in (2021, 2022)],
    )
    corrections = [
        make_workbook_row(REVENUE, "town", year, [7]) for year in (2021, 2022)
    ]
    flat_dir = write_file_tree(
        tmp_path / "flat",
        [(doc_id.rpartition("/")[2], *rest) for doc_id, *rest in corrections],
    )
    table = warehouse.lines(REVENUE)
    warehouse_args = ["--warehouse", warehouse.location]

    options = ["--folder", source_dir, "--prefix", "revenue=finanzas", *warehouse_args]
    assert cli.main(["run", "--job", "ingresos_cp_bulk", *options]) == 0
    original_2022_rows = values(table.read().filter("fiscal_year = 2022"))
    options = [
        "--statement",
        "revenue",
        "--body",
        "town",
        flat_dir,
        "--prefix",
        "revenue=",
        *warehouse_args,
    ]
    assert cli.main(["load-year", "2021", *options]) == 0
    assert values(table.read().filter("fiscal_year = 2021"), "devengado") == [(7,)]
    assert values(table.read().filter("fiscal_year = 2022")) == original_2022_rows
    with pytest.raises(ValueError, match="Unknown source 'ftp'"):
        open_store(spark, "ftp", flat_dir)


def test_watch_loads_notified_upload_and_backfill_loads_remaining_files_once(
    spark, tmp_path, warehouse, printed
):
    files = [make_workbook_row(BALANCE, "town", year, [1]) for year in (2023, 2024)]
    common_args = [
        "--body",
        "town",
        f"{write_file_tree(tmp_path, files)}/town",
        "--warehouse",
        warehouse.location,
    ]
    data_dir = append_rows(
        tmp_path,
        "notifications",
        [(1, timestamp_at_minute(0), make_upload_message(files[1][0]))],
    )

    cli.main(
        [
            "watch",
            "--notifications",
            data_dir,
            "--checkpoint",
            f"{tmp_path}/progress",
            *common_args,
        ]
    )
    cli.main(["backfill", *common_args])
    cli.main(["backfill", *common_args])

    assert [
        report["files"] for report in printed() if report["dataset"] == "balance"
    ] == [1, 0]
    assert (
        values(warehouse.lines(BALANCE).read(), "fiscal_year")
        == [(2023,)] * 3 + [(2024,)] * 3
    )


def test_monitor_populates_output_table(spark, tmp_path, warehouse):
    data_dir = append_rows(
        tmp_path, "notifications", [(1, timestamp_at_minute(0), None)]
    )
    options = [
        "--tables",
        data_dir,
        "--checkpoint",
        f"{tmp_path}/progress",
        "--warehouse",
        warehouse.location,
    ]
    cli.main(["monitor", "arrival-counts", *options])
    assert values(warehouse.table("arrival_counts", ARRIVAL_COUNTS).read()) == [
        (timestamp_at_minute(0).date(), "unrouted", 1, 1, 0)
    ]


def test_archive_tracks_file_updates_and_feeds_quality_checks(
    spark, tmp_path, warehouse, printed
):
    def run_archive(*files):
        data_dir = append_rows(tmp_path / str(hash(files)), "workbooks", files)
        cli.main(["archive", "--tables", data_dir, "--warehouse", warehouse.location])

    run_archive(
        make_workbook_row(BALANCE, "town", 2024, [1] * 6),
        make_workbook_row(BALANCE, "city", 2024, [1]),
    )
    run_archive(make_workbook_row(BALANCE, "town", 2024, [1] * 4, modified=5))
    assert printed() == [{"sheet_rows": 7}, {"sheet_rows": 5}]
    assert values(dropped_rows(spark, warehouse.location), "row_idx", "reason") == [
        (3, "no_code")
    ]

    unreadable_table = warehouse.table("unreadable_files", UNREADABLE_FILES)
    run_archive(make_workbook_row(BALANCE, "town", 2024, b"", modified=6))
    assert values(unreadable_table.read(), "entity", "reason") == [
        ("town", "unreadable")
    ]
    run_archive(make_workbook_row(BALANCE, "town", 2024, [1], modified=7))
    assert (
        printed() == [{"sheet_rows": 1}, {"sheet_rows": 2}]
        and unreadable_table.read().isEmpty()
    )


def test_validate_reports_file_that_fails_strict_reload(
    spark, tmp_path, warehouse, printed
):
    files = [
        make_workbook_row(statement, "town", 2024, [1]) for statement in STATEMENTS
    ]
    data_dir = append_rows(
        tmp_path, "workbooks", [*files, make_workbook_row(BALANCE, "city", 2024, b"")]
    )
    common_args = ["--tables", data_dir, "--warehouse", warehouse.location]

    cli.main(["validate", *common_args])
    assert printed() == [{"dataset": "balance", "reason": "unreadable", "files": 1}]
    assert cli.main(["reload-all", "--strict", *common_args]) == 1
    assert [report["ok"] for report in printed()] == [False, True, True]
    assert [warehouse.lines(statement).exists() for statement in STATEMENTS] == [
        False,
        True,
        True,
    ]
    failed_runs_df = run_outcomes(spark, warehouse.location).filter("outcome = 'fail'")
    assert values(failed_runs_df, "entity", "job_name") == [
        ("city", "balance_cp_bulk"),
        ("town", "balance_cp_bulk"),
    ]


def test_quarantine_retry_loads_late_and_repaired_files_without_overwriting_newer_filings(
    spark, tmp_path, warehouse, printed
):
    # Empty files simulate corrupt uploads.
    contents = {"mended": b"", "damaged": b"", "replaced": [1]}
    source_dir = write_file_tree(
        tmp_path / "in",
        [
            make_workbook_row(REVENUE, entity, 2024, content)
            for entity, content in contents.items()
        ],
    )
    notified_paths = [
        make_workbook_path(REVENUE, entity, 2024)
        for entity in ("late", "mended", "damaged", "absent")
    ]
    first_message = make_upload_message(
        *notified_paths, make_workbook_path(REVENUE, "replaced", 2024, "old/")
    )
    messages = [
        (1, timestamp_at_minute(1), first_message),
        (
            2,
            timestamp_at_minute(2),
            make_upload_message(make_workbook_path(REVENUE, "replaced", 2024)),
        ),
    ]
    common_args = ["--folder", source_dir, "--warehouse", warehouse.location]
    data_dir = append_rows(
        tmp_path, "notifications", [*messages, (3, timestamp_at_minute(3), "{")]
    )
    cli.main(
        [
            "watch",
            "--notifications",
            data_dir,
            "--checkpoint",
            f"{tmp_path}/progress",
            *common_args,
        ]
    )

    new_files = [
        make_workbook_row(REVENUE, "late", 2024, [2]),
        make_workbook_row(REVENUE, "mended", 2024, [3]),
    ]
    write_file_tree(
        tmp_path / "in",
        [*new_files, make_workbook_row(REVENUE, "replaced", 2024, [4], "old/")],
    )
    cli.main(["retry-set-aside", *common_args])
    outcomes = {report["outcome"]: report["records"] for report in printed()}
    assert outcomes == {"missing_object": 1, "resolved": 3, "unreadable": 1}
    filings = values(get_current_filings(warehouse), "entity", "event_id", "devengado")
    assert filings == [("late", 1, 2), ("mended", 1, 3), ("replaced", 2, 1)]
    quarantined = values(
        warehouse.table("set_aside", QUARANTINE).read(),
        "event_id",
        "record_idx",
        "reason",
    )
    assert quarantined == [
        (1, 2, "unreadable"),
        (1, 3, "missing_object"),
        (3, -1, "unroutable"),
    ]
