import math
import shutil

import pyarrow.parquet as pq
import pytest

from erario.plans import audit, extract, loads
from erario.plans.extract import ExtractionCounts
from erario.plans.maintenance import export_facts, rekey
from erario.quality.files import reload_impact
from erario.reports.balance import balance_summary
from erario.reports.runs import run_outcomes, run_stage_timings
from erario.sinks.loader import KeyViolation
from erario.sinks.parquet import ParquetTable
from erario.sources.tables import read_table
from erario.statements import BALANCE, EXPENDITURE, REVENUE, STATEMENTS
from tests.support.compare import values
from tests.support.sheets import (
    make_grid_workbook,
    make_line,
    make_workbook_path,
    make_workbook_row,
    make_workbook,
)
from tests.support.tables import (
    append_rows,
    make_df,
    timestamp_at_minute,
    make_spending_line,
)

# Synthetic content that simulates a corrupt upload.
INVALID_WORKBOOK = b"not a workbook"


def make_existing_line(entity, year, accrued, load_id):
    """Build a previously loaded line with the columns of all three statement tables."""
    extra_fields = {
        "type": "devengado",
        "amount": accrued,
        "fecha": f"{year}-02-31",
        "full_date": f"{year}-02-31",
    }
    return make_spending_line(
        entity,
        year,
        "A9",
        accrued,
        load_id,
        surrogate_key=f"old-{entity}-{year}-{load_id}",
        **extra_fields,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write input tables where, for each statement, the town has two valid years and the city's latest file is corrupt."""
    folder = tmp_path_factory.mktemp("tables")
    for statement in STATEMENTS:
        files = [
            make_workbook_row(statement, "town", 2023, [1]),
            make_workbook_row(statement, "town", 2024, [2, 3]),
            make_workbook_row(statement, "town", 2024, INVALID_WORKBOOK, "draft/"),
            make_workbook_row(statement, "city", 2023, [4]),
            make_workbook_row(statement, "city", 2024, INVALID_WORKBOOK),
            make_workbook_row(statement, "city", 2024, [5], "spare/"),
        ]
        append_rows(folder, "workbooks", files)
        existing_rows = [
            ("town", 2023, 70, 1),
            ("town", 2023, math.nan, 2),
            ("town", 2024, 80, 1),
            ("city", 2024, 90, 1),
        ]
        append_rows(
            folder,
            statement.table_name,
            [make_existing_line(*row) for row in existing_rows],
        )
    append_rows(
        folder,
        "workbooks",
        [make_workbook_row(BALANCE, "port", 2024, INVALID_WORKBOOK)],
    )
    append_rows(folder, "entities", [("town",), ("hamlet",)])
    return append_rows(
        folder,
        "ledger_entries",
        [
            (
                10,
                "town",
                "balance_cp_bulk",
                7,
                timestamp_at_minute(0),
                "start",
                None,
                None,
            )
        ],
    )


def accrued(lines, statement):
    lines = lines.filter("type = 'devengado'") if statement is BALANCE else lines
    return values(lines.select("entity", "fiscal_year", statement.accrued()))


@pytest.mark.parametrize(
    "query, statement",
    [
        *zip(
            (
                loads.balance_full_reload,
                loads.expenditure_full_reload,
                loads.revenue_full_reload,
            ),
            STATEMENTS,
        )
    ],
)
def test_full_reload_keeps_only_lines_from_selected_files(
    spark, folder, query, statement
):
    result_df = query(spark, folder)
    assert result_df.dtypes == list(statement.table.columns.items())
    assert accrued(result_df, statement) == [
        ("city", 2023, 4),
        ("town", 2023, 1),
        ("town", 2024, 2),
        ("town", 2024, 3),
    ]


@pytest.mark.parametrize(
    "query, statement",
    [
        *zip(
            (
                loads.balance_latest_upsert,
                loads.expenditure_latest_upsert,
                loads.revenue_latest_upsert,
            ),
            STATEMENTS,
        )
    ],
)
def test_upsert_replaces_only_readable_latest_year(spark, folder, query, statement):
    result_df = query(spark, folder)
    expected = [
        ("city", 2024, 90),
        ("town", 2023, None),
        ("town", 2024, 2),
        ("town", 2024, 3),
    ]
    assert accrued(result_df, statement) == expected
    (date_column,) = (name for name, dtype in result_df.dtypes if dtype == "date")
    retained_rows = values(
        result_df.filter("length(surrogate_key) <> 43"), "surrogate_key", date_column
    )
    assert retained_rows == [("old-city-2024-1", None), ("old-town-2023-2", None)]


def test_backfill_adds_only_missing_years(spark, folder):
    assert values(loads.backfill_missing_years(spark, folder)) == [
        (s.name, *filing)
        for s in STATEMENTS
        for filing in [
            ("city", 2023, make_workbook_path(s, "city", 2023), s.lines_per_row, 4),
            ("city", 2024, None, 1, 90),
            ("town", 2023, None, 1, None),
            ("town", 2024, None, 1, 80),
        ]
    ]


def test_dry_run_reports_reload_impact(spark, tmp_path):
    contents = {2020: [1], 2021: [2], 2022: INVALID_WORKBOOK, 2024: [1]}
    append_rows(
        tmp_path,
        "workbooks",
        [make_workbook_row(EXPENDITURE, "town", *file) for file in contents.items()],
    )
    append_rows(
        tmp_path,
        "expenditure_lines",
        [make_spending_line("town", year, "A1", 1) for year in range(2020, 2024)],
    )
    append_rows(tmp_path, "balance_lines", [])
    impact = reload_impact(spark, append_rows(tmp_path, "revenue_lines", []))
    assert values(impact, "fiscal_year", "effect", "reason") == [
        (2020, "unchanged", None),
        (2021, "changed", None),
        (2022, "lost", "unreadable"),
        (2023, "lost", "no_file"),
        (2024, "added", None),
    ]


def test_export_overwrites_plain_parquet_partitioned_by_dataset_and_year(
    spark, folder, tmp_path
):
    tables = [
        read_table(spark, folder, statement.table_name) for statement in STATEMENTS
    ]
    export_facts(*tables, str(tmp_path))
    export_facts(*(table.filter("entity = 'city'") for table in tables), str(tmp_path))
    export_df = spark.read.parquet(str(tmp_path))
    partitions = {tuple(file.split("/")[-3:-1]) for file in export_df.inputFiles()}
    assert partitions == {
        (f"dataset={statement.name}", "fiscal_year=2024") for statement in STATEMENTS
    }
    assert (
        values(export_df, "entity")
        == values(pq.read_table(tmp_path), "entity")
        == [("city",)] * 7
    )


def test_read_table_preserves_load_ids(spark, folder, warehouse):
    source_df = read_table(spark, folder, EXPENDITURE.table_name)
    warehouse.lines(EXPENDITURE).overwrite(source_df)
    stored_df = read_table(spark, warehouse.location, EXPENDITURE.table_name)
    assert values(stored_df, "surrogate_key", "load_id") == values(
        source_df, "surrogate_key", "load_id"
    )


def test_selected_years_load_from_their_own_folders_and_preserve_other_years(
    spark, tmp_path
):
    def with_sibling_path(file):
        return (file[0].replace("/raw/", "/listo/"), *file[1:])

    contents = {
        ("town", 2023): [1, 2],
        ("town", 2024): [4],
        ("town", 2025): [8],
        ("city", 2023): INVALID_WORKBOOK,
    }
    files = [
        make_workbook_row(EXPENDITURE, *filing, content)
        for filing, content in contents.items()
    ]
    files += [
        with_sibling_path(make_workbook_row(EXPENDITURE, "town", year, [16]))
        for year in (2023, 2025)
    ]
    append_rows(
        tmp_path,
        "workbooks",
        [*files, make_workbook_row(EXPENDITURE, "city", 2023, [32], "spare/")],
    )
    existing_rows = [
        make_existing_line("town", 2023, 70, 1),
        make_existing_line("town", 2024, 80, 1),
        make_existing_line("city", 2023, 90, 1),
    ]
    for statement in STATEMENTS:
        append_rows(
            tmp_path,
            statement.table_name,
            existing_rows if statement is EXPENDITURE else [],
        )
    assert values(loads.load_chosen_year(spark, str(tmp_path)).drop("dataset")) == [
        ("city", 2023, None, 1, 90),
        ("town", 2023, files[0][0], 2, 3),
        ("town", 2024, None, 1, 80),
        ("town", 2025, files[-1][0], 1, 16),
    ]


def test_row_counts_include_rejected_files(spark, folder):
    counts = extract.stage_row_counts(spark, folder).filter("dataset = 'expenditure'")
    assert values(
        counts, "entity", "fiscal_year", "rows_in", "rows_out", "dataset_rows_out"
    ) == [
        ("city", 2023, 10, 1, 4),
        ("city", 2024, 0, 0, 4),
        ("town", 2023, 10, 1, 4),
        ("town", 2024, 11, 2, 4),
    ]


def test_rejected_workbooks_report_first_matching_reason(spark, tmp_path):
    misplaced_amount_grid = [[]] * 7 + [make_line("A. x", *[None] * 7, 1)]
    cases = {
        "amount_columns": (REVENUE, make_grid_workbook(REVENUE, misplaced_amount_grid)),
        "bad_width": (
            EXPENDITURE,
            make_grid_workbook(EXPENDITURE, [make_line("a1) x", 1)]),
        ),
        "empty_sheet": (BALANCE, make_grid_workbook(BALANCE, [make_line("N/A")])),
        "no_lines": (
            BALANCE,
            make_grid_workbook(BALANCE, [make_line("Z1. x", 1, 2, 3)]),
        ),
        "no_marker": (
            EXPENDITURE,
            make_grid_workbook(EXPENDITURE, [make_line("a1) x", *[1] * 6)]),
        ),
        "no_sheet": (REVENUE, make_workbook({"Portada": ""})),
        "unreadable": (REVENUE, None),
    }
    files = [
        make_workbook_row(statement, reason, 2024, content)
        for reason, (statement, content) in cases.items()
    ]
    files += [
        make_workbook_row(BALANCE, "zone", 2024, [1]),
        make_workbook_row(BALANCE, "zone", 2024, INVALID_WORKBOOK, "old/"),
    ]
    rejects = extract.workbook_rejects(spark, append_rows(tmp_path, "workbooks", files))
    expected = [(reason, reason, True) for reason in cases] + [
        ("zone", "unreadable", False)
    ]
    assert values(rejects, "entity", "reason", "picked") == expected


def test_reruns_are_idempotent_and_keys_match_rekey_output(spark, warehouse):
    files = [
        make_workbook_row(EXPENDITURE, "town", 2024, [1]),
        make_workbook_row(EXPENDITURE, "city", 2024, INVALID_WORKBOOK),
    ]
    workbooks_df = make_df(spark, files, "workbooks")
    table = warehouse.lines(EXPENDITURE)
    loads.FullReload(EXPENDITURE).run(workbooks_df, warehouse)
    initial_snapshot = table.read().toArrow()
    result = loads.LatestUpsert(EXPENDITURE).run(workbooks_df, warehouse)

    assert values(table.read()) == values(initial_snapshot)
    assert result.totals[EXPENDITURE] == ExtractionCounts(
        files=2, files_rejected=1, rows_in=10, rows_out=1
    )
    assert values(result.rejects(), "entity", "reason") == [("city", "unreadable")]
    reports = extract.open_file_reports(warehouse, EXPENDITURE).read()
    assert values(reports, "entity", "rows_out", "reason") == [
        ("city", 0, "unreadable"),
        ("town", 1, None),
    ]
    rekeyed_df = rekey(
        make_df(spark, [make_spending_line("town", 2024, "A1", 9)], "expenditure_lines")
    )
    assert values(rekeyed_df, "surrogate_key") == values(
        initial_snapshot, "surrogate_key"
    )


@pytest.mark.parametrize(
    "job, contents, strict, message",
    [
        (loads.LatestUpsert, [], False, "No balance workbook"),
        (loads.FullReload, [INVALID_WORKBOOK], False, "gives a line"),
        (loads.FullReload, [INVALID_WORKBOOK, [1]], True, "unreadable"),
    ],
)
def test_invalid_input_is_rejected_before_writing(
    spark, warehouse, job, contents, strict, message
):
    files = [
        make_workbook_row(BALANCE, "town", 2020 + n, content)
        for n, content in enumerate(contents)
    ]
    with pytest.raises(loads.LoadRejectedError, match=message):
        job(BALANCE).run(make_df(spark, files, "workbooks"), warehouse, strict)
    assert not warehouse.lines(BALANCE).exists()
    assert values(extract.open_file_reports(warehouse, BALANCE).read(), "reason") == [
        ("unreadable",)
    ] * contents.count(INVALID_WORKBOOK)


def test_failed_write_is_not_reported_as_loaded(spark, warehouse, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("no space left")

    monkeypatch.setattr(ParquetTable, "reload", raise_disk_full)
    with pytest.raises(OSError, match="no space left"):
        loads.FullReload(BALANCE).run(
            make_df(
                spark, [make_workbook_row(BALANCE, "town", 2024, [1])], "workbooks"
            ),
            warehouse,
        )
    assert extract.open_file_reports(warehouse, BALANCE).read().isEmpty()


def test_upsert_with_duplicate_key_writes_nothing(spark, warehouse, monkeypatch):
    monkeypatch.setattr(BALANCE, "line_key", lambda concept, _: concept)
    workbooks_df = make_df(
        spark, [make_workbook_row(BALANCE, "town", 2024, [1])], "workbooks"
    )
    with pytest.raises(KeyViolation, match="repeated_key"):
        loads.LatestUpsert(BALANCE).run(workbooks_df, warehouse)
    assert not warehouse.lines(BALANCE).exists()


def test_audited_reload_records_every_entity(spark, folder):
    entries = audit.audited_reload(spark, folder)
    assert entries.count() == 14
    assert values(entries.filter("job_name = 'balance_cp_bulk'").drop("job_name")) == [
        ("city", 1, "start", None, None, None, None),
        ("city", 1, "success", 2, 1, 1, 3),
        ("port", 1, "fail", 1, 1, 0, 0),
        ("port", 1, "start", None, None, None, None),
        ("town", 8, "start", None, None, None, None),
        ("town", 8, "success", 2, 0, 3, 9),
    ]


def test_audited_upsert_logs_stages_reached_per_entity(spark, folder, tmp_path):
    shutil.copytree(folder, tmp_path, dirs_exist_ok=True)
    bad_width_file = make_workbook_row(
        BALANCE, "zone", 2022, make_grid_workbook(BALANCE, [make_line("A1. x", 1)])
    )
    entries = audit.audited_latest_upsert(
        spark, append_rows(tmp_path, "workbooks", [bad_width_file])
    )
    assert (
        values(entries.filter("status = 'start'"), *entries.columns[4:])
        == [(None,) * 6] * 15
    )
    assert values(
        entries.filter("job_name = 'balance_cp_single' AND status <> 'start'").drop(
            "job_name"
        )
    ) == [
        ("city", 1, "fail", 2024, "unreadable", 0, 0, 1, "100,105,115,120,200,500"),
        ("hamlet", 1, "fail", None, "no_file", 0, 0, 0, "100,105,115,500"),
        ("port", 1, "fail", 2024, "unreadable", 0, 0, 0, "100,105,115,120,200,500"),
        (
            "town",
            1,
            "success",
            2024,
            None,
            2,
            6,
            7,
            "100,105,115,120,200,210,300,310,400,410,499",
        ),
        (
            "zone",
            1,
            "fail",
            2022,
            "bad_width",
            1,
            0,
            0,
            "100,105,115,120,200,210,300,500",
        ),
    ]


def test_reports_run_on_load_job_output(spark, warehouse):
    workbooks_df = make_df(
        spark, [make_workbook_row(BALANCE, "town", 2024, [1, 2])], "workbooks"
    )
    audit.run_audited(
        [loads.get_job("balance_cp_single")],
        workbooks_df,
        warehouse,
        audit.open_ledger(warehouse),
    )
    assert (
        values(balance_summary(spark, warehouse.location), "entity", "revenue")
        == [("town", 3)] * 3
    )
    assert values(run_outcomes(spark, warehouse.location), "run_id", "outcome") == [
        (1, "success")
    ]
    durations = dict(
        values(run_stage_timings(spark, warehouse.location), "step", "total_ms")
    )
    assert list(durations) == [100, 105, 115, 120, 200, 210, 300, 310, 400, 410, 499]
    assert all(durations[stage] > 0 for stage in (200, 300, 410))


def test_system_exit_leaves_run_open_and_error_is_logged_then_reraised(
    spark, warehouse
):
    workbooks_df = make_df(
        spark, [make_workbook_row(BALANCE, "town", 2024, [1])], "workbooks"
    )
    ledger = audit.open_ledger(warehouse)

    def run_failing_job(error):
        class FailingReload(loads.FullReload):
            def transform(self, *_):
                raise error

        with pytest.raises(type(error)):
            audit.run_audited([FailingReload(BALANCE)], workbooks_df, warehouse, ledger)

    run_failing_job(SystemExit())
    run_failing_job(OSError("storage is 100% full"))
    entries = values(ledger.read(), "entry_id", "run_id", "status", "logs")
    assert len({entry[0] for entry in entries}) == 3
    assert [entry[1:3] for entry in entries] == [
        (1, "start"),
        (2, "start"),
        (2, "fail"),
    ]
    assert entries[-1][3].endswith(
        "balance_cp_bulk - ERROR - 500 | OSError: storage is 100% full"
    )
