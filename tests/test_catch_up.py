"""Tests for catch-up loads. All entities, runs and corrupt files are synthetic."""

import json
from datetime import timedelta

import pytest

from erario import cli
from erario.plans import audit, catch_up
from erario.plans.catch_up import RetryPolicy
from erario.reports.runs import pair_run_entries
from erario.statements import BALANCE, EXPENDITURE
from tests.support.compare import assert_matches_sql, values
from tests.support.sheets import make_workbook_row
from tests.support.tables import append_rows, make_df, timestamp_at_minute, write_part

UPLOAD, NOW = 100, 1000

# Maps each entity to (runs, expected attempts, expected state). Each run is
# (start minute, final status, job, settings), and each entity's file arrives at UPLOAD.
RUN_HISTORY_CASES = {
    "never-run": ([], 0, "new"),
    "loaded-at-once": ([(UPLOAD, "success")], 0, "current"),
    "reloaded": (
        [(200, "success", "balance_cp_bulk", {"prefix": BALANCE.folder})],
        0,
        "current",
    ),
    "failed-afterwards": ([(200, "success"), (300, "fail")], 1, "current"),
    "uploaded-during-run": ([(UPLOAD - 1, "success")], 0, "changed"),
    "corrected": (
        [(10, "success"), (20, "fail"), (30, "fail"), (40, None)],
        0,
        "changed",
    ),
    "failed": ([(200, "fail")], 1, "retry"),
    "died": ([(200, None), (NOW - 361, None)], 2, "retry"),
    "hopeless": (
        [(200, "fail"), (300, None), (400, "fail", "balance_cp_bulk")],
        3,
        "given_up",
    ),
    "slow": ([(200, "fail"), (NOW - 360, None)], 1, "running"),
    "just-started": ([(NOW, None)], 0, "running"),
    "other-year": ([(200, "success", "balance_cp_single", {"year": 2020})], 0, "new"),
    "other-folder": ([(200, "success", "balance_cp_single", {"prefix": ""})], 0, "new"),
    "other-jobs": (
        [(200, "success", "egresos_cp_single"), (300, None, "deuda")],
        0,
        "new",
    ),
    "died-in-other-year": (
        [(200, None, "balance_cp_single", {"year": 2020})],
        0,
        "new",
    ),
}


def make_ledger_rows():
    def make_entries(
        entity, run_id, start, final_status, job="balance_cp_single", settings=None
    ):
        for minute, status in [(start, "start"), (start + 2, final_status)][
            : 1 + bool(final_status)
        ]:
            yield entity, job, run_id, timestamp_at_minute(minute), status, (
                json.dumps(settings) if settings else "{"
            ), None

    runs = (
        (entity, n, *run)
        for entity, (history, *_) in RUN_HISTORY_CASES.items()
        for n, run in enumerate(history, 1)
    )
    return [
        (n, *entry)
        for n, entry in enumerate(entry for run in runs for entry in make_entries(*run))
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create a data directory in which files that are not due are corrupted, so reading one fails the job."""
    data_dir = tmp_path_factory.mktemp("backlog")
    files = {
        entity: make_workbook_row(BALANCE, entity, 2024, [5], modified=UPLOAD)
        for entity in RUN_HISTORY_CASES
    }
    due_files = [
        files.pop(entity)
        for entity, (*_, state) in RUN_HISTORY_CASES.items()
        if state in catch_up.DUE_STATES
    ]
    prior_year_files = [
        make_workbook_row(BALANCE, entity, 2023, [1], modified=NOW)
        for entity in RUN_HISTORY_CASES
    ]
    write_part(
        data_dir,
        "all",
        (list(files.values()), False),
        (due_files, True),
        (prior_year_files, False),
    )
    for table in ("balance_lines", "expenditure_lines", "revenue_lines"):
        append_rows(data_dir, table, [])
    return append_rows(data_dir, "ledger_entries", make_ledger_rows())


def test_backlog_derives_state_from_run_history(spark, folder):
    backlog_df = catch_up.load_backlog(spark, folder)
    assert values(backlog_df, "entity", "attempts", "state") == sorted(
        (e, *expected) for e, (_, *expected) in RUN_HISTORY_CASES.items()
    )
    assert_matches_sql(backlog_df, "load_backlog", folder)


def test_upsert_reads_only_due_files_and_assigns_next_run_id_per_entity(spark, folder):
    entries_df = catch_up.audited_due_upsert(spark, folder).filter("status <> 'start'")
    next_run_ids = {"corrected": 5, "died": 3, "never-run": 1, "other-jobs": 1}
    assert values(
        entries_df, "entity", "run_id", "status", "fiscal_year", "rows_stored"
    ) == sorted(
        (entity, next_run_ids.get(entity, 2), "success", 2024, 3)
        for entity, (*_, state) in RUN_HISTORY_CASES.items()
        if state in catch_up.DUE_STATES
    )


def test_failing_abandoned_runs_is_idempotent_and_preserves_backlog(
    spark, folder, warehouse
):
    ledger = audit.copy_ledger(warehouse, folder)
    policy = RetryPolicy(timestamp_at_minute(NOW))
    abandoned_runs = [
        ("corrected", 4),
        ("died", 1),
        ("died", 2),
        ("died-in-other-year", 1),
        ("hopeless", 2),
    ]
    assert (
        values(catch_up.fail_abandoned_runs(ledger, policy), "entity", "run_id")
        == abandoned_runs
    )
    assert catch_up.fail_abandoned_runs(ledger, policy).isEmpty()
    open_runs_df = pair_run_entries(ledger.read()).filter("outcome = 'open'")
    assert values(open_runs_df, "entity") == [
        ("just-started",),
        ("other-jobs",),
        ("slow",),
    ]
    backlog_df = catch_up.backlog(
        spark.read.parquet(f"{folder}/workbooks.parquet"), ledger.read(), policy
    )
    assert_matches_sql(backlog_df, "load_backlog", folder)

    assert cli.main(["close-abandoned", "--warehouse", warehouse.location]) == 0
    entry_ids = values(ledger.read(), "entry_id")
    assert (
        len(entry_ids)
        == len(set(entry_ids))
        == len(make_ledger_rows()) + len(abandoned_runs) + 2
    )


def test_backlog_is_empty_without_files_or_ledger_entries(spark):
    entries_df = make_df(spark, [], "ledger_entries")
    assert catch_up.backlog(
        make_df(spark, [], "workbooks"), entries_df, RetryPolicy.at_end_of(entries_df)
    ).isEmpty()


def test_upsert_due_skips_corrupt_file_after_max_attempts_and_loads_newer_file(
    spark, tmp_path, warehouse, capsys
):
    def run_upsert_due():
        exit_code = cli.main(
            [
                "upsert-due",
                "--attempts",
                "1",
                "--tables",
                data_dir,
                "--warehouse",
                warehouse.location,
            ]
        )
        return exit_code, [
            json.loads(line)["files"] for line in capsys.readouterr().out.splitlines()
        ]

    files = [
        make_workbook_row(EXPENDITURE, "town", 2024, [1]),
        make_workbook_row(EXPENDITURE, "city", 2024, b""),
    ]
    data_dir = append_rows(tmp_path, "workbooks", files)
    assert run_upsert_due() == (1, [2])
    assert run_upsert_due() == (0, [])
    (last_logged_at,) = values(audit.open_ledger(warehouse).read(), "logged_at")[-1]
    newer_file = make_workbook_row(
        EXPENDITURE,
        "city",
        2025,
        [2],
        modified=(last_logged_at - timestamp_at_minute(0)) / timedelta(minutes=1),
    )
    append_rows(tmp_path, "workbooks", [newer_file])
    assert run_upsert_due() == (0, [1])
    assert values(warehouse.lines(EXPENDITURE).read(), "entity", "devengado") == [
        ("city", 2),
        ("town", 1),
    ]
    assert audit.open_ledger(warehouse).read().count() == 6
