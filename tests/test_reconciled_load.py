import json

import pytest

from erario import cli
from erario.plans.reconciled import HELD_YEARS, load_reconciled, reconciled_year_load
from erario.sinks.parquet import ParquetTable
from erario.statements import BALANCE, EXPENDITURE, REVENUE, STATEMENTS
from tests.support.compare import assert_matches_sql, values
from tests.support.sheets import (
    EARMARKED_TITLE_ROW,
    make_line,
    make_sheet_rows,
    make_title_rows,
)
from tests.support.tables import append_rows, make_df, make_spending_line

REPORTED_AMOUNTS = {"A1": 10, "A2": 20, "B1": 30, "B2": 40}


def make_filing(entity, spent=30, statements=STATEMENTS, received=0):
    """Build one year's sheet rows. They reconcile if non-earmarked spending (``spent``) is within 1 of 30."""
    grids = {
        BALANCE: [
            make_line(f"{code}. Suma", *[amount] * 3)
            for code, amount in REPORTED_AMOUNTS.items()
        ],
        EXPENDITURE: [
            *make_title_rows(8),
            make_line("a1) Obra", *[spent] * 6),
            EARMARKED_TITLE_ROW,
            make_line("a1) Obra", *[40] * 6),
        ],
        REVENUE: [
            *make_title_rows(7),
            make_line("A. Cuotas", *[10] * 6),
            make_line("Transferencias Federales Etiquetadas"),
            make_line("A. Fondos", *[20] * 6),
        ],
    }
    sheets = (
        make_sheet_rows(
            f"{entity}/{s.name}/{received}", s, grids[s], entity, received=received
        )
        for s in statements
    )
    return [row for rows in sheets for row in rows]


SHEETS = [
    *make_filing("agreed", spent=31),
    *make_filing("amiss"),
    *make_filing("amiss", spent=31.01, statements=[EXPENDITURE], received=1),
    *make_filing("broken"),
    *make_sheet_rows(
        "broken/note", BALANCE, [make_line("Véase el anexo")], "broken", received=1
    ),
    *make_filing("partial", statements=[EXPENDITURE]),
]


def test_only_complete_reconciled_year_replaces_stored_rows(spark, tmp_path):
    stored_rows = [
        make_spending_line(entity, 2024, "A9", 5)
        for entity in ("agreed", "amiss", "silent")
    ]
    for statement in STATEMENTS:
        append_rows(
            tmp_path,
            statement.table_name,
            stored_rows if statement is EXPENDITURE else [],
        )
    folder = append_rows(tmp_path, "sheet_rows", SHEETS)
    years_df = reconciled_year_load(spark, folder)
    assert values(years_df.drop("fiscal_year")) == [
        ("agreed", "loaded", 12, 2, 2, 71),
        ("amiss", "unreconciled", 0, 1, 0, 5),
        ("broken", "rejected", 0, 0, 0, None),
        ("partial", "incomplete", 0, 0, 0, None),
        ("silent", "not_filed", 0, 1, 0, 5),
    ]
    assert_matches_sql(years_df, "reconciled_year_load", folder)


def test_rerun_completes_interrupted_load_and_releases_corrected_year(
    spark, tmp_path, warehouse, monkeypatch, capsys
):
    original_merge = ParquetTable.merge
    held_years = warehouse.table("held_years", HELD_YEARS)

    def failing_merge(table, *args):
        if table.definition.columns == REVENUE.table.columns:
            raise OSError("power cut")
        original_merge(table, *args)

    monkeypatch.setattr(ParquetTable, "merge", failing_merge)
    with pytest.raises(OSError, match="power cut"):
        load_reconciled(make_df(spark, SHEETS, "sheet_rows"), warehouse)
    assert values(
        held_years.read(),
        "entity",
        "outcome",
        "reason",
        "balance_sheet",
        "expenditure_sheet",
    ) == [
        (
            "amiss",
            "unreconciled",
            "B1 differs",
            "amiss/balance/0",
            "amiss/expenditure/1",
        ),
        ("broken", "rejected", "balance", "broken/note", "broken/expenditure/0"),
        ("partial", "incomplete", "balance, revenue", None, "partial/expenditure/0"),
    ]

    monkeypatch.undo()
    folder = append_rows(
        tmp_path,
        "sheet_rows",
        SHEETS + make_filing("amiss", statements=[EXPENDITURE], received=2),
    )
    assert (
        cli.main(
            ["load-reconciled", "--tables", folder, "--warehouse", warehouse.location]
        )
        == 0
    )
    assert {"outcome": "loaded", "years": 2} in map(
        json.loads, capsys.readouterr().out.splitlines()
    )
    assert values(held_years.read(), "entity") == [("broken",), ("partial",)]
    for statement, row_count in zip(STATEMENTS, (12, 2, 2)):
        assert (
            values(warehouse.lines(statement).read(), "entity")
            == [("agreed",)] * row_count + [("amiss",)] * row_count
        )
