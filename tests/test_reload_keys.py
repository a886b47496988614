"""Test that a full reload hashes surrogate keys at write time. All entities and amounts are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from erario.plans.loads import FullReload
from erario.sinks.warehouse import Warehouse
from erario.statements import EXPENDITURE, STATEMENTS
from tests.support.compare import values
from tests.support.plans import get_plan_nodes, spy_on
from tests.support.sheets import make_workbook_row
from tests.support.tables import make_df


def make_workbook_store(spark, statement):
    """Build a store with two valid files (one has a line without amounts), a file without content and a duplicated file."""
    valid_rows = [
        make_workbook_row(statement, "town", 2023, [1, None, 3]),
        make_workbook_row(statement, "añil", 2024, [4]),
    ]
    duplicate_rows = [make_workbook_row(statement, "port", 2024, [5])] * 2
    return make_df(
        spark,
        [
            *valid_rows,
            make_workbook_row(statement, "city", 2024, None),
            *duplicate_rows,
        ],
        "workbooks",
    )


@pytest.mark.parametrize("statement", STATEMENTS, ids=lambda statement: statement.name)
def test_keys_are_hashed_after_shuffle_and_match_load_result(
    spark, warehouse, monkeypatch, statement
):
    write_calls = spy_on(monkeypatch, DataFrameWriter, "parquet")
    lines_df = (
        FullReload(statement)
        .run(make_workbook_store(spark, statement), warehouse)
        .lines(statement)
    )

    (written_df,) = (
        writer._df for writer, path in write_calls if statement.table_name in path
    )
    (shuffle,) = (
        node for node in get_plan_nodes(written_df) if node.nodeName() == "Exchange"
    )
    assert "sha2" not in shuffle.toString()
    assert values(warehouse.lines(statement).read()) == values(lines_df) != []


def test_jdbc_keys_match_load_result(spark, tmp_path):
    warehouse = Warehouse(spark, f"jdbc:derby:{tmp_path}/lines;create=true")
    workbooks_df = make_df(
        spark, [make_workbook_row(EXPENDITURE, "town", 2024, [1, 2])], "workbooks"
    )
    lines_df = FullReload(EXPENDITURE).run(workbooks_df, warehouse).lines(EXPENDITURE)
    assert values(warehouse.lines(EXPENDITURE).read()) == values(lines_df) != []
