"""All-or-nothing loads of an entity's fiscal year into the three statement tables.

Each year is validated using its latest sheets before any of its lines are written. A year that fails validation
leaves the tables unchanged and is recorded in ``held_years`` with its sheets and the reason.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.definition import TableDefinition
from erario.execution import materialize, run_concurrently, store
from erario.functions.cases import case_when
from erario.functions.money import Money
from erario.operators import grid
from erario.operators.loads import PERIOD_KEY
from erario.plans.loads import create_scratch_warehouse
from erario.quality.lines import reconcile
from erario.sinks.warehouse import Warehouse
from erario.sources.tables import read_sheet_rows
from erario.statements import EXPENDITURE, STATEMENTS, Statement

LOADED = "loaded"
NOT_FILED = "not_filed"

_SHEET_COLUMN_BY_STATEMENT = {
    statement: f"{statement.name}_sheet" for statement in STATEMENTS
}

HELD_YEARS = TableDefinition(
    {
        "entity": "string",
        "fiscal_year": "int",
        **dict.fromkeys(
            ["outcome", "reason", *_SHEET_COLUMN_BY_STATEMENT.values()], "string"
        ),
    },
    key=PERIOD_KEY,
    sort_by=("entity",),
)


def load_reconciled(sheet_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the years whose latest sheets are complete and reconcile; return :func:`validate_years` for all years.

    Loading a year replaces all rows for that entity and year. Validation depends only on the sheets and each table
    is updated atomically, so a run interrupted between tables can be completed by rerunning it.
    """
    spark = warehouse.spark
    latest_sheets = store(grid.newest_sheets(sheet_rows), "newest-sheets")
    transforms = (
        partial(store, statement.lines(latest_sheets), statement.table_name)
        for statement in STATEMENTS
    )
    lines_by_statement = dict(zip(STATEMENTS, run_concurrently(spark, *transforms)))
    year_outcomes = materialize(validate_years(latest_sheets, lines_by_statement))
    is_loaded = F.col("outcome") == LOADED

    def merge_valid_years(statement: Statement) -> None:
        warehouse.lines(statement).merge(
            lines_by_statement[statement].join(
                year_outcomes.filter(is_loaded), PERIOD_KEY, "left_semi"
            ),
            PERIOD_KEY,
        )

    held_table = warehouse.table("held_years", HELD_YEARS)
    run_concurrently(
        spark,
        partial(held_table.merge, year_outcomes.filter(~is_loaded)),
        *(partial(merge_valid_years, s) for s in STATEMENTS),
    )
    held_table.delete(year_outcomes.filter(is_loaded).select(*PERIOD_KEY))
    return year_outcomes


def validate_years(
    sheets: DataFrame, lines_by_statement: dict[Statement, DataFrame]
) -> DataFrame:
    """Return the ``outcome`` per entity and year, given the rows and lines of at most one sheet per statement.

    A year is ``incomplete`` if a statement has no sheet, ``rejected`` if a sheet produces no lines, ``unreconciled``
    if the balance does not match the detailed statements, and ``loaded`` otherwise. ``reason`` lists the statements
    or balance concepts that failed validation.
    """

    def max_for_statement(statement: Statement, value: Column) -> Column:
        return F.max(F.when(F.col("dataset") == statement.name, value))

    nonempty_filings = reduce(
        DataFrame.union,
        (
            lines.select(F.lit(s.name), *PERIOD_KEY).distinct()
            for s, lines in lines_by_statement.items()
        ),
    )
    nonempty_filings = nonempty_filings.toDF("dataset", *PERIOD_KEY).withColumn(
        "has_lines", F.lit(True)
    )
    filings = (
        sheets.select("dataset", *PERIOD_KEY, "doc_id")
        .distinct()
        .join(nonempty_filings, ["dataset", *PERIOD_KEY], "left")
    )
    years = filings.groupBy(*PERIOD_KEY).agg(
        *(
            max_for_statement(statement, F.col("doc_id")).alias(name)
            for statement, name in _SHEET_COLUMN_BY_STATEMENT.items()
        ),
        F.collect_list(F.when(F.col("has_lines").isNull(), F.col("dataset"))).alias(
            "without_lines"
        ),
    )
    reconciliation = reconcile(
        {
            statement: lines.withColumn("load_id", F.lit(0))
            for statement, lines in lines_by_statement.items()
        }
    )
    mismatches = reconciliation.filter(F.col("verdict") != "agrees").groupBy(
        *PERIOD_KEY
    )
    mismatches = mismatches.agg(
        F.collect_list(F.concat_ws(" ", "concept", "verdict")).alias("disputed")
    )

    failures = {
        "incomplete": F.array_compact(
            F.array(
                *(
                    F.when(F.isnull(name), s.name)
                    for s, name in _SHEET_COLUMN_BY_STATEMENT.items()
                )
            )
        ),
        "rejected": F.col("without_lines"),
        "unreconciled": F.col("disputed"),
    }
    has_failures = {
        outcome: F.size(reasons) > 0 for outcome, reasons in failures.items()
    }
    outcome_columns = {
        "outcome": case_when(
            (has_failures[outcome], outcome) for outcome in failures
        ).otherwise(LOADED),
        "reason": F.array_join(
            F.sort_array(case_when(zip(has_failures.values(), failures.values()))), ", "
        ),
    }
    return (
        years.join(mismatches, PERIOD_KEY, "left")
        .withColumns(outcome_columns)
        .select(*HELD_YEARS.columns)
    )


def reconciled_year_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the years that reconcile and return the outcome, row counts and spending for every filed or stored year."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    year_outcomes = load_reconciled(read_sheet_rows(spark, data_dir), warehouse).select(
        *PERIOD_KEY, "outcome"
    )

    def read_stored_lines(statement: Statement) -> DataFrame:
        spending_columns = (
            [statement.accrued().alias("spent")] if statement is EXPENDITURE else []
        )
        return (
            warehouse.lines(statement)
            .read()
            .select(
                *PERIOD_KEY, F.lit(statement.name).alias("dataset"), *spending_columns
            )
        )

    outcomes_and_lines = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_stored_lines, STATEMENTS),
        year_outcomes,
    )
    return outcomes_and_lines.groupBy(*PERIOD_KEY).agg(
        F.coalesce(F.max("outcome"), F.lit(NOT_FILED)).alias("outcome"),
        *(
            F.count_if(F.col("dataset") == statement.name).alias(
                f"{statement.name}_rows"
            )
            for statement in STATEMENTS
        ),
        Money.of("spent").each(F.sum).double().alias("spending"),
    )
