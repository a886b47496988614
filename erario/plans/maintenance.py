"""Maintenance jobs for legacy tables, which contain string dates, NaN values and one copy of a year per load."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.definition import TableDefinition
from erario.execution import new_work_dir, store_briefly
from erario.functions import dates, money
from erario.functions.cases import case_when
from erario.functions.text import label_or_null
from erario.operators import loads
from erario.sinks.folder import ParquetFolder
from erario.sinks.warehouse import Warehouse
from erario.sources.tables import read_table
from erario.statements import BALANCE, EXPENDITURE, REVENUE, STATEMENTS, Statement

STAGES = ["planned", "accrued", "settled"]

FISCAL_FACTS = TableDefinition(
    {
        "dataset": "string",
        "surrogate_key": "string",
        "stage": "string",
        "entity": "string",
        "fiscal_year": "int",
        "seccion": "string",
        "code": "string",
        "label": "string",
        "amount": "double",
    },
    key=("dataset", "surrogate_key", "stage"),
    partition_by=("dataset", "fiscal_year"),
    sort_by=("entity",),
)

_EXPENDITURE_LINE_KEY = [*loads.PERIOD_KEY, "seccion", "codigo"]


def adopt_lines(lines: DataFrame, statement: Statement, warehouse: Warehouse) -> None:
    """Reload a statement's table from previously loaded rows, casting them to its schema and preserving their keys."""
    warehouse.lines(statement).reload(
        loads.typed(lines, statement.table).drop("load_id")
    )


def loaded_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loaded revenue rows cast to the declared schema. Missing or invalid dates default to year end."""
    lines = loads.typed(read_table(spark, data_dir, REVENUE.table_name), REVENUE.table)
    return lines.withColumns(
        {
            "concepto": label_or_null(F.col("concepto")),
            "fecha": F.coalesce("fecha", dates.year_end(F.col("fiscal_year"))),
            "date_repaired": F.col("fecha").isNull(),
        }
    )


def rekey(lines: DataFrame) -> DataFrame:
    """Return the latest expenditure lines with the keys a reload would assign, their old keys and duplicate counts."""
    latest_loads = loads.get_latest_load_ids(lines).withColumn("in_force", F.lit(True))
    return (
        lines.join(latest_loads, loads.LOAD_KEY, "left")
        .groupBy(*_EXPENDITURE_LINE_KEY)
        .agg(
            F.max(F.when(F.col("in_force"), F.struct(*lines.columns))).alias("kept"),
            F.count_if(F.col("in_force").isNull()).alias("copies_removed"),
        )
        .filter(F.col("kept").isNotNull())
        .select(
            "kept.*", F.col("kept.surrogate_key").alias("old_key"), "copies_removed"
        )
        .withColumn(
            "surrogate_key", EXPENDITURE.line_key(F.col("seccion"), F.col("codigo"))
        )
        .transform(loads.typed, EXPENDITURE.table)
    )


def rekey_loaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated expenditure table and return the mapping from old keys to stable surrogate keys."""
    table = Warehouse.scratch(spark).lines(EXPENDITURE)
    rekeyed_lines = rekey(read_table(spark, data_dir, EXPENDITURE.table_name))
    # Materialize first: the table counts rows before writing them, which would run the join and aggregation twice.
    with store_briefly(rekeyed_lines, "rekeyed") as materialized_lines:
        table.overwrite(materialized_lines)
    return table.read().select(
        *_EXPENDITURE_LINE_KEY, "surrogate_key", "old_key", "load_id", "copies_removed"
    )


def export_facts(
    balance: DataFrame, expenditure: DataFrame, revenue: DataFrame, path: str
) -> DataFrame:
    """Export the latest amounts of all three statements as plain Parquet, one amount per row, and read them back.

    Overwrites any previous export at the same path.
    """

    def unpivot_stages(lines: DataFrame, *amount_columns: str) -> DataFrame:
        amounts_by_stage = F.map_from_arrays(F.lit(STAGES), F.array(*amount_columns))
        return loads.filter_latest_loads(lines).select(
            "*", F.explode(amounts_by_stage).alias("stage", "amount")
        )

    stage = case_when(
        (F.col("type") == amount_type, stage_name)
        for amount_type, stage_name in zip(BALANCE.amount_names, STAGES)
    )
    facts_by_statement = {
        BALANCE: loads.filter_latest_loads(balance)
        .filter(stage.isNotNull())
        .withColumnsRenamed({"concept": "code", "sublabel": "label"})
        .withColumns({"stage": stage, "seccion": F.lit(None)}),
        EXPENDITURE: unpivot_stages(
            expenditure, "aprobado", "devengado", "pagado"
        ).withColumnsRenamed({"codigo": "code", "concepto": "label"}),
        REVENUE: unpivot_stages(
            revenue, "estimado", "devengado", "recaudado"
        ).withColumns(
            {
                "code": F.coalesce("clave_secundaria", "clave_primaria"),
                "label": F.col("concepto"),
            }
        ),
    }
    fact_dfs = (
        df.withColumn("dataset", F.lit(s.name)).select(*FISCAL_FACTS.columns)
        for s, df in facts_by_statement.items()
    )
    target = ParquetFolder(balance.sparkSession, path, FISCAL_FACTS)
    target.reload(
        reduce(DataFrame.unionByName, fact_dfs).withColumn(
            "amount", money.finite("amount")
        )
    )
    return target.read()


def fiscal_facts_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three loaded statements as one long-format table, partitioned by dataset and fiscal year."""
    tables = (
        read_table(spark, data_dir, statement.table_name) for statement in STATEMENTS
    )
    return export_facts(*tables, new_work_dir(spark, "fiscal-facts"))
