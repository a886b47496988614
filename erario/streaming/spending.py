"""Aggregate yearly spending from a stream of loaded lines, where newer loads supersede older ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from erario.definition import TableDefinition
from erario.execution import broadcast_if_small, materialize, materialize_and_measure
from erario.functions import codes, money
from erario.functions.money import Money
from erario.operators.loads import LOAD_KEY, PERIOD_KEY, filter_latest_loads
from erario.sinks.warehouse import Warehouse
from erario.statements import EXPENDITURE
from erario.streaming.runner import StreamConfig, for_each_update, run_stream_job

_AMOUNT_COLUMNS = ("modificado", "devengado")
_AMOUNT_PART_COLUMNS = money.column_names(*_AMOUNT_COLUMNS)
_GROUP_FIELDS = {"fiscal_year": "int", "seccion": "string", "chapter": "string"}

ENTITY_SPENDING = TableDefinition(
    {
        "entity": "string",
        **_GROUP_FIELDS,
        "load_id": "bigint",
        "lines": "bigint",
        **{
            name: "decimal(38,2)" if name in _AMOUNT_COLUMNS else "double"
            for name in _AMOUNT_PART_COLUMNS
        },
    },
    key=("entity", *_GROUP_FIELDS),
    partition_by=("fiscal_year",),
    sort_by=("entity",),
)
SPENDING_TOTALS = TableDefinition(
    {
        **_GROUP_FIELDS,
        "lines": "bigint",
        "entity_count": "bigint",
        **dict.fromkeys(_AMOUNT_COLUMNS, "double"),
    },
    key=tuple(_GROUP_FIELDS),
)


def total_spending(
    lines: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Incrementally update the ``spending_totals`` table.

    The stream aggregates each load by chapter. ``body_spending`` stores those subtotals for the latest load
    only, so a newer load overwrites the previous one. Totals for the affected years are then recomputed
    from subtotals rather than from individual lines.
    """
    subtotals_table = warehouse.table("body_spending", ENTITY_SPENDING)
    totals_table = warehouse.table("spending_totals", SPENDING_TOTALS)

    def update_totals(updates: DataFrame) -> None:
        existing = subtotals_table.read().join(
            broadcast_if_small(updates.select(*PERIOD_KEY).distinct()),
            PERIOD_KEY,
            "left_semi",
        )
        # Subtotals are cumulative, so within a load the one with the highest line count is the latest.
        latest, metrics = materialize_and_measure(
            filter_latest_loads(existing.unionByName(updates))
            .groupBy(*ENTITY_SPENDING.key, "load_id")
            .agg(
                F.max("lines").alias("lines"),
                *(F.max_by(name, "lines").alias(name) for name in _AMOUNT_PART_COLUMNS)
            ),
            years=F.collect_set("fiscal_year"),
        )
        subtotals_table.merge(latest, PERIOD_KEY)
        sums = money.as_doubles(
            **{name: Money.named(name).each(F.sum) for name in _AMOUNT_COLUMNS}
        )
        subtotals = subtotals_table.read().filter(
            F.col("fiscal_year").isin(metrics["years"])
        )
        counts = [F.sum("lines").alias("lines"), F.count("*").alias("entity_count")]
        totals = subtotals.groupBy(*_GROUP_FIELDS).agg(*counts, *sums)
        totals_table.merge(materialize(totals), ["fiscal_year"])

    load_subtotals = lines.groupBy(
        *LOAD_KEY, "seccion", codes.chapter("codigo").alias("chapter")
    ).agg(
        F.count("*").alias("lines"),
        *money.columns(**{name: money.total(name) for name in _AMOUNT_COLUMNS}).values()
    )
    return for_each_update(load_subtotals, update_totals, schedule)


def stream_spending_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all loaded lines and return spending by year, section and chapter."""
    warehouse = run_stream_job(spark, data_dir, EXPENDITURE.table_name, total_spending)
    return warehouse.table("spending_totals", SPENDING_TOTALS).read()
