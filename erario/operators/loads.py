"""Operators for tables with multiple loads, where only the latest load per entity and fiscal year is current."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.definition import TableDefinition
from erario.functions import dates, money

PERIOD_KEY = ["entity", "fiscal_year"]
LOAD_KEY = [*PERIOD_KEY, "load_id"]


def get_latest_load_ids(lines: DataFrame) -> DataFrame:
    """Return the maximum ``load_id`` for each entity and fiscal year."""
    return lines.groupBy(*PERIOD_KEY).agg(F.max("load_id").alias("load_id"))


def filter_latest_loads(lines: DataFrame) -> DataFrame:
    """Return the rows of the latest load for each entity and fiscal year.

    The join key includes ``load_id`` to avoid skew: a year with many loads is distributed across the
    cluster, whereas a window partitioned by entity and year would process it in a single task.
    """
    return lines.join(get_latest_load_ids(lines), LOAD_KEY, "left_semi").select(
        *lines.columns
    )


def aggregate_latest_loads(
    lines: DataFrame, /, *group: str, **aggregates: Column
) -> DataFrame:
    """Aggregate the rows of the latest loads by entity, fiscal year and ``group``.

    Every load is pre-aggregated map-side, so only the subtotals are shuffled and filtered.
    """
    subtotals = lines.groupBy(*LOAD_KEY, *group).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    if group:
        return subtotals.join(get_latest_load_ids(lines), LOAD_KEY, "left_semi").drop(
            "load_id"
        )
    latest_totals = F.max_by(F.struct(*aggregates), "load_id").alias("last")
    return (
        subtotals.groupBy(*PERIOD_KEY).agg(latest_totals).select(*PERIOD_KEY, "last.*")
    )


def typed(lines: DataFrame, definition: TableDefinition) -> DataFrame:
    """Parse the date columns of stored lines and normalize missing values: NaN and invalid dates become null."""
    converters = {"double": money.finite, "date": dates.iso_date}
    return lines.withColumns(
        {
            name: converters[dtype](F.col(name))
            for name, dtype in definition.columns.items()
            if dtype in converters
        }
    )
