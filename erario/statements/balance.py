"""The budget balance statement: thirteen coded line items, each with planned, accrued and settled amounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.definition import TableDefinition
from erario.functions import codes
from erario.operators import grid
from erario.sources.tables import read_sheet_rows
from erario.statements.base import ANNUAL_PERIOD, Statement

WIDTH = 5
LABEL_COLUMN = 1


class BalanceStatement(Statement):
    name = "balance"
    job_prefix = "balance_cp_"
    # The published folder, file name and sheet, and the amount columns from left to right.
    folder = "finanzas/Balance_Presupuestario_CP/raw/"
    file_stem = "F4_Balance_Presupuestario_LDF_CP"
    sheet_name = "F4 BAP"
    amount_names = ("estimated_or_approved", "devengado", "recaudado_pagado")
    table = TableDefinition(
        columns={
            "surrogate_key": "string",
            "concept": "string",
            "sublabel": "string",
            "year_quarter": "string",
            "full_date": "date",
            "type": "string",
            "amount": "double",
            "entity": "string",
            "fiscal_year": "int",
        },
        key=("surrogate_key",),
        partition_by=("fiscal_year",),
        sort_by=("entity",),
    )
    grain = ("concept", "type")
    lines_per_row = len(amount_names)

    def accrued(self) -> Column:
        return F.when(F.col("type") == "devengado", F.col("amount"))

    def code_of(self, label: Column) -> Column:
        return codes.concept(label)

    def _apply_rules(self, df: DataFrame) -> DataFrame:
        drop_reason = (
            F.when(F.col("rejected").isNotNull(), "rejected_sheet")
            .when(F.col("code").isNull(), "no_code")
            .when(F.col("row_idx") > F.col("kept_row"), "repeated_code")
        )
        return (
            self._read_fixed_layout(df, LABEL_COLUMN)
            .transform(grid.gather_sheets)
            .withColumn(
                "rejected",
                F.when(grid.sheet_width(F.col("row_width")) != WIDTH, "bad_width"),
            )
            .withColumn("kept_row", grid.first_row_per_key("code"))
            .withColumns(
                {"seccion": F.lit(None).cast("string"), "dropped": drop_reason}
            )
        )

    def _shape(self, valid_df: DataFrame) -> DataFrame:
        enriched_df = valid_df.withColumns(
            {
                "concept": F.col("code"),
                "sublabel": codes.sublabel(F.col("label")),
                "year_quarter": F.concat(
                    F.col("fiscal_year").cast("string"), F.lit(f"_{ANNUAL_PERIOD}")
                ),
                "full_date": F.col("period_end"),
            }
        )
        unpivoted_df = enriched_df.select(
            "*", F.posexplode(F.lit(list(self.amount_names))).alias("position", "type")
        )
        return unpivoted_df.withColumns(
            {
                "amount": F.get("amounts", "position"),
                "surrogate_key": self.line_key(F.col("concept"), F.col("type")),
            }
        )


BALANCE = BalanceStatement()


def balance_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all budget balance sheets in long format: concept, amount type and amount."""
    return BALANCE.lines(read_sheet_rows(spark, data_dir), "doc_id")
