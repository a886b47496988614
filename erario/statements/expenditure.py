"""The expenditure statement: coded line items with six amounts, split into non-earmarked and earmarked sections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.definition import TableDefinition
from erario.functions import codes
from erario.functions.text import SPACE
from erario.operators import grid, sections
from erario.sources.tables import read_sheet_rows
from erario.statements.base import ANNUAL_PERIOD, Statement

MIN_WIDTH = 8
FIRST_ROW = 8
LABEL_COLUMN = 1

# Matches the title that marks the start of the earmarked section.
EARMARKED_TITLE_PATTERN = rf"\A{SPACE}*+II\.{SPACE}*+Gasto Etiquetado"


class ExpenditureStatement(Statement):
    name = "expenditure"
    job_prefix = "egresos_cp_"
    # The published folder, file name and sheet, and the amount columns from left to right.
    folder = "finanzas/Egresos_Detallado_CP/raw/"
    file_stem = "F6_a_EAPED_Clas_Obj_Gas_LDF_CP"
    sheet_name = "F6a COG"
    amount_names = (
        "aprobado",
        "ampliaciones_reducciones",
        "modificado",
        "devengado",
        "pagado",
        "subejercicio",
    )
    table = TableDefinition(
        columns={
            "surrogate_key": "string",
            "codigo": "string",
            "concepto": "string",
            **dict.fromkeys(amount_names, "double"),
            "fecha": "date",
            "cuarto": "string",
            "seccion": "string",
            "entity": "string",
            "fiscal_year": "int",
        },
        key=("surrogate_key",),
        partition_by=("fiscal_year",),
        sort_by=("entity",),
    )
    grain = ("seccion", "codigo")

    def code_of(self, label: Column) -> Column:
        return codes.item_code(label)

    def _apply_rules(self, df: DataFrame) -> DataFrame:
        reject_reason = F.when(F.col("too_narrow"), "bad_width").when(
            F.col("marker_row").isNull(), "no_marker"
        )
        drop_reason = (
            F.when(reject_reason.isNotNull(), "rejected_sheet")
            .when(F.col("seccion").isNull(), "outside_section")
            .when(F.col("code").isNull(), "no_code")
            .when(F.col("row_idx") > F.col("kept_row"), "repeated_code")
        )
        return (
            self._read_fixed_layout(df, LABEL_COLUMN)
            .transform(grid.gather_sheets)
            .withColumn("too_narrow", grid.sheet_width(F.col("row_width")) < MIN_WIDTH)
            .transform(sections.split_at_label, EARMARKED_TITLE_PATTERN, FIRST_ROW)
            .withColumn("kept_row", grid.first_row_per_key("seccion", "code"))
            .withColumns({"rejected": reject_reason, "dropped": drop_reason})
        )

    def _shape(self, valid_df: DataFrame) -> DataFrame:
        return valid_df.withColumns(
            {
                "surrogate_key": self.line_key(F.col("seccion"), F.col("code")),
                "codigo": F.col("code"),
                "concepto": F.col("label"),
                **self._named_amounts(),
                "fecha": F.col("period_end"),
                "cuarto": F.lit(ANNUAL_PERIOD),
            }
        )


EXPENDITURE = ExpenditureStatement()


def split_sections(df: DataFrame) -> DataFrame:
    """Tag the rows of expenditure sheets with their ``label`` and section."""
    labelled_df = grid.gather_sheets(df.withColumn("label", grid.cell(LABEL_COLUMN)))
    return sections.split_at_label(labelled_df, EARMARKED_TITLE_PATTERN, FIRST_ROW)


def expenditure_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundaries and row counts of the non-earmarked and earmarked sections in each expenditure sheet."""
    sections_df = split_sections(EXPENDITURE.own(read_sheet_rows(spark, data_dir)))
    return sections.count_section_rows(sections_df, "marker_row", "end_row")


def expenditure_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per section and item code for each expenditure sheet."""
    return EXPENDITURE.lines(read_sheet_rows(spark, data_dir), "doc_id")
