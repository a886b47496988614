"""Parse the revenue statement, whose heading, detail and total rows use different columns in each sheet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.definition import TableDefinition
from erario.functions import codes, dates
from erario.functions.text import SPACE, label_or_null, trim
from erario.operators import grid, layout, sections
from erario.operators.sections import SectionMarker
from erario.sources.tables import read_sheet_rows
from erario.statements.base import ANNUAL_PERIOD, Statement

FIRST_ROW = 7

# Titles that mark the start of the earmarked section (in priority order) and its end.
SECTION_START_MARKERS = [
    SectionMarker(
        "title",
        rf"(?iu)transferencias{SPACE}++federales{SPACE}++etiquetadas[:.]?{SPACE}*+\z",
        8,
    ),
    SectionMarker("roman", rf"\A{SPACE}*+(?iu:II)\.{SPACE}*+\z", 6),
]
SECTION_END_MARKER = SectionMarker(
    "financing", rf"(?iu)derivados{SPACE}++de{SPACE}++financiamientos", 8
)

# Non-data rows to drop: formulas such as "(H=h1+h2)" and the caption of section I.
FORMULA_PATTERN = rf"\A\([A-Z]{SPACE}*+="
CAPTION = "ingresos de libre disposición"


class RevenueStatement(Statement):
    name = "revenue"
    job_prefix = "ingresos_cp_"
    # Source folder, file name and sheet name, followed by the amount columns from left to right.
    folder = "finanzas/Ingresos_Detallado_CP/raw/"
    file_stem = "F5_Edo_Ana_Ing_Det_LDF_CP"
    sheet_name = "F5 EAI"
    amount_names = (
        "estimado",
        "ampliaciones_reducciones",
        "modificado",
        "devengado",
        "recaudado",
        "diferencia",
    )
    table = TableDefinition(
        columns={
            "surrogate_key": "string",
            "concepto": "string",
            **dict.fromkeys(amount_names, "double"),
            "clave_primaria": "string",
            "clave_secundaria": "string",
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
    grain = ("seccion", "row_idx")

    def _apply_rules(self, rows: DataFrame) -> DataFrame:
        rows_with_layout = (
            rows.transform(layout.detect_label_column)
            .transform(split_sections)
            .transform(layout.detect_amount_columns, len(self.amount_names))
            .transform(layout.read_title_dates)
        )
        header_date = F.min_by("header_date", "date_row").over(grid.sheet_window())
        has_rejected_section = F.bool_or(F.col("outcome") == "rejected").over(
            grid.sheet_window()
        )
        label = F.col("label")
        no_amounts = F.array_max("amounts").isNull()
        drop_reason = (
            F.when(F.col("rejected").isNotNull(), "rejected_sheet")
            .when(F.col("seccion").isNull(), "outside_section")
            .when(no_amounts & label.isNull(), "blank")
            .when(label.rlike(FORMULA_PATTERN), "formula")
            .when(no_amounts & (F.lower(label) == CAPTION), "caption")
        )
        return rows_with_layout.withColumns(
            {
                "label": label_or_null(trim(grid.cell(F.col("label_col")))),
                "code": F.lit(None).cast("string"),
                "kept_row": F.col("row_idx"),
                "period_end": F.coalesce(
                    header_date, dates.year_end(F.col("fiscal_year"))
                ),
                "rejected": F.when(has_rejected_section, "amount_columns"),
            }
        ).withColumn("dropped", drop_reason)

    def _shape(self, valid_rows: DataFrame) -> DataFrame:
        label = F.col("label")
        return valid_rows.withColumns(
            {
                "surrogate_key": self.line_key(F.col("seccion"), F.col("row_idx")),
                "concepto": label,
                **self._named_amounts(),
                "clave_primaria": codes.heading_key(label),
                "clave_secundaria": codes.detail_key(label),
                "fecha": F.col("period_end"),
                "cuarto": F.lit(ANNUAL_PERIOD),
            }
        )


REVENUE = RevenueStatement()


def split_sections(rows: DataFrame) -> DataFrame:
    """Tag the rows of revenue sheets with their section."""
    return sections.split_between_markers(
        rows, SECTION_START_MARKERS, SECTION_END_MARKER, FIRST_ROW
    )


def is_heading() -> Column:
    """Return a predicate for heading lines. Summing only these gives total revenue without double counting."""
    return F.col("clave_primaria").isNotNull() & ~F.col("concepto").rlike("(?i)total")


def revenue_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end rows of the earmarked section in each revenue sheet."""
    rows = split_sections(REVENUE.own(read_sheet_rows(spark, data_dir)))
    return sections.count_section_rows(rows, "marker", "start_row", "end_row")


def revenue_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected label and amount columns for each section of each revenue sheet."""
    amount_cols = F.array_join(F.col("amount_cols").cast("array<string>"), ",")
    return (
        REVENUE.own(read_sheet_rows(spark, data_dir))
        .transform(layout.detect_label_column)
        .transform(split_sections)
        .filter(F.col("seccion").isNotNull())
        .transform(layout.detect_amount_columns, len(REVENUE.amount_names))
        .select(
            "doc_id",
            "seccion",
            "label_col",
            amount_cols.alias("amount_cols"),
            "outcome",
        )
        .distinct()
    )


def revenue_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all revenue sheets into dated lines with hierarchy keys. Includes both total and detail rows."""
    return REVENUE.lines(read_sheet_rows(spark, data_dir), "doc_id", "row_idx")
