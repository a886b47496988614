"""Apply the cleaning rules to whole sheets to inspect how each cell is parsed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions import amounts, codes, dates
from erario.operators import grid, layout
from erario.sources.tables import read_sheet_rows

CELL_KEY = ("doc_id", "row_idx", "col_idx")


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the sign of every non-null cell and parse it as a number."""
    cell = F.col("cell")
    return grid.explode_cells(read_sheet_rows(spark, data_dir)).select(
        *CELL_KEY,
        amounts.normalize_signs(cell).alias("normalized"),
        amounts.parse_amount(cell).alias("amount"),
    )


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract budget codes, item codes and outline keys from every cell that contains one."""
    cell = F.col("cell")
    cells_df = grid.explode_cells(read_sheet_rows(spark, data_dir))
    return cells_df.filter(codes.has_any_code(cell)).select(
        *CELL_KEY,
        codes.concept(cell).alias("concept"),
        codes.sublabel(cell).alias("sublabel"),
        codes.item_code(cell).alias("codigo"),
        codes.heading_key(cell).alias("clave_primaria"),
        codes.detail_key(cell).alias("clave_secundaria"),
    )


def header_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date and calendar quarter from each title cell."""
    titles_df = read_sheet_rows(spark, data_dir).filter(
        grid.in_row_range(0, layout.TITLE_ROWS)
    )
    phrase = F.col("phrase")
    return (
        grid.explode_cells(titles_df)
        .withColumn("phrase", dates.extract_date_phrase(F.col("cell")))
        .select(
            *CELL_KEY,
            dates.parse_date_phrase(phrase).alias("full_date"),
            dates.parse_quarter(phrase).alias("year_quarter"),
        )
    )


def closing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's closing date, flagging dates that differ from the file's fiscal year end."""
    year_end = dates.year_end(F.col("fiscal_year"))
    closing_date = F.coalesce("header_date", year_end)
    return (
        layout.read_title_dates(read_sheet_rows(spark, data_dir))
        .groupBy(*grid.SHEET_COLUMNS)
        .agg(
            F.min("date_row").alias("date_row"),
            F.min_by("header_date", "date_row").alias("header_date"),
        )
        .withColumns(
            {"fecha": closing_date, "off_period": ~closing_date.eqNullSafe(year_end)}
        )
    )
