"""Data quality checks within individual sheets: data dropped by the transforms and mismatched printed totals."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions import amounts, codes, money
from erario.functions.money import Money
from erario.functions.text import trim
from erario.operators import grid
from erario.sources.tables import read_sheet_rows
from erario.statements import BALANCE, EXPENDITURE, STATEMENTS, classify_all

_NUMBER_PATTERN = "[0-9](?:[0-9,.]*[0-9])?"
_SUB_LINE_PATTERN = r"\A[A-Z][0-9]\.[0-9]"


def sheet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheets rejected by the layout rules, with the reason for each."""
    rows_df = read_sheet_rows(spark, data_dir)
    return reduce(
        DataFrame.unionByName, (statement.rejects(rows_df) for statement in STATEMENTS)
    )


def dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sheet row that produces no statement line, with the rule that dropped it."""
    rows_df = classify_all(read_sheet_rows(spark, data_dir))
    return rows_df.filter(F.col("dropped").isNotNull()).select(
        "doc_id", "row_idx", "dataset", F.col("dropped").alias("reason")
    )


def unparsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of non-empty amount cells that parse to null, to detect silent data loss."""
    valid_df = classify_all(read_sheet_rows(spark, data_dir)).filter(
        F.col("dropped").isNull()
    )
    unparsed_cells = F.zip_with(
        "amount_cols",
        "amounts",
        lambda idx, amount: F.when(amount.isNull(), grid.cell(idx)),
    )
    return (
        valid_df.select(
            "dataset", "doc_id", "entity", F.explode(unparsed_cells).alias("cell")
        )
        .withColumn("text", trim(F.col("cell")))
        .filter(F.col("text") != "")
        .groupBy(
            "dataset", F.regexp_replace("text", _NUMBER_PATTERN, "9").alias("shape")
        )
        .agg(
            F.count("*").alias("cell_count"),
            F.count_distinct("doc_id").alias("sheet_count"),
            F.count_distinct("entity").alias("entity_count"),
            F.min("text").alias("example"),
        )
    )


def repeated_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts that differ between a row dropped as a duplicate and the row kept for the same code."""
    rows_df = read_sheet_rows(spark, data_dir)
    is_kept = F.col("dropped").isNull()
    is_duplicate = (F.col("dropped") == "repeated_code") & ~F.col("label").rlike(
        _SUB_LINE_PATTERN
    )
    kept_cells = F.first(F.when(is_kept, F.col("cells")), ignorenulls=True).over(
        grid.sheet_window("seccion", "code")
    )
    balance_df, expenditure_df = (
        statement.classify(rows_df)
        .filter(is_kept | is_duplicate)
        .withColumn("kept_cells", kept_cells)
        .filter(~is_kept)
        for statement in (BALANCE, EXPENDITURE)
    )
    kept_cell = F.get("kept_cells", "col_idx")
    dropped_cell = grid.cell(F.col("col_idx"))
    return (
        balance_df.unionByName(expenditure_df)
        .withColumn("col_idx", F.explode("amount_cols"))
        .filter(~kept_cell.eqNullSafe(dropped_cell))
        .withColumn(
            "pair", amounts.parse_amount_array(F.array(kept_cell, dropped_cell))
        )
        .select("doc_id", "row_idx", "col_idx", "dataset", "code", "kept_row", "pair")
        .withColumns(
            {"kept_amount": F.get("pair", 0), "dropped_amount": F.get("pair", 1)}
        )
        .filter(money.differ(F.col("kept_amount"), F.col("dropped_amount")))
        .drop("pair")
    )


def chapter_total_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile extracted expenditure lines with the chapter totals printed above them."""
    rows_df = EXPENDITURE.classify(read_sheet_rows(spark, data_dir))
    heading_key = codes.heading_key(F.col("label"))
    is_line = F.col("dropped").isNull()
    is_heading = (F.col("dropped") == "no_code") & heading_key.isNotNull()
    accrued_col_idx = F.get("amount_cols", EXPENDITURE.amount_names.index("devengado"))
    chapter_window = grid.running_sheet_window("seccion", "chapter")
    group_cols = ["doc_id", "heading_row", "seccion", "chapter"]
    printed_total = Money.of(F.max(F.when(~is_line, F.col("accrued"))))
    line_total = money.total(F.when(is_line, F.col("accrued")))
    amount_aggs = money.as_doubles(
        printed=printed_total, summed=line_total, gap=printed_total - line_total
    )
    return (
        rows_df.filter(is_line | is_heading)
        .withColumn("chapter", codes.chapter(F.coalesce("code", heading_key)))
        .withColumn("accrued", amounts.parse_amount(grid.cell(accrued_col_idx)))
        .withColumn(
            "heading_row",
            F.max(F.when(~is_line, F.col("row_idx"))).over(chapter_window),
        )
        .groupBy(*group_cols)
        .agg(F.count_if(is_line).alias("lines"), *amount_aggs)
        .filter(F.col("heading_row").isNotNull() & (F.col("lines") > 0))
        .withColumn("agrees", F.abs("gap") <= money.TOTAL_TOLERANCE)
    )
