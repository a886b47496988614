"""Reports on the revenue statement, which mixes heading, detail and total lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions import money
from erario.functions.money import Money
from erario.operators import grid
from erario.operators.loads import PERIOD_KEY, aggregate_latest_loads
from erario.sources.tables import read_sheet_rows, read_table
from erario.statements import REVENUE
from erario.statements.revenue import is_heading


def revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each entity's revenue by source, with collection rates and the earmarked share."""
    lines_df = read_table(spark, data_dir, REVENUE.table_name).withColumn(
        "is_heading", is_heading()
    )
    totals = {name: money.total(name) for name in ("estimado", "recaudado")}
    # Each window partition only contains the subtotals of one load: one row per section and heading.
    window = Window.partitionBy(*PERIOD_KEY)
    collected = Money.named("recaudado")
    total_collected = collected.each(lambda part: F.sum(part).over(window))
    earmarked = collected.each(
        lambda part: F.sum(F.when(F.col("seccion") == "II", part).otherwise(0)).over(
            window
        )
    )
    return (
        aggregate_latest_loads(
            lines_df,
            "is_heading",
            "seccion",
            "clave_primaria",
            **money.columns(**totals),
        )
        .filter("is_heading")
        .select(
            *PERIOD_KEY,
            "seccion",
            "clave_primaria",
            *money.as_doubles(*totals),
            money.safe_divide(collected, Money.named("estimado")).alias(
                "collection_rate"
            ),
            money.safe_divide(collected, total_collected).alias("share"),
            money.safe_divide(earmarked, total_collected).alias("earmarked_share"),
        )
    )


def revenue_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revenue detail line with its parent heading, for drill-down without double counting."""
    return _details_under_headings(read_sheet_rows(spark, data_dir)).drop(
        "heading_recaudado"
    )


def revenue_heading_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each revenue heading's collected amount with the sum of its detail lines."""
    group_cols = ["doc_id", "heading_row", "seccion", "heading_key"]
    printed = Money.of(F.max("heading_recaudado"))
    summed = money.total("recaudado")
    return (
        _details_under_headings(read_sheet_rows(spark, data_dir))
        .filter("letter_matches")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("details"),
            *money.as_doubles(printed=printed, summed=summed, gap=printed - summed),
        )
        .withColumn("agrees", F.abs("gap") <= money.TOTAL_TOLERANCE)
    )


def _details_under_headings(rows_df: DataFrame) -> DataFrame:
    line_struct = F.struct("row_idx", "clave_primaria", "concepto", "recaudado")
    last_heading = F.last(
        F.when(F.col("clave_primaria").isNotNull(), line_struct), ignorenulls=True
    )
    detail_prefix = F.upper(F.substring("clave_secundaria", 1, 1))
    return (
        REVENUE.lines(rows_df, "doc_id", "row_idx")
        .withColumn("heading", last_heading.over(grid.running_sheet_window("seccion")))
        .filter(F.col("clave_secundaria").isNotNull())
        .select(
            "doc_id",
            "row_idx",
            "seccion",
            "clave_secundaria",
            F.col("heading.row_idx").alias("heading_row"),
            F.col("heading.clave_primaria").alias("heading_key"),
            F.col("heading.concepto").alias("heading_label"),
            F.col("heading.recaudado").alias("heading_recaudado"),
            "recaudado",
            F.try_divide("recaudado", "heading.recaudado").alias("heading_share"),
            detail_prefix.eqNullSafe(F.substring("heading.clave_primaria", 1, 1)).alias(
                "letter_matches"
            ),
        )
    )
