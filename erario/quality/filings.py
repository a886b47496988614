"""Data quality checks across filings over time. The number of filings per entity and year is unbounded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.execution import materialize
from erario.functions import amounts, money
from erario.operators import grid, layout, ordering, similarity
from erario.operators.loads import PERIOD_KEY
from erario.sources.tables import read_sheet_rows
from erario.statements import BALANCE, EXPENDITURE, REVENUE, revenue

# Small amounts, or only a few of them, can match by chance and are not evidence of copying.
MIN_FIGURE_VALUE = 1000
MIN_FIGURE_COUNT = 10

_LAYOUT_COLUMNS = ("width", "label_col", "marker")


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the layout of each year's latest revenue sheet with that of the entity's previous filing."""
    rows_df = grid.newest_sheets(REVENUE.own(read_sheet_rows(spark, data_dir)))
    layouts_df = (
        revenue.split_sections(layout.detect_label_column(rows_df))
        .groupBy(*PERIOD_KEY, "doc_id", "label_col", "marker")
        .agg(F.max(F.size("cells")).alias("width"))
    )
    entity_window = Window.partitionBy("entity").orderBy("fiscal_year")
    previous_year = F.lag("fiscal_year").over(entity_window)
    changes = F.concat_ws(
        ",",
        *(F.when(F.col(c) != F.lag(c).over(entity_window), c) for c in _LAYOUT_COLUMNS),
    )
    return layouts_df.select(
        *PERIOD_KEY,
        "doc_id",
        *_LAYOUT_COLUMNS,
        previous_year.alias("previous_year"),
        F.when(previous_year.isNotNull(), changes).alias("changes"),
    )


def expenditure_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines added, removed or restated between consecutive filings of the same expenditure statement."""
    lines_df = materialize(
        EXPENDITURE.classify(
            grid.filter_refiled_sheets(
                EXPENDITURE.own(read_sheet_rows(spark, data_dir))
            )
        )
        .filter(F.col("dropped").isNull())
        .select(
            *PERIOD_KEY,
            "received_at",
            "doc_id",
            "seccion",
            F.col("code").alias("codigo"),
            "amounts",
        )
    )
    order_by = ["received_at", "doc_id"]
    filings_df = lines_df.select(*PERIOD_KEY, *order_by).distinct()
    filing_pairs_df = materialize(
        ordering.aggregate_preceding(
            filings_df,
            PERIOD_KEY,
            order_by,
            previous=ordering.running_max(F.struct(*order_by)),
        )
        .select(
            *PERIOD_KEY, "doc_id", F.col("previous.doc_id").alias("previous_doc_id")
        )
        .dropna()
    )

    def join_amounts(join_key: str, alias: str) -> DataFrame:
        amounts_df = lines_df.select("doc_id", "seccion", "codigo", "amounts")
        return filing_pairs_df.join(
            amounts_df.withColumnsRenamed({"doc_id": join_key, "amounts": alias}),
            join_key,
        )

    line_key = ["doc_id", "seccion", "codigo", *PERIOD_KEY, "previous_doc_id"]
    accrued_idx = EXPENDITURE.amount_names.index("devengado")
    old, new = F.col("old"), F.col("new")
    changed_count = F.array_size(
        F.array_remove(F.zip_with(old, new, money.differ), False)
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(changed_count > 0, "restated")
    )
    return (
        join_amounts("doc_id", "new")
        .join(join_amounts("previous_doc_id", "old"), line_key, "full")
        .select(
            *line_key,
            change_type.alias("change"),
            changed_count.alias("amounts_changed"),
            F.get(old, accrued_idx).alias("old_devengado"),
            F.get(new, accrued_idx).alias("new_devengado"),
        )
        .filter(F.col("change").isNotNull())
    )


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each balance amount with its validity interval (SCD Type 2)."""
    lines_df = BALANCE.lines(read_sheet_rows(spark, data_dir), "doc_id", "received_at")
    lines_df = materialize(
        lines_df.select(
            *PERIOD_KEY, "received_at", "doc_id", "concept", "type", "amount"
        )
    )
    received_at = F.col("received_at")
    filings_df = ordering.aggregate_preceding(
        lines_df.groupBy(*PERIOD_KEY, "received_at").agg(
            F.max("doc_id").alias("doc_id")
        ),
        PERIOD_KEY,
        [received_at.desc()],
        later_filings=ordering.running_sum(F.lit(1)),
        replaced_at=ordering.running_min(received_at),
    )
    line_key = [*PERIOD_KEY, "concept", "type"]
    versions_df = ordering.merge_consecutive(
        lines_df.join(
            filings_df.select("doc_id", "later_filings", "replaced_at"), "doc_id"
        ),
        [*line_key, "amount"],
        "later_filings",
        F.struct("doc_id", "received_at", "replaced_at"),
    )
    # Filings are numbered newest first, so the last row of a consecutive run is its earliest filing.
    return versions_df.select(
        *line_key,
        F.col("last.received_at").alias("valid_from"),
        F.col("first.replaced_at").alias("valid_to"),
        "amount",
        "last.doc_id",
        F.col("length").alias("filings"),
    )


def copied_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate expenditure filings that share at least half of their amounts."""
    rows_df = grid.newest_sheets(EXPENDITURE.own(read_sheet_rows(spark, data_dir)))
    abs_amount = F.abs("amount")
    amount_sets_df = (
        rows_df.select(
            "doc_id",
            F.explode(amounts.parse_amount_array(F.col("cells"))).alias("amount"),
        )
        .filter(abs_amount >= MIN_FIGURE_VALUE)
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.sort_array(F.collect_set(abs_amount - abs_amount % 1)).alias("items"))
        .filter(F.size("items") >= MIN_FIGURE_COUNT)
    )
    return similarity.similar_pairs(amount_sets_df).select(
        F.col("id_a").alias("doc_a"),
        F.col("id_b").alias("doc_b"),
        F.col("shared").cast("bigint").alias("shared_figures"),
        "similarity",
    )
