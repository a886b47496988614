"""Reports on the labels that entities use in their statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.execution import broadcast_if_small, materialize
from erario.functions import amounts
from erario.functions.text import normalize_text
from erario.operators import graphs, grid, spelling
from erario.sources.tables import read_sheet_rows, read_table
from erario.statements import EXPENDITURE

# A label is frequent if it accounts for at least 1/N of its statement's label cells.
MIN_FREQUENCY_DENOMINATOR = 250

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def label_cells(rows_df: DataFrame) -> DataFrame:
    """Return cells that contain a letter and are not amounts. Callers normalize the labels before comparing them."""
    cell = F.col("cell")
    # The exponent marker is the only letter allowed in an amount, so cells with any other letter need no parsing.
    is_label = cell.rlike("[A-DF-Za-df-z]") | (
        cell.rlike("[Ee]") & amounts.parse_amount(cell).isNull()
    )
    return grid.explode_cells(rows_df).filter(is_label)


def distinct_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct label counts per statement and year, per statement, and overall.

    Each cell is added to one HyperLogLog sketch; higher rollup levels merge sketches without rescanning labels.
    """
    rollup_cols = ("dataset", "fiscal_year")
    return (
        label_cells(read_sheet_rows(spark, data_dir))
        .groupBy(*rollup_cols)
        .agg(
            F.count("*").alias("cells"),
            F.hll_sketch_agg(normalize_text(F.col("cell")), _SKETCH_BITS).alias(
                "sketch"
            ),
        )
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("cells").alias("label_cells"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_labels"),
        )
        .select("level", *rollup_cols, "label_cells", "distinct_labels")
    )


def frequent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's frequent labels with exact counts, pre-aggregated before the shuffle."""
    raw_counts_df = (
        label_cells(read_sheet_rows(spark, data_dir)).groupBy("dataset", "cell").count()
    )
    grouped_by_label = raw_counts_df.groupBy(
        "dataset", normalize_text(F.col("cell")).alias("label")
    )
    counts_df = materialize(grouped_by_label.agg(F.sum("count").alias("estimate")))
    totals_df = broadcast_if_small(
        counts_df.groupBy("dataset").agg(F.sum("estimate").alias("label_cells"))
    )
    return counts_df.join(totals_df, "dataset").filter(
        F.col("estimate") * MIN_FREQUENCY_DENOMINATOR >= F.col("label_cells")
    )


def label_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each expenditure code's labels transitively by edit distance and pick each cluster's most used label."""
    normalized_label = normalize_text(
        F.substr("concepto", F.instr("concepto", ")") + 1)
    )
    # Use a hash rather than a counter so that IDs are deterministic across task retries.
    node_id = F.unhex(F.md5(F.to_json(F.array("codigo", "label"))))
    labels_df = materialize(
        read_table(spark, data_dir, EXPENDITURE.table_name)
        .groupBy("codigo", "concepto")
        .count()
        .groupBy("codigo", normalized_label.alias("label"))
        .agg(F.sum("count").alias("uses"))
        .withColumn("node", node_id)
    ).filter(F.col("label") != "")
    members_df = materialize(
        graphs.connected_components(
            labels_df, spelling.link_close_labels(labels_df, "codigo")
        )
    )
    clusters_df = members_df.groupBy("component").agg(
        F.min(F.struct(-F.col("uses"), "label"))["label"].alias("standard_label"),
        F.count("*").alias("family_size"),
    )
    return members_df.join(broadcast_if_small(clusters_df), "component").drop(
        "component", "node"
    )
