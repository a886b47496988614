"""Clustering of filings by their distribution of spending across chapters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions import codes
from erario.functions.money import finite
from erario.operators import kmeans
from erario.operators.loads import PERIOD_KEY, aggregate_latest_loads
from erario.sources.tables import read_table
from erario.statements import EXPENDITURE

CHAPTERS = "ABCDEFGHI"


def spending_profiles(lines: DataFrame) -> DataFrame:
    """Compute each filing's ``profile`` (share of accrued spending per chapter) and ``top_chapter``."""
    is_valid = (finite("devengado") > 0) & codes.chapter("codigo").isin(*CHAPTERS)
    item = F.struct("devengado", codes.chapter("codigo").alias("chapter"))
    # Scale amounts near the maximum double down by a power of two so that their sums do not overflow.
    scale = F.when(F.array_max("items.devengado") > 2.0**900, 2.0**-100).otherwise(1.0)

    def sum_chapter(chapter: str) -> Column:
        amounts = F.filter("items", lambda x: x["chapter"] == chapter)["devengado"]
        return F.aggregate(
            amounts, F.lit(0.0), lambda acc, amount: acc + amount * F.col("scale")
        )

    chapter_totals = F.col("spent")
    top_position = F.array_position(chapter_totals, F.array_max(chapter_totals)).cast(
        "int"
    )
    # Each load is a single sheet. Summing its amounts in sorted order makes the profile independent of row order.
    return (
        aggregate_latest_loads(
            lines, items=F.sort_array(F.collect_list(F.when(is_valid, item)))
        )
        .filter(F.size("items") > 0)
        .withColumn("scale", scale)
        .select(*PERIOD_KEY, F.array(*map(sum_chapter, CHAPTERS)).alias("spent"))
        .withColumn(
            "total",
            F.aggregate(chapter_totals, F.lit(0.0), lambda acc, amount: acc + amount),
        )
        .select(
            *PERIOD_KEY,
            F.lit(CHAPTERS).substr(top_position, F.lit(1)).alias("top_chapter"),
            F.transform(chapter_totals, lambda amount: amount / F.col("total")).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add each profile's ``cluster`` and its ``distance`` from the cluster centroid."""
    return kmeans.cluster(profiles, "profile", len(CHAPTERS), num_clusters)


def spending_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster filings into five peer groups with similar spending profiles."""
    profiles = spending_profiles(read_table(spark, data_dir, EXPENDITURE.table_name))
    return cluster_profiles(profiles).drop("profile")
