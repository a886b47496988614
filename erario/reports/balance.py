"""Reports on the budget balance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions import money
from erario.functions.money import Money
from erario.operators.loads import PERIOD_KEY, aggregate_latest_loads
from erario.sources.tables import read_table
from erario.statements import BALANCE

# The balance concepts summed into each metric.
METRIC_CONCEPTS = {
    "revenue": ("A1", "A2"),
    "net_financing": ("A3",),
    "spending": ("B1", "B2"),
    "carry_over": ("C1", "C2"),
    "interest": ("E1", "E2"),
    "repayment": ("G1", "G2"),
}


def balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize planned, accrued and settled revenue, spending and balance per entity and year."""
    totals = {
        name: money.total(_amount_for_concepts(F.col("amount"), *concepts))
        for name, concepts in METRIC_CONCEPTS.items()
    }
    revenue, net_financing, spending, carry_over, interest, repayment = map(
        Money.named, METRIC_CONCEPTS
    )
    balance = revenue + net_financing - spending + carry_over
    lines_df = read_table(spark, data_dir, BALANCE.table_name)
    return aggregate_latest_loads(lines_df, "type", **money.columns(**totals)).select(
        *PERIOD_KEY,
        "type",
        *money.as_doubles(
            "revenue", "net_financing", "spending", "carry_over", "interest"
        ),
        *money.as_doubles(balance=balance, primary_balance=balance + interest),
        money.safe_divide(interest + repayment, revenue).alias("debt_service_ratio"),
    )


def deficit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive years in which an entity's spending exceeded its revenue.

    A year lacking non-earmarked revenue (A1) or spending (B1) is unknown and ends a streak, as a missing year does.
    """
    accrued = BALANCE.accrued()
    spending, revenue = (
        money.total(_amount_for_concepts(accrued, *METRIC_CONCEPTS[name]))
        for name in ("spending", "revenue")
    )
    has_revenue, has_spending = (
        F.count(money.finite(_amount_for_concepts(accrued, c))) > 0
        for c in ("A1", "B1")
    )
    agg_exprs = money.columns(deficit=spending - revenue) | {
        "is_known": has_revenue & has_spending
    }
    deficit = Money.named("deficit")
    streak_id = F.col("fiscal_year") - F.row_number().over(
        Window.partitionBy("entity").orderBy("fiscal_year")
    )
    return (
        aggregate_latest_loads(
            read_table(spark, data_dir, BALANCE.table_name), **agg_exprs
        )
        .filter(F.col("is_known") & (deficit.double() > 0))
        .withColumn("streak", streak_id)
        .groupBy("entity", "streak")
        .agg(
            F.min("fiscal_year").alias("first_year"),
            F.max("fiscal_year").alias("last_year"),
            F.count("*").cast("int").alias("year_count"),
            deficit.each(F.sum).double().alias("total_deficit"),
            F.min(F.struct(deficit.descending(), "fiscal_year"))["fiscal_year"].alias(
                "worst_year"
            ),
        )
        .drop("streak")
    )


def _amount_for_concepts(amount: Column, *concepts: str) -> Column:
    return F.when(F.col("concept").isin(*concepts), amount)
