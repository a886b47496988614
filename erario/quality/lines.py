"""Data quality checks on statement lines from the latest loads."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.execution import broadcast_if_small, materialize
from erario.functions import money
from erario.functions.money import TOTAL_TOLERANCE, Money, as_doubles, finite
from erario.operators.loads import (
    PERIOD_KEY,
    aggregate_latest_loads,
    filter_latest_loads,
)
from erario.operators.ordering import exact_medians
from erario.sources.tables import read_table
from erario.statements import BALANCE, EXPENDITURE, REVENUE, STATEMENTS, Statement
from erario.statements.revenue import is_heading

# Each rule compares two column sums. Equalities fail in either direction; upper bounds only if the left is larger.
EQUALITY_RULES = {
    EXPENDITURE: {
        "modified": (["modificado"], ["ampliaciones_reducciones", "aprobado"]),
        "underspend": (["subejercicio", "devengado"], ["modificado"]),
    },
    REVENUE: {
        "modified": (["modificado"], ["ampliaciones_reducciones", "estimado"]),
        "difference": (["diferencia", "estimado"], ["recaudado"]),
    },
}
UPPER_BOUND_RULES = {
    EXPENDITURE: {
        "overspent": (["devengado"], ["modificado"]),
        "oversettled": (["pagado"], ["devengado"]),
    },
    REVENUE: {"oversettled": (["recaudado"], ["devengado"])},
}

# Map each balance concept to the section it totals in the revenue or expenditure statement.
REVENUE_CONCEPTS = {"A1": "I", "A2": "II"}
SPENDING_CONCEPTS = {"B1": "I", "B2": "II"}

# Parameters of the modified z-score (Iglewicz and Hoaglin) and the minimums required for it to be reliable.
MAD_SCALE_FACTOR = 0.6745
OUTLIER_THRESHOLD = 3.5
MIN_PEERS = 5
MIN_DEVIATION = 1e-6


def line_arithmetic_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expenditure and revenue lines with inconsistent amounts, one row per rule violation."""

    def diff(*operands: list[str]) -> Column:
        left, right = (
            reduce(Money.__add__, map(Money.named, col_names)) for col_names in operands
        )
        return (left - right).double()

    def find_violations(statement: Statement) -> DataFrame:
        rules = EQUALITY_RULES[statement] | UPPER_BOUND_RULES[statement]
        diffs = [
            F.struct(F.lit(rule).alias("rule"), diff(*operands).alias("gap"))
            for rule, operands in rules.items()
        ]
        discrepancy = F.when(
            F.col("rule").isin(*UPPER_BOUND_RULES[statement]), F.col("gap")
        ).otherwise(F.abs("gap"))
        return (
            filter_latest_loads(read_table(spark, data_dir, statement.table_name))
            .withColumns(
                money.columns(
                    **{name: Money.of(name) for name in statement.amount_names}
                )
            )
            .select(
                "*", F.lit(statement.name).alias("dataset"), F.inline(F.array(*diffs))
            )
            .filter(discrepancy > TOTAL_TOLERANCE)
            .select("dataset", "surrogate_key", "rule", *PERIOD_KEY, "gap")
        )

    return find_violations(EXPENDITURE).unionByName(find_violations(REVENUE))


def cross_statement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the budget balance's accrued revenue and spending with the revenue and expenditure statements."""
    return reconcile(
        {
            statement: read_table(spark, data_dir, statement.table_name)
            for statement in STATEMENTS
        }
    )


def reconcile(lines_by_statement: Mapping[Statement, DataFrame]) -> DataFrame:
    """Compare four balance concepts with the sums of their detail lines per entity and year, using the latest loads."""
    concepts = [*REVENUE_CONCEPTS, *SPENDING_CONCEPTS]

    def sum_accrued(statement: Statement, conditions: dict[str, Column]) -> DataFrame:
        totals = {
            name: Money.of(F.when(cond, statement.accrued())).each(F.sum)
            for name, cond in conditions.items()
        }
        return aggregate_latest_loads(
            lines_by_statement[statement], **money.columns(**totals)
        )

    def build_comparison(code: str) -> Column:
        stated = Money.named(f"stated_{code}")
        detailed = Money.named(code)
        amount_cols = as_doubles(
            stated=stated, detailed=detailed, gap=stated - detailed
        )
        return F.struct(F.lit(code).alias("concept"), *amount_cols)

    section = F.col("seccion")
    balance_df = sum_accrued(
        BALANCE, {f"stated_{code}": F.col("concept") == code for code in concepts}
    )
    revenue_df = sum_accrued(
        REVENUE,
        {
            code: (section == name) & is_heading()
            for code, name in REVENUE_CONCEPTS.items()
        },
    )
    spending_df = sum_accrued(
        EXPENDITURE, {code: section == name for code, name in SPENDING_CONCEPTS.items()}
    )
    diff = F.col("gap")
    status = (
        F.when(diff.isNull(), "missing")
        .when(F.abs(diff) <= TOTAL_TOLERANCE, "agrees")
        .otherwise("differs")
    )
    return (
        balance_df.join(revenue_df, PERIOD_KEY, "full")
        .join(spending_df, PERIOD_KEY, "full")
        .select(*PERIOD_KEY, F.inline(F.array(*map(build_comparison, concepts))))
        .withColumn("verdict", status)
    )


def spending_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose share of the filing total is an outlier for their code, e.g. because of extra zeros."""
    code_key = ["seccion", "codigo"]
    # Partitioning by entity and year is safe here: the latest load only contains the rows of a single sheet.
    share = F.col("devengado") / F.sum("devengado").over(
        Window.partitionBy(*PERIOD_KEY)
    )
    lines_df = materialize(
        filter_latest_loads(read_table(spark, data_dir, EXPENDITURE.table_name))
        .filter(finite("devengado") > 0)
        .select(*PERIOD_KEY, *code_key, "devengado", share.alias("share"))
        .filter(F.col("share") > 0)
    )
    medians_df = exact_medians(lines_df, code_key, F.log("share")).toDF(
        *code_key, "peers", "centre"
    )
    with_median_df = lines_df.join(
        broadcast_if_small(medians_df.filter(F.col("peers") >= MIN_PEERS)), code_key
    )
    deviation = F.log("share") - F.col("centre")
    mad_df = exact_medians(with_median_df, code_key, F.abs(deviation)).filter(
        F.col("median") > MIN_DEVIATION
    )
    z_score = F.try_divide(MAD_SCALE_FACTOR * deviation, F.col("median"))
    return (
        with_median_df.join(broadcast_if_small(mad_df), code_key)
        .select(
            *PERIOD_KEY,
            *code_key,
            "devengado",
            "share",
            "peers",
            z_score.alias("score"),
        )
        .filter(F.abs("score") > OUTLIER_THRESHOLD)
    )
