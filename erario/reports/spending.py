"""Reports on expenditure lines from the latest loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.execution import broadcast_if_small, materialize
from erario.functions import codes, money
from erario.functions.money import Money
from erario.operators import graphs, ordering
from erario.operators.loads import (
    PERIOD_KEY,
    aggregate_latest_loads,
    filter_latest_loads,
)
from erario.sources.tables import read_table
from erario.statements import EXPENDITURE

TOP_LINES = 10


def budget_execution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up budget and execution amounts by year, entity, section and chapter, with subtotals at every level."""
    rollup_cols = ("fiscal_year", "entity", "seccion", "chapter")
    amount_cols = ("aprobado", "modificado", "devengado", "pagado")
    totals = money.columns(**{name: money.total(name) for name in amount_cols})
    _, modified, accrued, paid = map(Money.named, amount_cols)
    level = len(rollup_cols) - F.bit_count(F.grouping_id())
    return (
        aggregate_latest_loads(
            _read_expenditure_lines(spark, data_dir),
            "seccion",
            "chapter",
            lines=F.count("*"),
            **totals,
        )
        .rollup(*rollup_cols)
        .agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in ("lines", *totals)),
        )
        .select(
            "level",
            *rollup_cols,
            "lines",
            *money.as_doubles(*amount_cols),
            money.safe_divide(accrued, modified).alias("execution_rate"),
            *money.as_doubles(unpaid=accrued - paid),
        )
    )


def spending_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year change in accrued spending per entity and code, including new and discontinued codes."""
    totals_df = aggregate_latest_loads(
        _read_expenditure_lines(spark, data_dir),
        "codigo",
        **money.columns(accrued=money.total("devengado")),
    )
    curr_col, prev_col = F.col("now"), F.col("before")

    def lag_accrued(years: int) -> Money:
        return Money.named("accrued").each(
            lambda part: F.max(F.when(F.col("shift") == years, part))
        )

    # Emit each total twice: for its own year and as the next year's baseline. Each entity and year then has
    # codes from at most two sheets, so a single shuffle on that key serves both the groupBy and the window.
    paired_df = (
        totals_df.withColumn("shift", F.explode(F.lit([0, 1])))
        .withColumn("fiscal_year", F.col("fiscal_year") + F.col("shift"))
        .repartition(*PERIOD_KEY)
        .groupBy(*PERIOD_KEY, "codigo")
        .agg(*money.columns(now=lag_accrued(0), before=lag_accrued(1)).values())
    )
    window = Window.partitionBy(*PERIOD_KEY)
    state = (
        F.when(prev_col.isNull(), "new")
        .when(curr_col.isNull(), "discontinued")
        .otherwise("continued")
    )
    current, previous = (
        Money.named(name).each(F.zeroifnull) for name in ("now", "before")
    )
    return (
        paired_df.withColumn(
            "both_filed",
            (F.count(curr_col).over(window) > 0) & (F.count(prev_col).over(window) > 0),
        )
        .filter("both_filed")
        .select(
            *PERIOD_KEY,
            "codigo",
            state.alias("state"),
            *money.as_doubles(
                devengado=current,
                previous_devengado=previous,
                change=current - previous,
            ),
            money.safe_divide(current - previous, previous).alias("growth"),
        )
    )


def top_underspent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lines with the most unspent budget per year and chapter.

    Spark applies the limit within each task before the shuffle, so the few window partitions stay small.
    """
    group_cols = ("fiscal_year", "chapter")
    line_key = ("entity", "seccion", "codigo")
    unspent = Money.of("modificado") - Money.of("devengado")
    return (
        filter_latest_loads(_read_expenditure_lines(spark, data_dir))
        .filter(F.col("modificado") > F.col("devengado"))
        .withColumn("unspent", unspent.double())
        .filter(F.col("unspent") > 0)
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*group_cols).orderBy(unspent.descending(), *line_key)
            ),
        )
        .filter(F.col("place") <= TOP_LINES)
        .select(*group_cols, "place", *line_key, "concepto", "modificado", "unspent")
    )


def peer_spending_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by per capita spending within each entity kind and year."""
    peer_key = ["kind", "fiscal_year"]
    per_capita_df = materialize(
        aggregate_latest_loads(
            _read_expenditure_lines(spark, data_dir),
            devengado=money.total("devengado").double(),
        )
        .join(read_table(spark, data_dir, "entities"), "entity")
        .filter(F.col("kind").isNotNull() & (F.col("population") > 0))
        .select(
            *PERIOD_KEY,
            "kind",
            "devengado",
            (F.col("devengado") / F.col("population")).alias("per_capita"),
        )
    )
    ranks_df = ordering.aggregate_preceding(
        per_capita_df.groupBy(*peer_key, "per_capita").count(),
        peer_key,
        [F.desc("per_capita")],
        ahead=ordering.running_sum(F.col("count")),
    )
    medians_df = ordering.exact_medians(per_capita_df, peer_key, F.col("per_capita"))
    return (
        per_capita_df.join(ranks_df, [*peer_key, "per_capita"])
        .join(broadcast_if_small(medians_df), peer_key)
        .select(
            *per_capita_df.columns,
            F.col("size").alias("peers"),
            (F.col("ahead") + 1).alias("place"),
            F.col("median").alias("peer_median"),
        )
    )


def consolidated_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the accrued spending of each entity and all of its descendants, at any depth."""
    edges_df = (
        read_table(spark, data_dir, "entities")
        .select("entity", "parent_entity")
        .toDF("node", "parent")
    )
    valid_edges_df = edges_df.join(
        edges_df.select(F.col("node").alias("parent")), "parent", "left_semi"
    )
    accrued_aggs = money.columns(accrued=money.total("devengado"))
    entity_totals_df = materialize(
        aggregate_latest_loads(_read_expenditure_lines(spark, data_dir), **accrued_aggs)
    )
    nodes_df = entity_totals_df.withColumnRenamed("entity", "node").withColumn(
        "filing_members", F.lit(1).cast("bigint")
    )
    rollup_df = graphs.roll_up(
        nodes_df, valid_edges_df, "fiscal_year", [*accrued_aggs, "filing_members"]
    )
    return (
        rollup_df.withColumnRenamed("node", "entity")
        .withColumn("group_devengado", Money.named("accrued").double())
        .join(
            entity_totals_df.select(
                *PERIOD_KEY, *money.as_doubles(own=Money.named("accrued"))
            ),
            PERIOD_KEY,
            "left",
        )
        .select(
            *PERIOD_KEY,
            F.zeroifnull("own").alias("own_devengado"),
            "group_devengado",
            "filing_members",
            "depth",
        )
    )


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of accrued line amounts per year and chapter, with at most 0.1% rank error."""
    percentiles = [10, 25, 50, 75, 90, 99]
    estimates = F.percentile_approx(
        "devengado", [percentile / 100 for percentile in percentiles], 1000
    )
    return (
        filter_latest_loads(_read_expenditure_lines(spark, data_dir))
        .filter(money.finite("devengado").isNotNull())
        .groupBy("fiscal_year", "chapter")
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(F.lit(percentiles), estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("percent", "estimate"))
        .select("fiscal_year", "chapter", "percent", "n", "estimate")
    )


def _read_expenditure_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPENDITURE.table_name).withColumn(
        "chapter", codes.chapter("codigo")
    )
