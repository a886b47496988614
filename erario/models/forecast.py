"""Forecasting how much of an approved expenditure line will be spent."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.execution import broadcast_if_small, materialize
from erario.functions.money import finite
from erario.operators.loads import PERIOD_KEY, filter_latest_loads
from erario.operators.ordering import exact_medians
from erario.sources.tables import read_table
from erario.statements import EXPENDITURE

# Shrinkage pseudo-count: each effect is estimated as if this many zero-effect lines had also been observed.
PRIOR_LINES = 2

# Rate residuals are clipped to this magnitude to limit outliers, such as amounts typed with extra zeros.
MAX_RESIDUAL = 0.5

_LINE_COLUMNS = [*PERIOD_KEY, "seccion", "codigo", "aprobado", "devengado"]


def forecast_latest_year(lines: DataFrame) -> DataFrame:
    """Predict accrued amounts for each entity's latest year from its approved amounts and earlier years.

    The execution rate is the median rate for the line's code, plus an entity effect, plus a line effect
    fitted to the remaining residuals. Each effect shrinks towards zero when there are few observations,
    so unseen codes and entities fall back to the global rate.
    """
    latest_years = lines.groupBy("entity").agg(
        F.max("fiscal_year").alias("latest_year")
    )
    held_out = F.col("held_out")
    df = materialize(
        filter_latest_loads(lines)
        .filter((finite("aprobado") > 0) & (finite("devengado") >= 0))
        .join(broadcast_if_small(latest_years), "entity")
        .select(
            *_LINE_COLUMNS,
            (F.col("fiscal_year") == F.col("latest_year")).alias("held_out")
        )
        .withColumn(
            "rate", F.when(~held_out, finite(F.col("devengado") / F.col("aprobado")))
        )
    )
    code_medians = broadcast_if_small(
        exact_medians(df.dropna(subset="rate"), ["codigo"], F.col("rate"))
    )
    global_rate = code_medians.agg(
        F.percentile(F.round("median", 3), 0.5, F.col("size"))
    ).first()[0]
    global_rate = 1.0 if global_rate is None else global_rate

    code_weight = F.col("size") / (F.col("size") + PRIOR_LINES)
    code_rate = global_rate + F.zeroifnull(
        code_weight * (F.col("median") - global_rate)
    )
    df = df.join(code_medians, "codigo", "left").withColumn("expected", code_rate)

    residual_sum, residual_count = _residual_aggregates()
    entity_effects = df.groupBy("entity").agg(
        _shrunk_mean_residual(residual_sum, residual_count).alias("habit")
    )
    df = df.join(broadcast_if_small(entity_effects), "entity").withColumn(
        "expected", F.col("expected") + F.col("habit")
    )

    line_window = Window.partitionBy("entity", "seccion", "codigo")
    rate = F.col("expected") + _shrunk_mean_residual(
        residual_sum.over(line_window), residual_count.over(line_window)
    )
    predicted = F.coalesce(
        finite(F.col("aprobado") * F.greatest(rate, F.lit(0.0))), "aprobado"
    )
    return (
        df.withColumn("predicted", predicted)
        .filter(held_out)
        .select(*_LINE_COLUMNS, "predicted")
    )


def _residual_aggregates() -> tuple[Column, Column]:
    """Return the sum and count of clipped residuals. The sum uses fixed-point millionths to be order-independent."""
    residual = F.col("rate") - F.col("expected")
    clipped = F.signum(residual) * F.least(F.abs(residual), F.lit(MAX_RESIDUAL))
    return F.sum(F.rint(clipped * 1e6)), F.count("rate")


def _shrunk_mean_residual(residual_sum: Column, residual_count: Column) -> Column:
    return F.zeroifnull(residual_sum) / 1e6 / (residual_count + PRIOR_LINES)


def forecast_accrued_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual accrued spending for the lines in each entity's latest year."""
    return forecast_latest_year(read_table(spark, data_dir, EXPENDITURE.table_name))
