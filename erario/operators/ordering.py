"""Order-dependent aggregations for large or skewed groups, which a plain window would process in a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.execution import broadcast_if_small, materialize

_SLICE_COLUMN = "_slice"
_MEDIAN_ACCURACY = 10_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a column whose partial results can be combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def aggregate_preceding(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **running: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    ``order`` must be a total order, and group columns must not be null. Rows are range-partitioned evenly
    by the sort order, so a skewed group spans many partitions. The window is computed within each partition
    and then combined with the aggregate of the preceding partitions.
    """
    # Range boundaries are sampled, so materialize to ensure both downstream branches see the same partitions.
    partitioned = materialize(
        rows.repartitionByRange(*group, *order).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    keys = [*group, _SLICE_COLUMN]
    prior_partitions = (
        Window.partitionBy(*group)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys)
        .agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in running.items())
        )
        .select(
            *keys,
            F.struct(
                *(
                    spec.aggregate(F.col(name)).over(prior_partitions).alias(name)
                    for name, spec in running.items()
                )
            ).alias("_offset"),
        )
    )
    results = [
        spec.combine(
            F.col("_offset")[name], spec.aggregate(spec.value).over(prior_rows)
        ).alias(name)
        for name, spec in running.items()
    ]
    return partitioned.join(offsets, keys).select(*rows.columns, *results)


def merge_consecutive(
    rows: DataFrame,
    group: Sequence[str],
    position_col: str,
    payload: Column,
    block_size: int = 65_536,
) -> DataFrame:
    """Return one row per group and maximal run of consecutive non-negative integers in ``position_col``.

    Each row has the run's ``length`` and the payloads of its ``first`` and ``last`` row. A gaps-and-islands pass finds
    runs within each block of positions; a second pass merges those touching a block boundary, at most two per block.
    """

    def merge_runs(runs: DataFrame, scope: Column) -> DataFrame:
        cumulative_length = F.sum("length").over(
            Window.partitionBy(*group, "_scope").orderBy("start")
        )
        return (
            runs.withColumn("_scope", scope)
            .withColumn("_gaps", F.col("start") + F.col("length") - cumulative_length)
            .groupBy(*group, "_scope", "_gaps")
            .agg(
                F.min("start").alias("start"),
                F.sum("length").alias("length"),
                F.min_by("first", "start").alias("first"),
                F.max_by("last", "start").alias("last"),
            )
        )

    start = F.col("start")
    end = F.col("start") + F.col("length")
    block = F.floor(start / block_size)
    inside_block = (start % block_size != 0) & (end % block_size != 0)
    unit_runs = rows.select(
        *group,
        F.col(position_col).alias("start"),
        F.lit(1).alias("length"),
        payload.alias("first"),
        payload.alias("last"),
    )
    return merge_runs(merge_runs(unit_runs, block), F.when(inside_block, block)).select(
        *group, "length", "first", "last"
    )


def exact_medians(rows: DataFrame, group: Sequence[str], value: Column) -> DataFrame:
    """Return each group's ``size`` and the exact ``median`` of its finite values, without a full sort.

    A quantile sketch gives lower and upper bounds for the median. Values outside the bounds are only counted,
    map-side. Only the distinct values within the bounds, under 0.1% of the group, are sorted.
    """
    group = list(group)
    values = rows.select(*group, value.alias("value"))
    margin = 3 / _MEDIAN_ACCURACY
    bounds = F.percentile_approx(
        "value", [0.5 - margin, 0.5 + margin], _MEDIAN_ACCURACY
    )
    group_bounds = values.groupBy(*group).agg(
        bounds.alias("bracket"), F.count("*").alias("size")
    )
    clamped = (
        F.when(F.col("value") < F.get("bracket", 0), float("-inf"))
        .when(F.col("value") > F.get("bracket", 1), float("inf"))
        .otherwise(F.col("value"))
    )
    cumulative_counts = (
        values.join(broadcast_if_small(group_bounds), group)
        .groupBy(*group, "size", clamped.alias("value"))
        .count()
        .withColumn(
            "reached", F.sum("count").over(Window.partitionBy(*group).orderBy("value"))
        )
    )
    lower = F.min(F.when(F.col("reached") * 2 >= F.col("size"), F.col("value")))
    upper = F.min(F.when(F.col("reached") * 2 > F.col("size"), F.col("value")))
    median = lower / 2 + upper / 2
    validated = F.when(F.abs(median) < float("inf"), median).otherwise(
        F.raise_error("median outside its bracket")
    )
    return cumulative_counts.groupBy(*group, "size").agg(validated.alias("median"))
