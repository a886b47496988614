"""Bulk validation of batches against a table's key constraints, without applying them one at a time."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.execution import broadcast_if_small, materialize_and_count
from erario.operators import sweep
from erario.operators.graphs import connected_components

cloudpickle.register_pickle_by_value(sweep)

BATCH_COLUMN = "_batch"
# Resolving less than this fraction of claims in a pass indicates a dependency chain, where a sweep is much faster.
_MIN_PROGRESS_RATIO = 0.1


def find_invalid_key_batches(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the batches that contain a null key (``null_key``) or a duplicate key (``repeated_key``)."""
    has_null = reduce(
        lambda left, right: left | right, (F.col(name).isNull() for name in key)
    )
    return (
        rows.groupBy(BATCH_COLUMN, *key)
        .agg(
            F.when(has_null, "null_key")
            .when(F.count("*") > 1, "repeated_key")
            .alias("_fault")
        )
        .filter(F.col("_fault").isNotNull())
        .groupBy(BATCH_COLUMN)
        .agg(F.min("_fault").alias("reason"))
    )


def latest_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row from the latest batch."""
    return (
        rows.groupBy(*key)
        .agg(F.max_by(F.struct(*rows.columns), BATCH_COLUMN).alias("_row"))
        .select("_row.*")
    )


def find_conflicting_batches(
    rows: DataFrame, existing: DataFrame, key: Sequence[str], max_held: int = 2**20
) -> DataFrame:
    """Return the batches with a key that already exists in the table or in an earlier accepted batch.

    A rejected batch releases its keys, so decisions can form dependency chains. Each pass accepts the batches that
    are earliest for all of their keys and rejects those that conflict with them, which resolves contention on a hot
    key. If a pass makes little progress, the batches form chains, and later passes sweep those chains in parallel.
    A sweep holds at most ``max_held`` keys and defers the rest of any chain that needs more to subsequent passes.
    """
    key = list(key)
    claims = rows.select(BATCH_COLUMN, *key)
    rejected = [_distinct_batches(claims.join(existing, key, "left_semi"))]
    claims, num_claims = _find_contested_claims(
        claims.join(rejected[-1], BATCH_COLUMN, "left_anti"), key
    )
    use_sweep = False
    while num_claims:
        accepted = broadcast_if_small(
            _swept(claims, key, max_held)
            if use_sweep
            else _find_unblocked_batches(claims)
        )
        accepted_keys = broadcast_if_small(
            claims.join(accepted, BATCH_COLUMN, "left_semi").select(*key)
        )
        pending_claims = claims.join(accepted, BATCH_COLUMN, "left_anti")
        rejected.append(
            _distinct_batches(pending_claims.join(accepted_keys, key, "left_semi"))
        )
        claims, num_remaining = _find_contested_claims(
            pending_claims.join(rejected[-1], BATCH_COLUMN, "left_anti"), key
        )
        use_sweep = (
            use_sweep or num_claims - num_remaining < _MIN_PROGRESS_RATIO * num_claims
        )
        num_claims = num_remaining
    return reduce(DataFrame.unionByName, rejected).withColumn(
        "reason", F.lit("existing_key")
    )


def _distinct_batches(claims: DataFrame) -> DataFrame:
    return broadcast_if_small(claims.select(BATCH_COLUMN).distinct())


def _find_contested_claims(claims: DataFrame, key: list[str]) -> tuple[DataFrame, int]:
    """Return the claims on keys shared by multiple batches, with the ``_first`` and ``_last`` batch, and their count."""
    claims = claims.select(BATCH_COLUMN, *key)
    batch_ranges = claims.groupBy(*key).agg(
        F.min(BATCH_COLUMN).alias("_first"), F.max(BATCH_COLUMN).alias("_last")
    )
    return materialize_and_count(
        claims.join(
            broadcast_if_small(batch_ranges.filter(F.col("_first") < F.col("_last"))),
            key,
        )
    )


def _find_unblocked_batches(claims: DataFrame) -> DataFrame:
    return (
        claims.groupBy(BATCH_COLUMN)
        .agg(F.min("_first").alias("_first"))
        .filter(f"_first = {BATCH_COLUMN}")
        .select(BATCH_COLUMN)
    )


def _swept(claims: DataFrame, key: list[str], max_held: int) -> DataFrame:
    """Return the batches accepted by processing claims in batch order within each component of the conflict graph."""
    conflict_edges = claims.select(BATCH_COLUMN, "_first").toDF("a", "b")
    components = connected_components(
        claims.withColumnRenamed(BATCH_COLUMN, "node"), conflict_edges
    )
    sweep_input = components.select(
        F.col("component").alias("dispute"),
        F.col("node").cast("bigint").alias("batch"),
        F.unhex(F.sha2(F.to_json(F.struct(*key)), 256)).alias("key"),
        (F.col("node") == F.col("_last")).alias("is_last"),
    )
    sweep_input = sweep_input.repartition("dispute").sortWithinPartitions(
        "dispute", "batch"
    )
    return sweep_input.mapInArrow(
        partial(sweep.accept_in_turn, max_held=max_held), "batch bigint"
    ).toDF(BATCH_COLUMN)
