"""Load rows into a keyed table, validating the keys before anything is written."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.execution import broadcast_if_small, materialize
from erario.operators import batches
from erario.operators.batches import BATCH_COLUMN
from erario.sinks.table import Table

WRITE_METHODS = ("insert", "upsert", "overwrite")


class KeyViolation(ValueError):
    """Raised when rows would violate a table's key constraint."""


def load(
    df: DataFrame,
    table: Table,
    method: str = "upsert",
    key: Sequence[str] = (),
    batch_column: str | None = None,
) -> DataFrame:
    """Load ``df`` into ``table`` and return the ``batch_id`` and ``reason`` of each rejected batch.

    ``insert`` only adds new keys, ``upsert`` also updates all non-key columns of existing keys, and
    ``overwrite`` recreates the table with the schema of ``df``. ``key`` defaults to the table's key.

    With an integer ``batch_column``, batches are applied in that order but committed in a single write. A whole batch
    is rejected if it has a null or duplicate key, or if it would insert a key that already exists at that point.
    Without one, ``df`` is treated as a single batch, and a rejection raises :class:`KeyViolation`.
    """
    if method not in WRITE_METHODS:
        raise ValueError(
            f"Unknown load method {method!r}; choose from {', '.join(WRITE_METHODS)}"
        )
    key = list(key or table.definition.key)
    if not key:
        raise ValueError("The table declares no key and none was given")

    incoming_df = df.withColumn(
        BATCH_COLUMN, F.col(batch_column) if batch_column else F.lit(0)
    )
    rejected_df = broadcast_if_small(batches.find_invalid_key_batches(incoming_df, key))
    if method == "insert":
        conflicts_df = batches.find_conflicting_batches(
            incoming_df.join(rejected_df, BATCH_COLUMN, "left_anti"), table.read(), key
        )
        rejected_df = broadcast_if_small(rejected_df.unionByName(conflicts_df))

    if batch_column is None:
        _raise_on_key_violation(rejected_df, key)
    else:
        accepted_df = incoming_df.join(rejected_df, BATCH_COLUMN, "left_anti")
        df = (
            accepted_df
            if method == "insert"
            else batches.latest_per_key(accepted_df, key)
        ).drop(BATCH_COLUMN)
        if method != "overwrite" and batch_column not in table.definition.columns:
            df = df.drop(batch_column)

    if method == "insert":
        table.append(df)
    elif method == "upsert":
        table.merge(materialize(df), key)
    else:
        table.overwrite(df)
    return rejected_df.withColumnRenamed(BATCH_COLUMN, "batch_id")


def require_valid_keys(df: DataFrame, key: Sequence[str]) -> None:
    """Raise :class:`KeyViolation` if any key is null or duplicated."""
    _raise_on_key_violation(
        batches.find_invalid_key_batches(df.withColumn(BATCH_COLUMN, F.lit(0)), key),
        key,
    )


def _raise_on_key_violation(rejected_df: DataFrame, key: Sequence[str]) -> None:
    if violation := rejected_df.first():
        raise KeyViolation(
            f"Nothing was written: {violation.reason} in ({', '.join(key)})"
        )
