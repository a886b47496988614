"""The abstract interface for target tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.definition import FinalColumns, TableDefinition
from erario.execution import broadcast_if_small
from erario.operators.membership import semi_join


class Table(ABC):
    """A table with atomic writes, created on first write.

    These methods do not validate keys; :mod:`erario.sinks.loader` does that before writing.
    """

    def __init__(self, spark: SparkSession, definition: TableDefinition):
        self.spark = spark
        self.definition = definition

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def create(self) -> None:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame with the declared schema if the table does not exist yet."""

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys_df`` on its columns. For small key sets, little extra data is scanned."""
        keys_df = broadcast_if_small(keys_df.distinct())
        return semi_join(self.read_around(keys_df), keys_df)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows returned by :meth:`read_matching`."""
        return self.read()

    def greatest(self, column: str) -> int | None:
        """Return the maximum of an integer column."""
        return self.read().agg(F.max(column)).first()[0]

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""

    @abstractmethod
    def merge(self, df: DataFrame, on: Sequence[str] = ()) -> None:
        """Upsert ``df``, replacing all existing rows that match on the ``on`` columns (default: the table's key)."""

    @abstractmethod
    def delete(self, keys_df: DataFrame) -> None:
        """Delete all rows that match a row of ``keys_df`` on its columns."""

    @abstractmethod
    def reload(self, df: DataFrame, final_columns: FinalColumns | None = None) -> None:
        """Replace all rows, keeping the table definition.

        ``final_columns`` are derived from the other columns just before the write, to avoid shuffling them.
        """

    @abstractmethod
    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows and update the table definition to the schema of ``df``."""
