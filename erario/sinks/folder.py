"""A plain Parquet directory sink, for output that external programs and file streams read directly."""

import uuid
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.definition import TableDefinition
from erario.filesystem import FileSystem

_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class ParquetFolder:
    """Stages writes in a hidden directory and moves them into place when complete, so a failed job adds no rows."""

    def __init__(self, spark: SparkSession, path: str, definition: TableDefinition):
        self.spark = spark
        self.definition = definition
        self._storage = FileSystem(spark, path)

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame with the declared schema if nothing has been written."""
        if not self._storage.data_in("."):
            return self.definition.no_rows(self.spark)
        reader = self.spark.read.schema(self.definition.ddl)
        df = reader.parquet(
            self._storage.root, recursiveFileLookup=not self.definition.partition_by
        )
        return df.select(*self.definition.columns)

    def greatest(self, column: str) -> int | None:
        """Return the maximum of an integer column from Parquet footer statistics, without scanning rows."""
        # Use a separate session, since these settings would change the query plans of concurrent jobs.
        session = self.spark.newSession()
        for key, value in (
            self.spark.conf.getAll | _AGGREGATE_PUSHDOWN_SETTINGS
        ).items() - session.conf.getAll.items():
            # A builder that reuses an active session also copies launch-time configs into it, which cannot be set again.
            with suppress(AnalysisException):
                session.conf.set(key, value)
        return (
            ParquetFolder(session, self._storage.root, self.definition)
            .read()
            .agg(F.max(column))
            .first()[0]
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to an unpartitioned directory. Safe for concurrent writers.

        Each append is moved in as a single subdirectory, so it is atomic for readers. The subdirectory is named like
        a partition, since Parquet readers skip other subdirectories by default.
        """
        self._storage.rename(self._draft(df), f"append_id=a{uuid.uuid4().hex}")

    def reload(self, df: DataFrame) -> None:
        """Replace all rows. The previous files are archived under ``_replaced``, which Parquet readers ignore."""
        staging_path = self._draft(df)
        self._move(".", f"_replaced/{uuid.uuid4().hex}")
        self._move(staging_path, ".")

    def _draft(self, df: DataFrame) -> str:
        staging_path = f"{self._storage.temporary_folder('_draft')}/rows"
        self.definition.write(df, staging_path)
        return staging_path.removeprefix(f"{self._storage.root}/")

    def _move(self, source: str, target: str) -> None:
        """Move the files and directories that match this table's layout, leaving unrelated files in place."""
        data_prefixes = (
            f"{self.definition.partition_by[0]}="
            if self.definition.partition_by
            else ("part-", "append_id=")
        )
        for name in self._storage.data_in(source):
            if name.startswith(data_prefixes):
                self._storage.rename(f"{source}/{name}", f"{target}/{name}")
