"""Open a Parquet or JDBC table based on its location."""

from pyspark.sql import SparkSession

from erario.definition import TableDefinition
from erario.sinks.jdbc import Database, JdbcTable
from erario.sinks.parquet import ParquetTable
from erario.sinks.table import Table


def is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")


def open_table(
    spark: SparkSession, location: str, name: str, definition: TableDefinition
) -> Table:
    """Open the named table at ``location``, which is a directory of Parquet tables or a JDBC URL."""
    if is_jdbc_url(location):
        return JdbcTable(
            spark, Database.from_settings(spark, location), name, definition
        )
    return ParquetTable(spark, f"{location}/{name}", definition)
