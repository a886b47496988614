"""The set of tables that the jobs maintain, in a single directory or database."""

from pyspark.sql import SparkSession

from erario.definition import TableDefinition
from erario.execution import new_work_dir
from erario.sinks.locations import open_table
from erario.sinks.table import Table
from erario.statements import Statement


class Warehouse:
    """Provides the tables at ``location``, which is a directory of Parquet tables or a JDBC URL."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared work directory, for runs that must not modify their input."""
        return cls(spark, new_work_dir(spark, "warehouse"))

    def table(self, name: str, definition: TableDefinition) -> Table:
        return open_table(self.spark, self.location, name, definition)

    def lines(self, statement: Statement) -> Table:
        """Return the table that stores a statement's lines."""
        return self.table(statement.table_name, statement.table)
