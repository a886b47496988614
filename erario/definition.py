"""Table definitions: schema, primary key and storage layout."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

# Expressions that replace columns at write time. The columns must keep their types and not be part of the layout.
FinalColumns = dict[str, Column]


@dataclass(frozen=True)
class TableDefinition:
    """A table's column names and Spark types, primary key and Parquet layout."""

    columns: dict[str, str]
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def bucket_by(self) -> Sequence[str]:
        """The column used to split large partitions: the first sort column, else the first key or table column."""
        return [*self.sort_by, *self.key, *self.columns][:1]

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema by name. Missing columns become null; extra columns raise ``ValueError``."""
        input_cols = set(df.columns)
        if extra_cols := input_cols - set(self.columns):
            raise ValueError(f"The table has no column {', '.join(sorted(extra_cols))}")
        exprs = {
            name: f"`{name}`" if name in input_cols else "NULL" for name in self.columns
        }
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def write(
        self, df: DataFrame, path: str, final_columns: FinalColumns | None = None
    ) -> None:
        """Write ``df`` to a new Parquet folder in this layout, applying ``final_columns`` after shuffle and sort."""
        # Rebalancing splits a skewed partition across tasks and coalesces small ones into fewer files.
        df = self.conform(df).hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        if final_columns:
            df = df.withColumns(final_columns)
        df.write.partitionBy(*self.partition_by).parquet(path)

    def no_rows(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(0).limit(0).select())

    def with_columns_of(self, df: DataFrame) -> "TableDefinition":
        """Return a definition with the schema of ``df``, keeping each key or layout setting whose columns all exist."""
        columns = dict(df.dtypes)
        settings = (self.key, self.partition_by, self.sort_by)
        return TableDefinition(
            columns,
            *(names if set(names) <= set(columns) else () for names in settings),
        )
