"""A JDBC table sink for relational databases such as PostgreSQL.

Spark commits JDBC writes per task. To make a write atomic, executors load a staging table in
parallel, and a single database transaction then applies it to the target table.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.definition import FinalColumns, TableDefinition
from erario.execution import is_single_process, new_work_dir
from erario.functions.money import finite
from erario.sinks.table import Table

SETTING_PREFIX = "spark.erario.jdbc."

_SQL_TYPES = {
    "string": "TEXT",
    "double": "DOUBLE PRECISION",
    "float": "REAL",
    "int": "INTEGER",
}
_DERBY_TYPES = _SQL_TYPES | {"string": "VARCHAR(32672)"}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits how many tasks connect concurrently."""

    url: str
    credentials: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str) -> "Database":
        """Read ``user``, ``password`` and ``connections`` from the session's ``spark.erario.jdbc.*`` config."""
        credentials = {
            name: spark.conf.get(SETTING_PREFIX + name, None)
            for name in ("user", "password")
        }
        connections = int(
            spark.conf.get(SETTING_PREFIX + "connections", str(cls.connections))
        )
        return cls(
            url,
            {name: value for name, value in credentials.items() if value is not None},
            connections,
        )

    def sql_type(self, spark_type: str) -> str:
        type_mapping = (
            _DERBY_TYPES if self.url.startswith("jdbc:derby:") else _SQL_TYPES
        )
        return type_mapping.get(spark_type, spark_type.upper())


def default_database(spark: SparkSession) -> Database:
    """Return the database at ``spark.erario.jdbc.url``, or a new embedded Derby database if that is unset.

    The embedded database does not listen on a port, so tasks can only reach it in local mode.
    """
    if url := spark.conf.get(SETTING_PREFIX + "url", None):
        return Database.from_settings(spark, url)
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {SETTING_PREFIX}url to a database that every executor can reach"
        )
    work_dir = urlparse(new_work_dir(spark, "database"))
    storage_type = "directory" if work_dir.scheme in ("", "file") else "memory"
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{work_dir.path}.log"
    )
    return Database(f"jdbc:derby:{storage_type}:{work_dir.path};create=true")


class JdbcTable(Table):
    rows_per_connection = 1_000

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        definition: TableDefinition,
    ):
        super().__init__(spark, definition)
        self._database = database
        self._name = name
        self._options = {"url": database.url, **database.credentials}

    def exists(self) -> bool:
        with closing(self._connect()) as connection:
            tables = connection.getMetaData().getTables(
                None, connection.getSchema(), self._name, None
            )
            while tables.next():
                if tables.getString("TABLE_NAME") == self._name:
                    return True
        return False

    def create(self) -> None:
        if not self.exists():
            self._transact(self._create_sql(self._name, self.definition))

    def read(self) -> DataFrame:
        """Read the table over parallel connections, partitioned into evenly sized primary key ranges."""
        if not self.exists():
            return self.definition.no_rows(self.spark)
        url = self._database.url
        properties = self._database.credentials | {"fetchsize": "10000"}
        return self.spark.read.jdbc(
            url,
            _quote_identifier(self._name),
            predicates=self._ranges(),
            properties=properties,
        )

    def append(self, df: DataFrame) -> None:
        self.create()
        with self._staged(self.definition, df) as staging_table:
            self._transact(self._insert_sql(self.definition, staging_table))

    def merge(self, df: DataFrame, on: Sequence[str] = ()) -> None:
        self.create()
        with self._staged(self.definition, df) as staging_table:
            delete_statements = self._delete_sql(
                on or self.definition.key, staging_table
            )
            self._transact(
                *delete_statements, self._insert_sql(self.definition, staging_table)
            )

    def delete(self, keys_df: DataFrame) -> None:
        self.create()
        with self._staged(
            TableDefinition(dict(keys_df.dtypes)), keys_df.dropna()
        ) as staging_table:
            self._transact(*self._delete_sql(keys_df.columns, staging_table))

    def reload(self, df: DataFrame, final_columns: FinalColumns | None = None) -> None:
        self.create()
        with self._staged(
            self.definition, df.withColumns(final_columns) if final_columns else df
        ) as staging_table:
            self._transact(
                f"TRUNCATE TABLE {_quote_identifier(self._name)}",
                self._insert_sql(self.definition, staging_table),
            )

    def overwrite(self, df: DataFrame) -> None:
        definition = self.definition.with_columns_of(df)
        drop_statements = (
            [f"DROP TABLE {_quote_identifier(self._name)}"] if self.exists() else []
        )
        with self._staged(definition, df) as staging_table:
            self._transact(
                *drop_statements,
                self._create_sql(self._name, definition),
                self._insert_sql(definition, staging_table),
            )
        self.definition = definition

    @contextmanager
    def _staged(self, definition: TableDefinition, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a new staging table, yield its name and drop it on exit. NaN is written as null.

        Null strings are encoded as an empty string plus a flag column, since Spark cannot bind them to a Derby VARCHAR.
        """
        encoded_columns = {}
        for name, dtype in definition.columns.items():
            if dtype == "string":
                encoded_columns |= {
                    name: F.coalesce(name, F.lit("")),
                    _flag_column_name(name): F.col(name).isNotNull(),
                }
            elif dtype == "double":
                encoded_columns[name] = finite(name)
        df = definition.conform(df).withColumns(encoded_columns)
        staging_table = f"stage_{uuid.uuid4().hex}"
        self._transact(
            self._create_sql(staging_table, TableDefinition(dict(df.dtypes)))
        )
        try:
            options = {
                "dbtable": _quote_identifier(staging_table),
                "numPartitions": self._database.connections,
                "batchsize": 10_000,
            }
            df.hint("rebalance").write.format("jdbc").options(
                **self._options, **options
            ).mode("append").save()
            yield staging_table
        finally:
            self._transact(f"DROP TABLE {_quote_identifier(staging_table)}")

    def _create_sql(self, name: str, definition: TableDefinition) -> str:
        clauses = [
            f"{_quote_identifier(column)} {self._database.sql_type(dtype)}"
            + (" NOT NULL" if column in definition.key else "")
            for column, dtype in definition.columns.items()
        ]
        if definition.key:
            clauses.append(f"PRIMARY KEY ({_quote_identifiers(definition.key)})")
        return f"CREATE TABLE {_quote_identifier(name)} ({', '.join(clauses)})"

    def _insert_sql(self, definition: TableDefinition, staging_table: str) -> str:
        select_list = ", ".join(
            (
                f"CASE WHEN {_quote_identifier(_flag_column_name(name))} THEN {_quote_identifier(name)} END"
                if dtype == "string"
                else _quote_identifier(name)
            )
            for name, dtype in definition.columns.items()
        )
        # Deduplicate keyed rows: a task retried after committing stages its rows twice.
        select = "SELECT DISTINCT" if definition.key else "SELECT"
        target = f"{_quote_identifier(self._name)} ({_quote_identifiers(definition.columns)})"
        return f"INSERT INTO {target} {select} {select_list} FROM {_quote_identifier(staging_table)}"

    def _delete_sql(self, on: Sequence[str], staging_table: str) -> list[str]:
        """Build the statements that delete target rows matching the staging table on the ``on`` columns.

        String lengths are also compared, since some databases ignore trailing spaces ("k " equals "k"). On those,
        the subsequent insert violates the primary key and is rolled back instead of replacing the wrong row.
        """
        target = _quote_identifier(self._name)
        string_columns = [
            _quote_identifier(name)
            for name in on
            if self.definition.columns[name] == "string"
        ]
        conditions = [
            f"s.{name} = {target}.{name}" for name in map(_quote_identifier, on)
        ]
        conditions += [
            f"LENGTH(s.{name}) = LENGTH({target}.{name})" for name in string_columns
        ]
        return [
            f"CREATE INDEX {_quote_identifier(staging_table + '_on')} ON {_quote_identifier(staging_table)} ({_quote_identifiers(on)})",
            f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {_quote_identifier(staging_table)} s WHERE {' AND '.join(conditions)})",
        ]

    def _ranges(self) -> list[str]:
        """Return range predicates that partition the rows evenly on the first string or integer key column."""
        candidate_columns = (
            name
            for name in self.definition.key
            if self.definition.columns[name] in ("string", "int", "bigint")
        )
        column = next(map(_quote_identifier, candidate_columns), None)
        table = _quote_identifier(self._name)
        with closing(self._connect()) as connection:
            row_count = (
                _query_scalar(connection, f"SELECT COUNT(*) FROM {table}")
                if column
                else 0
            )
            num_partitions = min(
                self._database.connections, row_count // self.rows_per_connection
            )
            query = f"SELECT {column} FROM {table} ORDER BY {column} OFFSET {{}} ROWS FETCH FIRST 1 ROW ONLY"
            bounds = [
                _sql_literal(
                    _query_scalar(
                        connection, query.format(row_count * n // num_partitions)
                    )
                )
                for n in range(1, num_partitions)
            ]
        lower_predicates = ["1 = 1", *(f"{column} >= {bound}" for bound in bounds)]
        upper_predicates = [*(f"{column} < {bound}" for bound in bounds), "1 = 1"]
        return [
            f"{lower} AND {upper}"
            for lower, upper in zip(lower_predicates, upper_predicates)
        ]

    def _connect(self):
        """Open a connection through Spark's connection factory, so drivers passed with ``--jars`` are found."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            self._options | {"dbtable": _quote_identifier(self._name)}
        )
        options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(settings)
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self._database.url
        )
        return dialect.createConnectionFactory(options).apply(-1)

    def _transact(self, *statements: str) -> None:
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    with closing(connection.createStatement()) as statement:
                        statement.executeUpdate(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _query_scalar(connection, query: str) -> str | int:
    with closing(connection.createStatement()) as statement:
        result_set = statement.executeQuery(query)
        result_set.next()
        return result_set.getObject(1)


def _sql_literal(value: str | int) -> str:
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(_quote_identifier, names))


def _flag_column_name(name: str) -> str:
    return f"{name}_is_set"
