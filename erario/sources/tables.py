"""Readers for the input tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory).

A warehouse location can also be used as a data directory, so every report can run on the tables that the jobs load.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.definition import TableDefinition
from erario.execution import repartition_small_scan
from erario.filesystem import FileSystem
from erario.sinks.locations import is_jdbc_url, open_table
from erario.sources import parts

_BALANCE_LINE_SCHEMA = """
    surrogate_key string, concept string, sublabel string, year_quarter string, full_date string,
    type string, amount double, entity string, fiscal_year int"""

SCHEMAS = {
    "workbooks": "doc_id string, modified_at timestamp, size_bytes bigint, content binary",
    "sheet_rows": """
        doc_id string, dataset string, entity string, fiscal_year int, received_at timestamp,
        row_idx int, cells array<string>""",
    "balance_lines": f"{_BALANCE_LINE_SCHEMA}, load_id bigint",
    "balance_batches": f"batch_id bigint, {_BALANCE_LINE_SCHEMA}",
    "expenditure_lines": """
        surrogate_key string, codigo string, concepto string, aprobado double,
        ampliaciones_reducciones double, modificado double, devengado double, pagado double,
        subejercicio double, fecha string, cuarto string, seccion string, entity string,
        fiscal_year int, load_id bigint""",
    "revenue_lines": """
        surrogate_key string, concepto string, estimado double, ampliaciones_reducciones double,
        modificado double, devengado double, recaudado double, diferencia double, clave_primaria string,
        clave_secundaria string, fecha string, cuarto string, seccion string, entity string,
        fiscal_year int, load_id bigint""",
    "notifications": "event_id bigint, sent_at timestamp, payload string",
    "ledger_entries": """
        entry_id bigint, entity string, job_name string, run_id bigint, logged_at timestamp,
        status string, config string, logs string""",
    "entities": "entity string, entity_name string, kind string, parent_entity string, population bigint",
}


def get_column_types(name: str) -> dict[str, str]:
    return dict(column.split() for column in SCHEMAS[name].split(","))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    location = os.fspath(data_dir)
    if is_jdbc_url(location) or not FileSystem(spark, location).exists(
        f"{name}.parquet"
    ):
        definition = TableDefinition(get_column_types(name))
        table = open_table(spark, location, name, definition)
        if table.exists():
            df = table.read()
            # A table without load ids contains only current rows, so treat them as a single load.
            df = df if "load_id" in df.columns else df.withColumn("load_id", F.lit(0))
            return definition.conform(df.select(*definition.columns))
    return (
        spark.read.schema(SCHEMAS[name])
        .options(**_get_listing_options(name))
        .parquet(f"{location}/{name}.parquet")
    )


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded sheet rows. Parsing is expensive, so even a small table is repartitioned across all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "sheet_rows"), "doc_id")


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file store with location columns, which let a job fetch only the files it selects."""
    return parts.with_row_locations(read_table(spark, data_dir, "workbooks"))


def read_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the notifications, repartitioned across all cores for parsing."""
    return repartition_small_scan(read_table(spark, data_dir, "notifications"))


def look_up_workbooks(data_dir: str, wanted: DataFrame) -> DataFrame:
    """Return a subset of the store that includes each ``doc_id`` in ``wanted``, without reading the other content."""
    store_df = read_workbooks(wanted.sparkSession, data_dir)
    if (locations_df := parts.partition_by_location(store_df, wanted)) is not None:
        return parts.load_content(locations_df)
    return store_df.filter(parts.locate_documents(store_df, wanted).condition).drop(
        *parts.LOCATION_COLUMNS
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream the existing and new files of an input table, reading up to ``max_bytes`` per micro-batch."""
    # The file stream source rejects a single-file path but accepts a glob that matches it. A glob
    # may match nothing, so use the batch reader first to check that the table exists.
    schema = (
        spark.read.schema(SCHEMAS[name])
        .options(**_get_listing_options(name))
        .parquet(f"{data_dir}/{name}.parquet")
        .schema
    )
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_bytes, **_get_listing_options(name)
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def _get_listing_options(name: str) -> dict[str, bool]:
    """Enable recursive listing for the ledger, where each append adds a subdirectory that is not a partition."""
    return {"recursiveFileLookup": name == "ledger_entries"}
