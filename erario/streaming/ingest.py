"""Ingest workbooks on file arrival or upload notification.

Alongside the statement tables, ``current_files`` tracks which arrival each filing's lines came from. A file
replaces those lines unless it sorts before that arrival, so delivery order does not matter. That table is
written last, so an interrupted batch is replayed against the previous state and produces the same result.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from erario.definition import TableDefinition
from erario.execution import (
    broadcast_if_small,
    materialize,
    materialize_and_count,
    materialize_and_measure,
    run_concurrently,
)
from erario.operators.loads import PERIOD_KEY
from erario.plans.extract import Extraction, extract
from erario.plans.loads import stored_filings
from erario.sinks.table import Table
from erario.sinks.warehouse import Warehouse
from erario.sources import catalog, notifications
from erario.sources.catalog import FILING_KEY
from erario.sources.folders import Roots, repartition_by_file_count, read_folders
from erario.sources.tables import look_up_workbooks
from erario.statements import STATEMENTS, Statement
from erario.streaming.runner import StreamConfig, for_each_batch, run_stream_job

# Sort key for the arrivals of a filing, most significant field first.
_ARRIVAL_ORDER_FIELDS = {
    "arrived_at": "timestamp",
    "event_id": "bigint",
    "record_idx": "int",
    "doc_id": "string",
}

CURRENT_FILES = TableDefinition(
    {
        "dataset": "string",
        "entity": "string",
        "fiscal_year": "int",
        **_ARRIVAL_ORDER_FIELDS,
    },
    key=("entity", "dataset", "fiscal_year"),
    sort_by=("entity",),
)
SEEN_FILES = TableDefinition(
    {"doc_id": "string", "modified_us": "bigint", "size_bytes": "bigint"},
    key=("doc_id",),
)
QUARANTINE = TableDefinition(
    {
        "event_id": "bigint",
        "record_idx": "int",
        "doc_id": "string",
        "reason": "string",
        "arrived_at": "timestamp",
    },
    key=("event_id", "record_idx"),
)
_NON_RETRYABLE_REASONS = _UNROUTABLE, _NOT_A_STATEMENT = "unroutable", "not_a_statement"

FileLookup = Callable[[DataFrame], DataFrame]


def ingest_files(
    files: DataFrame, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert each filing from its loadable file with the latest ``modified_at``."""
    return for_each_batch(files, partial(_load_files, warehouse=warehouse), schedule)


def ingest_folders(
    roots: Roots, warehouse: Warehouse, schedule: StreamConfig
) -> StreamingQuery:
    """Like :func:`ingest_files`, but poll ``roots`` for files, including those overwritten in place.

    Spark's file source reads each path only once, skips empty files and some folders, and lists in a single process.
    Instead, the executors list the folders on each trigger, and files that differ from ``seen_files`` are loaded.
    """
    seen_table = warehouse.table("seen_files", SEEN_FILES)

    def poll(_: DataFrame) -> None:
        files = read_folders(warehouse.spark, roots).withColumn(
            "modified_us", F.unix_micros("modified_at")
        )
        changed_files, count = materialize_and_count(
            files.join(seen_table.read(), list(SEEN_FILES.columns), "left_anti")
        )
        if count:
            _load_files(repartition_by_file_count(changed_files, count), warehouse)
            seen_table.merge(changed_files.select(*SEEN_FILES.columns))

    trigger_stream = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return for_each_batch(trigger_stream, poll, schedule)


def _load_files(files: DataFrame, warehouse: Warehouse) -> None:
    extraction = extract(catalog.catalog(files))
    loadable = extraction.files("modified_at").filter(F.col("reason").isNull())
    _upsert_filings(
        loadable.select(
            *FILING_KEY, F.col("modified_at").alias("arrived_at"), "doc_id"
        ),
        extraction,
        warehouse,
    )


def ingest_notified(
    messages: DataFrame,
    warehouse: Warehouse,
    schedule: StreamConfig,
    look_up: FileLookup,
) -> StreamingQuery:
    """Upsert each filing from its loadable file with the latest upload notification.

    ``look_up`` takes a DataFrame of ``doc_id`` values and returns a subset of the store that includes those files.
    Each file is decoded once per batch. Records that load nothing are quarantined in ``set_aside`` with the reason.
    """

    def load_batch(batch: DataFrame) -> None:
        records = materialize(
            notifications.route_notifications(batch)
            .withColumns(
                {
                    "arrived_at": F.col("sent_at"),
                    "doc_id": notifications.routed_doc_id(),
                }
            )
            .transform(catalog.describe_keys)
            .select(*FILING_KEY, *_ARRIVAL_ORDER_FIELDS)
        )
        _load_records(records, warehouse, look_up)

    return for_each_batch(messages, load_batch, schedule)


def retry_quarantined(warehouse: Warehouse, look_up: FileLookup) -> DataFrame:
    """Retry quarantined records whose file was missing or rejected. Run only while :func:`ingest_notified` is stopped.

    A message can arrive before its file, and a file can be fixed without a new message. Records keep their original
    send time, so a retry never overwrites a file with a later notification. Records that now load are deleted from
    ``set_aside`` last, so an interrupted retry can be rerun. Returns the records with any remaining ``reason``.
    """
    quarantine_table = _get_quarantine_table(warehouse)
    retryable = catalog.describe_files(
        quarantine_table.read().filter(~F.col("reason").isin(*_NON_RETRYABLE_REASONS))
    )
    load_results = _load_records(
        materialize(retryable.select(*FILING_KEY, *_ARRIVAL_ORDER_FIELDS)),
        warehouse,
        look_up,
    )
    quarantine_table.delete(
        load_results.filter(F.col("reason").isNull()).select(*QUARANTINE.key)
    )
    return load_results.select(*QUARANTINE.columns)


def _load_records(
    records: DataFrame, warehouse: Warehouse, look_up: FileLookup
) -> DataFrame:
    """Load the files referenced by materialized records. Return each record with its quarantine ``reason``, if any."""
    doc_ids = records.filter(F.col("dataset").isNotNull()).select("doc_id").distinct()
    extraction = extract(catalog.catalog(look_up(doc_ids)), doc_ids)
    file_statuses = broadcast_if_small(
        extraction.files().select("doc_id", F.struct("reason").alias("file"))
    )
    reason = (
        F.when(F.col("doc_id").isNull(), _UNROUTABLE)
        .when(F.col("dataset").isNull(), _NOT_A_STATEMENT)
        .when(F.col("file").isNull(), "missing_object")
        .otherwise(F.col("file.reason"))
    )
    load_results = records.join(file_statuses, "doc_id", "left").withColumn(
        "reason", reason
    )
    arrivals = load_results.filter(F.col("reason").isNull()).select(
        *FILING_KEY, *_ARRIVAL_ORDER_FIELDS
    )
    quarantined = (
        load_results.filter(F.col("reason").isNotNull())
        .select(*QUARANTINE.columns)
        .distinct()
    )
    run_concurrently(
        warehouse.spark,
        partial(_upsert_filings, arrivals, extraction, warehouse),
        partial(_get_quarantine_table(warehouse).merge, quarantined),
    )
    return load_results


def get_current_filings(warehouse: Warehouse) -> DataFrame:
    """Return each stored filing with its source arrival, line count and accrued total."""
    return (
        _get_current_files_table(warehouse)
        .read()
        .join(stored_filings(warehouse), FILING_KEY)
    )


def _get_current_files_table(warehouse: Warehouse) -> Table:
    return warehouse.table("current_files", CURRENT_FILES)


def _get_quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.table("set_aside", QUARANTINE)


def _upsert_filings(
    arrivals: DataFrame, extraction: Extraction, warehouse: Warehouse
) -> None:
    files_table = _get_current_files_table(warehouse)
    latest = (
        CURRENT_FILES.conform(arrivals)
        .groupBy(*FILING_KEY)
        .agg(F.max(F.struct(*_ARRIVAL_ORDER_FIELDS)).alias("new"))
    )
    existing = files_table.read_around(arrivals.select("entity")).select(
        *FILING_KEY, F.struct(*_ARRIVAL_ORDER_FIELDS).alias("old")
    )
    updates, update_counts = materialize_and_measure(
        latest.join(existing, FILING_KEY, "left")
        .filter(F.col("old").isNull() | (F.col("new") >= F.col("old")))
        .select(*FILING_KEY, "new.*"),
        **{s.name: F.count_if(F.col("dataset") == s.name) for s in STATEMENTS},
    )

    def merge_lines(statement: Statement) -> None:
        warehouse.lines(statement).merge(
            extraction.lines(statement, only=updates), PERIOD_KEY
        )

    merge_tasks = [
        partial(merge_lines, statement)
        for statement in STATEMENTS
        if update_counts[statement.name]
    ]
    run_concurrently(warehouse.spark, *merge_tasks)
    extraction.record(warehouse)
    if merge_tasks:
        files_table.merge(updates)


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all workbooks and return the stored filings."""
    warehouse = run_stream_job(spark, data_dir, "workbooks", ingest_files)
    return get_current_filings(warehouse).select(
        *FILING_KEY, "doc_id", "lines", "devengado"
    )


def stream_notified_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all upload notifications and return the stored filings."""
    job = partial(ingest_notified, look_up=partial(look_up_workbooks, data_dir))
    warehouse = run_stream_job(spark, data_dir, "notifications", job)
    return get_current_filings(warehouse).select(
        *FILING_KEY, "doc_id", "event_id", "lines", "devengado"
    )
