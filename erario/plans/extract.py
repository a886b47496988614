"""Extract statement lines from selected workbooks and report the outcome for each file."""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.definition import TableDefinition
from erario.execution import (
    broadcast_if_small,
    materialize_and_count,
    materialize_and_measure,
    run_concurrently,
    repartition_small_scan,
    store_briefly,
)
from erario.operators import grid
from erario.operators.membership import probably_among
from erario.sinks.table import Table
from erario.sinks.warehouse import Warehouse
from erario.sources import catalog, parts, workbooks
from erario.sources.tables import get_column_types, read_workbooks
from erario.statements import STATEMENTS, Statement, select_by_dataset

_LOG = logging.getLogger(__name__)

_FILE_COLUMNS = {
    "doc_id": "string",
    "dataset": "string",
    "entity": "string",
    "fiscal_year": "int",
}
_LINE_INPUT_COLUMNS = (
    "row_idx",
    "seccion",
    "label",
    "code",
    "amounts",
    "period_end",
    "dropped",
)

FILE_REPORTS = TableDefinition(
    _FILE_COLUMNS | {"rows_in": "bigint", "rows_out": "bigint", "reason": "string"},
    key=("doc_id",),
    sort_by=("doc_id",),
)
QUARANTINE = TableDefinition(
    _FILE_COLUMNS | {"reason": "string", "picked": "boolean"}, key=("doc_id",)
)
UNREADABLE_FILES = TableDefinition(
    _FILE_COLUMNS | {"reason": "string"}, key=("doc_id",)
)
SHEET_ROWS = TableDefinition(
    get_column_types("sheet_rows"),
    key=("doc_id", "row_idx"),
    partition_by=("dataset",),
    sort_by=("doc_id", "row_idx"),
)


class ExtractionCounts(NamedTuple):
    files: int
    files_rejected: int
    rows_in: int
    rows_out: int


def file_count_aggregates(report: Column) -> dict[str, Column]:
    """Build the :class:`ExtractionCounts` aggregates over a struct of ``rows_in``, ``rows_out`` and ``reason``."""
    aggregates = [
        F.count(report),
        F.count(report["reason"]),
        F.sum(report["rows_in"]),
        F.sum(report["rows_out"]),
    ]
    return {
        name: F.zeroifnull(value)
        for name, value in zip(ExtractionCounts._fields, aggregates)
    }


@dataclass(frozen=True)
class Extraction:
    """Workbook rows, decoded and classified once for reuse, with ``totals`` per statement."""

    _rows: dict[Statement, DataFrame]
    totals: dict[Statement, ExtractionCounts]

    def lines(
        self, statement: Statement, *extra_columns: str, only: DataFrame | None = None
    ) -> DataFrame:
        """Return a statement's table rows, optionally limited to files whose ``doc_id`` is in ``only``."""
        rows = self._rows[statement]
        if only is not None:
            # Filter before unpivoting and adding keys, which would nearly double the data shuffled by the join.
            rows = rows.join(only.select("doc_id"), "doc_id", "left_semi")
        return statement.to_lines(rows, *extra_columns)

    def files(self, *extra_columns: str) -> DataFrame:
        """Return one row per file with input and output row counts, and the ``reason`` if it produced no lines."""
        return reduce(
            DataFrame.unionByName,
            (
                _select_file_reports(rows, *extra_columns)
                for rows in self._rows.values()
            ),
        )

    def rejects(self) -> DataFrame:
        return self.files().filter(F.col("reason").isNotNull())

    def record(self, warehouse: Warehouse) -> None:
        """Upsert the report for every file, including rejected files."""
        merge_tasks = (
            partial(open_file_reports(warehouse, s).merge, _select_file_reports(rows))
            for s, rows in self._rows.items()
        )
        run_concurrently(warehouse.spark, *merge_tasks)


def open_file_reports(warehouse: Warehouse, statement: Statement) -> Table:
    """Open the table that holds the latest extraction report for each of a statement's files."""
    return warehouse.table(f"{statement.name}_files", FILE_REPORTS)


def read_sheets(
    files: DataFrame,
    selected_files: DataFrame | None = None,
    allow_false_positives: bool = False,
) -> DataFrame:
    """Read the sheet rows of catalogued files, optionally limited to the ``doc_id`` values in ``selected_files``.

    For a workbook table, the decoding tasks read only the row groups that contain a selected file
    (:mod:`erario.sources.parts`).

    When a Spark scan is needed instead, it filters the unselected rows out of the part files it opens. If there are
    too many IDs to broadcast, a Bloom filter is used and its false positives are dropped after decoding. That step
    shuffles every row, so ``allow_false_positives`` skips it and has each task decode its files in statement order.
    Raw file contents are shuffled only when the scan has too few splits to use all cores.
    """

    def decode(df: DataFrame) -> DataFrame:
        return workbooks.decode(df, "modified_at")

    doc_ids = None if selected_files is None else selected_files.select("doc_id")
    if not workbooks.has_content(files):
        return decode(
            files if doc_ids is None else files.join(doc_ids, "doc_id", "left_semi")
        )
    if doc_ids is None:
        return decode(repartition_small_scan(files, "doc_id"))
    if (partitioned_files := parts.partition_by_location(files, doc_ids)) is not None:
        return decode(partitioned_files)
    locations = parts.locate_documents(files, doc_ids)
    scan = files.filter(locations.condition)
    if locations.ids is None:
        candidates = repartition_small_scan(
            probably_among(scan, doc_ids, "doc_id"), "doc_id", like=scan
        )
        if allow_false_positives:
            return decode(candidates.sortWithinPartitions("dataset"))
        return decode(candidates).join(doc_ids, "doc_id", "left_semi")
    broadcast_ids = F.broadcast(files.sparkSession.createDataFrame(locations.ids))
    return decode(
        repartition_small_scan(
            scan.join(broadcast_ids, "doc_id", "left_semi"), "doc_id", like=scan
        )
    )


def materialize_sheets(
    sheets: DataFrame, in_order: bool = False
) -> AbstractContextManager[DataFrame]:
    """Materialize sheet rows by statement, so workbooks are decoded once and each statement reads only its own rows.

    A partitioned write sorts all rows in each task. If the rows are already sorted by statement (``in_order``),
    they are written unpartitioned and readers rely on page skipping.
    """
    return (
        store_briefly(sheets, "sheets")
        if in_order
        else store_briefly(sheets, "sheets", "dataset")
    )


def classify_sheets(
    sheets: DataFrame, statements: Sequence[Statement] = STATEMENTS
) -> Extraction:
    """Classify the rows from :func:`read_sheets`, materializing only what the loads need to shared storage."""
    rows, totals = zip(
        *run_concurrently(
            sheets.sparkSession,
            *(partial(_classify_statement, sheets, s) for s in statements),
        )
    )
    return Extraction(dict(zip(statements, rows)), dict(zip(statements, totals)))


def extract(files: DataFrame, selected_files: DataFrame | None = None) -> Extraction:
    """Read and classify the files of all three statements in one pass over the store."""
    # File contents without part locations are always selected with the Bloom filter.
    uses_bloom_filter = (
        selected_files is not None
        and workbooks.has_content(files)
        and parts.PART not in files.columns
    )
    with materialize_sheets(
        read_sheets(files, selected_files, uses_bloom_filter),
        in_order=uses_bloom_filter,
    ) as sheets:
        return classify_sheets(
            _filter_selected_sheets(sheets, selected_files)
            if uses_bloom_filter
            else sheets
        )


def _filter_selected_sheets(sheets: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Filter materialized sheets to ``selected_files``, using one row per file to find the false positives."""
    decoded_ids = sheets.filter(F.col("row_idx") == 0).select("doc_id")
    false_positives, count = materialize_and_count(
        decoded_ids.join(selected_files, "doc_id", "left_anti")
    )
    return (
        sheets.join(broadcast_if_small(false_positives), "doc_id", "left_anti")
        if count
        else sheets
    )


def _classify_statement(
    sheets: DataFrame, statement: Statement
) -> tuple[DataFrame, ExtractionCounts]:
    """Return the rows that produce lines plus each file's first row, which holds its ``report``, and the counts."""
    is_line = F.col("dropped").isNull()
    is_first_row = F.col("row_idx") == 0
    report = F.struct(
        F.col("height").cast("bigint").alias("rows_in"),
        "rows_out",
        F.coalesce(
            "read_error", "rejected", F.when(F.col("rows_out") == 0, "no_lines")
        ).alias("reason"),
    )
    rows, counts = materialize_and_measure(
        statement.classify(sheets)
        .withColumn(
            "rows_out",
            F.count_if(is_line).over(grid.sheet_window()) * statement.lines_per_row,
        )
        .filter(is_line | is_first_row)
        .select(
            *_FILE_COLUMNS,
            "modified_at",
            *_LINE_INPUT_COLUMNS,
            F.when(is_first_row, report).alias("report"),
        ),
        **file_count_aggregates(F.col("report")),
    )
    _LOG.info("Read the %s workbooks: %s", statement.name, counts)
    return rows, ExtractionCounts(**counts)


def _select_file_reports(rows: DataFrame, *extra_columns: str) -> DataFrame:
    return rows.filter(F.col("report").isNotNull()).select(
        *_FILE_COLUMNS, "report.*", *extra_columns
    )


def quarantine(store: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate all statement files, including duplicate filings, and record the rejected ones in ``quarantine``."""
    files = catalog.catalog(store)
    selected_files = catalog.deduplicate_filings(files).select(
        "doc_id", F.lit(True).alias("picked")
    )
    rejects = (
        extract(files)
        .rejects()
        .join(selected_files, "doc_id", "left")
        .fillna({"picked": False})
    )
    table = warehouse.table("quarantine", QUARANTINE)
    table.reload(rejects.select(*QUARANTINE.columns))
    return table.read()


def archive_sheets(store: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Decode new and changed statement files into ``sheet_rows``, the input to the sheet checks.

    An unreadable file has its existing rows deleted and stays in ``unreadable_files`` until it can be read.
    """
    sheet_table = warehouse.table("sheet_rows", SHEET_ROWS)
    unreadable_table = warehouse.table("unreadable_files", UNREADABLE_FILES)
    files = catalog.catalog(store)
    archived = (
        sheet_table.read()
        .filter(F.col("row_idx") == 0)
        .select("doc_id", F.col("received_at").alias("modified_at"))
    )
    pending = files.select(*archived.columns).join(
        archived, archived.columns, "left_anti"
    )
    with materialize_sheets(
        read_sheets(files, pending).withColumnRenamed("modified_at", "received_at")
    ) as sheets:
        readable = sheets.filter(F.col("read_error").isNull())
        unreadable = workbooks.unreadable(sheets)
        # Merge the new rows last: the files stay pending until then, so an interrupted run is safe to retry.
        unreadable_table.merge(unreadable)
        unreadable_table.delete(readable.filter(F.col("row_idx") == 0).select("doc_id"))
        sheet_table.delete(unreadable.select("doc_id"))
        sheet_table.merge(readable.select(*SHEET_ROWS.columns), ["doc_id"])
    return sheet_table.read()


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-null cells from each workbook's statement sheet."""
    cells = grid.explode_cells(
        workbooks.decode(catalog.catalog(read_workbooks(spark, data_dir)))
    )
    return cells.select(*_FILE_COLUMNS, "row_idx", "col_idx", "cell", "height", "width")


def workbook_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement workbooks that produce no lines, with the rejection reason."""
    return quarantine(read_workbooks(spark, data_dir), Warehouse.scratch(spark))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input and output row counts for each selected workbook, with its statement's total output rows."""
    extraction = extract(
        catalog.catalog(read_workbooks(spark, data_dir)),
        catalog.file_resolve(spark, data_dir),
    )
    dataset_rows_out = select_by_dataset(
        lambda statement: extraction.totals[statement].rows_out
    )
    return (
        extraction.files()
        .drop("reason")
        .withColumn("dataset_rows_out", dataset_rows_out.cast("bigint"))
    )
