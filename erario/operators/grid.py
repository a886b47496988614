"""Positional operators on sheets stored as rows of ``doc_id``, ``row_idx`` and ``cells``.

Every window here is partitioned by ``doc_id``, so consecutive windows share one shuffle. Skew on that
key is bounded: a worksheet has at most 1,048,576 rows regardless of table size, and the sheets of
an entity that files repeatedly are distributed across the cluster.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from erario.execution import broadcast_if_small, get_scan_size_bytes, count_scan_rows

_FILING_KEY = ["dataset", "entity", "fiscal_year"]
SHEET_COLUMNS = ("doc_id", *_FILING_KEY)

STORED_BYTES_PER_TASK = 8 * 1024 * 1024
STORED_ROWS_PER_TASK = 250_000


def gather_sheets(rows: DataFrame) -> DataFrame:
    """Repartition by sheet, deriving the partition count from the source table's size. Small tables are unchanged.

    By default, Spark sizes partitions by compressed bytes and caps their number at the session's shuffle partitions.
    Sheet rows repeat their ids and labels, so they expand to many times that size when a window sorts them. The files
    are also compressed: their size accounts for long rows, but a row count is needed to detect many similar rows.
    """
    partitions_by_size = get_scan_size_bytes(rows, "cells") / STORED_BYTES_PER_TASK
    partitions_by_rows = count_scan_rows(rows, "cells") / STORED_ROWS_PER_TASK
    num_partitions = math.ceil(max(partitions_by_size, partitions_by_rows))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(max(num_partitions, parallelism), "doc_id")
        if num_partitions > 1
        else rows
    )


def sheet_window(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by sheet and any additional columns."""
    return Window.partitionBy("doc_id", *partition_cols)


def running_sheet_window(*partition_cols: str) -> WindowSpec:
    """Return a :func:`sheet_window` whose frame runs from the first row to the current row."""
    return (
        sheet_window(*partition_cols)
        .orderBy("row_idx")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def cell(col_idx: Column | int) -> Column:
    """Return the cell at a zero-based index, or null if the index is past the end of the row."""
    return F.get("cells", col_idx)


def cell_range(start: Column | int, count: int) -> Column:
    """Return up to ``count`` adjacent cells starting at a zero-based index."""
    return F.slice("cells", start + 1, count)


def any_cell_matches(pattern: str, columns: int) -> Column:
    """Return whether any of the row's first ``columns`` cells contains a match for the pattern."""
    return F.exists(cell_range(0, columns), lambda text: text.rlike(pattern))


def in_row_range(start: Column | int, end: Column | int) -> Column:
    """Return whether ``row_idx`` is in ``[start, end)``, or null if the result depends on a null bound."""
    return (F.col("row_idx") >= start) & (F.col("row_idx") < end)


def sheet_width(row_width: Column | None = None) -> Column:
    """Return the length of the sheet's longest row. Pass a precomputed ``row_width`` to avoid shuffling ``cells``."""
    return F.max(F.size("cells") if row_width is None else row_width).over(
        sheet_window()
    )


def sheet_height() -> Column:
    """Return the sheet's maximum row index plus 1."""
    return F.max("row_idx").over(sheet_window()) + 1


def first_row_where(condition: Column) -> Column:
    """Return the index of the sheet's first row that meets the condition, or null if none does."""
    return F.min(F.when(condition, F.col("row_idx"))).over(sheet_window())


def first_row_per_key(*columns: str) -> Column:
    """Return the index of the sheet's first row with the same key, for keep-first deduplication."""
    return F.min("row_idx").over(sheet_window(*columns))


def explode_cells(rows: DataFrame) -> DataFrame:
    """Return one row per non-null cell, replacing ``cells`` with ``col_idx`` and ``cell``."""
    exploded = rows.select("*", F.posexplode("cells").alias("col_idx", "cell"))
    return exploded.drop("cells").filter(F.col("cell").isNotNull())


def newest_sheets(rows: DataFrame) -> DataFrame:
    """Keep the rows of the latest sheet received per dataset, entity and year, breaking ties by highest ``doc_id``."""
    latest_sheets = rows.groupBy(*_FILING_KEY).agg(
        F.max(F.struct("received_at", "doc_id"))["doc_id"].alias("doc_id")
    )
    return rows.join(latest_sheets.select("doc_id"), "doc_id", "left_semi")


def filter_refiled_sheets(rows: DataFrame) -> DataFrame:
    """Keep the rows of sheets that share their dataset, entity and year with another sheet."""
    sheets = rows.select(*SHEET_COLUMNS).distinct()
    refiled_keys = broadcast_if_small(
        sheets.groupBy(*_FILING_KEY).count().filter(F.col("count") > 1)
    )
    return rows.join(
        sheets.join(refiled_keys, _FILING_KEY, "left_semi").select("doc_id"),
        "doc_id",
        "left_semi",
    )
