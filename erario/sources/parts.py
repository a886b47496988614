"""Read the content of selected workbooks from a large Parquet table.

A first pass finds the part file and row index of each requested workbook without reading its content. These locations
are distributed across tasks, which open only the matching row groups (:func:`partition_by_location`). The table need
not be sorted, any number of workbooks can be requested, and content is never shuffled.

Storage that only Hadoop can access must use Spark's scan, which is pruned instead (:func:`locate_documents`) to the
part files containing a requested workbook and to a few id ranges that skip the largest gaps between requested rows.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.execution import materialize_and_measure
from erario.session import MAX_PARTITIONS, WORKBOOK_BYTES_PER_TASK
from erario.sources import row_groups
from erario.sources.row_groups import PART, PART_ROW, LOCATION_COLUMNS

cloudpickle.register_pickle_by_value(row_groups)

# Maximum number of workbooks, or part files as a fallback, to list in a scan filter. Above this, a full scan is used.
MAX_LISTED = 2**15
MAX_RANGES = 64


@dataclass(frozen=True)
class ScanFilter:
    """A pushdown ``condition`` that matches all requested rows, plus their ``ids`` if there are few enough."""

    condition: Column
    ids: pa.Table | None = None


def with_row_locations(scan_df: DataFrame) -> DataFrame:
    """Add each row's file path and row index to a Parquet scan. Drop these columns if you modify ``content``."""
    return scan_df.withColumns(
        {PART: F.col("_metadata.file_path"), PART_ROW: F.col("_metadata.row_index")}
    )


def partition_by_location(
    store_df: DataFrame, requested_df: DataFrame
) -> DataFrame | None:
    """Return the rows with a requested ``doc_id``, without ``content``, range-partitioned and sorted by location.

    Return None if the store has no location columns or tasks cannot access its storage directly.
    """
    if PART not in store_df.columns:
        return None
    matched_df, metrics = materialize_and_measure(
        store_df.drop("content").join(
            requested_df.select("doc_id"), "doc_id", "left_semi"
        ),
        files=F.count("*"),
        size=F.zeroifnull(F.sum("size_bytes")),
        remote=F.bool_or(~F.col(PART).startswith("file:")),
    )
    if (
        metrics["remote"]
        and matched_df.select(PART)
        .limit(1)
        .mapInArrow(row_groups.unreachable, f"{PART} string")
        .first()
    ):
        return None
    min_partitions = min(
        metrics["files"], store_df.sparkSession.sparkContext.defaultParallelism
    )
    num_partitions = min(
        max(1, min_partitions, metrics["size"] // WORKBOOK_BYTES_PER_TASK),
        MAX_PARTITIONS,
    )
    return matched_df.repartitionByRange(
        num_partitions, *LOCATION_COLUMNS
    ).sortWithinPartitions(*LOCATION_COLUMNS)


def load_content(locations_df: DataFrame) -> DataFrame:
    """Replace the location columns in the output of :func:`partition_by_location` with ``content``."""
    schema = (
        locations_df.drop(*LOCATION_COLUMNS)
        .withColumn("content", F.lit(None).cast("binary"))
        .schema
    )
    return locations_df.mapInArrow(row_groups.fetch, schema)


def locate_documents(store_df: DataFrame, requested_df: DataFrame) -> ScanFilter:
    """Build a scan filter for the requested ``doc_id`` values. A store without location columns cannot be pruned."""
    if PART not in store_df.columns:
        return ScanFilter(F.lit(True))
    # Identify part files by hash, since a collision only costs an extra read.
    locations_df = store_df.select("doc_id", F.xxhash64(PART).alias(PART), PART_ROW)
    matched_df = locations_df.join(requested_df.select("doc_id"), "doc_id", "left_semi")
    locations = matched_df.limit(MAX_LISTED + 1).toArrow()
    if len(locations) <= MAX_LISTED:
        return ScanFilter(
            _build_part_filter(locations) & _build_range_filter(locations),
            locations.select(["doc_id"]),
        )
    parts = matched_df.select(PART).distinct().limit(MAX_LISTED + 1).toArrow()
    return ScanFilter(
        _build_part_filter(parts) if len(parts) <= MAX_LISTED else F.lit(True)
    )


def compute_id_ranges(
    locations: pa.Table, limit: int = MAX_RANGES
) -> list[tuple[str, str]]:
    """Return at most ``limit`` inclusive ranges covering every given ``doc_id``, split at the largest row gaps."""
    locations = locations.sort_by("doc_id")
    ids = locations["doc_id"].to_pylist()
    parts = locations[PART].to_numpy()
    rows = locations[PART_ROW].to_numpy()
    # A gap across part files spans the rows before the match in the second file, and probably the tail of the first.
    gaps = np.where(parts[1:] == parts[:-1], np.abs(np.diff(rows)) - 1, rows[1:] + 1)
    largest_gap_indices = np.argsort(-gaps, kind="stable")[: limit - 1]
    boundaries = [
        0,
        *np.sort(largest_gap_indices[gaps[largest_gap_indices] > 0]) + 1,
        len(ids),
    ]
    return [
        (ids[start], ids[end - 1]) for start, end in pairwise(boundaries) if start < end
    ]


def _build_part_filter(locations: pa.Table) -> Column:
    part_hashes = ", ".join(map(str, locations[PART].unique().to_pylist()))
    return F.expr(f"xxhash64({PART}) IN ({part_hashes})" if part_hashes else "false")


def _build_range_filter(locations: pa.Table) -> Column:
    def to_literal(text: str) -> str:
        return f"CAST(X'{text.encode().hex()}' AS STRING)"

    ranges = (
        f"(doc_id >= {to_literal(first)} AND doc_id <= {to_literal(last)})"
        for first, last in compute_id_ranges(locations)
    )
    return F.expr(" OR ".join(ranges) or "false")
