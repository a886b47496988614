"""Split sheets into section I (unrestricted funds) and section II (earmarked funds).

Rows are tagged with ``seccion`` (null outside both sections), so both sections of all sheets are
extracted in a single scan.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.text import trim
from erario.operators import grid


@dataclass(frozen=True)
class SectionMarker:
    """A section title, identified by a pattern matching any of a row's first ``columns`` cells."""

    name: str
    pattern: str
    columns: int

    def found(self) -> Column:
        return grid.any_cell_matches(self.pattern, self.columns)


def split_at_label(rows: DataFrame, pattern: str, first_row: int) -> DataFrame:
    """Add ``marker_row``, ``end_row`` and ``seccion``, splitting each sheet at the first matching ``label``.

    Section II ends at the first blank string after the marker; a null cell does not end it.
    A sheet without the marker has no sections.
    """
    label = F.col("label")
    marker_row = F.col("marker_row")
    next_blank_row = grid.first_row_where(
        (F.col("row_idx") > marker_row) & (trim(label) == "")
    )
    return (
        rows.withColumn("marker_row", grid.first_row_where(label.rlike(pattern)))
        .withColumn(
            "end_row",
            F.when(
                marker_row.isNotNull(), F.coalesce(next_blank_row, grid.sheet_height())
            ),
        )
        .withColumn("seccion", _assign_section(first_row, marker_row, F.col("end_row")))
    )


def split_between_markers(
    rows: DataFrame,
    start_markers: list[SectionMarker],
    end_marker: SectionMarker,
    first_row: int,
) -> DataFrame:
    """Add ``marker``, ``start_row``, ``end_row`` and ``seccion`` for sheets where markers delimit section II.

    ``start_markers`` is in priority order: a later one is used only if the sheet has none of the earlier ones.
    Without an end marker, section II extends to the end of the sheet; without a start marker, section I does.
    """
    start_match = F.coalesce(
        *(
            F.when(start_marker.found(), F.struct(F.lit(rank).alias("rank"), "row_idx"))
            for rank, start_marker in enumerate(start_markers)
        )
    )
    marker_name = F.get(
        F.lit([start_marker.name for start_marker in start_markers]), "opening.rank"
    )
    start, end = F.col("start_row"), F.col("end_row")
    unbounded = F.lit(2**31)
    return (
        rows.withColumns({"closes": end_marker.found(), "opening": start_match})
        .transform(grid.gather_sheets)
        .withColumn("opening", F.min("opening").over(grid.sheet_window()))
        .withColumns(
            {
                "marker": F.coalesce(marker_name, F.lit("none")),
                "start_row": F.col("opening.row_idx"),
            }
        )
        .withColumn(
            "end_row",
            grid.first_row_where((F.col("row_idx") > start) & F.col("closes")),
        )
        .withColumn(
            "seccion",
            _assign_section(
                first_row, F.coalesce(start, unbounded), F.coalesce(end, unbounded)
            ),
        )
        .drop("opening", "closes")
    )


def count_section_rows(rows: DataFrame, *sheet_cols: str) -> DataFrame:
    """Return one row per sheet with the given sheet-level columns and the row count of each section."""
    return rows.groupBy("doc_id", *sheet_cols).agg(
        F.count_if(F.col("seccion") == "I").alias("rows_i"),
        F.count_if(F.col("seccion") == "II").alias("rows_ii"),
    )


def _assign_section(first_row: int, split_row: Column, end_row: Column) -> Column:
    return F.when(grid.in_row_range(first_row, split_row), "I").when(
        grid.in_row_range(split_row + 1, end_row), "II"
    )
