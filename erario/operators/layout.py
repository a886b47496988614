"""Infer a sheet's layout from its content.

The detected layout is stored in columns on each row, so sheets with different layouts share one query plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions import amounts, codes, dates
from erario.functions.text import trim
from erario.operators import grid

TITLE_ROWS = 8
TITLE_COLUMNS = 12


def detect_label_column(rows: DataFrame, search_columns: int = 16) -> DataFrame:
    """Add ``label_col``, the column with the most outline keys in the sheet. Ties resolve to the leftmost column."""
    outline_key_flags = F.transform(
        grid.cell_range(0, search_columns), codes.has_outline_key
    )
    sheet_window = grid.sheet_window()
    scores = [
        F.count_if(F.get("keyed", position)).over(sheet_window)
        for position in range(search_columns)
    ]
    return (
        grid.gather_sheets(rows)
        .withColumn("keyed", outline_key_flags)
        .withColumn("scores", F.array(*scores))
        .withColumn(
            "label_col",
            (F.array_position("scores", F.array_max("scores")) - 1).cast("int"),
        )
        .drop("keyed", "scores")
    )


def detect_amount_columns(
    rows: DataFrame, wanted: int, span: int = 10, min_share: float = 0.2
) -> DataFrame:
    """Add each section's ``amount_cols`` and detection ``outcome``, and each row's parsed ``amounts``.

    Candidates are the ``span`` columns after ``label_col`` in which at least ``min_share`` of the section's rows
    contain an amount. If there are at least ``wanted`` candidates, the leftmost are used (``detected``). If there
    are fewer, the columns directly after the label are used, provided they include every candidate (``assumed``).
    Otherwise the section is ``rejected``, because its amounts would be mapped to the wrong columns.
    """
    first_col = F.col("label_col") + 1
    section_window = grid.sheet_window("seccion")
    amount_counts = [
        F.count(F.get("parsed", offset)).over(section_window) for offset in range(span)
    ]
    candidates = F.array_compact(
        F.transform(
            "filled",
            lambda count, offset: F.when(
                count / F.col("section_rows") >= min_share, offset
            ),
        )
    )
    outcome = (
        F.when(F.size("candidates") >= wanted, "detected")
        .when(F.array_max("candidates") >= wanted, "rejected")
        .otherwise("assumed")
    )
    offsets = F.when(outcome == "detected", F.slice("candidates", 1, wanted)).when(
        outcome == "assumed", F.sequence(F.lit(0), F.lit(wanted - 1))
    )
    in_section = F.col("seccion").isNotNull()
    return (
        rows.withColumn(
            "parsed",
            amounts.parse_amount_array(
                F.when(in_section, grid.cell_range(first_col, span))
            ),
        )
        .withColumns(
            {
                "filled": F.array(*amount_counts),
                "section_rows": F.count("*").over(section_window),
            }
        )
        .withColumn("candidates", candidates)
        .withColumns(
            {
                "outcome": F.when(in_section, outcome),
                "amount_cols": F.transform(offsets, lambda offset: first_col + offset),
                "amounts": F.transform(offsets, lambda offset: F.get("parsed", offset)),
            }
        )
        .drop("parsed", "filled", "section_rows", "candidates")
    )


def read_title_dates(rows: DataFrame) -> DataFrame:
    """Add ``date_row`` and ``header_date`` to the title rows that contain a closing date.

    The date phrase may span adjacent cells, but does not match if an empty cell interrupts it.
    """
    title = F.array_join(
        F.transform(grid.cell_range(0, TITLE_COLUMNS), trim), " ", "nan"
    )
    phrase = F.col("phrase")
    return (
        rows.withColumn(
            "phrase",
            dates.extract_closing_phrase(
                F.when(grid.in_row_range(0, TITLE_ROWS), title)
            ),
        )
        .withColumns(
            {
                "date_row": F.when(phrase.isNotNull(), F.col("row_idx")),
                "header_date": dates.parse_closing_date(phrase),
            }
        )
        .drop("phrase")
    )
