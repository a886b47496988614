"""Extract worksheet cells from .xlsx files, the only step that cannot be expressed in Spark.

This module runs on executors and imports nothing else from the package.
"""

import io
import posixpath
import string
import zipfile
from collections.abc import Iterator
from itertools import batched
from xml.etree.ElementTree import Element, fromstring, iterparse

import pyarrow as pa

# Cell values that are treated as null.
NULL_TEXTS = frozenset({"", "N/A", "n/a", "NA", "NULL", "null", "NaN", "nan", "None"})

# The size limits of a worksheet.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

_LETTER_VALUES = {
    letter: position % 26 + 1 for position, letter in enumerate(string.ascii_letters)
}

MAX_TREE_BYTES = 4 * 1024 * 1024
ROWS_PER_BATCH = 5_000
ROW_FIELDS = pa.schema(
    {
        "row_idx": pa.int32(),
        "cells": pa.list_(pa.string()),
        "height": pa.int32(),
        "width": pa.int32(),
        "read_error": pa.string(),
    }
)

Grid = list[list[str | None]]


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``content`` and ``sheet_name`` with the sheet's rows, repeating all other columns on each row."""
    for batch in batches:
        passthrough = batch.drop_columns(["content", "sheet_name"])
        for rows in batched(_iter_sheet_rows(batch), ROWS_PER_BATCH):
            file_indices, *columns = zip(*rows)
            decoded_arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, ROW_FIELDS)
            ]
            names = passthrough.schema.names + ROW_FIELDS.names
            yield pa.record_batch(
                passthrough.take(list(file_indices)).columns + decoded_arrays,
                names=names,
            )


def _iter_sheet_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield one tuple per sheet row: the file's index in the batch, followed by the ``ROW_FIELDS`` values."""
    for file_idx, (content, name) in enumerate(
        zip(batch["content"], batch["sheet_name"])
    ):
        grid, error = read_sheet(content.as_py(), name.as_py())
        height = len(grid)
        width = max(map(len, grid), default=0)
        for row_idx, cells in enumerate(grid or [[]]):
            yield file_idx, row_idx, cells, height, width, error


def read_sheet(content: bytes | None, name: str) -> tuple[Grid, str | None]:
    """Return the rows of the sheet with this exact name, or an empty grid and the failure reason.

    Trailing empty cells and trailing empty rows are trimmed.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            workbook_path = _read_relationships(archive, "")["officeDocument"]
            parts = _read_relationships(archive, workbook_path)
            string_elements = (
                fromstring(archive.read(parts["sharedStrings"]))
                if "sharedStrings" in parts
                else ()
            )
            shared_strings = dict(enumerate(map(_parse_rich_text, string_elements)))
            sheets = fromstring(archive.read(workbook_path)).iterfind(
                "{*}sheets/{*}sheet"
            )
            sheet = next((sheet for sheet in sheets if sheet.get("name") == name), None)
            if sheet is None:
                return [], "no_sheet"
            (relationship_id,) = (
                value for attribute, value in sheet.items() if attribute.endswith("}id")
            )
            grid = _parse_grid(
                _iter_row_elements(archive, parts[relationship_id]), shared_strings
            )
    except MemoryError:
        raise
    except Exception:
        # Corrupt files raise many unrelated exception types from the zip, compression and XML modules.
        return [], "unreadable"
    return grid, None if grid else "empty_sheet"


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for relationship in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        paths[relationship.attrib["Id"]] = paths[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return paths


def _iter_row_elements(archive: zipfile.ZipFile, part: str) -> Iterator[Element]:
    """Yield row elements, parsing small sheets in memory for speed and large ones incrementally to save memory."""
    if archive.getinfo(part).file_size <= MAX_TREE_BYTES:
        yield from fromstring(archive.read(part)).iterfind("{*}sheetData/{*}row")
        return
    for _, element in iterparse(archive.open(part)):
        if element.tag.rpartition("}")[2] == "row":
            yield element
            element.clear()


def _parse_grid(rows: Iterator[Element], shared_strings: dict[int, str]) -> Grid:
    cells_by_row, row_number = {}, 0
    for row in rows:
        row_number = int(row.get("r", row_number + 1))
        if not 0 < row_number <= MAX_ROWS:
            raise ValueError("row outside the worksheet")
        if cells := _parse_cells(row, shared_strings):
            cells_by_row[row_number] = cells
    return [
        cells_by_row.get(row_number, [])
        for row_number in range(1, max(cells_by_row, default=0) + 1)
    ]


def _parse_cells(row: Element, shared_strings: dict[int, str]) -> list[str | None]:
    namespace = row.tag.removesuffix("row")
    value_tag = f"{namespace}v"
    inline_tag = f"{namespace}is"
    values_by_column, col_idx = {}, -1
    for cell in row.findall(f"{namespace}c"):
        address, cell_type = cell.get("r"), cell.get("t")
        col_idx = _parse_column_index(address) if address else col_idx + 1
        text = (
            _parse_rich_text(cell.find(inline_tag))
            if cell_type == "inlineStr"
            else cell.findtext(value_tag, "")
        )
        if cell_type == "s" and text:
            text = shared_strings[int(text)]
        if cell_type != "e" and text not in NULL_TEXTS:
            values_by_column[col_idx] = text
    width = max(values_by_column, default=-1) + 1
    if width > MAX_COLUMNS:
        raise ValueError("column outside the worksheet")
    return list(map(values_by_column.get, range(width)))


def _parse_rich_text(item: Element | None) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic guides."""
    text = ""
    for child in () if item is None else item[:]:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += _parse_rich_text(child)
    return text


def _parse_column_index(address: str) -> int:
    """Return the zero-based column index of a cell address: 0 for ``A7``, 26 for ``AA7``."""
    col_number = 0
    for letter in address.rstrip("0123456789"):
        col_number = col_number * 26 + _LETTER_VALUES[letter]
    return col_number - 1
