"""Builders for test sheets, workbooks and upload messages. All entities and amounts are synthetic."""

import io
import json
import os
import zipfile
from urllib.parse import quote_plus
from xml.sax.saxutils import escape

from erario.statements import BALANCE, EXPENDITURE, REVENUE
from tests.support.tables import timestamp_at_minute

_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

EARMARKED_TITLE_ROW = [None, "II. Gasto Etiquetado"]


def make_sheet_rows(doc_id, statement, grid, entity="town", year=2024, received=0):
    """Convert a cell grid to rows of the ``sheet_rows`` table."""
    return [
        (doc_id, statement.name, entity, year, timestamp_at_minute(received), i, cells)
        for i, cells in enumerate(grid)
    ]


def make_title_rows(count):
    return [[] for _ in range(count)]


def make_line(label, *amounts):
    return [
        None,
        label,
        *(None if amount is None else str(amount) for amount in amounts),
    ]


def make_simple_grid(statement, *accrued_amounts):
    """Build a valid sheet grid with one line item (A1, A2, ...) per amount."""
    numbered = list(enumerate(accrued_amounts, 1))
    if statement is BALANCE:
        return [make_line(f"A{n}. Entradas", *[amount] * 3) for n, amount in numbered]
    items = [make_line(f"a{n}) Partida", *[amount] * 6) for n, amount in numbered]
    return {
        EXPENDITURE: make_title_rows(8) + items + [EARMARKED_TITLE_ROW],
        REVENUE: make_title_rows(7) + items,
    }[statement]


def make_workbook(sheets, shared_strings=""):
    """Build .xlsx bytes from a mapping of sheet names to the inner XML of their ``sheetData``."""

    def make_relationships_xml(*targets):
        elements = (
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{k}" Target="{t}"/>'
            for n, (k, t) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    worksheets = [("worksheet", f"worksheets/part{n}.xml") for n in range(len(sheets))]
    parts = {
        "_rels/.rels": make_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": make_relationships_xml(
            *worksheets, ("sharedStrings", "/xl/strings.xml")
        ),
        "xl/strings.xml": f'<sst xmlns="{_MAIN_NAMESPACE}">{shared_strings}</sst>',
    }
    for (_, path), rows_xml in zip(worksheets, sheets.values()):
        parts[f"xl/{path}"] = (
            f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_grid_workbook(statement, grid):
    def make_cell_xml(text):
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    return make_workbook(
        {
            statement.sheet_name: "".join(
                f"<row>{''.join(map(make_cell_xml, row))}</row>" for row in grid
            )
        }
    )


def make_workbook_path(statement, entity, year, subfolder=""):
    return f"{entity}/{statement.folder}{subfolder}{statement.file_stem}{year}.xlsx"


def make_workbook_row(statement, entity, year, content, subfolder="", modified=0):
    """Build a ``workbooks`` row. ``content`` is raw bytes or a list of amounts used to generate a valid sheet."""
    if isinstance(content, list):
        content = make_grid_workbook(statement, make_simple_grid(statement, *content))
    return (
        make_workbook_path(statement, entity, year, subfolder),
        timestamp_at_minute(modified),
        len(content or b""),
        content,
    )


def make_upload_message(*doc_ids):
    records = [
        {
            "eventSource": "aws:s3",
            "s3": {"bucket": {"name": entity}, "object": {"key": quote_plus(key)}},
        }
        for entity, key in (doc_id.split("/", 1) for doc_id in doc_ids)
    ]
    return json.dumps({"Records": records})


def write_file_tree(root, files):
    """Write rows of the ``workbooks`` table as files under ``root`` and return its path."""
    for doc_id, modified_at, _, content in files:
        path = root / doc_id
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (modified_at.timestamp(),) * 2)
    return str(root)
