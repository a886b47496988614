from datetime import date

import pytest
from pyspark.sql import functions as F

from erario.sources.tables import read_table
from erario.statements import BALANCE, EXPENDITURE, REVENUE, STATEMENTS
from erario.statements.revenue import revenue_sections
from tests.support.compare import values
from tests.support.sheets import (
    EARMARKED_TITLE_ROW,
    make_line,
    make_sheet_rows,
    make_title_rows,
)
from tests.support.tables import append_rows, make_df

REVENUE_WITH_SECTIONS = [
    *make_title_rows(3),
    make_line("Del 1 de enero al 30 de junio de 2023"),
    *make_title_rows(3),
    make_line("Ingresos de Libre Disposición"),
    make_line("A. Impuestos", 10, 1, 11, 9, 8, "(2)"),
    make_line("(H=h1+h2)", 5, 0, 5, 5, 5, 0),
    make_line(" h1) Fondo General ", 5, 0, 5, 5, 5, 0),
    make_line("nan", 3, 3, 3, 3, 3, 3),
    make_line("Transferencias  Federales ETIQUETADAS:"),
    make_line("a1) Aportaciones", 7, "1-", 6, 6, 6, -1),
    make_line("II. Total (II=A)", 7, "1-", 6, 6, 6, -1),
    make_line("III. Ingresos Derivados de Financiamientos"),
    make_line("A. Otro", 1, 1, 1, 1, 1, 1),
]


def test_balance_keeps_first_row_per_detail_code(spark):
    grid = [
        make_line("G2. Amortización etiquetada", "$ 73,412.08", "6,204-", "s/d"),
        make_line("G. Amortización (G=G1+G2)", 81_377, 3_118, 2_906),
        make_line("D1. Clave que no existe", 14, 15, 16),
        make_line(" C1. Con sangría", 21, 22, 23),
        make_line("E1.Intereses", 0, "3.5e2", "(18.25)"),
        make_line("G2. Amortización, otra vez", 61, 62, 63),
    ]
    rows_df = make_df(
        spark,
        make_sheet_rows("good", BALANCE, grid)
        + make_sheet_rows("wide", BALANCE, [*grid, [None] * 6]),
        "sheet_rows",
    )
    lines = BALANCE.lines(rows_df).toArrow()
    assert values(lines, "concept", "type", "amount") == [
        ("E1", "devengado", 350.0),
        ("E1", "estimated_or_approved", 0.0),
        ("E1", "recaudado_pagado", -18.25),
        ("G2", "devengado", -6204.0),
        ("G2", "estimated_or_approved", 73412.08),
        ("G2", "recaudado_pagado", None),
    ]
    assert set(values(lines, "year_quarter", "full_date")) == {
        ("2024_CP", date(2024, 12, 31))
    }
    assert values(BALANCE.rejects(rows_df), "doc_id", "reason") == [
        ("wide", "bad_width")
    ]


def test_expenditure_sections_end_at_blank_text_but_not_at_null_cell(spark):
    grid = [
        *make_title_rows(7),
        make_line("z9) En el título", *[1] * 6),
        make_line("a1) Personal", *["1,100"] * 6),
        make_line("A1) Personal", *[999] * 6),
        EARMARKED_TITLE_ROW,
        make_line("a1) Personal", *[200] * 6),
        make_line(None),
        make_line("b2) Obra", *[300] * 6),
        make_line(" "),
        make_line("c3) Anexo", *[400] * 6),
    ]
    sheet_rows = (
        make_sheet_rows("good", EXPENDITURE, grid)
        + make_sheet_rows("narrow", EXPENDITURE, [cells[:7] for cells in grid])
        + make_sheet_rows(
            "unmarked",
            EXPENDITURE,
            [cells for cells in grid if cells != EARMARKED_TITLE_ROW],
        )
    )
    rows_df = make_df(spark, sheet_rows, "sheet_rows")
    assert values(EXPENDITURE.lines(rows_df), "seccion", "codigo", "devengado") == [
        ("I", "A1", 1100.0),
        ("II", "A1", 200.0),
        ("II", "B2", 300.0),
    ]
    reasons = values(EXPENDITURE.rejects(rows_df), "doc_id", "reason")
    assert reasons == [("narrow", "bad_width"), ("unmarked", "no_marker")]


def test_revenue_parsing_is_independent_of_column_positions(spark):
    layouts = {
        "left": [cells[1:] for cells in REVENUE_WITH_SECTIONS],
        "right": [[None] * 4 + cells for cells in REVENUE_WITH_SECTIONS],
        "spaced": [
            cells[:2] + ["$"] + cells[2:5] + [None] + cells[5:]
            for cells in REVENUE_WITH_SECTIONS
        ],
    }
    rows = [
        row
        for name, grid in layouts.items()
        for row in make_sheet_rows(name, REVENUE, grid)
    ]
    lines = REVENUE.lines(
        make_df(spark, rows, "sheet_rows"), "doc_id", "row_idx"
    ).toArrow()
    expected = [
        (8, "I", "A. Impuestos", "A.", None, -2.0),
        (10, "I", "h1) Fondo General", None, "h1", 0.0),
        (11, "I", None, None, None, 3.0),
        (13, "II", "a1) Aportaciones", None, "a1", -1.0),
        (14, "II", "II. Total (II=A)", None, None, -1.0),
    ]
    columns = [
        "doc_id",
        "row_idx",
        "seccion",
        "concepto",
        "clave_primaria",
        "clave_secundaria",
        "diferencia",
    ]
    assert values(lines, *columns) == [
        (name, *row) for name in layouts for row in expected
    ]
    assert set(values(lines, "fecha")) == {(date(2023, 6, 30),)}


def test_sparse_revenue_column_does_not_misalign_amounts(spark):
    grid = [
        [None, "Corte", "al", "28", "de", "febrero", "de", "2019"],
        *make_title_rows(6),
        make_line("d4) Licencias", 5_310, 47, 5_357, None, 4_988, -322),
        make_line("d5) Multas", 268, "12-", 256, "", 301, 33),
        make_line("E. Productos", "$9,604.50", 0, 9_604.5, "-", 9_771, 166.5),
    ]
    ambiguous_grid = [cells[:3] + [None] + cells[3:] for cells in grid]
    rows_df = make_df(
        spark,
        make_sheet_rows("sparse", REVENUE, grid)
        + make_sheet_rows("ambiguous", REVENUE, ambiguous_grid),
        "sheet_rows",
    )
    assert values(
        REVENUE.lines(rows_df), "modificado", "devengado", "recaudado", "fecha"
    ) == [
        (256.0, None, 301.0, date(2019, 2, 28)),
        (5357.0, None, 4988.0, date(2019, 2, 28)),
        (9604.5, None, 9771.0, date(2019, 2, 28)),
    ]
    assert values(REVENUE.rejects(rows_df), "doc_id", "reason") == [
        ("ambiguous", "amount_columns")
    ]


def test_earmarked_section_falls_back_to_roman_numeral_when_title_is_missing(
    spark, tmp_path
):
    roman_grid = [
        *make_title_rows(8),
        make_line("II. Otros"),
        make_line(" ii.\t"),
        make_line("x"),
        make_line("Derivados de Financiamientos"),
        make_line("y"),
    ]
    grids = {
        "roman": roman_grid,
        "titled": [
            *roman_grid,
            make_line("Transferencias Federales Etiquetadas"),
            make_line("z"),
        ],
        "too far right": [*make_title_rows(8), [None] * 6 + ["II."]],
    }
    rows = [
        row
        for name, grid in grids.items()
        for row in make_sheet_rows(name, REVENUE, grid)
    ]
    assert values(
        revenue_sections(spark, append_rows(tmp_path, "sheet_rows", rows))
    ) == [
        ("roman", "roman", 9, 11, 2, 1),
        ("titled", "title", 13, None, 6, 1),
        ("too far right", "none", None, None, 2, 0),
    ]


@pytest.mark.parametrize("statement", STATEMENTS, ids=lambda statement: statement.name)
def test_empty_input_returns_declared_schema(spark, statement):
    lines_df = statement.lines(make_df(spark, [], "sheet_rows"))
    assert lines_df.dtypes == list(statement.table.columns.items())
    assert lines_df.isEmpty()


@pytest.mark.parametrize("statement", STATEMENTS, ids=lambda statement: statement.name)
def test_output_is_independent_of_input_order(spark, data_dir, statement):
    rows_df = read_table(spark, data_dir, "sheet_rows")
    shuffled_df = rows_df.repartition(5, "row_idx").sortWithinPartitions(
        F.desc("row_idx")
    )
    assert values(statement.lines(shuffled_df, "doc_id")) == values(
        statement.lines(rows_df, "doc_id")
    )
