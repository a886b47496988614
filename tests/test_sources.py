import json

import pyarrow as pa
import pytest

from erario.plans.dispatch import (
    DEFAULT_JOB_SETTING,
    resolve_target_jobs,
    job_for_message,
)
from erario.plans.extract import read_sheets, workbook_scan
from erario.sources import catalog, listing, notifications, workbooks, xlsx
from erario.sources.folders import look_up_files, read_folders
from erario.sources.tables import look_up_workbooks, read_table
from erario.statements import BALANCE, REVENUE, STATEMENTS
from tests.support.compare import sort_rows, values
from tests.support.sheets import (
    make_grid_workbook,
    make_workbook_path,
    make_workbook_row,
    make_upload_message,
    make_workbook,
    write_file_tree,
)
from tests.support.tables import append_rows, make_df, timestamp_at_minute


def make_content_table(files):
    batches = list(
        listing.fetch(files.toArrow().combine_chunks().to_batches(), max_bytes=0)
    )
    assert {batch.num_rows for batch in batches} == {1}
    return pa.Table.from_batches(batches)


def test_decodes_all_cell_types():
    shared_strings = (
        "<si><t> plain </t></si>"
        "<si><r><rPr><b/></rPr><t>two </t></r><r><t>runs</t></r><rPh><t>sound</t></rPh></si>"
        "<si><t>N/A</t></si>"
    )
    rows = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c></row>'
        '<row><c><f>1+1</f><v>2.50</v></c><c t="e"><v>#REF!</v></c><c t="b"><v>1</v></c></row>'
        '<row r="5"><c r="AB5" t="str"><f>A1</f><v>far</v></c></row>'
        '<row r="9"><c r="A9" t="inlineStr"><is><t/></is></c><c r="B9"><f>A1</f></c></row>'
    )
    content = make_workbook(
        {"Cover": "<row><c><v>1</v></c></row>", "Data": rows}, shared_strings
    )
    grid = [
        [],
        [None, " plain ", "two runs"],
        ["2.50", None, "1"],
        [],
        [None] * 27 + ["far"],
    ]
    assert xlsx.read_sheet(content, "Data") == (grid, None)


def test_reads_large_sheet_without_truncation():
    grid = [[None, f"row {n} " * 20] for n in range(25_000)]
    assert sum(len(cells[1]) for cells in grid) > xlsx.MAX_TREE_BYTES
    assert xlsx.read_sheet(make_grid_workbook(BALANCE, grid), BALANCE.sheet_name) == (
        grid,
        None,
    )


# Synthetic, intentionally invalid workbooks and their expected reject reasons.
INVALID_WORKBOOK_CASES = {
    "null": (None, "unreadable"),
    "foreign": (b"<html></html>", "unreadable"),
    "cut off": (
        make_workbook({"Data": "<row><c><v>1</v></c></row>"})[:-30],
        "unreadable",
    ),
    "damaged late": (
        make_workbook({"Data": "<row><c><v>1</v></c></row><row>"}),
        "unreadable",
    ),
    "lost string": (
        make_workbook({"Data": '<row><c t="s"><v>4</v></c></row>'}),
        "unreadable",
    ),
    "negative string": (
        make_workbook(
            {"Data": '<row><c t="s"><v>-1</v></c></row>'}, "<si><t>x</t></si>"
        ),
        "unreadable",
    ),
    "off the sheet": (
        make_workbook({"Data": '<row r="99999999"><c><v>1</v></c></row>'}),
        "unreadable",
    ),
    "renamed": (make_workbook({"data": "<row><c><v>1</v></c></row>"}), "no_sheet"),
    "blank": (make_workbook({"Data": "<row><c/></row>"}), "empty_sheet"),
}


@pytest.mark.parametrize(
    "content, reason", INVALID_WORKBOOK_CASES.values(), ids=INVALID_WORKBOOK_CASES
)
def test_invalid_workbook_returns_no_rows(content, reason):
    assert xlsx.read_sheet(content, "Data") == ([], reason)


def test_sheets_round_trip_through_workbook_scan(spark, data_dir, tmp_path):
    grids = {}
    for row in (
        read_table(spark, data_dir, "sheet_rows")
        .orderBy("row_idx")
        .toArrow()
        .to_pylist()
    ):
        grids.setdefault((row["dataset"], row["doc_id"]), []).append(row["cells"])
    files = [make_workbook_row(BALANCE, "broken", 2024, b"junk")]
    expected = []
    for index, ((dataset, _), grid) in enumerate(grids.items()):
        (statement,) = (s for s in STATEMENTS if s.name == dataset)
        files.append(
            make_workbook_row(
                statement, f"body-{index}", 2024, make_grid_workbook(statement, grid)
            )
        )
        cells = [
            (r, c, text) for r, row in enumerate(grid) for c, text in enumerate(row)
        ]
        cells = [
            cell
            for cell in cells
            if cell[2] is not None and cell[2] not in xlsx.NULL_TEXTS
        ]
        shape = [max(cell[axis] for cell in cells) + 1 for axis in (0, 1)]
        expected += [(files[-1][0], *cell, *shape) for cell in cells]
    scanned_df = workbook_scan(spark, append_rows(tmp_path, "workbooks", files))
    assert values(
        scanned_df, "doc_id", "row_idx", "col_idx", "cell", "height", "width"
    ) == sort_rows(expected)


def test_deduplication_prefers_canonical_path_then_lowest_doc_id(spark):
    canonical_path = make_workbook_path(BALANCE, "town", 2024)
    doc_ids = [
        canonical_path,
        make_workbook_path(BALANCE, "town", 2024, "A/"),
        make_workbook_path(BALANCE, "town", 2023, "b/"),
        make_workbook_path(BALANCE, "town", 2023, "Z z/").replace(".xlsx", ".XLSX"),
        canonical_path + "\n",
        canonical_path.replace("F4_", "~$F4_"),
        canonical_path.replace("finanzas", "Finanzas"),
        canonical_path.replace("2024", "20245"),
        "no-slash",
    ]
    workbooks_df = make_df(
        spark,
        [(doc_id, timestamp_at_minute(0), 0, None) for doc_id in doc_ids],
        "workbooks",
    )
    resolved = values(
        catalog.deduplicate_filings(catalog.catalog(workbooks_df)),
        "fiscal_year",
        "doc_id",
        "is_exact",
        "candidates",
    )
    assert resolved == [(2023, doc_ids[3], False, 2), (2024, canonical_path, True, 2)]


def test_folder_source_matches_table_source(spark, tmp_path):
    first_files = [
        make_workbook_row(BALANCE, "town", 2024, b""),
        make_workbook_row(BALANCE, "town", 2024, [1], "_revisión 2+1/%20/"),
        make_workbook_row(REVENUE, "city", 2023, [2], modified=5),
    ]
    second_files = [make_workbook_row(REVENUE, "port", 2022, [3])]
    stale_file = make_workbook_row(REVENUE, "city", 2023, [9], modified=1)
    roots = [
        write_file_tree(tmp_path / "one", first_files),
        write_file_tree(tmp_path / "two too", [*second_files, stale_file]),
    ]
    workbooks_df = read_folders(spark, roots, descents=2)
    assert values(make_content_table(workbooks_df)) == sort_rows(
        first_files + second_files
    )
    assert (
        values(make_content_table(read_folders(spark, {"port": f"{roots[1]}/port"})))
        == second_files
    )
    rejects_df = workbooks.unreadable(workbooks.decode(catalog.catalog(workbooks_df)))
    assert values(rejects_df, "doc_id", "reason") == [(first_files[0][0], "unreadable")]


def test_doc_id_lookup_is_consistent_across_table_and_folder_sources(spark, tmp_path):
    files = [
        make_workbook_row(BALANCE, "town", year, [1], "d'año\\/")
        for year in (2023, 2024)
    ]
    file_outside_root = make_workbook_row(BALANCE, "private", 2024, [2])
    root = write_file_tree(tmp_path / "root", files)
    tables_dir = append_rows(tmp_path, "workbooks", files)
    write_file_tree(tmp_path, [file_outside_root])
    doc_ids = [
        files[0][0],
        files[0][0],
        None,
        "town",
        "town/lost",
        f"../{file_outside_root[0]}",
        f"{tmp_path}/{file_outside_root[0]}",
    ]
    doc_ids.append(f"town/{'long' * 100}/name")
    requested_df = make_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id string")

    assert values(
        read_sheets(
            catalog.catalog(look_up_workbooks(tables_dir, requested_df)), requested_df
        ),
        "doc_id",
    ) == [files[0][:1]]
    assert (
        values(
            look_up_workbooks(
                tables_dir, make_df(spark, [files[1][:1]], "doc_id string")
            )
        )
        == files[1:]
    )
    assert values(make_content_table(look_up_files(root, requested_df))) == files[:1]
    assert (
        values(
            make_content_table(look_up_files({"town": f"{root}/town"}, requested_df))
        )
        == files[:1]
    )


def test_routes_only_well_formed_uploads(spark):
    def make_upload_record(key, source="aws:s3"):
        return {
            "eventSource": source,
            "s3": {"bucket": {"name": "town"}, "object": {"key": key}},
        }

    valid = json.dumps({"Records": [make_upload_record(BALANCE.folder + "x")]})
    records = [
        make_upload_record("a+b%2Bc%C3%B3%FF%zz%2520%"),
        make_upload_record("k", "aws:sqs"),
        7,
        None,
        make_upload_record(["k"]),
    ]
    # Synthetic, intentionally malformed payloads.
    malformed = [
        None,
        "",
        valid[:-1],
        valid + " x",
        valid + "]",
        f"{valid},{valid}",
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    empty = ["{}", '{"Records":[]}', '{"Records":{"a":1}}', '{"Records":"x"}']
    payloads = [valid, json.dumps({"Records": records}), *malformed, *empty]
    messages_df = make_df(
        spark,
        [(n, timestamp_at_minute(0), payload) for n, payload in enumerate(payloads)],
        "notifications",
    )
    assert values(notifications.route_notifications(messages_df).drop("sent_at")) == [
        (0, 0, "town", BALANCE.folder + "x", "balance"),
        (1, 0, "town", "a b+có�%zz%20%", None),
        *((1, record_idx, None, None, None) for record_idx in (1, 2, 3)),
        (1, 4, "town", None, None),
        *((n, -1, None, None, None) for n in range(2, len(payloads))),
    ]


def test_duplicate_json_keys_in_ignored_fields_do_not_affect_routing(spark):
    (record,) = map(
        json.dumps,
        json.loads(
            make_upload_message(make_workbook_path(REVENUE, 'the "town"', 2024))
        )["Records"],
    )
    duplicate_key_record = record.replace("{", '{"x":1,"x":2,')
    records = f"[{record},{duplicate_key_record},{json.dumps(record)},[{record}]]"
    payload = f'{{"x":1,"x":2,"pipeline":"balance_cp_bulk","Records":{records}}}'
    messages_df = make_df(
        spark, [(1, timestamp_at_minute(0), payload)], "notifications"
    )
    routed = values(
        notifications.route_notifications(messages_df),
        "record_idx",
        "entity",
        "dataset",
    )
    assert routed == [
        (0, 'the "town"', "revenue"),
        (1, 'the "town"', "revenue"),
        (2, None, None),
        (3, None, None),
    ]
    assert values(resolve_target_jobs(messages_df)) == [
        (1, "ingresos_cp_single", "key", True)
    ]


def test_resolves_job_by_object_key_then_pipeline_name(spark):
    upload_message = make_upload_message(make_workbook_path(REVENUE, "town", 2024))
    payloads = [
        upload_message[:-1] + ', "pipeline": "balance_cp_bulk"}',
        '{"Records": 3, "pipeline": "balance_cp_bulk"}',
        '{"pipeline": "BALANCE_CP_BULK"}',
        '{"pipeline": 5}',
        '{"pipeline": "balance_cp_bulk", "cut": [',
    ]
    messages_df = make_df(
        spark,
        [(n, timestamp_at_minute(0), payload) for n, payload in enumerate(payloads)],
        "notifications",
    )
    assert values(resolve_target_jobs(messages_df)) == [
        (0, "ingresos_cp_single", "key", True),
        (1, "balance_cp_bulk", "payload", True),
        (2, "BALANCE_CP_BULK", "payload", False),
        (3, None, "default", False),
        (4, None, "default", False),
    ]


def test_default_job_is_configurable_and_unknown_jobs_are_rejected(spark):
    with pytest.raises(ValueError, match="choose from balance_cp_single"):
        job_for_message(spark, None)
    spark.conf.set(DEFAULT_JOB_SETTING, "egresos_cp_bulk")
    try:
        assert job_for_message(spark, None).name == "egresos_cp_bulk"
    finally:
        spark.conf.unset(DEFAULT_JOB_SETTING)
