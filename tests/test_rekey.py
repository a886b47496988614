"""Tests for deduplicating and rekeying a table after repeated loads. All entities and amounts are synthetic."""

from erario.plans.maintenance import rekey_loaded_lines
from erario.sinks.parquet import ParquetTable
from tests.support.compare import values
from tests.support.plans import get_shuffled_columns, spy_on
from tests.support.tables import append_rows, make_spending_line


def test_count_and_write_do_not_recompute_rekeyed_rows(spark, tmp_path, monkeypatch):
    overwrite_calls = spy_on(monkeypatch, ParquetTable, "overwrite")
    rekey_loaded_lines(
        spark,
        append_rows(
            tmp_path, "expenditure_lines", [make_spending_line("town", 2024, "A1", 9)]
        ),
    )
    ((_, written_df),) = overwrite_calls
    assert get_shuffled_columns(written_df) == []


def test_empty_table_stays_empty(spark, tmp_path):
    assert (
        values(
            rekey_loaded_lines(spark, append_rows(tmp_path, "expenditure_lines", []))
        )
        == []
    )


def test_handles_null_keys_and_duplicate_rows(spark, tmp_path):
    def make_row(code, load_id, surrogate_key, entity="town", year=2024, **overrides):
        return make_spending_line(
            entity,
            year,
            code,
            load_id,
            load_id,
            surrogate_key=surrogate_key,
            **overrides
        )

    rows = [
        *[make_row("A1", 1, "earlier")] * 2,
        *[make_row("A1", 2, "lesser"), make_row("A1", 2, "most")] * 2,
        make_row("A1", None, "of no load"),
        make_row("B1", 1, "withdrawn"),
        make_row(None, 1, "no code before"),
        make_row(None, 2, "no code"),
        make_row("A1", 2, "no section", seccion=None),
        make_row("A1", 3, "no body", entity=None),
        make_row("A1", 3, "no year", year=None),
        make_row("A1", None, "never loaded", entity="city"),
    ]
    rekeyed_df = rekey_loaded_lines(
        spark, append_rows(tmp_path, "expenditure_lines", rows)
    )
    assert values(
        rekeyed_df, "old_key", "seccion", "codigo", "load_id", "copies_removed"
    ) == [
        ("most", "I", "A1", 2, 3),
        ("no code", "I", None, 2, 1),
        ("no section", None, "A1", 2, 0),
    ]
