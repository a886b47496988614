"""Helpers for comparing results regardless of row order."""

from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest

from erario.sql_files import load_sql


def values(data, *columns):
    """Return the rows of a DataFrame or Arrow table as tuples, sorted with nulls first."""
    table = data.select(list(columns)) if columns else data
    table = table.toArrow() if hasattr(table, "toArrow") else table
    rows = [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    return sort_rows(rows)


def sort_rows(rows):
    return sorted(
        rows,
        key=lambda row: [(value is not None, value != value, value) for value in row],
    )


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(v, rel=1e-12, nan_ok=True) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_row)


def run_sql_file(name, data_dir):
    return run_duckdb_query(load_sql(name), data_dir)


def run_duckdb_query(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, name, data_dir):
    expected = run_sql_file(name, data_dir)
    assert expected.num_rows, "the input does not exercise this query"
    assert result_df.columns == expected.column_names
    assert_same_rows(values(result_df), values(expected))


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value
