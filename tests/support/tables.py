"""Helpers for building small test tables."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario.sources.tables import SCHEMAS


def timestamp_at_minute(minutes):
    return datetime(2026, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_arrow_table(rows, ddl):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows], schema
    )


def make_df(spark, rows, ddl_or_table):
    return spark.createDataFrame(
        make_arrow_table(rows, SCHEMAS.get(ddl_or_table, ddl_or_table))
    )


def append_rows(data_dir, table_name, rows):
    """Append rows to an input table as a new Parquet part file and return the data directory path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    rows = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(rows, SCHEMAS[table_name])
    )
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def write_part(data_dir, part_name, *row_groups):
    """Write a ``workbooks`` part file from ``(rows, readable)`` row groups, corrupting file contents if not ``readable``."""
    path = data_dir / "workbooks.parquet" / f"{part_name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    with pq.ParquetWriter(
        path, make_arrow_table([], SCHEMAS["workbooks"]).schema
    ) as writer:
        for rows, _ in row_groups:
            writer.write_table(make_arrow_table(rows, SCHEMAS["workbooks"]))
    file_bytes = bytearray(path.read_bytes())
    metadata = pq.read_metadata(path)
    for chunk in (
        metadata.row_group(n).column(3)
        for n, (_, readable) in enumerate(row_groups)
        if not readable
    ):
        start = chunk.dictionary_page_offset or chunk.data_page_offset
        size = chunk.total_compressed_size
        file_bytes[start : start + size] = b"\xff" * size
    path.write_bytes(file_bytes)


def make_spending_line(entity, year, code, accrued, load=1, **overrides):
    line = {
        "entity": entity,
        "fiscal_year": year,
        "codigo": code,
        "devengado": accrued,
        "load_id": load,
    }
    return (
        {"seccion": "I", "concepto": f"{code}) text", "surrogate_key": repr(line)}
        | line
        | overrides
    )
