"""Decode workbooks into sheet rows, in parallel on the executors."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from erario.operators.grid import SHEET_COLUMNS
from erario.sources import listing, row_groups, xlsx
from erario.statements import select_by_dataset

# Serialize the decoder with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(listing)
cloudpickle.register_pickle_by_value(row_groups)
cloudpickle.register_pickle_by_value(xlsx)


def decode(files: DataFrame, *carry: str) -> DataFrame:
    """Decode the statement sheet of each catalogued file into rows, passing through the ``carry`` columns.

    Adds ``row_idx``, ``cells`` and the sheet's ``height`` and ``width``. An unreadable file produces
    a single row with no cells and the reason in ``read_error``; other files are unaffected.
    Spark cannot push filters down through the decoder, so filter the files first.
    """
    sheet_name = select_by_dataset(lambda statement: statement.sheet_name).alias(
        "sheet_name"
    )
    passthrough_cols = [*SHEET_COLUMNS, *carry]
    schema = StructType(
        files.select(*passthrough_cols).schema.fields
        + from_arrow_schema(xlsx.ROW_FIELDS).fields
    )
    if has_content(files):
        return files.select("content", sheet_name, *passthrough_cols).mapInArrow(
            xlsx.decode_batches, schema
        )
    is_table_source = row_groups.PART in files.columns
    location_cols, fetch = (
        (row_groups.LOCATION_COLUMNS, row_groups.fetch)
        if is_table_source
        else (("root", "path"), listing.fetch)
    )
    locations_df = files.select(*location_cols, sheet_name, *passthrough_cols)
    return locations_df.mapInArrow(
        lambda batches: xlsx.decode_batches(fetch(batches)), schema
    )


def has_content(files: DataFrame) -> bool:
    """Return whether the rows include file content. If they only have locations, the decoder fetches the content."""
    return "content" in files.columns


def unreadable(decoded_df: DataFrame) -> DataFrame:
    """Return the files that :func:`decode` could not read, with the failure ``reason``."""
    return decoded_df.select(
        *SHEET_COLUMNS, F.col("read_error").alias("reason")
    ).dropna(subset="reason")
