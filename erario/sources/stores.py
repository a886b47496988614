"""Open a file store by source type."""

from pyspark.sql import DataFrame, SparkSession

from erario.sources.folders import Roots, read_folders
from erario.sources.tables import read_workbooks

_SOURCES = {"table": read_workbooks, "folders": read_folders}


def open_store(spark: SparkSession, source: str, location: Roots) -> DataFrame:
    """Read the ``workbooks`` table of a data directory, or the files in ``folders`` on any storage backend."""
    if source not in _SOURCES:
        raise ValueError(
            f"Unknown source {source!r}; choose from {', '.join(_SOURCES)}"
        )
    return _SOURCES[source](spark, location)
