"""Read directory trees as a file store, which every job accepts in place of the ``workbooks`` table."""

import os
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from urllib.parse import urlparse

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from erario.execution import materialize, materialize_and_count, materialize_and_measure
from erario.sources import listing

cloudpickle.register_pickle_by_value(listing)

ENTRIES_PER_TASK = 1_000

# Matches document IDs from messages that could escape a root (path traversal) or are invalid on any file system.
_UNSAFE_PATH_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)|\x00"

# Directories with one subdirectory per entity, or a mapping from each entity to its own directory or bucket.
Roots = str | Sequence[str] | Mapping[str, str]


def read_folders(spark: SparkSession, roots: Roots, descents: int = 100) -> DataFrame:
    """Recursively list all files under ``roots``. If a path exists under several roots, keep the latest file.

    Listing is distributed across executors, so no process holds the full result. Each file has a ``root`` and
    ``path`` instead of ``content``, and is fetched only after a job selects it. Unlike Spark's ``binaryFile``
    source, this includes empty files, which must be rejected rather than silently skipped.
    """
    root_rows = [
        (_absolute_root(root), "", entity) for entity, root in _normalize_roots(roots)
    ]
    # A DataFrame built from plain rows has no size estimate. With one, Spark would assume everything
    # derived from the roots is equally small and broadcast it.
    folders_df = spark.createDataFrame(
        root_rows, "root string, path string, doc_id string"
    )
    pending_count = len(root_rows)
    file_dfs, file_count = [], 0
    while pending_count:
        entries_df = folders_df.repartition(
            _num_partitions(spark, pending_count), "root", "path"
        ).mapInArrow(
            partial(listing.list_below, descents=descents),
            from_arrow_schema(listing.ENTRY_SCHEMA),
        )
        entries_df, counts = materialize_and_measure(
            entries_df, folders=F.count_if("is_folder"), all=F.count("*")
        )
        file_dfs.append(entries_df.where(~F.col("is_folder")))
        folders_df = entries_df.where("is_folder")
        pending_count = counts["folders"]
        file_count += counts["all"] - pending_count
    return _get_latest_files(reduce(DataFrame.unionByName, file_dfs), file_count)


def look_up_files(roots: Roots, wanted: DataFrame) -> DataFrame:
    """Return the :func:`read_folders` rows whose ``doc_id`` is in ``wanted``, without listing any directories."""
    wanted, file_count = materialize_and_count(
        wanted.select("doc_id")
        .where(~F.col("doc_id").rlike(_UNSAFE_PATH_PATTERN))
        .distinct()
    )

    def build_candidate_paths(entity: str, root: str) -> DataFrame:
        prefix = f"{entity}/" if entity else ""
        columns = {
            "root": F.lit(_absolute_root(root)),
            "path": F.substr("doc_id", F.lit(len(prefix) + 1)),
        }
        return wanted.where(F.col("doc_id").startswith(prefix)).withColumns(columns)

    entries_df = (
        reduce(
            DataFrame.unionByName,
            (
                build_candidate_paths(entity, root)
                for entity, root in _normalize_roots(roots)
            ),
        )
        .repartition(_num_partitions(wanted.sparkSession, file_count), "doc_id")
        .mapInArrow(listing.look_up, from_arrow_schema(listing.ENTRY_SCHEMA))
    )
    return _get_latest_files(materialize(entries_df), file_count)


def repartition_by_file_count(files_df: DataFrame, file_count: int) -> DataFrame:
    """Repartition a listing based on ``file_count``, since its size in bytes does not reflect the processing cost."""
    return files_df.repartition(
        _num_partitions(files_df.sparkSession, file_count), "doc_id"
    )


def _get_latest_files(entries_df: DataFrame, file_count: int) -> DataFrame:
    return (
        repartition_by_file_count(entries_df, file_count)
        .groupBy("doc_id")
        .agg(F.max(F.struct("modified_at", "size_bytes", "root", "path")).alias("file"))
        .select("doc_id", "file.*")
    )


def _normalize_roots(roots: Roots) -> list[tuple[str, str]]:
    if not roots:
        raise ValueError("Give at least one folder")
    if isinstance(roots, Mapping):
        return list(roots.items())
    return [("", root) for root in ([roots] if isinstance(roots, str) else roots)]


def _absolute_root(root: str) -> str:
    return root if urlparse(root).scheme else os.path.abspath(root)


def _num_partitions(spark: SparkSession, entry_count: int) -> int:
    return max(
        1,
        min(entry_count, spark.sparkContext.defaultParallelism),
        entry_count // ENTRIES_PER_TASK,
    )
