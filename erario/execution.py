"""Helpers for materializing intermediate results in shared storage so that they survive executor loss."""

import io
import json
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from erario.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Intermediate rows can be megabytes each, and by default Parquet buffers 100 rows before checking the page size.
TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}

# Per session: the number of threads writing intermediate tables, and the shuffle cleanup setting to restore.
_WRITERS: dict[SparkSession, tuple[int, str]] = {}
_WRITERS_LOCK = threading.Lock()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the context if needed. Only local mode has a default."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if checkpoint_dir is None:
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = FileSystem(
            spark, Path(tempfile.gettempdir()).as_uri()
        ).temporary_folder("erario")
    if (
        current_dir is None
        or urlparse(checkpoint_dir).path.rstrip("/") not in current_dir
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute global aggregates in the same pass."""
    observation = Observation()
    # Serialize to JSON because an Observation returns non-scalar values to Python as JVM objects.
    metrics_struct = F.struct(*(value.alias(name) for name, value in metrics.items()))
    metrics_json = F.to_json(metrics_struct, {"ignoreNullFields": "false"}).alias(
        "json"
    )
    materialized_df = materialize(rows.observe(observation, metrics_json))
    return materialized_df, json.loads(observation.get["json"])


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows in the same pass."""
    materialized_df, metrics = materialize_and_measure(rows, count=F.count("*"))
    return materialized_df, metrics["count"]


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the checkpoint directory, deleted when the application exits.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the optimizer an accurate size.
    Its shuffle files are deleted immediately, so a chain of steps needs only the disk space of the largest step.
    """
    return _write_table(
        rows, _get_checkpoint_filesystem(rows.sparkSession).temporary_folder(purpose)
    )


@contextmanager
def store_briefly(
    rows: DataFrame, purpose: str, *partition_by: str
) -> Iterator[DataFrame]:
    """Like :func:`store`, but delete the table on context exit so streams do not accumulate one per micro-batch."""
    with _get_checkpoint_filesystem(rows.sparkSession).scratch_folder(
        purpose
    ) as folder:
        yield _write_table(rows, folder, *partition_by)


def _get_checkpoint_filesystem(spark: SparkSession) -> FileSystem:
    return FileSystem(spark, get_checkpoint_dir(spark))


def _write_table(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    with _shuffle_cleanup(rows.sparkSession):
        rows.write.options(**TABLE_OPTIONS).partitionBy(*partition_by).parquet(
            f"{folder}/rows"
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, restoring the setting when the last thread exits the context."""
    with _WRITERS_LOCK:
        writer_count, original_setting = _WRITERS.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_SETTING),
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        _WRITERS[spark] = writer_count + 1, original_setting
    try:
        yield
    finally:
        with _WRITERS_LOCK:
            if remaining_writers := _WRITERS.pop(spark)[0] - 1:
                _WRITERS[spark] = remaining_writers, original_setting
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_setting)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was submitted as an archive or has already been added."""
    package_dir = Path(__file__).parent
    archive_name = f"{package_dir.name}-modules.zip"
    if not package_dir.is_dir() or any(
        path.endswith(archive_name) for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = _get_checkpoint_filesystem(spark).temporary_folder("modules")
    FileSystem(spark, folder).create(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{archive_name}")


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if its measured size is at most ``max_bytes``.

    Above the limit, the join shuffles both sides from storage. That plan lets adaptive query
    execution split a skewed join key across tasks.
    """
    materialized_df, metrics = materialize_and_measure(
        rows, size=F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    return (
        F.broadcast(materialized_df)
        if (metrics["size"] or 0) <= max_bytes
        else materialized_df
    )


def repartition_small_scan(
    rows: DataFrame, *partition_cols: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan across all cores if it has fewer partitions than cores; otherwise return it unchanged.

    If ``rows`` is not a plain scan, checking its partition count would trigger computation, so pass a scan with
    the same partitioning as ``like``.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if (rows if like is None else like).rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism, *partition_cols)
    )


def get_scan_size_bytes(rows: DataFrame, column: str) -> int:
    """Return the total file size of the source tables of ``rows`` that contain ``column``. Runs no Spark job."""
    return sum(table.sizeInBytes() for table in _get_scanned_tables(rows, column))


def count_scan_rows(rows: DataFrame, column: str) -> int:
    """Count the rows in the files measured by :func:`get_scan_size_bytes`. Runs Spark jobs but reads no columns."""
    jvm_session = rows.sparkSession._jsparkSession
    return sum(
        jvm_session.baseRelationToDataFrame(table).count()
        for table in _get_scanned_tables(rows, column)
    )


def _get_scanned_tables(rows: DataFrame, column: str) -> list:
    unknown_size = int(rows.sparkSession._jconf.defaultSizeInBytes())
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    matching_tables = (
        table.relation()
        for table in tables
        if table.schema().getFieldIndex(column).isDefined()
    )
    return [table for table in matching_tables if table.sizeInBytes() != unknown_size]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all, and return their results or raise the first failure."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
