"""A copy-on-write Parquet table with atomic commits, so an interrupted job cannot corrupt it.

Spark's built-in overwrite deletes before it writes. Here each write rewrites the affected partitions in full to a new
directory under ``data/``, then commits a manifest, ``versions/<n>.json``, that maps each partition to its current
directory. Files are never deleted, so readers keep a consistent snapshot. Except for appends, a table supports only
one writer at a time.

A partition is one combination of partition column values and hash bucket; for statement lines, a year and a subset of
entities. The bucket count doubles as the table grows, so updating one row costs about the same at any table size.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.definition import FinalColumns, TableDefinition
from erario.execution import broadcast_if_small
from erario.filesystem import FileSystem
from erario.sinks.table import Table

MAX_BUCKETS = 2**14

_BUCKET_COLUMN = "hash_bucket"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. ``partitions`` maps each partition path to the write directory containing it."""

    number: int
    definition: TableDefinition
    rows: int = 0
    buckets: int = 1
    partitions: Mapping[str, str] = field(default_factory=dict)

    def bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(*map(self._as_stored, self.definition.bucket_by)),
            F.lit(self.buckets),
        )

    def folders(self, available_columns: Sequence[str]) -> list[Column]:
        """Return a directory name expression for each partition level derivable from ``available_columns``."""
        partition_values = {
            name: self._as_stored(name)
            for name in self.definition.partition_by
            if name in available_columns
        }
        if set(self.definition.bucket_by) <= set(available_columns):
            partition_values[_BUCKET_COLUMN] = self.bucket()
        return [
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(
                    F.nullif(value.cast("string"), F.lit("")),
                    F.lit(_HIVE_DEFAULT_PARTITION),
                ),
            )
            for name, value in partition_values.items()
        ]

    def _as_stored(self, name: str) -> Column:
        return F.col(name).cast(self.definition.columns[name])


class ParquetTable(Table):
    rows_per_bucket = 2**23

    def __init__(self, spark: SparkSession, path: str, definition: TableDefinition):
        super().__init__(spark, definition)
        self._storage = FileSystem(spark, path)
        self._data = f"{self._storage.root}/data"
        self._seen = _Manifest(0, definition)

    def exists(self) -> bool:
        return self._current().number > 0

    def create(self) -> None:
        manifest = self._current()
        if not manifest.number:
            self._publish(manifest)

    def read(self) -> DataFrame:
        return self._scan(self._current().partitions)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        return self._scan(_prune_partitions(keys_df, self._current()))

    def append(self, df: DataFrame) -> None:
        """Append rows, retrying on commit conflicts. This is safe because appends do not depend on existing rows."""
        while True:
            with suppress(FileExistsError):
                return self._change(self._current(), df)

    def merge(self, df: DataFrame, on: Sequence[str] = ()) -> None:
        manifest = self._current()
        self._change(
            manifest,
            df,
            manifest.definition.conform(df).select(*(on or manifest.definition.key)),
        )

    def delete(self, keys_df: DataFrame) -> None:
        manifest = self._current()
        self._change(manifest, manifest.definition.no_rows(self.spark), keys_df)

    def reload(self, df: DataFrame, final_columns: FinalColumns | None = None) -> None:
        self._fill(self._current(), df, final_columns)

    def overwrite(self, df: DataFrame) -> None:
        manifest = self._current()
        self._fill(
            replace(manifest, definition=manifest.definition.with_columns_of(df)), df
        )

    def _fill(
        self,
        manifest: _Manifest,
        df: DataFrame,
        final_columns: FinalColumns | None = None,
    ) -> None:
        row_count = df.count()
        self._write(
            replace(
                manifest,
                rows=row_count,
                buckets=self._buckets_for(row_count),
                partitions={},
            ),
            df,
            final_columns,
        )

    def _change(
        self,
        manifest: _Manifest,
        df: DataFrame,
        delete_keys_df: DataFrame | None = None,
    ) -> None:
        """Delete rows matching ``delete_keys_df`` and insert ``df`` by rewriting the affected partitions."""
        if not manifest.partitions:
            return self._fill(manifest, df)
        df = manifest.definition.conform(df)
        partition = F.array(*manifest.folders(df.columns)).alias("partition")
        changes_df = df.select(partition, F.lit(1).alias("gain"))
        if delete_keys_df is not None:
            delete_keys_df = broadcast_if_small(delete_keys_df.distinct())
            deleted_df = self._scan(_prune_partitions(delete_keys_df, manifest)).join(
                delete_keys_df, delete_keys_df.columns, "left_semi"
            )
            changes_df = changes_df.union(deleted_df.select(partition, F.lit(-1)))
        row_deltas = {
            tuple(segments): delta
            for segments, delta in changes_df.groupBy("partition").sum("gain").collect()
        }
        if not row_deltas:
            return None

        row_count = manifest.rows + sum(row_deltas.values())
        num_buckets = max(manifest.buckets, self._buckets_for(row_count))
        affected = {}
        unchanged = {}
        for path, write_dir in manifest.partitions.items():
            (
                affected
                if num_buckets > manifest.buckets
                or _split_partition_path(path) in row_deltas
                else unchanged
            )[path] = write_dir
        existing_df = self._scan(affected)
        retained_df = (
            existing_df
            if delete_keys_df is None
            else existing_df.join(delete_keys_df, delete_keys_df.columns, "left_anti")
        )
        return self._write(
            replace(
                manifest, rows=row_count, buckets=num_buckets, partitions=unchanged
            ),
            retained_df.unionByName(df),
        )

    def _buckets_for(self, row_count: int) -> int:
        return min(
            2 ** (max(row_count - 1, 0) // self.rows_per_bucket).bit_length(),
            MAX_BUCKETS,
        )

    def _scan(self, partitions: Mapping[str, str]) -> DataFrame:
        if not partitions:
            return self.definition.no_rows(self.spark)
        paths = (
            f"{self._data}/{write_dir}/{path}" for path, write_dir in partitions.items()
        )
        reader = self.spark.read.schema(self.definition.ddl).option(
            "basePath", self._data
        )
        return reader.parquet(*paths).select(*self.definition.columns)

    def _write(
        self,
        manifest: _Manifest,
        df: DataFrame,
        final_columns: FinalColumns | None = None,
    ) -> None:
        """Write ``df`` as new partitions, add them to the manifest and commit it."""
        definition = manifest.definition
        write_dir = f"write_id=w{uuid.uuid4().hex}"
        partition_columns = (*definition.partition_by, _BUCKET_COLUMN)
        layout = replace(
            definition,
            columns=definition.columns | {_BUCKET_COLUMN: "int"},
            partition_by=partition_columns,
        )
        layout.write(
            definition.conform(df).withColumn(_BUCKET_COLUMN, manifest.bucket()),
            f"{self._data}/{write_dir}",
            final_columns,
        )
        new_partitions = dict.fromkeys(
            self._storage.data_below(f"data/{write_dir}", len(partition_columns)),
            write_dir,
        )
        if new_partitions.keys() & manifest.partitions.keys():
            raise RuntimeError(
                "The rows changed between two readings, so the table was left alone; store them first"
            )
        self._publish(
            replace(manifest, partitions={**manifest.partitions, **new_partitions})
        )

    def _current(self) -> _Manifest:
        # Manifest versions are consecutive, so an exponential search finds the latest in O(log n) lookups.
        version, step = self._seen.number, 1
        while step:
            if self._storage.exists(_manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._seen.number:
            manifest_data = json.loads(self._storage.read_text(_manifest_path(version)))
            self._remember(
                _Manifest(
                    **manifest_data
                    | {"definition": TableDefinition(**manifest_data["definition"])}
                )
            )
        return self._seen

    def _publish(self, manifest: _Manifest) -> None:
        """Commit ``manifest`` as the next version. Fails if another writer has already committed that version."""
        next_manifest = replace(manifest, number=manifest.number + 1)
        self._storage.publish_text(
            _manifest_path(next_manifest.number),
            json.dumps(asdict(next_manifest), indent=1),
        )
        self._remember(next_manifest)

    def _remember(self, manifest: _Manifest) -> None:
        self._seen, self.definition = manifest, manifest.definition


def _prune_partitions(keys_df: DataFrame, manifest: _Manifest) -> Mapping[str, str]:
    """Return the partitions that may contain the keys. Single-bucket tables are not pruned, as a full scan is faster."""
    partition_exprs = manifest.folders(keys_df.columns) if manifest.buckets > 1 else []
    if not partition_exprs:
        return manifest.partitions
    target_partitions = set(
        map(tuple, keys_df.select(*partition_exprs).distinct().collect())
    )
    partition_columns = {
        segment.partition("=")[0]
        for segments in target_partitions
        for segment in segments
    }
    return {
        path: write_dir
        for path, write_dir in manifest.partitions.items()
        if tuple(
            segment
            for segment in _split_partition_path(path)
            if segment.partition("=")[0] in partition_columns
        )
        in target_partitions
    }


def _split_partition_path(path: str) -> tuple[str, ...]:
    return tuple(map(unquote, path.split("/")))


def _manifest_path(version: int) -> str:
    return f"versions/{version:010d}.json"
