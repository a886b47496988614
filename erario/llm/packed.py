"""Packed rows, in which each binary column holds a serialized NumPy array.

Spark handles a binary value as a single block of bytes but processes an array element by element, and one row per
element is more expensive still. Tasks that only exchange numeric data with other tasks therefore pack it.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from erario.llm.arrays import binary_array, lengths_to_offsets, to_bytes_and_offsets

Values = dict[str, np.ndarray]
Step = Callable[..., Iterable[pa.RecordBatch]]

_KEYS_PER_TASK = 12 * 2**20


class Layout:
    """The schema of packed rows: integer ``keys``, followed by array columns with their NumPy dtypes."""

    def __init__(self, *keys: str, **arrays: str):
        self._keys = keys
        self._arrays = {name: np.dtype(dtype) for name, dtype in arrays.items()}
        self.names = [*keys, *arrays]
        self.ddl = ", ".join(
            f"`{name}` {'binary' if name in arrays else 'bigint'}"
            for name in self.names
        )

    def row(self, **values: int | np.ndarray) -> pa.RecordBatch:
        """Build a single-row batch. Omitted arrays default to empty."""
        keys = [pa.array([values[name]], pa.int64()) for name in self._keys]
        arrays = [
            self._packed(name, (array := values.get(name, ())), [len(array)])
            for name in self._arrays
        ]
        return pa.record_batch(keys + arrays, self.names)

    def rows(self, sizes: np.ndarray, **values: int | np.ndarray) -> pa.RecordBatch:
        """Split each given array into rows of ``sizes`` elements. A key is a scalar or has one value per row."""
        keys = [
            pa.array(np.full(len(sizes), values[name], np.int64)) for name in self._keys
        ]
        arrays = [
            self._packed(name, values.get(name, ()), sizes * (name in values))
            for name in self._arrays
        ]
        return pa.record_batch(keys + arrays, self.names)

    def each(self, batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[Values]:
        """Yield the keys and deserialized arrays of each row."""
        for batch in batches:
            for row in range(len(batch)):
                yield {
                    name: batch[name][row].as_py() for name in self._keys
                } | self.joined(batch[row : row + 1])

    def joined(self, rows: pa.RecordBatch | pa.Table) -> Values:
        """Concatenate each array column across all rows."""
        return {
            name: np.require(to_bytes_and_offsets(rows[name])[0].view(dtype), None, "A")
            for name, dtype in self._arrays.items()
        }

    def sizes(self, rows: pa.Table, name: str) -> np.ndarray:
        """Return the length of the named array in each row."""
        return (
            np.diff(to_bytes_and_offsets(rows[name])[1]) // self._arrays[name].itemsize
        )

    def answers(
        self, packets: pa.Table, sizes: np.ndarray, **values: np.ndarray
    ) -> pa.RecordBatch:
        """Build a response row for the ``sender`` of each packet in a ``bucket``, with one value per packet key."""
        return self.rows(
            sizes,
            bucket=packets["bucket"].to_numpy(),
            sender=packets["sender"].to_numpy(),
            **values,
        )

    def table(self, batches: Iterable[pa.RecordBatch]) -> pa.Table:
        column_types = dict.fromkeys(self._keys, pa.int64()) | dict.fromkeys(
            self._arrays, pa.binary()
        )
        return pa.Table.from_batches(list(batches), pa.schema(column_types))

    def _packed(self, name: str, values: np.ndarray, sizes: np.ndarray) -> pa.Array:
        dtype = self._arrays[name]
        data = np.ascontiguousarray(values, dtype).view(np.uint8)
        return binary_array(data, dtype.itemsize * lengths_to_offsets(sizes)).cast(
            pa.binary()
        )


@dataclass(frozen=True)
class Buckets:
    """Partitioning by 64-bit hash keys, with one packed row (a *packet*) per ``sender`` and ``bucket``."""

    count: int
    tasks: int

    @classmethod
    def for_keys(
        cls, spark: SparkSession, num_keys: int, keys_per_bucket: int
    ) -> "Buckets":
        """Scale the bucket and task counts with the number of keys. Uses every core unless there are too few keys."""
        num_buckets = max(ceil(num_keys / keys_per_bucket), 1)
        return cls(
            num_buckets,
            max(
                ceil(num_keys / _KEYS_PER_TASK),
                min(spark.sparkContext.defaultParallelism, num_buckets),
            ),
        )

    def dealt(
        self, keys: np.ndarray, wave: int = 0, num_passes: int = 1
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For shuffle pass ``wave``, return the key indices sorted by bucket, the bucket ids and their key counts."""
        bucket_ids = (
            (keys.view(np.uint64) >> 32) * np.uint64(self.count) >> 32
        ).astype(np.min_scalar_type(self.count))
        sizes = np.bincount(bucket_ids)
        is_in_pass = (sizes > 0) & (np.arange(len(sizes)) % num_passes == wave)
        return (
            np.argsort(bucket_ids, kind="stable")[np.repeat(is_in_pass, sizes)],
            np.flatnonzero(is_in_pass),
            sizes[is_in_pass],
        )

    def packets(
        self, layout: Layout, sender: int, keys: np.ndarray, columns: Values
    ) -> pa.RecordBatch:
        """Partition ``columns``, which hold one value per key, into one packet per non-empty bucket."""
        order, bucket_ids, sizes = self.dealt(keys)
        return layout.rows(
            sizes,
            bucket=bucket_ids,
            sender=sender,
            **{name: column[order] for name, column in columns.items()},
        )

    def received(
        self, layout: Layout, responses: pa.Table, keys: np.ndarray, *names: str
    ) -> list[np.ndarray]:
        """Return the named columns of the responses to these keys' :meth:`packets`, in the original key order."""
        columns = layout.joined(responses.sort_by("bucket"))
        inverse_order = np.empty(len(keys), np.int64)
        inverse_order[self.dealt(keys)[0]] = np.arange(len(keys))
        return [columns[name][inverse_order] for name in names]

    def scatter(self, df: DataFrame, step: Step, output_layout: Layout) -> DataFrame:
        """Apply ``step`` to the batches of a materialized table, coalescing splits that are too small for a task."""
        return df.coalesce(self.tasks).mapInArrow(step, output_layout.ddl)

    def unpack(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Explode equal-length packed arrays of a materialized table into one row per element."""
        schema = from_arrow_schema(
            pa.record_batch(layout.joined(layout.table([]))).schema
        )
        packed_df = df.select(*layout.names).coalesce(self.tasks)
        return packed_df.mapInArrow(
            lambda batches: (
                pa.record_batch(layout.joined(batch)) for batch in batches
            ),
            schema,
        )

    def gather(
        self, group_col: str, packets_df: DataFrame, step: Step, output_layout: Layout
    ) -> DataFrame:
        """Group the packets by bucket or by sender and apply ``step`` to each group."""
        return self._grouped(packets_df, group_col).applyInArrow(
            lambda group: output_layout.table(step(group)), output_layout.ddl
        )

    def meet(
        self,
        senders_df: DataFrame,
        responses_df: DataFrame,
        step: Step,
        output_layout: Layout,
    ) -> DataFrame:
        """Cogroup each sender's row with its responses and apply ``step``."""
        groups = self._grouped(senders_df, "sender").cogroup(
            self._grouped(responses_df, "sender")
        )
        return groups.applyInArrow(
            lambda sender, responses: output_layout.table(step(sender, responses)),
            output_layout.ddl,
        )

    def _grouped(self, df: DataFrame, group_col: str) -> GroupedData:
        return df.repartition(self.tasks, group_col).groupBy(group_col)
