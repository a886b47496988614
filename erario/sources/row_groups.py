"""Fetch individual workbooks from Parquet part files on executors. This module imports nothing else from the package.

Spark's scan can skip a row group only based on its statistics, which requires a sorted table. A task that knows the
row index of each workbook does not depend on sort order: it opens only the row group containing that row.
"""

from bisect import bisect_right
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

LOCATION_COLUMNS = PART, PART_ROW = "part", "part_row"
CONTENT_BYTES_PER_BATCH = 16 * 1024 * 1024

_READ_BATCH_ROWS = 16
_READ_AHEAD_BYTES = 1024 * 1024


class PartChangedError(OSError):
    """Raised when a part file no longer contains a workbook at its recorded row index."""


class _PartCursor(ExitStack):
    """A cursor over a part file. Forward moves within a row group read sequentially; others seek to the row group."""

    def __init__(self):
        super().__init__()
        self._part: str | None = None

    def content_at(self, part_uri: str, row_idx: int, doc_id: str) -> bytes | None:
        try:
            if part_uri != self._part:
                self._open(part_uri)
            record = self._row(row_idx) if row_idx < self._starts[-1] else {}
        except (OSError, pa.ArrowException) as error:
            raise OSError(f"Cannot read {doc_id} from {part_uri}") from error
        if record.get("doc_id") != doc_id.encode():
            raise PartChangedError(
                f"{part_uri} was replaced while {doc_id} was being read from it"
            )
        return record.get("content")

    def _open(self, part_uri: str) -> None:
        self.close()
        source = self.enter_context(_open_part(part_uri))
        self._file = pq.ParquetFile(
            source, buffer_size=_READ_AHEAD_BYTES, pre_buffer=False
        )
        self._columns = [
            name
            for name in self._file.schema_arrow.names
            if name.lower() in ("doc_id", "content")
        ]
        row_counts = (
            self._file.metadata.row_group(group).num_rows
            for group in range(self._file.num_row_groups)
        )
        self._part, self._starts, self._group = (
            part_uri,
            [0, *accumulate(row_counts)],
            None,
        )

    def _row(self, row_idx: int) -> dict[str, bytes | None]:
        group = bisect_right(self._starts, row_idx) - 1
        if group != self._group or row_idx < self._first:
            self._batches = self._file.iter_batches(
                _READ_BATCH_ROWS, [group], self._columns, use_threads=False
            )
            self._group, self._first, self._rows = group, self._starts[group], ()
        while row_idx >= self._first + len(self._rows):
            self._first, self._rows = self._first + len(self._rows), next(self._batches)
        row = self._rows.slice(row_idx - self._first, 1)
        return {
            name.lower(): row[name].cast(pa.large_binary())[0].as_py()
            for name in self._columns
        }


def fetch(
    files: Iterator[pa.RecordBatch], max_bytes: int = CONTENT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Replace each file's location columns with its ``content``, flushing a batch once it reaches ``max_bytes``.

    Input can be in any order. When it is sorted by location, each row group is read once, up to its last requested row.
    """
    with _PartCursor() as cursor:
        for batch in files:
            passthrough, contents, buffered_bytes = (
                batch.drop_columns(list(LOCATION_COLUMNS)),
                [],
                0,
            )
            for end, location in enumerate(
                zip(
                    *(batch[name].to_pylist() for name in (*LOCATION_COLUMNS, "doc_id"))
                ),
                start=1,
            ):
                contents.append(cursor.content_at(*location))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= max_bytes or end == len(batch):
                    content = pa.array(contents, pa.large_binary())
                    yield passthrough[end - len(contents) : end].append_column(
                        "content", content
                    )
                    contents, buffered_bytes = [], 0


def unreachable(places: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rows whose part file a task cannot open, e.g. because only Hadoop has the connector or credentials."""
    for batch in places:
        yield batch.filter(
            pa.array(
                [not _can_open(part_uri) for part_uri in batch[PART].to_pylist()],
                pa.bool_(),
            )
        )


def _can_open(part_uri: str) -> bool:
    try:
        with _open_part(part_uri) as source:
            pq.read_metadata(source)
    except (OSError, pa.ArrowException):
        return False
    return True


def _open_part(part_uri: str) -> pa.NativeFile:
    # Hadoop leaves non-ASCII characters unescaped in URIs and uses its own scheme for S3.
    filesystem, path = fs.FileSystem.from_uri(
        quote(part_uri, safe="%/:@").replace("s3a://", "s3://")
    )
    return filesystem.open_input_file(path)
