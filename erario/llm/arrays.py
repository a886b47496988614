"""NumPy views of Arrow columns, and hashing on them, for code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 * 2**20
TOKEN_DTYPE = np.dtype("<u4")

_BYTE_CODES = np.random.PCG64(1).random_raw(256)
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_bytes_and_offsets(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets that divide them. Null counts as empty."""
    texts = combine_chunks(texts.cast(pa.large_binary()).fill_null(b""))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`raw_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """One list for each row of a matrix."""
    return list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """The reverse of :func:`rows_array`."""
    return (
        combine_chunks(lists)
        .flatten()
        .to_numpy()
        .astype(dtype, copy=False)
        .reshape(len(lists), width)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For lists of these lengths laid end to end, the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Runs of texts, each of at most ``max_bytes`` and one text more, so that working arrays stay small."""
    chunk = (
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
        // max_bytes
    )
    return [
        slice(*ends)
        for ends in pairwise([*np.flatnonzero(np.diff(chunk, prepend=-1)), len(texts)])
    ]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches cut by the size of their ``text`` column, as in :func:`chunk_slices`."""
    for batch in batches:
        for rows in chunk_slices(batch["text"], max_bytes):
            yield batch[rows]


def row_slices(rows: pa.Table, size: int) -> list[pa.Table]:
    """Runs of at most ``size`` rows. An empty table is one empty run."""
    return [rows.slice(start, size) for start in range(0, max(len(rows), 1), size)]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Spread the information in 64-bit values over all their bits, without merging any two."""
    hashes = (hashes ^ (hashes >> 32)) * np.uint64(_BASE)
    return hashes ^ (hashes >> 29)


class SpanHashes:
    """64-bit polynomial hashes of any spans of a byte string, each in constant time.

    Colliding spans are easy to construct, so these hashes may deal spans out but must not stand for them.
    """

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            _BYTE_CODES.take(data)
            * _powers(_BASE, len(data).bit_length())[: len(data)],
            out=self._sums[1:],
        )
        self._unshift = _powers(_INVERSE_BASE, len(data).bit_length())[: len(data) + 1]

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._unshift[starts]

    def of_length(self, length: int) -> np.ndarray:
        """The hashes of all spans of one length, by their start."""
        return self.between(slice(None, -length), slice(length, None))


@lru_cache(maxsize=32)
def _powers(base: int, count_bits: int) -> np.ndarray:
    return np.cumprod(np.full(2**count_bits, base, np.uint64))
