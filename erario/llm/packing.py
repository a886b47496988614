"""Packing tokenized documents into training sequences by multiway differencing.

Each task tokenizes its own documents and packs them one pool at a time, so tokens are never shuffled. A pool holds
thousands of sequences, which is enough to keep padding as low as when packing the whole corpus at once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.arrays import (
    binary_array,
    chunk_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    to_bytes_and_offsets,
)
from erario.llm.differencing import Piece, pack_windows_with_splits, pack_windows
from erario.llm.frames import prepare_workers, sanitize_text
from erario.llm.tokenizer import TOKEN_DTYPE, ByteLevelBpe

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack(
    docs_df: DataFrame,
    bpe: ByteLevelBpe,
    window: int = 1024,
    end_id: int = 0,
    split_tails: bool = True,
    pool_tokens: int = 2**21,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, split the tokens into pieces and pack the pieces into sequences.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, ``length``, ``ids`` (little-endian
    uint32), the document's ``doc_tokens``, ``sequence_id`` and its ``offset`` in the sequence, contiguous from 0.
    Sequence ids are unique but not consecutive, and depend on how the input is partitioned.

    Each document first fills as many full sequences of ``window`` tokens as it can. The remaining tails are balanced
    across as few sequences as will hold them. ``split_tails`` splits tails that overflow, which keeps padding under 2%
    for any document lengths; without it, a document that fits in one window is never split.

    A null or empty text is encoded as the single token ``end_id``. Every row is packed, including duplicates and rows
    with a null id, and tails of equal length are processed in row order. Other columns are ignored, and an empty table
    produces no pieces.
    """
    prepare_workers(docs_df.sparkSession)
    packer = partial(
        _pack_partition,
        bpe=docs_df.sparkSession.sparkContext.broadcast(bpe),
        window=window,
        end_id=end_id,
        split_tails=split_tails,
        pool_tokens=pool_tokens,
    )
    row_id = F.monotonically_increasing_id().alias("row_id")
    return docs_df.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text"), row_id
    ).mapInArrow(packer, _PIECE_SCHEMA)


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    bpe: Broadcast,
    window: int,
    end_id: int,
    split_tails: bool,
    pool_tokens: int,
) -> Iterator[pa.RecordBatch]:
    next_sequence_id = None
    for pool in _tokenized_pools(batches, bpe.value, end_id, pool_tokens):
        first_sequence_id = (
            _partition_id_offset(pool["row_id"][0].as_py())
            if next_sequence_id is None
            else next_sequence_id
        )
        pieces = _pack_pool(pool, window, split_tails, first_sequence_id)
        next_sequence_id = pc.max(pieces["sequence_id"]).as_py() + 1
        yield pieces


def _partition_id_offset(first_row_id: int) -> int:
    """Return the start of a range of 2**33 ids that is unique to this partition.

    Spark's row ids already start at such an offset in each partition, except for literal rows, which it numbers
    consecutively.
    """
    return first_row_id if first_row_id >= 2**33 else first_row_id * 2**33


def _tokenized_pools(
    batches: Iterator[pa.RecordBatch], bpe: ByteLevelBpe, end_id: int, pool_tokens: int
) -> Iterator[pa.Table]:
    end_bytes = np.array([end_id], TOKEN_DTYPE).tobytes()
    pool, num_tokens = [], 0
    for batch in chunk_batches(batches):
        ids = pc.binary_join_element_wise(bpe.encode(batch["text"]), end_bytes, b"")
        pool.append(batch.drop_columns("text").append_column("ids", ids))
        num_tokens += ids.total_values_length // TOKEN_DTYPE.itemsize
        if num_tokens >= pool_tokens:
            yield pa.Table.from_batches(pool)
            pool, num_tokens = [], 0
    if pool:
        yield pa.Table.from_batches(pool)


def _pack_pool(
    pool: pa.Table, window: int, split_tails: bool, first_sequence_id: int
) -> pa.RecordBatch:
    data, byte_offsets = to_bytes_and_offsets(pool["ids"])
    doc_offsets = byte_offsets // TOKEN_DTYPE.itemsize
    full_counts, tail_lengths = np.divmod(np.diff(doc_offsets), window)
    docs_with_tail = np.flatnonzero(tail_lengths)
    sizes = tail_lengths[docs_with_tail].tolist()
    if split_tails:
        windows = pack_windows_with_splits(sizes, window)
    else:
        windows = [
            [Piece(item, 0, sizes[item]) for item in items]
            for items in pack_windows(sizes, window)
        ]

    tail_idx, tail_offsets, lengths = (
        np.array([piece for pieces in windows for piece in sorted(pieces)], np.int64)
        .reshape(-1, 3)
        .T
    )
    doc_idx = np.concatenate(
        [lengths_to_parent_indices(full_counts), docs_with_tail[tail_idx]]
    )
    starts = np.concatenate(
        [
            window * ranges(np.zeros_like(full_counts), full_counts),
            window * full_counts[docs_with_tail[tail_idx]] + tail_offsets,
        ]
    )
    lengths = np.concatenate([np.full(full_counts.sum(), window), lengths])
    piece_counts = np.array(
        [1] * full_counts.sum() + [len(pieces) for pieces in windows]
    )
    sequence_idx = lengths_to_parent_indices(piece_counts)
    packed_offsets = lengths_to_offsets(lengths)
    split_points = doc_offsets[doc_idx] + starts
    boundaries = np.append(np.sort(split_points), doc_offsets[-1])
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].combine_chunks().take(doc_idx),
            "start": starts,
            "length": lengths,
            "ids": binary_array(data, boundaries * TOKEN_DTYPE.itemsize)
            .take(boundaries.searchsorted(split_points))
            .cast(pa.binary()),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": packed_offsets[:-1]
            - packed_offsets[lengths_to_offsets(piece_counts)[sequence_idx]],
        }
    )
