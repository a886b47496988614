"""Suffix array construction for many short strings, processing one column of symbols per pass.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Each pass inserts one more suffix of every string
into the sorted suffixes. Its rank is derived from their Burrows-Wheeler transform (BWT), and its longest common prefix
(LCP) with each neighbour from their LCP values, so strings are never compared directly.

The sorted suffixes are spilled to disk as one *record* each: the LCP with the previous suffix, followed by one byte
for the symbol that precedes the suffix. Each pass scans the file sequentially twice: once to count symbols, and once
to merge it with the new records into a second file. Only one block of records is held in memory at a time.
"""

import os
import tempfile
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

BLOCK_RECORDS = 2**17

_SYMBOL_BITS = 8
_ALL_SYMBOLS = np.arange(2**_SYMBOL_BITS).astype(np.uint8)


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, block_records: int = BLOCK_RECORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of the non-empty strings ``data[offsets[i] : offsets[i + 1]]``.

    The suffix array holds the start offset in ``data`` of each suffix, in sorted order. The LCP array holds the number
    of leading bytes each suffix shares with the previous one. Each string has a unique terminator, so a common prefix
    never crosses a string boundary.
    """
    lengths = np.diff(offsets)
    # The start offset of each active string and the row of its most recently inserted suffix, ordered by row.
    active_starts = latest_rows = np.empty(0, np.int64)
    with _create_spill_file() as current, _create_spill_file() as spare:
        records = _SuffixRecords(
            current,
            spare,
            np.min_scalar_type(lengths.max() << _SYMBOL_BITS),
            block_records,
        )
        # Strings are left-aligned, so short ones become active in later passes and the files stay small for longer.
        for column in range(lengths.max(), -1, -1):
            symbols, new_starts = (
                data[active_starts + column],
                offsets[:-1][lengths == column],
            )
            order = np.argsort(symbols, kind="stable")
            ranks, prev_lcp, next_lcp = _extend_suffixes(
                records, latest_rows, symbols
            ).take(order, axis=1)
            # A newly active string inserts its empty suffix, and empty suffixes sort before all others.
            num_active = len(active_starts) + len(new_starts)
            latest_rows = np.concatenate(
                [np.arange(len(active_starts), num_active), num_active + ranks]
            )
            active_starts, zeros = np.concatenate(
                [new_starts, active_starts[order]]
            ), np.zeros_like(new_starts)
            prev_lcp, next_lcp = np.concatenate([zeros, prev_lcp]), np.concatenate(
                [zeros, next_lcp]
            )
            records.insert(
                latest_rows,
                prev_lcp << _SYMBOL_BITS | data[active_starts + column - 1],
                next_lcp,
            )
        final = np.concatenate(list(records.blocks()))
    return (
        _starts(final.astype(np.uint8), latest_rows, active_starts),
        final[len(active_starts) :] >> _SYMBOL_BITS,
    )


class _SuffixRecords:
    """Sorted suffix records, double-buffered in two files that are only read and written sequentially."""

    def __init__(
        self, current: BinaryIO, spare: BinaryIO, kind: np.dtype, block_records: int
    ):
        self._current = current
        self._spare = spare
        self._block = block_records
        self.kind, self.size = kind, 0

    def blocks(self) -> Iterator[np.ndarray]:
        self._current.seek(0)
        return (
            self._read(min(self._block, self.size - start))
            for start in range(0, self.size, self._block)
        )

    def insert(
        self, rows: np.ndarray, new_records: np.ndarray, next_lcp: np.ndarray
    ) -> None:
        """Insert records at the sorted ``rows``. An existing record right after one takes its LCP from ``next_lcp``."""
        next_rows = rows[next_lcp > 0] + 1
        lcp_bits = next_lcp[next_lcp > 0] << _SYMBOL_BITS
        self.size += len(rows)
        self._current.seek(0)
        self._spare.seek(0)
        for start in range(0, self.size, self._block):
            end = min(start + self._block, self.size)
            inserts = slice(*rows.searchsorted((start, end)))
            updates = slice(*next_rows.searchsorted((start, end)))
            block = np.empty(end - start, self.kind)
            is_existing = np.ones(end - start, bool)
            new_rows = rows[inserts] - start
            updated_rows = next_rows[updates] - start
            is_existing[new_rows] = False
            block[is_existing] = self._read(len(block) - len(new_rows))
            block[updated_rows] = lcp_bits[updates] | block[updated_rows].astype(
                np.uint8
            )
            block[new_rows] = new_records[inserts]
            self._spare.write(block)
        self._current, self._spare = self._spare, self._current

    def _read(self, count: int) -> np.ndarray:
        block = np.empty(count, self.kind)
        self._current.readinto(block)
        return block


def _extend_suffixes(
    records: _SuffixRecords, rows: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Prepend ``symbols`` to the suffixes at ``rows`` and return their new ranks and LCPs with both neighbours.

    The new neighbours extend the nearest rows with the same symbol, so their LCP is one greater than that of those
    rows. The only state needed between blocks is therefore each symbol's running count and last row. These rows are
    carried over to the start of the next block, each with the minimum LCP since the previous carried row.
    """
    ranks, prev_lcp, next_lcp = results = np.zeros((3, len(rows)), np.int64)
    prior_counts = counts = np.zeros(2**_SYMBOL_BITS, np.int64)
    carried = np.empty(0, records.kind)
    pending = rows[:0]
    pending_rows = rows[:0]
    end = 0
    for block in records.blocks():
        start, end = end, end + len(block)
        new_queries = np.arange(*rows.searchsorted((start, end)))
        queries = np.concatenate([pending, new_queries])
        query_rows = np.concatenate(
            [pending_rows, rows[new_queries] - start + len(carried)]
        )
        # Pad with one record so that every row range ends at a valid index.
        padded = np.concatenate([carried, block, block[:1]])
        occurrences = _Occurrences(padded[:-1].astype(np.uint8))
        (local_ranks, prev_rows, next_rows), counts = occurrences.around(
            query_rows
        ), np.diff(occurrences.bounds)
        ranks[queries], next_lcp[queries] = prior_counts[
            symbols[queries]
        ] + local_ranks, _shared(padded, query_rows, next_rows)
        prev_lcp[new_queries] = _shared(padded, prev_rows, query_rows)[len(pending) :]
        if end < records.size:
            last_rows = occurrences.last_rows()
            minima = np.minimum.reduceat(
                padded[:-1], np.concatenate([[0], last_rows[:-1] + 1])
            )
            carried = minima >> _SYMBOL_BITS << _SYMBOL_BITS | padded[last_rows].astype(
                np.uint8
            )
            pending = queries[next_rows == query_rows]
            pending_rows = last_rows.searchsorted(query_rows[next_rows == query_rows])
            prior_counts = prior_counts + np.maximum(counts - 1, 0)
    totals = prior_counts + counts
    ranks += (totals.cumsum() - totals)[symbols]
    return results


class _Occurrences:
    """Index of a block's rows by symbol, built by counting sort. ``bounds`` holds the offsets of each symbol's rows."""

    def __init__(self, symbols: np.ndarray):
        self._symbols = symbols
        self._rows = symbols.argsort(kind="stable")
        self.bounds = np.append(
            symbols.searchsorted(_ALL_SYMBOLS, sorter=self._rows), len(symbols)
        )

    def around(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's rank among the rows with the same symbol, and the previous and next such row.

        ``rows`` must be sorted ascending. If there is no previous or next occurrence, the row itself is returned.
        """
        symbols = self._symbols[rows]
        is_queried = np.zeros(len(self._rows), bool)
        positions = np.empty_like(rows)
        is_queried[rows] = True
        positions[symbols.argsort(kind="stable")] = is_queried.take(
            self._rows, mode="wrap"
        ).nonzero()[0]
        first = self.bounds[symbols]
        last = self.bounds[1:][symbols] - 1
        return (
            positions - first,
            self._rows[positions - (positions > first)],
            self._rows[positions + (positions < last)],
        )

    def last_rows(self) -> np.ndarray:
        """Return the last row of each symbol present in the block, in ascending order."""
        return np.sort(self._rows[self.bounds[1:][np.diff(self.bounds) > 0] - 1])


def _shared(
    records: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP plus one for each pair of rows, or 0 where both are the same row."""
    # In descending order, the gaps between the requested ranges are empty and cost nothing to reduce.
    bounds = np.empty(2 * len(start_rows), np.int64)
    bounds[::2], bounds[1::2] = start_rows[::-1], end_rows[::-1]
    return ((np.minimum.reduceat(records[1:], bounds)[-2::-2] >> _SYMBOL_BITS) + 1) * (
        start_rows < end_rows
    )


def _starts(bwt: np.ndarray, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Recover the start offsets of non-empty suffixes by traversing each string from longest suffix to shortest."""
    num_empty = len(rows)
    proper_suffix_rows = np.delete(np.arange(len(bwt)), rows)
    next_suffix = (
        proper_suffix_rows[np.argsort(bwt[proper_suffix_rows], kind="stable")]
        - num_empty
    )
    starts = np.empty(len(next_suffix), np.int64)
    rows = rows - num_empty
    while len(rows):
        starts[rows] = positions
        has_next = next_suffix[rows] >= 0
        rows = next_suffix[rows[has_next]]
        positions = positions[has_next] + 1
    return starts


def _create_spill_file() -> BinaryIO:
    """Create an anonymous temp file in Spark's spill directory. It is task-scoped, so a retry creates a new one."""
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0]
    return tempfile.TemporaryFile(dir=spill_dir or None)
