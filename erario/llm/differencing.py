"""Bin packing using the Karmarkar-Karp multiway differencing method."""

import heapq
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

Subset = tuple[int, list[int]]

# Items are not split to fill a gap smaller than this fraction of a window.
_MIN_GAP = 1 / 64


class Piece(NamedTuple):
    item: int
    start: int
    length: int


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into evenly loaded windows of at most ``capacity`` and return the item indices of each window.

    No item may be larger than ``capacity``. The window count is found by exponential search from a lower bound until
    no window overflows, followed by binary search, so the number of attempts is logarithmic.
    """
    low = (
        max(ceil(sum(sizes) / capacity), sum(2 * size > capacity for size in sizes)) - 1
    )
    high, best_windows, step = None, [], 1
    while high is None or high - low > 1:
        num_windows = low + step if high is None else (low + high) // 2
        windows = partition_balanced(sizes, num_windows)
        if all(load <= capacity for load, _ in windows):
            high, best_windows = num_windows, windows
        else:
            low, step = num_windows, 2 * step
    return [members for _, members in best_windows]


def pack_windows_with_splits(sizes: Sequence[int], capacity: int) -> list[list[Piece]]:
    """Pack items like :func:`pack_windows`, but allow splitting so that windows are nearly full for any item sizes.

    Overflowing windows are trimmed to capacity and closed, and nearly full windows are closed too. The overflow is
    repacked into the open windows by differencing, adding windows whenever their total capacity is exceeded.
    """
    pieces = [Piece(item, 0, size) for item, size in enumerate(sizes)]
    min_gap = max(capacity * _MIN_GAP, 1)
    closed_windows, open_windows, num_placed = [], [], 0
    while num_placed < len(pieces):
        pending_sizes = [piece.length for piece in pieces[num_placed:]]
        num_windows = max(
            len(open_windows),
            ceil(
                (sum(pending_sizes) + sum(load for load, _ in open_windows)) / capacity
            ),
        )
        windows, open_windows, num_placed = (
            partition_balanced(pending_sizes, num_windows, num_placed, open_windows),
            [],
            len(pieces),
        )
        for load, members in windows:
            if load > capacity:
                _trim_overflow(members, load - capacity, pieces)
            (open_windows if capacity - load >= min_gap else closed_windows).append(
                (load, members)
            )
    return [
        [pieces[member] for member in members]
        for _, members in closed_windows + open_windows
    ]


def _trim_overflow(members: list[int], overflow: int, pieces: list[Piece]) -> None:
    """Trim ``overflow`` from the ends of a window's longest pieces and append the trimmed parts to ``pieces``."""
    members.sort(key=lambda member: pieces[member].length)
    while overflow:
        item, start, length = pieces[members[-1]]
        trim_length = min(overflow, length)
        pieces[members[-1]], overflow = (
            Piece(item, start, length - trim_length),
            overflow - trim_length,
        )
        pieces.append(Piece(item, start + length - trim_length, trim_length))
        if trim_length == length:
            members.pop()


def partition_balanced(
    sizes: Sequence[int],
    num_subsets: int,
    first_id: int = 0,
    initial: Sequence[Subset] = (),
) -> list[Subset]:
    """Partition items into at most ``num_subsets`` evenly loaded subsets, returned as (load, members) pairs.

    Items are numbered from ``first_id``. Each item starts as its own partition, and the ``initial`` subsets form one
    more. The two partitions with the largest spread between maximum and minimum load are repeatedly merged, pairing
    the heaviest subsets with the lightest so that the imbalances cancel. Each partition is stored as a heap of its
    non-empty subsets, so the cost of a merge scales with the smaller partition.
    """
    queue = [
        (-size, item, size, [(size, [item])])
        for item, size in enumerate(sizes, first_id)
    ]
    if initial := sorted(initial):
        queue.append(
            (
                initial[0][0] * (len(initial) == num_subsets) - initial[-1][0],
                -1,
                initial[-1][0],
                initial,
            )
        )
    heapq.heapify(queue)
    while len(queue) > 1:
        _, partition_id, max_load, larger = heapq.heappop(queue)
        _, _, other_max_load, smaller = heapq.heappop(queue)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        # The heaviest subsets on each side pair with empty ones, so only the lightest need merging.
        overlap = range(len(larger) + len(smaller) - num_subsets)
        ascending, descending = [heapq.heappop(larger) for _ in overlap], [
            heapq.heappop(smaller) for _ in overlap
        ][::-1]
        merged = [
            (load_a + load_b, items_a + items_b)
            for (load_a, items_a), (load_b, items_b) in zip(ascending, descending)
        ]
        for subset in smaller + merged:
            heapq.heappush(larger, subset)
        max_load = max(max_load, other_max_load, *(load for load, _ in merged))
        min_load = larger[0][0] if len(larger) == num_subsets else 0
        heapq.heappush(queue, (min_load - max_load, partition_id, max_load, larger))
    return queue[0][3] if queue else []
