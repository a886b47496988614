"""Byte-pair encoding (BPE) that selects the next merge with a segment tree over a piece's byte positions.

Each leaf stores the rank of the token pair starting at its position in the high bits, and the position in the low
bits. Each internal node stores the minimum of its children, so the root is the leftmost pair with the lowest rank.
A merge updates three leaves: those of the two tokens and of the preceding live token. A piece of n bytes therefore
takes O(n log n) steps, compared with O(n^2) when rescanning all pairs for each merge.

Pieces whose trees have the same height are merged in a vectorized batch, one merge per piece in each step. When there
are too few to amortize NumPy's per-step overhead, as with very long pieces, each is merged separately in pure Python.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd

from erario.llm.arrays import lengths_to_offsets, ranges

_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_NO_PAIR = np.iinfo(np.int64).max
_NO_TOKEN = -1
_LEAVES_PER_BATCH = 2**17
_MIN_VECTORIZED_TREES = 16


class PairRanks:
    """A BPE vocabulary in which two tokens merge if their concatenation is a token, whose id is the pair's rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._by_pair = {
            ranks[token[:split]] << _POSITION_BITS
            | ranks[token[split:]]: rank << _POSITION_BITS
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self._by_pair), np.int64)
        self._merged = np.array([*self._by_pair.values(), _NO_PAIR])
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

    def merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces ``data[offsets[i] : offsets[i + 1]]`` and return the token ids and per-piece offsets."""
        tokens = self._byte_ids[data]
        lengths = np.diff(offsets)
        # A padding leaf after each piece prevents merges across piece boundaries.
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[lengths > 1]).tolist():
            piece_idx = np.flatnonzero(heights == height)
            batch_size = max(_LEAVES_PER_BATCH >> height, 1)
            for batch in np.split(
                piece_idx, range(batch_size, len(piece_idx), batch_size)
            ):
                positions = ranges(offsets[batch], lengths[batch])
                leaves = ranges(np.arange(len(batch)) << height, lengths[batch])
                padded = np.full(len(batch) << height, _NO_TOKEN)
                padded[leaves] = tokens[positions]
                if len(batch) >= _MIN_VECTORIZED_TREES:
                    self._merge_side_by_side(padded, height)
                else:
                    for piece in padded.reshape(len(batch), -1):
                        self._merge_alone(piece, height)
                tokens[positions] = padded[leaves]
        is_live = tokens != _NO_TOKEN
        return tokens[is_live], lengths_to_offsets(is_live)[offsets]

    def _merge_side_by_side(self, tokens: np.ndarray, height: int) -> None:
        """Merge pieces with a stride of ``2**height`` in place. A token stays at the position of its first byte."""
        positions = np.arange(len(tokens))
        # Each piece is a circular linked list, so its first token is preceded by a padding leaf of the same tree.
        prev_pos, next_pos = (
            np.roll(positions.reshape(-1, 2**height), shift, axis=1).ravel()
            for shift in (1, -1)
        )
        trees = MinimumTrees(
            self._leaf_values(positions, tokens, tokens[next_pos]), height
        )
        roots = trees.roots()
        while len(roots := roots[roots != _NO_PAIR]):
            left = roots & _POSITION_MASK
            merged = roots >> _POSITION_BITS
            previous, right = prev_pos[left], next_pos[left]
            following = next_pos[right]
            tokens[left], tokens[right] = merged, _NO_TOKEN
            next_pos[left], prev_pos[following] = following, left
            trees.update(right, np.full(len(right), _NO_PAIR))
            trees.update(
                previous, self._leaf_values(previous, tokens[previous], merged)
            )
            roots = trees.update(
                left, self._leaf_values(left, merged, tokens[following])
            )

    def _merge_alone(self, piece: np.ndarray, height: int) -> None:
        """Merge a single piece in place, using memoryviews to avoid storing a Python object per element."""
        num_leaves = len(piece)
        positions = np.arange(len(piece), dtype=np.uint32)
        nodes = MinimumTrees(
            self._leaf_values(positions, piece, np.roll(piece, -1)), height
        ).as_heap()
        tokens, tree, prev_pos, next_pos = map(
            memoryview, (piece, nodes, np.roll(positions, 1), np.roll(positions, -1))
        )

        def update_leaf(position: int) -> None:
            value = (
                self._by_pair.get(
                    tokens[position] << _POSITION_BITS | tokens[next_pos[position]],
                    _NO_PAIR,
                )
                | position
            )
            node = num_leaves + position
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node = node >> 1

        while tree[1] != _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            tokens[left], tokens[right] = tree[1] >> _POSITION_BITS, _NO_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (right, prev_pos[left], left):
                update_leaf(position)

    def _leaf_values(
        self, positions: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return (
            self._merged[self._pairs.get_indexer(left << _POSITION_BITS | right)]
            | positions
        )


class MinimumTrees:
    """Segment trees of equal height over consecutive runs of ``2**height`` leaves, stored level by level."""

    def __init__(self, leaves: np.ndarray, height: int):
        self._levels = [leaves]
        for _ in range(height):
            self._levels.append(
                np.minimum(self._levels[-1][::2], self._levels[-1][1::2])
            )

    def roots(self) -> np.ndarray:
        return self._levels[-1]

    def as_heap(self) -> np.ndarray:
        """Return a single tree in binary heap layout: node 1 is the root and node i has children 2i and 2i + 1."""
        return np.concatenate([[_NO_PAIR], *reversed(self._levels)])

    def update(self, leaves: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Set at most one leaf of each tree, and return the new roots of those trees."""
        nodes = leaves
        for level in self._levels[:-1]:
            level[nodes] = values
            values = np.minimum(values, level[nodes ^ 1])
            nodes = nodes >> 1
        self._levels[-1][nodes] = values
        return values
