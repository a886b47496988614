"""Vectorized byte-pair encoding (BPE) merges over a batch of words."""

import numpy as np
import pandas as pd

from erario.llm.arrays import lengths_to_offsets, lengths_to_parent_indices

_GAP = -1
_LOW_BITS = 32


class Merges:
    """A BPE merge table. ``rules`` has one row of (left, right, merged) token ids per merge, highest priority first."""

    def __init__(self, byte_ids: np.ndarray, rules: np.ndarray):
        self._byte_ids = byte_ids
        self._merged = rules[:, 2]
        self._pairs = pd.Index(rules[:, 0] << _LOW_BITS | rules[:, 1])

    def apply(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words ``data[offsets[i] : offsets[i + 1]]``, returning token ids and per-word offsets.

        All words share one doubly linked list, delimited by sentinels. Each pass applies the highest-priority merge
        in every word, taking the leftmost on a tie, and recomputes priorities only for the two adjacent pairs.
        """
        bounds = offsets + np.arange(1, len(offsets) + 1)
        ids = np.full(bounds[-1], _GAP)
        ids[
            np.arange(1, len(data) + 1) + lengths_to_parent_indices(np.diff(offsets))
        ] = self._byte_ids[data]
        positions = np.arange(len(ids))
        prev_pos = positions - 1
        next_pos = positions + 1
        priorities = self._urgency(positions, ids, np.roll(ids, -1))

        # In descending order, the reduceat slices between active words are empty and cost nothing.
        active_spans = np.column_stack([bounds[:-1], bounds[1:] - 1])[::-1]
        while len(active_spans):
            best_merges = np.minimum.reduceat(
                priorities.view(np.uint64), active_spans.ravel()
            )[::2].view(np.int64)
            active_spans = active_spans.compress(best_merges >= 0, axis=0)
            best_merges = best_merges[best_merges >= 0]
            left = best_merges & (2**_LOW_BITS - 1)
            merged_ids = self._merged[best_merges >> _LOW_BITS]
            predecessor = prev_pos[left]
            right = next_pos[left]
            successor = next_pos[right]
            ids[left], ids[right], priorities[right] = merged_ids, _GAP, -1
            next_pos[left], prev_pos[successor] = successor, left
            priorities[predecessor] = self._urgency(
                predecessor, ids[predecessor], merged_ids
            )
            priorities[left] = self._urgency(left, merged_ids, ids[successor])
        return ids[ids != _GAP], lengths_to_offsets(ids != _GAP)[bounds]

    def _urgency(
        self, positions: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Return each pair's priority key, with the merge rank in the high bits and the position in the low bits.

        A pair with no merge rule gets a negative key, which sorts last when viewed as unsigned.
        """
        return (
            self._pairs.get_indexer(left_ids << _LOW_BITS | right_ids) << _LOW_BITS
            | positions
        )
