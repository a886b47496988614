"""Ordering of vectors along randomly rotated and shifted Hilbert curves."""

from dataclasses import dataclass, replace

import numpy as np

_AXES = 10
_BITS = 6
_DEVIATIONS = 3.0
_MAX_SHIFT = 0.1


@dataclass(frozen=True)
class Curve:
    """A projection into the unit cube, with the boundary keys that range-partition its Hilbert curve."""

    projection: np.ndarray
    shift: np.ndarray
    boundaries: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_ranges: int, rng: np.random.Generator
    ) -> "Curve":
        """Fit a curve that splits the sample into equal-frequency ranges, on random axes biased to high variance."""
        centred = (sample - sample.mean(axis=0)) / (np.abs(sample).max() or 1.0)
        directions = rng.normal(size=(sample.shape[1], min(_AXES, sample.shape[1])))
        axes = np.linalg.qr(centred.T @ (centred @ directions))[0]
        max_std = (sample @ axes).std(axis=0).max() or 1.0
        projection = axes * (1 - _MAX_SHIFT) / (2 * _DEVIATIONS * max_std)
        centre = 0.5 + rng.uniform(-_MAX_SHIFT / 2, _MAX_SHIFT / 2, axes.shape[1])
        curve = cls(
            projection, centre - sample.mean(axis=0) @ projection, np.empty(0, np.int64)
        )
        keys = np.sort(curve.keys(sample))
        return replace(
            curve,
            boundaries=np.unique(
                keys[np.arange(1, num_ranges) * len(keys) // num_ranges]
            ),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        cells = np.clip(
            (vectors @ self.projection + self.shift) * 2**_BITS, 0, 2**_BITS - 1
        )
        return hilbert_keys(cells.astype(np.int64), _BITS)

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            self.boundaries, self.keys(vectors), side="right"
        ).astype(np.int32)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, which must be below ``2**bits`` (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            # Transform into this level's sub-cube: invert the first axis's low bits, or swap them with this axis's.
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys
