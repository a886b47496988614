"""Word shingling, MinHash signatures, and Bayesian candidate pruning on partial signatures."""

from dataclasses import dataclass
from functools import cached_property
from math import ceil, comb, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erario.llm.arrays import mix_hashes
from erario.llm.words import TokenizedTexts

NUM_HASHES = 256
HASHES_PER_STEP = 32
# The low 16 bits of each MinHash value are enough: a collision can only pass an extra pair to exact verification.
HASH_DTYPE = np.dtype("<u2")

_MULTIPLIERS = np.random.PCG64(2).random_raw(NUM_HASHES).astype(np.uint32) | 1
_BAND_WEIGHTS = np.random.PCG64(3).random_raw(NUM_HASHES) | 1
_SHINGLES_PER_BATCH = 512
_COLUMNS_PER_BATCH = 4096
# Above this many pairs per set, one matrix multiplication is cheaper than a lookup for each pair.
_DENSE_PAIRS = 8


@dataclass(frozen=True)
class Similarity:
    """The Jaccard similarity threshold for linking two texts, and the false-negative tolerance of the pair search.

    Each text is a set of lowercased shingles of ``shingle_words`` words; a shorter text is a single shingle. A pair
    exactly at ``threshold`` shares no LSH bucket with probability at most ``tolerance``, and more similar pairs are
    missed far less often. A candidate is pruned once its posterior probability of reaching the threshold falls below
    ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 3e-6

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.tolerance < 1
            and self.shingle_words > 0
            and self._bandings
        ):
            raise ValueError(f"{NUM_HASHES} hashes cannot serve {self}")

    @cached_property
    def _bandings(self) -> list[tuple[int, int]]:
        """The LSH (bands, rows per band) configurations that meet the tolerance, with the most selective last."""
        configs = (
            (ceil(log(self.tolerance) / log1p(-(self.threshold**rows))), rows)
            for rows in range(1, HASHES_PER_STEP + 1)
        )
        return [(bands, rows) for bands, rows in configs if bands * rows <= NUM_HASHES]

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching hashes a pair needs to remain a candidate after each comparison step.

        Under a uniform prior, m matches among n hashes give the similarity a Beta(m + 1, n - m + 1) posterior,
        whose mass above t equals the probability of at most m successes in n + 1 trials with success probability t.
        """
        t, min_matches = self.threshold, []
        for trials in range(HASHES_PER_STEP + 1, NUM_HASHES + 2, HASHES_PER_STEP):
            posterior = np.cumsum(
                [
                    comb(trials, m) * t**m * (1 - t) ** (trials - m)
                    for m in range(trials)
                ]
            )
            min_matches.append(
                min(int(np.searchsorted(posterior, self.tolerance)), trials - 1)
            )
        return min_matches

    def shingles(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return each text's 64-bit shingle hashes, including duplicates. Every text must have at least one word."""
        tokenized = TokenizedTexts(pc.utf8_lower(texts))
        padding = self.shingle_words - 1
        padded_hashes = np.zeros(len(tokenized.ids) + padding * len(texts), np.uint64)
        padded_hashes[np.arange(len(tokenized.ids)) + padding * tokenized.owners] = (
            tokenized.hashes[tokenized.ids]
        )
        hashes = np.zeros(len(padded_hashes) - padding, np.uint64)
        for shift in range(self.shingle_words):
            hashes = mix_hashes(hashes + padded_hashes[shift : shift + len(hashes)])
        starts = tokenized.offsets[:-1] + padding * np.arange(len(texts))
        return [
            hashes[start : start + count]
            for start, count in zip(starts, np.maximum(tokenized.counts - padding, 1))
        ]

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return each text's :meth:`shingles`, sorted in ascending order and deduplicated."""
        return [
            hashes[np.append(True, hashes[1:] != hashes[:-1])]
            for hashes in map(np.sort, self.shingles(texts))
        ]

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return the LSH bucket hash for each band of each signature."""
        bands, rows = self._bandings[-1]
        return (
            (signatures * _BAND_WEIGHTS)[:, : bands * rows]
            .reshape(-1, bands, rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally and return the candidate pairs that have enough matches at every step."""
        matches = np.zeros(len(left), np.int16)
        for start, min_matches in zip(
            range(0, NUM_HASHES, HASHES_PER_STEP), self.least_matches
        ):
            chunk = np.ascontiguousarray(signatures[:, start : start + HASHES_PER_STEP])
            matches += np.bitwise_count(
                np.packbits(chunk.take(left, 0) == chunk.take(right, 0)).view(
                    f"u{HASHES_PER_STEP // 8}"
                )
            )
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def verify(
        self, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of :meth:`shingle_sets` whose exact Jaccard similarity meets the threshold."""
        if len(left) > _DENSE_PAIRS * len(sets):
            intersection_sizes = _pairwise_intersection_sizes(sets)[left, right]
        else:
            intersection_sizes = np.array(
                [_intersection_size(sets[i], sets[j]) for i, j in zip(left, right)]
            )
        sizes = np.array([len(members) for members in sets])
        is_similar = (
            intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
            >= self.threshold
        )
        return left[is_similar], right[is_similar]


def compute_signatures(shingles: list[np.ndarray]) -> np.ndarray:
    """Compute each text's MinHash signature: its minimum shingle hash under each of ``NUM_HASHES`` permutations."""
    signatures = np.full(
        (len(shingles), NUM_HASHES), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, hashes in zip(signatures, shingles):
        keys = hashes.astype(np.uint32) | 1
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            permuted = keys[start : start + _SHINGLES_PER_BATCH, None] * _MULTIPLIERS
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return signatures.astype(HASH_DTYPE)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(
        left.take(np.searchsorted(left, right), mode="clip") == right
    )


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every pair of different sets by blockwise products of their incidence matrix.

    Values that occur in only one set get no column. Among near duplicates, this excludes most distinct values.
    """
    values = np.concatenate(sets)
    order = np.argsort(values)
    is_duplicate = np.append(False, np.diff(values[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        order[is_shared]
    ]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    intersection_sizes = np.zeros((len(sets), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        block = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH]))
        incidence = np.zeros((len(sets), columns[block][-1] - start + 1), np.float32)
        incidence[set_indices[block], columns[block] - start] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes
