"""An inverted index shard whose posting lists are clustered into blocks of similar documents (Bruch et al., 2024).

A document is a sparse vector with an *impact* for each of its terms, and its score is the dot product of that vector
with the query weights. Each posting list is clustered into blocks of similar documents, and a block's *summary* holds
the maximum impact of each term in the block. The dot product with the summary is an upper bound on the score of every
document in the block, so a block is skipped only if none of them can reach the top k.

Term ids are assigned by descending document frequency, and a search processes posting lists rarest first. A document
containing a rarer query term has then already been handled in that term's list, so a summary only needs term ids up to
that of its own list. This keeps summaries small, and their bounds tightest in the longest lists. A list that fits in
one block has no summary and is always scanned.
"""

from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erario.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    to_bytes_and_offsets,
)
from erario.llm.words import TokenizedTexts

MAX_SHARD_DOCUMENTS = 4096

# Storage dtypes of a shard's arrays.
DICTIONARY_TYPES = {"term_bytes": "u1", "term_lengths": "<i4", "list_sizes": "<i4"}
SHARD_TYPES = {
    "doc_ids": "<i8",
    "norms": "<i8",
    **DICTIONARY_TYPES,
    "members": "<i2",
    "frequencies": "<i4",
    "block_counts": "<i4",
    "block_sizes": "<i4",
    "summaries": "u1",
}

# Impacts are below one million. Summaries quantize them to one byte, rounding up to remain upper bounds.
_SUMMARY_STEP = ceil(10**6 / 255)
_MAX_BLOCKED_LISTS = 4096
_SKETCH_DIMENSIONS = 32


def compute_impacts(frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Compute Okapi BM25 term frequency saturation (k1 = 2) as integers. ``norms`` is 100 at average length."""
    frequencies = frequencies.astype(np.int64)
    return 10**9 * frequencies // (1000 * frequencies + 20 * norms)


@dataclass(frozen=True)
class Shard:
    """An index shard stored as flat arrays. Postings (``members``, ``frequencies``) are ordered by list, then block.

    Only the first ``len(block_counts)`` lists are split into blocks. List t has a summary of t + 1 bytes per block.
    """

    doc_ids: np.ndarray
    norms: np.ndarray
    term_bytes: np.ndarray
    term_lengths: np.ndarray
    list_sizes: np.ndarray
    members: np.ndarray
    frequencies: np.ndarray
    block_counts: np.ndarray
    block_sizes: np.ndarray
    summaries: np.ndarray

    @classmethod
    def build(
        cls,
        doc_ids: np.ndarray,
        norms: np.ndarray,
        terms: TokenizedTexts,
        block_size: int,
    ) -> "Shard":
        """Index at most ``MAX_SHARD_DOCUMENTS`` texts, in blocks of ``block_size`` postings on average."""
        term_doc_keys, frequencies = np.unique(
            terms.ids.astype(np.int64) * len(doc_ids) + terms.owners, return_counts=True
        )
        sizes = np.bincount(
            term_doc_keys // len(doc_ids), minlength=len(terms.vocabulary)
        )
        term_order = np.argsort(-sizes, kind="stable")
        postings = ranges(lengths_to_offsets(sizes)[term_order], sizes[term_order])
        sizes = sizes[term_order]
        doc_idx = term_doc_keys[postings] % len(doc_ids)
        frequencies = frequencies[postings]
        starts = lengths_to_offsets(sizes)

        num_blocked_lists = min(int((sizes > block_size).sum()), _MAX_BLOCKED_LISTS)
        blocked_doc_idx = doc_idx[: starts[num_blocked_lists]]
        vectors = np.zeros((len(doc_ids), num_blocked_lists), np.uint8)
        impacts = compute_impacts(
            frequencies[: len(blocked_doc_idx)], norms[blocked_doc_idx]
        )
        vectors[
            blocked_doc_idx, lengths_to_parent_indices(sizes[:num_blocked_lists])
        ] = -(-impacts // _SUMMARY_STEP)
        rng = np.random.default_rng(0)
        sketches = _compute_sketches(vectors, sizes[:num_blocked_lists], rng)
        block_counts = []
        block_sizes = []
        summaries = []
        for term_id in range(num_blocked_lists):
            list_slice = slice(starts[term_id], starts[term_id + 1])
            order, counts = _cluster_sketches(
                sketches[doc_idx[list_slice]], ceil(sizes[term_id] / block_size), rng
            )
            doc_idx[list_slice], frequencies[list_slice] = (
                doc_idx[list_slice][order],
                frequencies[list_slice][order],
            )
            list_vectors = vectors[doc_idx[list_slice], : term_id + 1]
            summaries += [
                list_vectors[end - count : end].max(axis=0)
                for count, end in zip(counts, counts.cumsum())
            ]
            block_counts.append(len(counts))
            block_sizes += counts.tolist()

        term_bytes, term_offsets = to_bytes_and_offsets(
            terms.vocabulary.take(term_order)
        )
        blocks = (
            np.array(block_counts),
            np.array(block_sizes),
            np.concatenate([*summaries, vectors.ravel()[:0]]),
        )
        return cls(
            doc_ids,
            norms,
            term_bytes,
            np.diff(term_offsets),
            sizes,
            doc_idx,
            frequencies,
            *blocks,
        )


def lookup_term_ids(
    terms: pa.Array, term_bytes: np.ndarray, term_lengths: np.ndarray
) -> np.ndarray:
    """Return the id of each term in a shard's dictionary, or -1 if it is missing. ``terms`` must be distinct."""
    positions = (
        pc.index_in(
            binary_array(term_bytes, lengths_to_offsets(term_lengths)), value_set=terms
        )
        .fill_null(-1)
        .to_numpy()
    )
    term_ids = np.full(len(terms), -1)
    term_ids[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
    return term_ids


def _compute_sketches(
    vectors: np.ndarray, list_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly project the IDF-weighted documents to short unit vectors that roughly preserve cosine similarity."""
    projection = rng.standard_normal((vectors.shape[1], _SKETCH_DIMENSIONS), np.float32)
    projection *= np.log1p(len(vectors) / list_sizes, dtype=np.float32)[:, None]
    sketches = np.vstack([chunk @ projection for chunk in np.array_split(vectors, 8)])
    return sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1)


def _cluster_sketches(
    sketches: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster rows around ``num_clusters`` randomly sampled rows. Return the new row order and the cluster sizes."""
    cluster_ids = (
        sketches @ sketches[rng.integers(len(sketches), size=num_clusters)].T
    ).argmax(axis=1)
    sizes = np.bincount(cluster_ids)
    return np.argsort(cluster_ids, kind="stable"), sizes[sizes > 0]


class TopKCollector:
    """Tracks a query's top ``k`` documents, ordered by descending score and then id, and how many were ``scored``."""

    def __init__(self, k: int):
        self.k, self.scored = k, 0
        self.scores = self.doc_ids = np.empty(0, np.int64)

    @property
    def floor(self) -> int:
        """The minimum score a document needs to enter the top k."""
        return self.scores[-1] if len(self.scores) == self.k else 1

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        self.scored += len(scores)
        if (is_competitive := scores >= self.floor).any():
            doc_ids = np.append(self.doc_ids, doc_ids[is_competitive])
            scores = np.append(self.scores, scores[is_competitive])
            top_k = np.lexsort((doc_ids, -scores))[: self.k]
            self.doc_ids, self.scores = doc_ids[top_k], scores[top_k]


class ShardSearch:
    """Searches one shard for queries whose terms are a subset of ``terms``."""

    def __init__(self, shard: Shard, terms: pa.Array):
        self._shard = shard
        self._blocked = len(shard.block_counts)
        self._numbers = lookup_term_ids(terms, shard.term_bytes, shard.term_lengths)
        self._list_starts = lengths_to_offsets(shard.list_sizes)
        self._block_starts = lengths_to_offsets(shard.block_counts)
        self._summary_starts = lengths_to_offsets(
            shard.block_counts * np.arange(1, self._blocked + 1)
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, collector: TopKCollector
    ) -> None:
        """Collect every document that may reach the top k. ``terms`` holds indices into the constructor's terms."""
        order = np.argsort(self._numbers[terms])
        term_ids, weights = self._numbers[terms][order], weights[order]
        blocked_start, rare_start = np.searchsorted(term_ids, [0, self._blocked])
        doc_idx, impacts, list_idx = self._postings(term_ids[rare_start:])
        rare_scores = np.zeros(len(self._shard.doc_ids), np.int64)
        np.add.at(rare_scores, doc_idx, impacts * weights[rare_start:][list_idx])

        term_ids, weights = (
            term_ids[blocked_start:rare_start],
            weights[blocked_start:rare_start],
        )
        columns, (vectors, max_impacts) = (
            np.searchsorted(self._asked, term_ids),
            self._forward_index,
        )
        # Upper bound on the score contribution of each prefix of the terms.
        upper_bounds = lengths_to_offsets(weights * max_impacts[columns])

        def score_and_collect(documents: np.ndarray) -> None:
            scores = (
                rare_scores[documents] + vectors[documents[:, None], columns] @ weights
            )
            collector.offer(self._shard.doc_ids[documents], scores)

        is_processed = rare_scores > 0
        score_and_collect(
            np.flatnonzero(
                is_processed & (rare_scores + upper_bounds[-1] >= collector.floor)
            )
        )
        for num_terms in range(len(term_ids), 0, -1):
            if upper_bounds[num_terms] < collector.floor:
                break
            candidates = self._promising(
                term_ids[:num_terms], weights[:num_terms], collector.floor
            )
            score_and_collect(candidates[~is_processed[candidates]])
            is_processed[self._members(term_ids[num_terms - 1])] = True

    def _promising(
        self, term_ids: np.ndarray, weights: np.ndarray, min_score: int
    ) -> np.ndarray:
        """Return the documents in the last term's posting list whose block upper bound is at least ``min_score``."""
        shard, term_id = self._shard, term_ids[-1]
        summaries = shard.summaries[
            self._summary_starts[term_id] : self._summary_starts[term_id + 1]
        ].reshape(-1, term_id + 1)
        upper_bounds = summaries[:, term_ids] @ weights * _SUMMARY_STEP
        sizes = shard.block_sizes[
            self._block_starts[term_id] : self._block_starts[term_id + 1]
        ]
        return self._members(term_id)[np.repeat(upper_bounds >= min_score, sizes)]

    def _members(self, term_id: int) -> np.ndarray:
        return self._shard.members[
            self._list_starts[term_id] : self._list_starts[term_id + 1]
        ]

    def _postings(
        self, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, impact and index into ``term_ids`` for each posting of the given terms."""
        shard = self._shard
        sizes = self._shard.list_sizes[term_ids]
        postings = ranges(self._list_starts[term_ids], sizes)
        doc_idx = shard.members[postings]
        return (
            doc_idx,
            compute_impacts(shard.frequencies[postings], shard.norms[doc_idx]),
            lengths_to_parent_indices(sizes),
        )

    @cached_property
    def _asked(self) -> np.ndarray:
        """The sorted ids of the query terms whose posting lists are split into blocks."""
        return np.sort(
            self._numbers[(self._numbers >= 0) & (self._numbers < self._blocked)]
        )

    @cached_property
    def _forward_index(self) -> tuple[np.ndarray, np.ndarray]:
        """The document-term matrix of exact impacts for the terms in ``_asked``, and the maximum impact per term."""
        doc_idx, impacts, list_idx = self._postings(self._asked)
        vectors = np.zeros((len(self._shard.doc_ids), len(self._asked)), np.int32)
        vectors[doc_idx, list_idx] = impacts
        return vectors, vectors.max(axis=0)
