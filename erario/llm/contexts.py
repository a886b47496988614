"""Task-local operations on the contexts of a probabilistic suffix tree (:mod:`erario.llm.suffix_tree`).

The *head* of the tree contains the root and the contexts that occur too often to be collected in a single task.
Each context directly below the head is the root of a *subtree*, which one task builds from that context's occurrences.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd

from erario.llm.arrays import ranges, mix_hashes
from erario.llm.packed import Values

ROOT = 0
CONTEXT_STATS = ("count", "successors", "own", "inherited", "log_ratios")

_DISCOUNT = 0.75


def extend_context(keys: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash keys of the contexts after prepending one word to each. The root's key is 0."""
    return mix_hashes(
        mix_hashes(keys.view(np.uint64) + 1) + word_hashes.view(np.uint64)
    ).view(np.int64)


def positions_in_text(lengths: np.ndarray) -> np.ndarray:
    """Return each token's zero-based position within its text, given the text lengths."""
    return ranges(np.zeros_like(lengths), lengths)


def smooth_counts(counts: np.ndarray, contexts: np.ndarray | int) -> np.ndarray:
    """Smooth successor counts, using add-one smoothing for the root and absolute discounting for other contexts."""
    return counts + np.where(contexts == ROOT, 1.0, -_DISCOUNT)


def compute_context_stats(
    contexts: np.ndarray, smoothed: np.ndarray, inherited: np.ndarray, size: int
) -> Values:
    """Aggregate the statistics of frequent successors by context.

    ``smoothed`` and ``inherited`` hold each successor's smoothed count after the context and after its suffix.
    """
    terms = {
        "successors": None,
        "own": smoothed,
        "inherited": inherited,
        "log_ratios": smoothed * np.log(smoothed / inherited),
    }
    return {name: np.bincount(contexts, values, size) for name, values in terms.items()}


class Verdicts(NamedTuple):
    """Divergence test results per context: whether it ``diverges``, and the log10 of its backoff weight and rarity.

    *Rarity* is the suffix's count divided by the context's count. It converts a count ratio to a probability ratio.
    """

    diverges: np.ndarray
    log_backoff: np.ndarray
    log_rarity: np.ndarray

    @classmethod
    def of(
        cls, stats: Values, suffix_counts: np.ndarray, min_divergence: float
    ) -> "Verdicts":
        """Run the divergence test on ``CONTEXT_STATS``. A context with no frequent successor backs off to its suffix."""
        results = cls(
            np.zeros(len(suffix_counts), bool), *np.zeros((2, len(suffix_counts)))
        )
        tested = np.flatnonzero(stats["successors"])
        count, successors, smoothed, inherited, log_ratios = (
            stats[name][tested] for name in CONTEXT_STATS
        )
        rarity = suffix_counts[tested] / count
        residual_mass = count - smoothed
        backoff = residual_mass / (suffix_counts[tested] - inherited) * rarity
        divergence = (
            log_ratios + smoothed * np.log(rarity) + residual_mass * np.log(backoff)
        )
        results.diverges[tested] = divergence >= min_divergence * successors
        results.log_backoff[tested], results.log_rarity[tested] = np.log10(
            backoff
        ), np.log10(rarity)
        return results

    def gains(
        self,
        contexts: np.ndarray,
        frequent: np.ndarray,
        smoothed: np.ndarray,
        inherited: np.ndarray,
    ) -> np.ndarray:
        """Return each successor's log10 probability gain from retaining its context.

        Successors not selected by ``frequent`` get the log10 backoff weight.
        """
        gains = self.log_backoff[contexts]
        gains[frequent] = (
            np.log10(smoothed / inherited) + self.log_rarity[contexts[frequent]]
        )
        return gains


class ContextWordPairs(NamedTuple):
    """The distinct (head context, word) pairs in a block of texts, with the root's pairs first.

    ``suffixes`` holds the index of the pair with the next shorter context. ``uses`` holds, for each context length,
    the token positions whose context is in the head and the indices of their pairs.
    """

    contexts: np.ndarray
    words: np.ndarray
    suffixes: np.ndarray
    uses: list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Head:
    """Head contexts in order of depth, identified by their index in ``keys``. ``suffixes`` maps each to its suffix."""

    keys: np.ndarray
    suffixes: np.ndarray
    depths: np.ndarray
    counts: np.ndarray | None = None
    verdicts: Verdicts | None = None

    def sequences(
        self, lengths: np.ndarray, words: np.ndarray, hashes: np.ndarray
    ) -> ContextWordPairs:
        """Extract the (context, word) pairs of texts, given their lengths and each token's index into ``hashes``."""
        history_lengths = positions_in_text(lengths)
        word_ids = np.arange(len(hashes))
        positions = np.flatnonzero(history_lengths)
        parts = [(np.full(len(hashes), ROOT), word_ids, word_ids)]
        occurrences = [(positions, words[positions])]
        contexts = self._index.get_indexer(extend_context(self.keys[:1], hashes))[
            words[positions - 1]
        ]
        while len(
            in_head := np.flatnonzero(
                (contexts > ROOT) & (history_lengths[positions] >= len(occurrences))
            )
        ):
            positions = positions[in_head]
            contexts = contexts[in_head]
            pair_ids, pairs = pd.factorize(contexts * len(hashes) + words[positions])
            suffixes = np.empty(len(pairs), np.int64)
            suffixes[pair_ids] = occurrences[-1][1][in_head]
            occurrences.append(
                (positions, pair_ids + sum(len(part[0]) for part in parts))
            )
            parts.append((*np.divmod(pairs, len(hashes)), suffixes))
            contexts = self._index.get_indexer(
                extend_context(
                    self.keys[contexts], hashes[words[positions - len(occurrences)]]
                )
            )
        return ContextWordPairs(*map(np.concatenate, zip(*parts)), occurrences)

    def tested(self, stats: Values, min_divergence: float) -> "Head":
        """Return a copy with counts and divergence test results.

        Every word is a successor of the root, so smoothing raises the root's count by the vocabulary size plus one.
        """
        counts = stats["count"].copy()
        successors = stats["successors"].copy()
        counts[ROOT], successors[ROOT] = counts[ROOT] + successors[ROOT] + 1, 0
        results = Verdicts.of(
            stats | {"successors": successors}, counts[self.suffixes], min_divergence
        )
        return replace(self, counts=counts, verdicts=results)

    def retained(self, required: np.ndarray) -> np.ndarray:
        """Return a mask of contexts that diverge, are ``required`` by a subtree, or are a suffix of a retained one."""
        retained = self.verdicts.diverges.copy()
        retained[required] = True
        for _ in range(self.depths[-1]):
            retained[self.suffixes[retained]] = True
        return retained

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)


def grow_subtrees(
    tokens: Values,
    history: list[np.ndarray],
    head: Head,
    min_count: int,
    min_divergence: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Build complete subtrees and return each token's log10 probability gain and the head contexts they require.

    Each token has a ``word``, its longest ``context`` in the head, the ``count`` of the word after that context, and a
    ``trains`` flag that marks training data. ``history`` holds the words preceding that context, nearest first. Words
    are integer IDs, with 0 where the context cannot be extended. An n-gram is counted only if its suffix is frequent.
    """
    vocab_size = int(max(words.max() for words in [tokens["word"], *history])) + 1
    active = np.arange(len(tokens["word"]))
    contexts = tokens["context"].astype(np.int64)
    counts = head.counts
    inherited = smooth_counts(tokens["count"], contexts) * (
        tokens["count"] >= min_count
    )
    levels = []
    for words in history:
        remaining = np.flatnonzero(words[active])
        active = active[remaining]
        inherited = inherited[remaining]
        contexts, pairs = pd.factorize(contexts[remaining] * vocab_size + words[active])
        suffixes = pairs // vocab_size
        is_training = tokens["trains"][active]
        suffix_counts = counts[suffixes]
        counts = np.bincount(contexts, is_training, len(pairs))

        candidates = np.flatnonzero((inherited > 0) & (counts >= min_count)[contexts])
        pair_ids, pairs = pd.factorize(
            contexts[candidates] * vocab_size + tokens["word"][active[candidates]]
        )
        pair_counts = np.bincount(pair_ids, is_training[candidates], len(pairs))
        pair_inherited = np.empty(len(pairs))
        pair_inherited[pair_ids], frequent = inherited[candidates], np.flatnonzero(
            pair_counts >= min_count
        )
        pair_contexts = pairs // vocab_size
        smoothed = (pair_counts - _DISCOUNT) * (pair_counts >= min_count)
        stats = compute_context_stats(
            pair_contexts[frequent],
            smoothed[frequent],
            pair_inherited[frequent],
            len(counts),
        ) | {"count": counts}
        results = Verdicts.of(stats, suffix_counts, min_divergence)
        gains = results.log_backoff[contexts]
        inherited = np.zeros(len(active))
        gains[candidates] = results.gains(
            pair_contexts, frequent, smoothed[frequent], pair_inherited[frequent]
        )[pair_ids]
        inherited[candidates] = smoothed[pair_ids]

        # Prune contexts with no frequent successor, since their descendants cannot have one either.
        remaining = np.flatnonzero((stats["successors"] > 0)[contexts])
        active = active[remaining]
        contexts = contexts[remaining]
        inherited = inherited[remaining]
        levels.append((active, contexts, gains[remaining], results.diverges, suffixes))

    total_gains = np.zeros(len(tokens["word"]))
    required = active[:0]
    for active, contexts, gains, retained, suffixes in reversed(levels):
        retained[required] = True
        total_gains[active] += gains * retained[contexts]
        required = suffixes[retained]
    return total_gains, np.unique(required)
