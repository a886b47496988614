"""Batch text tokenization, with dictionary encoding so that each distinct token is processed only once."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from erario.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    combine_chunks,
)

WORD_CHARACTER = r"[^\x20\x09-\x0D]"


class TokenizedTexts:
    """A batch of texts tokenized on ASCII whitespace.

    The tokens of text ``i`` are the ``vocabulary`` entries at indices ``ids[offsets[i] : offsets[i + 1]]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        token_lists = pc.ascii_split_whitespace(combine_chunks(texts))
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.offsets = lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each entry of ``ids`` belongs to."""
        return lengths_to_parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each ``vocabulary`` entry, stable across batches."""
        token_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )

    def matching(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the ``vocabulary`` entries that contain a match for the regex."""
        return pc.match_substring_regex(self.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum token values for each text, given one value per ``vocabulary`` entry."""
        return np.bincount(self.owners, values[self.ids], len(self.counts)).astype(
            np.float64
        )
