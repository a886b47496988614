"""BPE encoding and decoding using the ranks in a ``.tiktoken`` file, producing the same token ids as tiktoken.

Texts are encoded map-side, so there is no shuffle. Each task pre-tokenizes a batch of texts into pieces
(:mod:`erario.llm.pieces`) and applies the merges once per distinct piece (:mod:`erario.llm.pair_trees`).
"""

import os
from base64 import b64decode
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.arrays import TOKEN_DTYPE, binary_array, to_bytes_and_offsets
from erario.llm.frames import sanitize_text, text_udf
from erario.llm.pair_trees import PairRanks
from erario.llm.pieces import PreTokenizer

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"


class RankedVocabulary:
    """A byte-level BPE vocabulary in which each token's rank is also its id. Every single byte must be a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError("Every byte needs a rank, and no two tokens may share one")
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.large_binary()
        )
        self._pairs = PairRanks(ranks)
        self._splitter = PreTokenizer()

    @classmethod
    def read(cls, path: str | os.PathLike | None = None) -> "RankedVocabulary":
        """Load a file with one base64 token and its rank per line. Defaults to ``DEFAULT_RANKS`` in $TOKENIZER_DIR."""
        fields = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
            .read_bytes()
            .split()
        )
        return cls(
            dict(zip(map(b64decode, fields[::2]), map(int, fields[1::2]), strict=True))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Nulls are treated as empty."""
        data, offsets = to_bytes_and_offsets(texts)
        boundaries = self._splitter.cuts(data, offsets)
        pieces = binary_array(data, boundaries).dictionary_encode()
        ids, piece_offsets = to_bytes_and_offsets(
            self._encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return binary_array(
            ids, piece_offsets[np.searchsorted(boundaries, offsets)]
        ).cast(pa.binary())

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode packed token ids to bytes. Nulls are treated as empty, and unknown ids are skipped."""
        data, offsets = to_bytes_and_offsets(encoded)
        token_bytes, token_offsets = to_bytes_and_offsets(
            self._spellings.take(
                np.minimum(data.view(TOKEN_DTYPE), len(self._spellings) - 1)
            )
        )
        return binary_array(
            token_bytes, token_offsets[offsets // TOKEN_DTYPE.itemsize]
        ).cast(pa.binary())

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece. A piece that is already a token gets that id, even if merging would not produce it."""
        matched_ids = pc.index_in(pieces, value_set=self._spellings)
        single_tokens = _pack_token_ids(
            matched_ids.fill_null(0).to_numpy(), np.arange(len(pieces) + 1)
        )
        merged = _pack_token_ids(
            *self._pairs.merge(
                *to_bytes_and_offsets(pieces.filter(matched_ids.is_null()))
            )
        )
        return pc.replace_with_mask(single_tokens, matched_ids.is_null(), merged)


def encode(docs: DataFrame, vocabulary: RankedVocabulary) -> DataFrame:
    """Tokenize each row's ``text`` into ``ids``, a binary column of little-endian unsigned 32-bit integers.

    Null or empty text produces no ids, and special tokens are encoded as ordinary text. When two pairs have equal
    rank, the leftmost merges first. Rows are encoded independently, with no truncation or deduplication, and empty
    input gives an empty result. An existing ``ids`` column is overwritten, and all other columns are preserved.
    """
    # Mark the UDF as nondeterministic so that Spark does not re-encode the text for every reference to its ids.
    return docs.withColumn(
        "ids",
        _vocabulary_udf(RankedVocabulary.encode, vocabulary, docs).asNondeterministic()(
            sanitize_text()
        ),
    )


def decode(df: DataFrame, vocabulary: RankedVocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column, overwriting any existing column of that name.

    Null ids decode to empty bytes, and unknown ids are skipped. The result is binary rather than a string because
    a slice of a longer token sequence may start or end in the middle of a character.
    """
    return df.withColumn(
        "decoded",
        _vocabulary_udf(RankedVocabulary.decode, vocabulary, df)(F.col("ids")),
    )


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(ids.astype(TOKEN_DTYPE), offsets * TOKEN_DTYPE.itemsize)


def _vocabulary_udf(
    method: Callable, vocabulary: RankedVocabulary, df: DataFrame
) -> Callable[[Column], Column]:
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary)
    return text_udf(
        df.sparkSession,
        lambda values: method(broadcast_vocabulary.value, values),
        "binary",
    )
