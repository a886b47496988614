"""Byte-level BPE tokenization of Arrow arrays on executors, using a ``tokenizers`` vocabulary.

Token ids are packed into binary values as little-endian unsigned 32-bit integers. This is the format trainers read,
and it is far cheaper for Spark to transfer than arrays.
"""

import json
import os
import re
from functools import cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from erario.llm.arrays import (
    TOKEN_DTYPE,
    binary_array,
    chunk_slices,
    lengths_to_offsets,
    to_bytes_and_offsets,
)
from erario.llm.merges import Merges

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Character pairs that the pre-tokenizer always splits between, regardless of the surrounding text.
SAFE_BOUNDARY_PATTERN = re.compile(r"\S[ \n\r\t]|[^\W_][,.;:!?/+=)、。，]")

# The second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

# Plain words make up most text: Latin, Greek or Cyrillic letters with an optional leading space or line feed and
# optional trailing punctuation. The pre-tokenizer splits them only after the line feed and before the punctuation.
_PUNCTUATION = b'!"#$%&()*,.:;?'
_PLAIN_WORD_PATTERN = (
    rf"\A[ \n]?[^\PL\x{{530}}-\x{{10FFFF}}]+[{_PUNCTUATION.decode()}]*\z"
)
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION))
_MAX_PLAIN_WORD_LENGTH = 48
_WORD_BYTES_PER_BATCH = 2**17


class ByteLevelBpe:
    """A tokenizer that exactly matches the ``tokenizers`` library without special tokens, truncation or padding.

    Texts are split before whitespace, where no token can cross, and each distinct word is encoded once. Plain words
    use vectorized NumPy merges, which are several times faster; all other words fall back to the library.
    """

    def __init__(self, path: str | os.PathLike | None = None):
        """Load a ``tokenizer.json``. Defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory."""
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        config = json.loads(self._definition)
        _require_plain_byte_level(config)
        self._spellings = _spellings(config)
        self._sizes = np.diff(to_bytes_and_offsets(self._spellings)[1])
        self._merges = _merges(config["model"])
        self._added_tokens = [token["content"] for token in config["added_tokens"]]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Null is treated as empty."""
        data, offsets = to_bytes_and_offsets(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = (
            binary_array(data, boundaries).view(pa.large_string()).dictionary_encode()
        )
        ids, word_offsets = to_bytes_and_offsets(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return binary_array(
            ids, word_offsets[np.searchsorted(boundaries, offsets)]
        ).cast(pa.binary())

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each value to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        data, offsets = to_bytes_and_offsets(encoded)
        token_bytes, token_offsets = self._spell(data.view(TOKEN_DTYPE))
        texts = binary_array(
            token_bytes, token_offsets[offsets // TOKEN_DTYPE.itemsize]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def ids_of(self, *parts: str) -> np.ndarray:
        """Encode each part separately and return the concatenated token ids."""
        (encoding,) = self._library.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_DTYPE)

    def bytes_of(self, ids: np.ndarray) -> bytes:
        return self._spell(ids)[0].tobytes()

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return to_bytes_and_offsets(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.and_(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN),
            pc.less_equal(pc.binary_length(words), _MAX_PLAIN_WORD_LENGTH),
        )
        if self._added_tokens:
            added_token_pattern = "|".join(
                rf"\Q{token}\E" for token in self._added_tokens
            )
            is_plain = pc.and_not(
                is_plain, pc.match_substring_regex(words, added_token_pattern)
            )
        plain_words = words.filter(is_plain)
        fallback_words = words.filter(pc.invert(is_plain))
        encoded = [
            self._by_library(fallback_words[rows])
            for rows in chunk_slices(fallback_words, _WORD_BYTES_PER_BATCH)
        ]
        encoded += [
            self._by_merging(plain_words[rows])
            for rows in chunk_slices(plain_words, _WORD_BYTES_PER_BATCH)
        ]
        inverse_order = np.empty(len(words), np.int64)
        inverse_order[
            np.argsort(is_plain.to_numpy(zero_copy_only=False), kind="stable")
        ] = np.arange(len(words))
        return (
            pa.chunked_array(encoded, pa.large_binary())
            .combine_chunks()
            .take(inverse_order)
        )

    def _by_merging(self, plain_words: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(plain_words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = np.diff(_IS_PUNCTUATION.take(data)) | (data[:-1] == 0x0A)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, token_offsets = self._merges.apply(data, boundaries)
        return binary_array(
            ids.astype(TOKEN_DTYPE),
            token_offsets[np.searchsorted(boundaries, offsets)] * TOKEN_DTYPE.itemsize,
        )

    def _by_library(self, words: pa.Array) -> pa.Array:
        ids = self.ids_of(*words.to_pylist())
        return binary_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._sizes[ids]), to_bytes_and_offsets(words)[1]
            )
            * TOKEN_DTYPE.itemsize,
        )

    @cached_property
    def _library(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of each space or line feed after a known non-whitespace character."""
    spaces = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev_byte = data.take(spaces - 1, mode="clip")
    second_prev_byte = data.take(spaces - 2, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = np.where(
        prev_byte < 0x80,
        prev_byte > 0x20,
        ~np.isin(second_prev_byte, _MULTIBYTE_SPACE_BYTES),
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: printable bytes to themselves, the rest to code points from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    extra_code_points = count(0x100)
    return [
        chr(byte if byte in printable else next(extra_code_points))
        for byte in range(0x100)
    ]


def _merges(model: dict) -> Merges:
    vocab = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    rules = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return Merges(
        np.array([vocab[character] for character in _bytes_to_unicode()]),
        np.array(rules),
    )


def _spellings(config: dict) -> pa.Array:
    """Build the id-to-bytes lookup table, with a trailing empty entry for out-of-range ids."""
    unicode_to_byte = {
        ord(character): byte for byte, character in enumerate(_bytes_to_unicode())
    }
    id_to_bytes = {
        i: token.translate(unicode_to_byte).encode("latin-1")
        for token, i in config["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
        pa.large_binary(),
    )


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_cross_word_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or SAFE_BOUNDARY_PATTERN.search(token["content"])
        for token in config["added_tokens"]
    )
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_plain_bpe = config["model"]["type"] == "BPE" and not any(
        map(config["model"].get, unsupported_options)
    )
    if (
        config["normalizer"]
        or has_cross_word_tokens
        or not (is_plain_byte_level and is_plain_bpe)
    ):
        raise ValueError(
            "Only plain byte-level BPE works, without a normalizer, a prefix space or added tokens that span words"
        )
