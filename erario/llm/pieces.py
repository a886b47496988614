"""Vectorized pre-tokenization: split batches of texts into the pieces that byte-level BPE encodes separately.

The pieces are the matches of ``PATTERN``. Each boundary depends only on the classes of a few surrounding characters,
so all boundaries are computed at once, several times faster than with a regular expression.
"""

import numpy as np
import tiktoken

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The contraction suffixes and character classes that the pattern distinguishes.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_UNSEEN, _LETTER, _NUMBER, _WHITE, _OTHER = range(5)
_KIND_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _WHITE: r"\s"}

_SPACE, _APOSTROPHE = b" '"


class PreTokenizer:
    """Finds piece boundaries, caching the class of each character it encounters.

    Which characters count as letters or numbers depends on the Unicode version. Each new character is classified by
    ``tiktoken`` itself, so the pieces match that library's for any text.
    """

    def __init__(self):
        self._kinds = np.zeros(0x110000, np.uint8)
        self._learn(np.arange(0x80))

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return piece start offsets and the final end offset for UTF-8 texts ``data[offsets[i] : offsets[i + 1]]``."""
        char_classes = self._kinds_of(data)
        is_whitespace = char_classes == _WHITE
        is_text_start = np.zeros(len(data) + 3, bool)
        is_text_start[offsets] = True
        is_boundary = is_text_start[:-2].copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before non-whitespace. A plain space prefixes the next piece.
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1 : len(data)]
        )
        is_boundary[last_whitespace + 1] = data[last_whitespace] != _SPACE
        for _ in range(2):
            last_whitespace -= _is_continuation_byte(data[last_whitespace])
        is_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero((data == _APOSTROPHE) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, start=1):
                matches = matches[
                    ~is_text_start[matches + distance]
                    & (data.take(matches + distance, mode="clip") == letter)
                ]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return np.flatnonzero(is_boundary)

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._kinds[:0x100]), np.uint8
        )
        non_ascii_idx = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn(np.unique(code_points[self._kinds[code_points] == _UNSEEN]))
        char_classes[non_ascii_idx] = self._kinds[code_points][
            np.cumsum(~_is_continuation_byte(data[non_ascii_idx])) - 1
        ]
        return char_classes

    def _learn(self, code_points: np.ndarray) -> None:
        self._kinds[code_points] = _OTHER
        text = "".join(map(chr, code_points))
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        for char_class, pattern in _KIND_PATTERNS.items() if text else ():
            matcher = tiktoken.Encoding(
                pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
            )
            self._kinds[[*map(ord, bytes(matcher.encode_ordinary(text)).decode())]] = (
                char_class
            )


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
