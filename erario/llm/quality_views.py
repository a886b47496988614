"""Feature extraction for the quality classifier's two views: document content and page metadata."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.arrays import (
    list_array_to_matrix,
    lengths_to_offsets,
    to_bytes_and_offsets,
)
from erario.llm.frames import sanitize_text
from erario.llm.words import TokenizedTexts

METADATA_COLUMNS = ("source", "lang", "n_chars")

_BYTE_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
]
_WORD_BUCKETS = 128
# Downweight the many word buckets so that a classifier needs more evidence for them than for the handcrafted features.
_BAG_OF_WORDS_WEIGHT = 0.1
_NUM_METADATA_FEATURES = 6

CONTENT_WIDTH = len(_BYTE_CLASSES) + 9 + _WORD_BUCKETS
METADATA_WIDTH = 256


def content_view(texts: pa.Array) -> np.ndarray:
    """Compute each text's relative frequencies of character classes, word classes, repetitions and hashed words.

    A square-root transform stabilizes the variance across rare and common features.
    """
    words = TokenizedTexts(texts)
    data, offsets = to_bytes_and_offsets(words.vocabulary)
    word_lengths = np.diff(offsets)
    byte_class_counts = [
        words.totals(
            np.diff(lengths_to_offsets(np.isin(data, list(byte_class)))[offsets])
        )
        for byte_class in _BYTE_CLASSES
    ]
    word_class_masks = [
        pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False),
        ~words.matching(r"\pL"),
        np.isin(data[offsets[1:] - 1], list(b".?")),
        word_lengths <= 3,
        word_lengths >= 20,
    ]
    bucket_ids = (
        words.owners * _WORD_BUCKETS
        + (words.hashes % _WORD_BUCKETS).astype(np.intp)[words.ids]
    )
    bag_of_words = np.bincount(
        bucket_ids, minlength=len(texts) * _WORD_BUCKETS
    ).reshape(len(texts), _WORD_BUCKETS)
    byte_ratios = (
        np.column_stack(byte_class_counts)
        / np.maximum(words.totals(word_lengths), 1)[:, None]
    )
    word_features = np.column_stack(
        [
            *map(words.totals, word_class_masks),
            *_repetition_features(words),
            _BAG_OF_WORDS_WEIGHT * bag_of_words,
        ]
    )
    return np.sqrt(
        np.hstack([byte_ratios, word_features / np.maximum(words.counts, 1)[:, None]])
    ).astype(np.float32)


def _repetition_features(words: TokenizedTexts) -> list[np.ndarray]:
    """Count each text's consecutive word repeats, total word repeats, top-word repeats and bigram repeats."""
    n_texts = len(words.counts)
    vocab_size = max(len(words.vocabulary), 1)
    ids = words.ids.astype(np.int64)
    bigram_ends = np.flatnonzero(words.owners[1:] == words.owners[:-1]) + 1
    consecutive_repeats = np.bincount(
        words.owners[bigram_ends], ids[bigram_ends] == ids[bigram_ends - 1], n_texts
    )
    text_word_keys = words.owners * vocab_size + ids
    distinct_keys, word_counts = np.unique(text_word_keys, return_counts=True)
    top_word_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_repeats, distinct_keys // vocab_size, word_counts - 1)
    bigram_keys, bigram_counts = np.unique(
        text_word_keys[bigram_ends] * vocab_size + ids[bigram_ends - 1],
        return_counts=True,
    )
    word_repeats = np.bincount(distinct_keys // vocab_size, word_counts - 1, n_texts)
    return [
        consecutive_repeats,
        word_repeats,
        top_word_repeats,
        np.bincount(bigram_keys // vocab_size**2, bigram_counts - 1, n_texts),
    ]


def metadata_features(docs: DataFrame) -> Column:
    """Hash a page's source, declared language and length, and line layout into feature indices. Words are not used.

    Any of ``METADATA_COLUMNS`` missing from ``docs`` is treated as null, which is hashed like any other value.
    """
    source, lang, declared_length = (
        F.col(name) if name in docs.columns else F.lit(None)
        for name in METADATA_COLUMNS
    )
    n_bytes = F.octet_length(sanitize_text())
    n_lines = n_bytes - F.octet_length(F.replace(sanitize_text(), F.lit("\n"))) + 1
    log_buckets = [
        F.floor(2 * F.log2(value.cast("double") + 1))
        for value in (declared_length, n_lines, n_bytes / n_lines)
    ]
    features = [
        source,
        lang,
        *log_buckets,
        declared_length == F.length(sanitize_text()),
    ]
    return F.array(
        *(
            F.pmod(F.hash(F.lit(index), feature), F.lit(METADATA_WIDTH))
            for index, feature in enumerate(features)
        )
    )


def encode_metadata_features(feature_indices: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Encode the output of :func:`metadata_features` as a multi-hot matrix."""
    encoded = np.zeros((len(feature_indices), METADATA_WIDTH), np.float32)
    np.put_along_axis(
        encoded,
        list_array_to_matrix(feature_indices, _NUM_METADATA_FEATURES, np.intp),
        1,
        axis=1,
    )
    return encoded
