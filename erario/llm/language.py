"""Language identification using averaged, hashed subword embeddings and a linear softmax (Joulin et al., 2017).

Spark draws a bounded sample of the labelled texts, and NumPy fits and calibrates the model on it. The fixed-size
model is then broadcast to score each full text without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.execution import broadcast_if_small
from erario.llm.arrays import (
    SpanHashes,
    chunk_slices,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    to_bytes_and_offsets,
)
from erario.llm.frames import draw, sanitize_text, text_udf, with_struct_fields
from erario.llm.words import TokenizedTexts

UNDETERMINED = "und"

_LETTER = r"\pL"
_BUCKET_BITS = 17
_MAX_SUBWORD_LENGTH = 4
_WORD_BYTES_PER_BATCH = 2**16
_DIMENSIONS = 12
# Passage lengths in subwords, starting at roughly one word.
_TRAINING_SUBWORDS = 24 * 2 ** np.arange(5)
_CALIBRATION_SUBWORDS = 24 * 2 ** np.arange(9)
_BATCH_PASSAGES = 64
_CALIBRATION_BATCHES = 64
_HOLDOUT_INTERVAL = 5


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier whose ``weights`` have one row per language and one column per subword bucket.

    ``weights`` is the product of the output layer and the embeddings. Both are linear, so averaging it over a text's
    subwords gives the same logits as averaging the embeddings first. Calibration multiplies the logits of a text
    with n subwords by ``scale * n / (n + half_trust)``, since an average over few subwords is less reliable.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    scale: float = 1.0
    half_trust: float = 0.0

    def identify(self, docs: DataFrame, min_confidence: float = 0.6) -> DataFrame:
        """Add the predicted language ``lang_pred``, its calibrated probability ``score`` and an ``accepted`` flag.

        Only ``text`` is read; existing columns with the output names are replaced. A text that is null or has no
        letters is labelled ``und``, scored 0 and rejected. Ties are broken alphabetically. A model with no
        languages labels every text ``und`` and accepts any text that has letters. Each row is scored independently
        on its full text, regardless of length or duplicates. Empty input produces empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        predict_udf = text_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value.predict(texts, min_confidence),
            "struct<lang_pred: string, score: double, accepted: boolean>",
        )
        return with_struct_fields(docs, predict_udf(sanitize_text()))

    def predict(self, texts: pa.Array, min_confidence: float) -> pa.StructArray:
        words = TokenizedTexts(pc.utf8_lower(texts))
        subwords_per_word, word_sums = self._word_sums(words)
        counts = words.totals(subwords_per_word)
        predictions = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        accepted = counts > 0
        if self.languages:
            sums = np.column_stack([words.totals(row) for row in word_sums])
            probabilities = _softmax(
                self.scale * sums[accepted] / (counts[accepted, None] + self.half_trust)
            )
            predictions[accepted], score[accepted] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
            accepted &= score >= min_confidence
        labels = pa.array(
            np.array([*self.languages, UNDETERMINED], object)[predictions], pa.string()
        )
        return pa.StructArray.from_arrays(
            [labels, score, accepted], ["lang_pred", "score", "accepted"]
        )

    def _word_sums(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's subword count and per-language sum of subword weights."""
        counts = np.zeros(len(words.vocabulary))
        sums = np.zeros((len(self.languages), len(words.vocabulary)))
        for vocab_ids, subword_counts, buckets in _iter_subword_batches(words):
            counts[vocab_ids] = subword_counts
            for language_sums, weights in zip(sums, self.weights):
                language_sums[vocab_ids] = np.add.reduceat(
                    weights.take(buckets), lengths_to_offsets(subword_counts)[:-1]
                )
        return counts, sums


def train_language_model(
    docs: DataFrame, sample_bytes: int = 6 * 2**20, steps_per_language: int = 400
) -> LanguageModel:
    """Train a model on a sample of the rows that have a ``lang`` and at least one letter in ``text``.

    The sample consists of whole, distinct texts and gives each language an equal share of ``sample_bytes``, plus
    at most one text. Every fifth sampled text is held out for calibration. The result is independent of row order
    and partitioning, and the cost of a training step is independent of text and word length.
    Empty input produces a model with no languages.
    """
    sample = _sample_training_docs(docs, sample_bytes)
    if not sample.num_rows:
        return LanguageModel((), np.zeros((0, 2**_BUCKET_BITS), np.float32))
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    sampler = _PassageSampler(
        TokenizedTexts(pc.utf8_lower(sample["text"])), np.random.default_rng(0)
    )
    is_holdout = sample["rank"].to_numpy() % _HOLDOUT_INTERVAL == 0
    weights = _train_sgd(
        sampler,
        labels,
        np.flatnonzero(~is_holdout),
        steps_per_language * len(languages),
    )
    model = LanguageModel(tuple(languages), weights)
    return (
        _calibrate_temperature(model, sampler, labels, np.flatnonzero(is_holdout))
        if is_holdout.any()
        else model
    )


def _sample_training_docs(docs: DataFrame, sample_bytes: int) -> pa.Table:
    labelled = (
        docs.select("lang", sanitize_text().alias("text"))
        .dropna()
        .filter(F.col("text").rlike(_LETTER))
    )
    labelled = labelled.withColumns(
        {"size": F.octet_length("text"), "lot": draw("text")}
    )
    lang_stats = broadcast_if_small(
        labelled.groupBy("lang").agg(
            F.sum("size").alias("total"), F.min("lot").alias("first_lot")
        )
    )
    byte_quota = sample_bytes / max(lang_stats.count(), 1)
    candidates = labelled.join(lang_stats, "lang").filter(
        F.col("lot") <= F.greatest("first_lot", 2 * byte_quota / F.col("total"))
    )
    lang_window = Window.partitionBy("lang").orderBy("lot", "text")
    ranked = candidates.distinct().withColumns(
        {
            "rank": F.row_number().over(lang_window),
            "before": F.sum("size").over(lang_window) - F.col("size"),
        }
    )
    sample = (
        ranked.filter(F.col("before") < byte_quota)
        .select("lang", "rank", "text")
        .toArrow()
    )
    return sample.sort_by([("lang", "ascending"), ("rank", "ascending")])


def _iter_subword_batches(
    words: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (vocabulary ids, subword counts, subword hash buckets) for words that contain a letter."""
    vocab_ids = np.flatnonzero(words.matching(_LETTER))
    padded = pc.binary_join_element_wise(
        " ", words.vocabulary.take(vocab_ids).cast("string"), " ", ""
    )
    for chunk in chunk_slices(padded, _WORD_BYTES_PER_BATCH):
        data, offsets = to_bytes_and_offsets(padded[chunk])
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        starts, word_bounds, hashes = (
            char_offsets[:-1],
            np.searchsorted(char_offsets, offsets),
            SpanHashes(data),
        )
        remaining_chars = np.repeat(word_bounds[1:], np.diff(word_bounds)) - np.arange(
            len(starts)
        )
        buckets, is_subword = (
            np.zeros((len(starts), _MAX_SUBWORD_LENGTH), dtype)
            for dtype in (np.int32, bool)
        )
        for length in range(1, _MAX_SUBWORD_LENGTH + 1):
            ends = char_offsets[length:]
            buckets[: len(ends), length - 1] = hashes.between(
                starts[: len(ends)], ends
            ) >> (64 - _BUCKET_BITS)
            # Exclude the word-boundary space as a unigram, since it carries no information on its own.
            is_subword[:, length - 1] = (
                remaining_chars >= length if length > 1 else data[starts] != ord(" ")
            )
        subword_counts = np.add.reduceat(
            is_subword.ravel(), word_bounds[:-1] * _MAX_SUBWORD_LENGTH, dtype=np.int64
        )
        yield vocab_ids[chunk], subword_counts, buckets[is_subword]


class _PassageSampler:
    """Samples bounded-length passages from texts, treating them as subword streams regardless of word spacing."""

    def __init__(self, words: TokenizedTexts, rng: np.random.Generator):
        vocab_ids, counts, self._buckets = map(
            np.concatenate, zip(*_iter_subword_batches(words))
        )
        subwords_per_word = np.zeros(len(words.vocabulary), np.int64)
        subwords_per_word[vocab_ids] = counts
        self._word_starts = lengths_to_offsets(subwords_per_word[words.ids])
        self.random = rng
        # Subwords are stored once per distinct word; these offsets map a stream position to its index in ``_buckets``.
        self._shifts = (
            lengths_to_offsets(subwords_per_word)[words.ids] - self._word_starts[:-1]
        )
        self._text_starts = self._word_starts[words.offsets]

    def draw(
        self, text_indices: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one passage per text, capped at one of ``lengths``. Return subword buckets and their passage indices."""
        text_lengths = (
            self._text_starts[text_indices + 1] - self._text_starts[text_indices]
        )
        lengths = np.minimum(
            self.random.choice(lengths, len(text_indices)), text_lengths
        )
        positions = ranges(
            self._text_starts[text_indices]
            + self.random.integers(text_lengths - lengths + 1),
            lengths,
        )
        word_indices = self._word_starts.searchsorted(positions, side="right") - 1
        return self._buckets[positions + self._shifts[word_indices]].astype(
            np.intp
        ), lengths_to_parent_indices(lengths)


def _train_sgd(
    sampler: _PassageSampler, labels: np.ndarray, train_indices: np.ndarray, steps: int
) -> np.ndarray:
    """Train with minibatch SGD, using short passages so the model learns the rare subwords that short texts depend on."""
    targets = np.eye(labels.max() + 1)
    embeddings = np.zeros((_DIMENSIONS, 2**_BUCKET_BITS))
    output_weights = sampler.random.normal(size=(len(targets), _DIMENSIONS)) / np.sqrt(
        _DIMENSIONS
    )

    for learning_rate in np.linspace(2, 0, steps, endpoint=False):
        batch = sampler.random.choice(train_indices, _BATCH_PASSAGES)
        buckets, passage_ids = sampler.draw(batch, _TRAINING_SUBWORDS)
        inv_lengths = 1 / np.maximum(np.bincount(passage_ids, minlength=len(batch)), 1)
        hidden = (
            np.array(
                [
                    np.bincount(passage_ids, row.take(buckets), len(batch))
                    for row in embeddings
                ]
            )
            * inv_lengths
        )
        error = _softmax(hidden.T @ output_weights.T) - targets[labels[batch]]
        for row, gradient in zip(embeddings, (error @ output_weights).T * inv_lengths):
            np.subtract.at(row, buckets, learning_rate * gradient.take(passage_ids))
        output_weights -= (
            learning_rate
            / len(batch)
            * error.T
            @ hidden.T
            / (1 + np.mean(hidden**2) * _DIMENSIONS)
        )
    return (output_weights @ embeddings).astype(np.float32)


def _calibrate_temperature(
    model: LanguageModel,
    sampler: _PassageSampler,
    labels: np.ndarray,
    holdout_indices: np.ndarray,
) -> LanguageModel:
    """Return the model with the temperature that maximizes the likelihood of held-out passages of all lengths."""

    def aggregate_batch(batch: np.ndarray) -> np.ndarray:
        buckets, passage_ids = sampler.draw(batch, _CALIBRATION_SUBWORDS)
        return np.column_stack(
            [
                np.bincount(passage_ids, row, len(batch))
                for row in (None, *model.weights[:, buckets])
            ]
        )

    batches = sampler.random.choice(
        holdout_indices, (_CALIBRATION_BATCHES, _BATCH_PASSAGES)
    )
    (counts, sums), true_labels = (
        np.hsplit(np.vstack(list(map(aggregate_batch, batches))), [1]),
        labels[batches.ravel()],
    )

    def log_likelihood(temperature: tuple[float, float]) -> float:
        scale, smoothing = temperature
        return np.log(
            _softmax(scale * sums / (counts + smoothing))[
                np.arange(len(true_labels)), true_labels
            ]
            + 1e-9
        ).sum()

    scale, smoothing = max(
        product(np.geomspace(0.1, 10, 21), np.geomspace(1, 256, 9)), key=log_likelihood
    )
    return LanguageModel(model.languages, model.weights, scale, smoothing)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
