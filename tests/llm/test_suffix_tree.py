import math
import random
import zlib
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from erario.llm import suffix_tree
from erario.llm.queries import document_likelihoods
from erario.llm.suffix_tree import SuffixTree
from tests.llm.corpus import write_data_dir, documents
from tests.support.compare import values

END_TOKEN = b" "


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of ``SuffixTree`` that processes one token at a time."""

    def __init__(self, texts, depth, min_share):
        self.depth, self.counts = depth, Counter()
        for sequence in ([END_TOKEN, *tokenize_text(text)] for text in texts):
            for end in range(2, len(sequence) + 1):
                self.counts.update(
                    tuple(sequence[start:end])
                    for start in range(max(end - depth - 1, 0), end)
                )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[word,] for word in self.words)
        self.frequent = {
            ngram
            for ngram, count in self.counts.items()
            if count >= max(2, min_share * self.total)
        }
        self.statistics = cache(self._statistics)
        divergent = [ngram for ngram in self.frequent if self.statistics(ngram)[1]]
        self.retained = {
            ngram[start:] for ngram in divergent for start in range(len(ngram))
        }

    def own(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.total + len(self.words) + 1)
        return (self.counts[ngram] - 0.75) / self.counts[ngram[:-1]]

    def _statistics(self, context):
        """Return the context's backoff weight and whether it passes the KL divergence test."""
        pairs = [
            (self.own(ngram), self.own(ngram[1:]))
            for ngram in self.frequent
            if ngram[:-1] == context
        ]
        residual_mass = (1 - sum(p for p, _ in pairs), 1 - sum(q for _, q in pairs))
        divergence = sum(p * math.log(p / q) for p, q in [*pairs, residual_mass])
        return residual_mass[0] / residual_mass[1], bool(pairs) and self.counts[
            context
        ] * divergence >= len(pairs)

    def probability(self, context, word):
        if context and context not in self.retained:
            return self.probability(context[1:], word)
        if not context or (*context, word) in self.frequent:
            return self.own((*context, word))
        return self.statistics(context)[0] * self.probability(context[1:], word)

    def score(self, text):
        sequence = [END_TOKEN, *tokenize_text(text)]
        contexts = (
            tuple(sequence[max(pos - self.depth, 0) : pos])
            for pos in range(1, len(sequence))
        )
        return sum(
            math.log10(self.probability(*step)) for step in zip(contexts, sequence[1:])
        )


@pytest.mark.parametrize("depth, min_share", [(3, 1e-6), (2, 3e-3)])
def test_scores_match_normalized_reference_model(spark, depth, min_share):
    rng = random.Random(12)
    phrases = ["a b c", "d b e", "A b c f", "g", "h", "i", "j"]
    texts = [
        " ".join(rng.choices([*phrases, f"rare{n % 90}"], k=rng.randint(0, 30)))
        for n in range(200)
    ]
    reference = ReferenceSuffixTree(texts[:150], depth, min_share)
    assert (
        (b"d", b"b") in reference.retained
        and (b"g", b"h") in reference.frequent - reference.retained
        or depth > 2
    )
    for context in [(b"d", b"b"), (END_TOKEN,), (b"g", b"a", b"b")]:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.words, b"unseen"]
        ) == pytest.approx(1)

    texts += ["a b unseen c", " ".join(texts) * 5]
    docs_df = documents(spark, list(enumerate(texts)))
    scores = values(
        SuffixTree(depth, min_share).score(docs_df, docs_df.filter("doc_id < 150")),
        "doc_id",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(
        list(map(reference.score, texts))
    )


@pytest.mark.parametrize(
    "bucket_tokens", [1500, 100], ids=["a small head", "every probed context"]
)
def test_scores_are_independent_of_broadcast_contexts(
    spark, monkeypatch, bucket_tokens
):
    monkeypatch.setattr(suffix_tree, "_LEAST_WAVE_TOKENS", 0)
    rng = random.Random(14)
    phrases = ["a b c", "d b e", "a b c f", "x a b e", "g", "h"]
    texts = [
        " ".join(rng.choices([*phrases, f"rare{n % 40} end"], k=rng.randint(0, 20)))
        for n in range(120)
    ]
    texts += [None, " ".join(texts) * 30, "never seen " * 9000]
    reference = ReferenceSuffixTree(texts[:90], 3, 0)
    docs_df = documents(spark, list(enumerate(texts)))
    scores_df = SuffixTree(bucket_tokens=bucket_tokens).score(
        docs_df, learn_from=F.col("doc_id") < 90
    )
    assert [
        score for _, score in values(scores_df, "doc_id", "score")
    ] == pytest.approx(list(map(reference.score, texts)))


def test_predicts_bigram_seen_only_twice_in_large_corpus(spark):
    rows = [
        *((n, "a " * 10_000) for n in range(210)),
        (210, "tierra firme"),
        (211, "tierra firme"),
    ]
    scored_row = (
        SuffixTree()
        .score(documents(spark, rows[-1:]), learn_from=documents(spark, rows))
        .first()
    )
    assert scored_row.score == pytest.approx(math.log10(1.25 / 212 * (1.25 / 2) ** 2))


def test_words_with_colliding_polynomial_hashes_are_counted_separately(spark):
    words = (
        "".join(letters[n.bit_count() % 2] for n in range(2048))
        for letters in ("ab", "ba")
    )
    scores_df = SuffixTree().score(
        documents(spark, list(enumerate(words))), learn_from=F.col("doc_id") == 0
    )
    assert values(scores_df, "doc_id", "n_known") == [(0, 2), (1, 1)]


def test_base_scores_match_unigram_formula_on_edge_cases(spark, tmp_path):
    rows = [
        (None, "x y"),
        (0, None),
        (1, ""),
        (2, "É é\xa0X\x0b\x0cx"),
        (2, "É é\xa0X\x0b\x0cx"),
    ]
    rows += [(n, f" x\tonly{n}\r\n") for n in range(3, 20)]
    held_out = {n for n in range(20) if zlib.crc32(str(n).encode()) % 7 == 2}
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id not in held_out
        for token in tokenize_text(text)
    )
    actual = values(
        document_likelihoods(spark, write_data_dir(tmp_path, documents=rows))
    )
    assert held_out and len(actual) == len(rows)
    for (doc_id, text), row in zip(rows, actual):
        token_counts = [counts[token] for token in tokenize_text(text)]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert row[:5] == (
            doc_id,
            doc_id in held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert row[5] == pytest.approx(base_score)


def test_contexts_improve_held_out_likelihood(spark, data_dir):
    base_score, score = (
        document_likelihoods(spark, data_dir)
        .filter("held_out")
        .groupBy()
        .sum("base_score", "score")
        .first()
    )
    assert base_score < score < 0


def test_empty_training_set_yields_no_known_tokens(spark):
    empty_df = documents(spark, [])
    assert SuffixTree().score(empty_df, learn_from=empty_df).collect() == []
    assert values(
        SuffixTree().score(documents(spark, [(1, "a b")]), learn_from=empty_df)
    ) == [(1, 3, 0, 0, 0, 0)]
