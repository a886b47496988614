import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from erario.llm import language
from erario.llm.arrays import SpanHashes
from erario.llm.language import LanguageModel, train_language_model
from erario.llm.quality import _fit_logistic, train_quality_model
from erario.llm.queries import document_languages, document_quality
from tests.llm.corpus import (
    LABELS_SCHEMA,
    SYLLABLES,
    write_data_dir,
    documents,
    generate_text,
)
from tests.support.compare import values
from tests.support.tables import make_df


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(7)
    rows = [
        (n, generate_text(rng, 40, lang), lang) for n in range(60) for lang in SYLLABLES
    ]
    rows += [
        (None, None, "north"),
        (1, "12 34", "digits"),
        (2, "unlabelled", None),
        *[rows[0]] * 100,
    ]
    return train_language_model(documents(spark, rows), steps_per_language=100)


def test_identifies_language_of_short_unseen_texts(spark, language_model):
    rng = random.Random(8)
    rows = [
        (n, generate_text(rng, 3, lang).upper(), lang)
        for n in range(100)
        for lang in SYLLABLES
    ]
    results = values(
        language_model.identify(documents(spark, rows)),
        "lang",
        "lang_pred",
        "score",
        "accepted",
    )
    assert language_model.languages == tuple(sorted(SYLLABLES))
    assert (
        np.mean(
            [lang == predicted and accepted for lang, predicted, _, accepted in results]
        )
        >= 0.98
    )
    assert 0.9 <= np.mean([score for _, _, score, _ in results]) <= 1


def test_scores_full_text_and_rejects_unknown_languages_and_non_alphabetic_text(
    spark, language_model
):
    rng = random.Random(9)
    mostly_south = (
        f"{generate_text(rng, 5_000, 'north')} {generate_text(rng, 100_000, 'south')}"
    )
    rows = [
        (None, None),
        (1, ""),
        (2, "12 + 3 = ½!"),
        (3, mostly_south),
        (3, mostly_south),
        (4, "ζψφ ξθω 語彙 " * 50),
    ]
    predictions = language_model.identify(documents(spark, rows))
    *results, unknown_lang_result = values(
        predictions, "doc_id", "lang_pred", "accepted", "row", "score"
    )
    assert results[:3] == [(doc_id, "und", False, "own", 0) for doc_id in (None, 1, 2)]
    assert results[3] == results[4] and results[3][:3] == (3, "south", True)
    assert not unknown_lang_result[2]


def test_scores_match_reference_softmax_over_subwords(language_model):
    def hash_to_bucket(subword):
        data = np.frombuffer(subword.encode(), np.uint8)
        return SpanHashes(data).of_length(len(data))[0] >> 47

    texts = ["Kata, mía 12 жи!", "é", "ta ta ta la"]
    for text, prediction in zip(
        texts, language_model.predict(pa.array(texts), 0.6).to_pylist()
    ):
        words = [
            f" {word} " for word in text.lower().split() if any(map(str.isalpha, word))
        ]
        subwords = [
            word[start : start + n]
            for word in words
            for n in range(1, 5)
            for start in range(len(word) - n + 1)
        ]
        weights = language_model.weights[
            :, [hash_to_bucket(subword) for subword in subwords if subword != " "]
        ]
        exp_logits = np.exp(
            language_model.scale
            * weights.sum(axis=1)
            / (weights.shape[1] + language_model.half_trust)
        )
        assert prediction["lang_pred"] == language_model.languages[exp_logits.argmax()]
        assert prediction["score"] == pytest.approx(
            exp_logits.max() / exp_logits.sum(), rel=1e-4
        )


def test_tie_resolves_to_first_language_and_is_rejected():
    predictions = LanguageModel(
        ("east", "north"), np.zeros((2, 2**17), np.float32)
    ).predict(pa.array(["kata"]), 0.6)
    assert predictions.to_pylist() == [
        {"lang_pred": "east", "score": 0.5, "accepted": False}
    ]


def test_training_batch_size_is_bounded_for_texts_without_whitespace(
    spark, monkeypatch
):
    rng = random.Random(15)
    original_draw = language._PassageSampler.draw
    batch_sizes = []
    scripts = {"signs": "山川日月木水火土人口", "letters": "acgt"}
    rows = [
        (n, "".join(rng.choices(chars, k=2000)), lang)
        for n in range(20)
        for lang, chars in scripts.items()
    ]
    rows.append((99, "".join(rng.choices(scripts["letters"], k=300_000)), "letters"))

    def draw_spy(sampler, texts, lengths):
        buckets, passage_indices = original_draw(sampler, texts, lengths)
        batch_sizes.append(len(buckets))
        return buckets, passage_indices

    monkeypatch.setattr(language._PassageSampler, "draw", draw_spy)
    predictions = train_language_model(
        documents(spark, rows), steps_per_language=50
    ).identify(documents(spark, rows))
    assert max(batch_sizes[:100]) <= 64 * 384
    assert set(values(predictions, "lang", "lang_pred", "accepted")) == {
        (lang, lang, True) for lang in scripts
    }


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out = [n for n in range(20) if zlib.crc32(str(n).encode()) % 4 == 2]
    folder = write_data_dir(
        tmp_path,
        documents=[(n, "kata", "north" if n in held_out else None) for n in range(20)],
    )
    assert values(document_languages(spark, folder)) == [
        (n, n in held_out, "und", 0, True) for n in range(20)
    ]


def test_predicts_languages_on_shared_dataset(spark, data_dir):
    ground_truth = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = values(
        document_languages(spark, data_dir)
        .filter("held_out")
        .join(ground_truth, "doc_id"),
        "lang",
        "lang_pred",
    )
    assert np.mean([lang == predicted for lang, predicted in results]) >= 0.98


def test_predicts_quality_for_documents_with_held_out_labels(spark, data_dir):
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter("doc_id % 2 = 0"))
    results = values(
        model.score(docs).join(labels.filter("doc_id % 2 = 1"), "doc_id"),
        "quality",
        "kept",
    )
    assert np.mean([kept for quality, kept in results if quality]) >= 0.98
    assert np.mean([not kept for quality, kept in results if not quality]) >= 0.9


def test_logistic_fit_and_leave_one_out_logits_match_gradient_descent():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(60, 3))
    design = np.column_stack([features, np.ones(60)])
    labels = 1.0 * (features[:, 0] + rng.normal(size=60) > 0)

    def run_gradient_descent(rows):
        weights = np.zeros(4)
        for _ in range(300):
            weights -= 0.05 * (
                design[rows].T
                @ (1 / (1 + np.exp(-design[rows] @ weights)) - labels[rows])
                + weights
            )
        return weights

    model, loo_logits = _fit_logistic(features, labels, penalty=1.0)
    assert [*model.weights, model.bias] == pytest.approx(
        run_gradient_descent(np.arange(60)), abs=0.01
    )
    assert loo_logits == pytest.approx(
        [design[n] @ run_gradient_descent(np.arange(60) != n) for n in range(60)],
        abs=0.05,
    )


def test_co_training_learns_quality_of_unlabelled_source(spark):
    """Only one of two low-quality sources has labels. The other must be learned from content alone."""
    rng = random.Random(10)
    sources = ["press", "press", "farm", "mill"] * 200
    texts = [
        generate_text(rng, 60).replace(" ", " " if source == "press" else "$ ")
        for source in sources
    ]
    docs = documents(
        spark,
        [
            (n, text, None, source)
            for n, (text, source) in enumerate(zip(texts, sources))
        ],
    )
    labels = make_df(
        spark,
        [(n, int(s == "press")) for n, s in enumerate(sources[:240]) if s != "mill"],
        LABELS_SCHEMA,
    )

    def score_unlabelled_source(exchanges):
        scored = train_quality_model(
            docs, labels, exchanges=exchanges, confidence=0.8
        ).score(docs)
        return np.mean(values(scored.filter("source = 'mill'"), "metadata_score"))

    assert (
        score_unlabelled_source(exchanges=2)
        < 0.15
        < 0.35
        < score_unlabelled_source(exchanges=0)
    )


def test_ignores_invalid_labels_and_rejects_blank_texts(spark, tmp_path):
    rows = [
        (None, "a"),
        (1, "b"),
        (1, "b"),
        (2, generate_text(random.Random(11), 100_000)),
    ]
    rows += [(3, None), (4, " \n", None, None, -5)]
    labels = [(None, 1), (1, 0), (1, 1), (2, None), (3, 1), (99, 0)]
    scored = document_quality(
        spark, write_data_dir(tmp_path, documents=rows, labels=labels)
    )
    neutral_rows = [(doc_id, 0.5, True) for doc_id in (None, 1, 1, 2)]
    assert values(scored, "doc_id", "score", "kept") == [
        *neutral_rows,
        (3, 0, False),
        (4, 0, False),
    ]


@pytest.mark.parametrize("query", [document_languages, document_quality])
def test_empty_table_returns_no_rows(spark, tmp_path, query):
    assert (
        query(spark, write_data_dir(tmp_path, documents=[], labels=[])).collect() == []
    )
