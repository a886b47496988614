"""Semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic classifier uses a document's content and another uses its page metadata (:mod:`erario.llm.quality_views`).
In each round Spark scores all unlabelled documents with both, and each classifier's most confident predictions
become pseudo-labels for the other. Both are calibrated, and then combined, using their leave-one-out
predictions for the documents with ground-truth labels.
"""

from dataclasses import dataclass
from itertools import permutations
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.execution import store
from erario.llm.arrays import list_array_to_matrix, matrix_to_list_array
from erario.llm.frames import (
    bounded_sample,
    draw,
    sanitize_text,
    text_udf,
    with_struct_fields,
)
from erario.llm.quality_views import (
    CONTENT_WIDTH,
    content_view,
    metadata_features,
    encode_metadata_features,
)
from erario.llm.words import WORD_CHARACTER

VIEWS = ("content", "metadata")

_PENALTIES = {"content": 0.02, "metadata": 5.0}
_CALIBRATION_PENALTY = 2.0
_MAX_DISAGREEMENT = 1.0


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


@dataclass(frozen=True)
class QualityModel:
    """Two calibrated classifiers, a model that combines their log-odds, and the prior log-odds of high quality."""

    content: LinearModel
    metadata: LinearModel
    combination: LinearModel
    prior: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add each row's probability of being high quality as ``content_score``, ``metadata_score`` and ``score``.

        ``score`` combines both views, and ``kept`` is true if it is at least ``threshold``. Null texts and texts
        without words score 0. Existing columns with these names are overwritten. Each row is scored independently
        on its full text, with no truncation or deduplication. Empty input gives an empty result.
        """
        score_udf = text_udf(
            docs.sparkSession,
            lambda texts, metadata: self._judge(
                content_view(texts), encode_metadata_features(metadata), threshold
            ),
            "struct<content_score: double, metadata_score: double, score: double, kept: boolean>",
        )
        return with_struct_fields(
            docs, score_udf(sanitize_text(), metadata_features(docs))
        )

    def _judge(
        self, content: np.ndarray, metadata: np.ndarray, threshold: float
    ) -> pa.StructArray:
        view_logits = np.column_stack(
            [self.content.log_odds(content), self.metadata.log_odds(metadata)]
        )
        scores = [
            _sigmoid(logits) * content.any(axis=1)
            for logits in (*view_logits.T, self.combination.log_odds(view_logits))
        ]
        names = ["content_score", "metadata_score", "score", "kept"]
        return pa.StructArray.from_arrays([*scores, scores[-1] >= threshold], names)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 10_000,
    exchanges: int = 3,
    labels_per_exchange: int = 300,
    confidence: float = 0.95,
) -> QualityModel:
    """Co-train a model on ``docs``, where ``labels`` maps some ``doc_id`` values to a ``quality`` of 0 or 1.

    At most ``max_labelled`` labelled documents are used. Training runs for ``exchanges`` rounds. Each view's
    pseudo-label budget grows by ``labels_per_exchange`` per round and is split according to the class prior.
    Only predictions that reach ``confidence`` are eligible.

    Multiple labels for a document are resolved by majority vote. Null labels, tied votes, null ids, labels for
    unknown documents and texts without words are ignored. With no labels, every text with words scores 0.5.
    """
    features = _extract_features(docs, labels)
    labelled = features.dropna(subset="label")
    labelled_sample = bounded_sample(
        labelled, labelled.count(), max_labelled, F.col("lot")
    ).toArrow()
    model = _fit(labelled_sample, dict.fromkeys(VIEWS, labelled_sample[:0]))
    unlabelled = features.filter(F.isnull("label"))
    for round_number in range(1, exchanges + 1):
        pseudo_labels = select_pseudo_labels(
            model, unlabelled, labels_per_exchange, round_number, confidence
        )
        model = _fit(
            labelled_sample,
            {
                view: pseudo_labels.filter(pc.field("teacher") != view).sort_by("lot")
                for view in VIEWS
            },
        )
    return model


def _extract_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return both feature views, a nullable ``label`` and the tie-breaker ``lot`` for each document with words."""
    votes = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("vote"))
    )
    content_udf = text_udf(
        docs.sparkSession,
        lambda texts: matrix_to_list_array(content_view(texts)),
        "array<float>",
    )
    views = docs.filter(F.col("text").rlike(WORD_CHARACTER)).select(
        "doc_id",
        draw("doc_id", "text").alias("lot"),
        content_udf(sanitize_text()).alias("content"),
        metadata_features(docs).alias("metadata"),
    )
    label = F.when(F.col("vote") != 0.5, F.col("vote") > 0.5).cast("int").alias("label")
    views_with_votes = views.join(store(votes, "quality-votes"), "doc_id", "left")
    return store(views_with_votes.select("lot", *VIEWS, label), "quality-views")


def select_pseudo_labels(
    model: QualityModel,
    unlabelled: DataFrame,
    n_pools: int,
    labels_per_pool: int,
    confidence: float,
) -> pa.Table:
    """Select each ``teacher`` view's most confident ``label`` predictions, up to ``labels_per_pool`` per random pool.

    The pools cover all documents and are allocated to the labels according to the class prior. Predictions that
    the other view strongly contradicts are dropped, so that a weak view cannot degrade a strong one.
    """

    @F.arrow_udf("struct<content: double, metadata: double>")
    def log_odds(content: pa.Array, metadata: pa.Array) -> pa.Array:
        table = pa.table([content, metadata], VIEWS)
        return pa.StructArray.from_arrays(
            [
                getattr(model, view).log_odds(_feature_matrix(view, table))
                for view in VIEWS
            ],
            VIEWS,
        )

    def build_pseudo_label(teacher: str, student: str) -> Column:
        teacher_logit = F.col("odds")[teacher]
        student_logit = F.col("odds")[student]
        disagreement = F.signum(teacher_logit) * (F.lit(model.prior) - student_logit)
        fields = {
            "label": (teacher_logit > 0).cast("int"),
            "doubt": -F.abs(teacher_logit),
            "dissent": disagreement,
        }
        return F.struct(
            F.lit(teacher).alias("teacher"),
            *(column.alias(name) for name, column in fields.items()),
        )

    pseudo_label_columns = F.inline(
        F.array(*(build_pseudo_label(*view_pair) for view_pair in permutations(VIEWS)))
    )
    candidates = unlabelled.withColumn("odds", log_odds(*VIEWS)).select(
        "lot", *VIEWS, pseudo_label_columns
    )
    confident = candidates.filter(
        (F.col("doubt") <= np.log(1 / confidence - 1))
        & (F.col("dissent") < _MAX_DISAGREEMENT)
    )
    n_class_pools = F.lit(
        [ceil(n_pools * _sigmoid(logit)) for logit in (-model.prior, model.prior)]
    )[F.col("label")]
    pool_window = Window.partitionBy(
        "teacher", "label", F.floor(F.col("lot") * n_class_pools)
    ).orderBy("doubt", "lot")
    return (
        confident.withColumn("rank", F.row_number().over(pool_window))
        .filter(F.col("rank") <= labels_per_pool)
        .toArrow()
    )


def _feature_matrix(view: str, table: pa.Table) -> np.ndarray:
    return (
        list_array_to_matrix(table[view], CONTENT_WIDTH)
        if view == "content"
        else encode_metadata_features(table[view])
    )


def _fit(labelled: pa.Table, pseudo_labelled: dict[str, pa.Table]) -> QualityModel:
    """Fit each view on the true labels plus its pseudo-labels. Calibration and combination use true labels only."""
    y_true = labelled["label"].to_numpy()
    prior = np.log((y_true.sum() + 1) / (len(y_true) - y_true.sum() + 1))
    classifiers, calibrated_loo_logits = [], []
    for view in VIEWS:
        features = np.vstack(
            [
                _feature_matrix(view, labelled),
                _feature_matrix(view, pseudo_labelled[view]),
            ]
        )
        fitted, loo_logits = _fit_logistic(
            features,
            np.append(y_true, pseudo_labelled[view]["label"].to_numpy()),
            _PENALTIES[view],
        )
        platt = _fit_calibration(loo_logits[: len(y_true), None], y_true)
        classifiers.append(
            LinearModel(
                platt.weights * fitted.weights, platt.log_odds(np.array([fitted.bias]))
            )
        )
        calibrated_loo_logits.append(platt.log_odds(loo_logits[: len(y_true), None]))
    # For independent views, the correct combination is the sum of their log-odds minus the double-counted prior.
    return QualityModel(
        *classifiers,
        _fit_calibration(np.column_stack(calibrated_loo_logits), y_true, bias=-prior),
        prior,
    )


def _fit_calibration(
    log_odds: np.ndarray, labels: np.ndarray, bias: float = 0.0
) -> LinearModel:
    """Fit one weight per log-odds column and a bias. With few labels, they are shrunk towards 1 and ``bias``."""
    correction, _ = _fit_logistic(
        log_odds, labels, _CALIBRATION_PENALTY, offset=log_odds.sum(axis=1) + bias
    )
    return LinearModel(1 + correction.weights, bias + correction.bias)


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    offset: np.ndarray | float = 0.0,
) -> tuple[LinearModel, np.ndarray]:
    """Fit ridge logistic regression with Newton's method and return the model and its leave-one-out (LOO) log-odds.

    Each LOO estimate is approximated by one extra Newton step, which has a closed form (Rad and Maleki, 2020).
    """
    design = np.column_stack([features, np.ones(len(features))])

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ weights + offset)).sum()
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    while True:
        probabilities = _sigmoid(design @ weights + offset)
        gradient = design.T @ (probabilities - labels) + penalty * weights
        variance = probabilities * (1 - probabilities)
        weighted_design = design * np.sqrt(variance)[:, None]
        inverse_hessian = np.linalg.inv(
            weighted_design.T @ weighted_design + penalty * np.eye(len(weights))
        )
        step = inverse_hessian @ gradient
        if gradient @ step < 1e-4:
            leverage = (design @ inverse_hessian * design).sum(axis=1)
            loo_logits = design @ weights + (probabilities - labels) * leverage / (
                1 - variance * leverage
            )
            return LinearModel(weights[:-1], weights[-1]), loo_logits
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
