"""Multinomial naive Bayes with the model stored as a DataFrame, so the vocabulary need not fit in memory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.execution import broadcast_if_small, materialize
from erario.functions.text import normalize_text

SMOOTHING = 0.1

# Added to every example; its rows in the model hold the class priors.
_BIAS_FEATURE = ""

# Log weights are stored as fixed-point integers so that their sums do not depend on row order.
_FIXED_POINT_SCALE = 1e6


def char_ngrams(text: Column, size: int = 4) -> Column:
    """Return the distinct character n-grams of the whole text, which are robust to typos and abbreviations."""
    padded = F.concat(F.lit(" "), normalize_text(text), F.lit(" "))
    return F.array_distinct(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))"), 1)
    )


def train(examples: DataFrame) -> DataFrame:
    """Fit one model per ``task`` to examples with a ``target``, ``features`` and a ``weight``."""
    feature_counts = materialize(
        examples.select("task", "target", "weight", _explode_features())
        .groupBy("task", "target", "feature")
        .agg(F.sum("weight").alias("seen"))
    )
    is_prior = F.col("feature") == _BIAS_FEATURE
    vocabulary_sizes = feature_counts.groupBy("task").agg(
        F.count_distinct("feature").alias("vocabulary")
    )
    class_totals = feature_counts.groupBy("task", "target").agg(
        F.sum(F.when(is_prior, F.col("seen"))).alias("examples"),
        F.sum("seen").alias("mass"),
    )
    priors = class_totals.join(vocabulary_sizes, "task").select(
        "task",
        F.lit(_BIAS_FEATURE).alias("feature"),
        _feature_score(
            F.col("examples"),
            SMOOTHING / (F.col("mass") + SMOOTHING * F.col("vocabulary")),
        ),
    )
    observed_score = _feature_score(F.col("seen") / SMOOTHING + 1, F.lit(1.0))
    scores = priors.unionByName(
        feature_counts.filter(~is_prior).select("task", "feature", observed_score)
    )
    return broadcast_if_small(
        scores.groupBy("task", "feature").agg(F.collect_list("vote").alias("votes"))
    )


def predict(model: DataFrame, items: DataFrame, *key: str) -> DataFrame:
    """Predict the most likely ``target`` and its ``confidence`` for each item with a ``task`` and ``features``.

    Out-of-vocabulary features are ignored. Overlapping features are correlated, so scores are divided by
    the square root of the feature count before the softmax.
    """
    item_window = Window.partitionBy(*key)
    num_features = F.col("known")
    scores = (
        items.select(*key, "task", _explode_features())
        .join(model, ["task", "feature"])
        .withColumn("known", F.count("*").over(item_window))
        .select(*key, "known", F.inline("votes"))
        .groupBy(*key, "known", "target")
        .agg(
            F.sum(F.col("gain") + F.col("cost_per_feature") * (num_features - 1)).alias(
                "score"
            )
        )
    )
    odds = F.exp(
        (F.col("score") - F.max("score").over(item_window))
        / _FIXED_POINT_SCALE
        / F.sqrt(num_features)
    )
    return (
        scores.withColumn("odds", F.rint(odds * _FIXED_POINT_SCALE))
        .groupBy(*key)
        .agg(
            F.min(F.struct(-F.col("score"), "target"))["target"].alias("target"),
            (_FIXED_POINT_SCALE / F.sum("odds")).alias("confidence"),
        )
    )


def _explode_features() -> Column:
    return F.explode(
        F.array_union(F.array_compact("features"), F.array(F.lit(_BIAS_FEATURE)))
    ).alias("feature")


def _feature_score(gain: Column, cost_per_feature: Column) -> Column:
    """Build a feature's fixed-point log contribution to a class score.

    The prior rows penalize every feature as unseen in the class; observed features then offset that penalty.
    """
    factors = {"gain": gain, "cost_per_feature": cost_per_feature}
    log_weights = [
        F.rint(F.log(value) * _FIXED_POINT_SCALE).cast("bigint").alias(name)
        for name, value in factors.items()
    ]
    return F.struct("target", *log_weights).alias("vote")
