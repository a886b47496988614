"""Item code prediction for expenditure rows, based on their label text."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.execution import broadcast_if_small, materialize, run_concurrently
from erario.functions import codes
from erario.functions.text import trim
from erario.operators import bayes
from erario.sources.tables import read_sheet_rows, read_table
from erario.statements import EXPENDITURE, expenditure


def predict_codes(lines: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Train on loaded lines and return a ``predicted_code`` for every labelled row within a section.

    The model uses only the label text, never the printed code. Label texts are heavily duplicated, so they
    are deduplicated before training and prediction.
    """
    examples = (
        lines.groupBy(F.col("codigo").alias("target"), "concepto")
        .agg(F.count("*").alias("weight"))
        .withColumn("wording", codes.strip_item_code(F.col("concepto")))
    )
    label = F.col("label")
    labelled_rows = (
        expenditure.split_sections(EXPENDITURE.own(sheet_rows))
        .filter(F.col("seccion").isNotNull() & (trim(label) != ""))
        .withColumns(
            {
                "printed_code": codes.item_code(label),
                "wording": codes.strip_item_code(label),
            }
        )
        .select(
            "doc_id",
            "row_idx",
            "printed_code",
            "wording",
            F.unhex(F.md5("wording")).alias("digest"),
        )
    )
    model, labelled_rows = run_concurrently(
        sheet_rows.sparkSession,
        partial(bayes.train, _with_features(examples)),
        partial(materialize, labelled_rows),
    )
    # The key is shuffled with every n-gram row, so use a digest rather than the full text.
    predictions = bayes.predict(
        model,
        _with_features(labelled_rows.select("digest", "wording").distinct()),
        "digest",
    )
    return labelled_rows.join(broadcast_if_small(predictions), "digest", "left").select(
        "doc_id",
        "row_idx",
        "printed_code",
        F.col("target").alias("predicted_code"),
        "confidence",
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"task": F.lit("code"), "features": bayes.char_ngrams(F.col("wording"))}
    )


def predict_line_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an item code for every labelled expenditure row, including rows whose printed code is missing."""
    lines = read_table(spark, data_dir, EXPENDITURE.table_name)
    return predict_codes(lines, read_sheet_rows(spark, data_dir))
