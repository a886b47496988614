"""Line prediction for sheets rejected by the layout rules.

Sheets that load cleanly serve as labelled training data: the rules identify each column's role and
which rows are lines or section titles. Two classifiers learn those roles from text and content rather
than from position alone, and are then applied to the rejected sheets. Nothing is loaded; the predictions
are intended for manual review.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.execution import materialize, run_concurrently, store
from erario.functions import amounts, codes
from erario.functions.text import SPACE, normalize_text, trim
from erario.operators import bayes, grid
from erario.operators.layout import TITLE_ROWS
from erario.sources.tables import read_sheet_rows
from erario.statements import BALANCE, select_by_dataset, classify_all

_COLUMN_KEY = ["doc_id", "col_idx"]
_ROW_KEY = ["doc_id", "row_idx"]
_CLASSIFICATION_COLUMNS = ["seccion", "label_col", "amount_cols", "rejected", "dropped"]
_NUMERIC_PATTERN = r"\A[^\p{L}0-9]*+[0-9][^\p{L}]*+\z"

# Number of rows below a section title to search for its first item.
_LOOKAHEAD_ROWS = 4

# Regex replacements that reduce a label's first token to its word shape: "b12)" to "a9)" and "II." to "AA.".
_WORD_SHAPE_REPLACEMENTS = {r"\p{Ll}++": "a", r"\p{Lu}": "A", "[0-9]++": "9"}


def predict_lines(rows: DataFrame) -> DataFrame:
    """Return one row per predicted amount, with its sheet row, section, code, label, ``measure`` and ``confidence``.

    Measures with no matching column in the sheet are omitted.
    """
    rows = store(
        classify_all(rows).select(
            *grid.SHEET_COLUMNS, "row_idx", "cells", *_CLASSIFICATION_COLUMNS
        ),
        "classified-rows",
    )
    valid_rows = rows.filter(F.col("rejected").isNull())
    rejected_rows = rows.filter(F.col("rejected").isNotNull())
    column_model, row_model = run_concurrently(
        rows.sparkSession,
        lambda: _train(
            _extract_column_features(valid_rows).withColumn("target", _column_role())
        ),
        lambda: _train(_with_row_roles(_extract_row_features(valid_rows))),
    )

    layouts = _select_layouts(
        bayes.predict(
            column_model, _extract_column_features(rejected_rows), *_COLUMN_KEY
        )
    )
    row_features = materialize(
        _extract_row_features(
            rejected_rows.drop("label_col", "seccion").join(layouts, "doc_id")
        )
    )
    lines = _select_predicted_lines(
        row_features.join(bayes.predict(row_model, row_features, *_ROW_KEY), _ROW_KEY)
    )
    return lines.withColumn("column", F.explode("measures")).select(
        *grid.SHEET_COLUMNS,
        F.col("rejected").alias("reason"),
        "row_idx",
        "seccion",
        "code",
        "label",
        F.col("column.target").alias("measure"),
        "column.col_idx",
        amounts.parse_amount(grid.cell(F.col("column.col_idx"))).alias("amount"),
        (F.col("confidence") * F.col("column.confidence")).alias("confidence"),
    )


def _train(examples: DataFrame) -> DataFrame:
    return bayes.train(
        examples.groupBy("task", "target", "features").agg(F.count("*").alias("weight"))
    )


def _named_feature(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}="), value.cast("string"))


def _extract_column_features(rows: DataFrame) -> DataFrame:
    """Extract column features: header n-grams, ratios of coded and numeric cells, and offset from the code column."""
    cell = F.col("cell")
    titles = (
        grid.explode_cells(rows.filter(F.col("row_idx") < TITLE_ROWS))
        .filter(cell.rlike(r"\p{L}"))
        .groupBy(*_COLUMN_KEY)
        .agg(F.collect_list(cell).alias("titles"))
    )
    column_stats = (
        grid.explode_cells(rows)
        .groupBy(*_COLUMN_KEY, "dataset")
        .agg(
            F.count("*").alias("filled"),
            F.count(F.when(codes.has_any_code(cell), 1)).alias("coded"),
            F.count(F.when(cell.rlike(_NUMERIC_PATTERN), 1)).alias("numeric"),
            F.min("label_col").alias("label_col"),
            F.max(F.array_position("amount_cols", F.col("col_idx")))
            .cast("int")
            .alias("amount_number"),
        )
        .join(titles, _COLUMN_KEY, "left")
    )
    code_col_idx = F.max_by("col_idx", F.struct("coded", -F.col("col_idx"))).over(
        grid.sheet_window()
    )
    content_features = F.array(
        _named_feature("offset", F.col("col_idx") - code_col_idx),
        *(
            _named_feature(kind, F.round(2 * F.col(kind) / F.col("filled")))
            for kind in ("coded", "numeric")
        ),
    )
    header_ngrams = F.flatten(
        F.transform(
            F.coalesce("titles", F.array(F.lit(""))),
            lambda title: bayes.char_ngrams(title),
        )
    )
    model_inputs = {
        "task": F.col("dataset"),
        "features": F.concat("content", header_ngrams),
    }
    return column_stats.withColumn("content", content_features).withColumns(
        model_inputs
    )


def _column_role() -> Column:
    measures = select_by_dataset(lambda statement: F.lit(list(statement.amount_names)))
    measure = F.coalesce(F.get(measures, F.col("amount_number") - 1), F.lit("other"))
    return F.when(F.col("col_idx") == F.col("label_col"), "label").otherwise(measure)


def _select_layouts(column_predictions: DataFrame) -> DataFrame:
    """Return each sheet's ``label_col`` and ``measures``, choosing the highest-confidence column for each role."""
    confidence_window = grid.sheet_window("target").orderBy(
        F.desc("confidence"), "col_idx"
    )
    is_label = F.col("target") == "label"
    return (
        column_predictions.filter(F.col("target") != "other")
        .withColumn("choice", F.row_number().over(confidence_window))
        .filter(F.col("choice") == 1)
        .groupBy("doc_id")
        .agg(
            F.min(F.when(is_label, F.col("col_idx"))).alias("label_col"),
            F.collect_list(
                F.when(~is_label, F.struct("target", "col_idx", "confidence"))
            ).alias("measures"),
        )
    )


def _extract_row_features(rows: DataFrame) -> DataFrame:
    """Extract row features: label, position, presence of numeric cells, and whether chapters restart below the row."""
    label, chapter = F.col("label"), F.col("chapter")
    word_shape = first_token = F.regexp_extract(label, rf"\A[^{SPACE}.)]*+[.)]?", 0)
    for pattern, replacement in _WORD_SHAPE_REPLACEMENTS.items():
        word_shape = F.regexp_replace(word_shape, pattern, replacement)
    lookahead_window = (
        grid.sheet_window().orderBy("row_idx").rowsBetween(1, _LOOKAHEAD_ROWS)
    )
    next_chapter = F.first(chapter, ignorenulls=True).over(lookahead_window)
    chapters_restart = next_chapter < F.last(chapter, ignorenulls=True).over(
        grid.running_sheet_window()
    )
    features = F.array(
        _named_feature("lead", F.lower(first_token)),
        _named_feature("shape", word_shape),
        _named_feature(
            "text", F.when(chapter.isNull(), normalize_text(label)).otherwise("item")
        ),
        _named_feature("row", F.least("row_idx", F.lit(TITLE_ROWS))),
        _named_feature(
            "figures",
            F.exists(
                F.array_compact("cells"), lambda cell: cell.rlike(_NUMERIC_PATTERN)
            ),
        ),
        _named_feature("starts_over", F.coalesce("starts_over", F.lit(False))),
    )
    return (
        rows.withColumn(
            "label", F.coalesce(trim(grid.cell(F.col("label_col"))), F.lit(""))
        )
        .withColumn("chapter", codes.chapter(codes.item_code(label)))
        .withColumn("starts_over", chapters_restart)
        .withColumns({"task": F.col("dataset"), "features": features})
    )


def _with_row_roles(valid_rows: DataFrame) -> DataFrame:
    """Add each row's role as the training ``target``. Rows after section II only resemble lines, so drop them."""
    row_window = grid.sheet_window().orderBy("row_idx")
    is_outside_section = F.col("seccion").isNull()
    role = (
        F.when(
            is_outside_section & (F.lead("seccion").over(row_window) == "II"), "opener"
        )
        .when(
            is_outside_section & (F.lag("seccion").over(row_window) == "II"), "closer"
        )
        .when(F.col("dropped").isNull() | (F.col("dropped") == "repeated_code"), "line")
        .otherwise("other")
    )
    return _truncate_at_end_marker(valid_rows.withColumn("target", role))


def _truncate_at_end_marker(rows: DataFrame) -> DataFrame:
    is_end_marker = (F.col("target") == "closer") & (
        F.col("row_idx") > F.col("opener_row")
    )
    return (
        rows.withColumn("opener_row", grid.first_row_where(F.col("target") == "opener"))
        .withColumn("closer_row", grid.first_row_where(is_end_marker))
        .filter(
            F.col("closer_row").isNull() | (F.col("row_idx") <= F.col("closer_row"))
        )
    )


def _select_predicted_lines(rows: DataFrame) -> DataFrame:
    """Return the rows predicted to be lines, with their section. Codes are deduplicated as in regular loads."""
    dataset, label = F.col("dataset"), F.col("label")
    section = F.when(F.col("row_idx") > F.col("opener_row"), "II").otherwise("I")
    return (
        _truncate_at_end_marker(rows)
        .filter(F.col("target") == "line")
        .withColumns(
            {
                "seccion": F.when(dataset != BALANCE.name, section),
                "code": select_by_dataset(lambda statement: statement.code_of(label)),
                "label": F.nullif(label, F.lit("")),
            }
        )
        .withColumn("kept_row", grid.first_row_per_key("seccion", "code"))
        .filter(F.col("code").isNull() | (F.col("row_idx") == F.col("kept_row")))
    )


def recover_rejected_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted lines, one row per amount, for the sheets rejected by the three transforms."""
    return predict_lines(read_sheet_rows(spark, data_dir))
