"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, data_dir)`` applied to the full output of the previous stage. Every stage
except the last preserves its input columns. All stages process texts of any length without truncation, return an
empty DataFrame for empty input, and avoid name collisions between intermediate and document columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.execution import store
from erario.llm.frames import unnest_columns, set_aside
from erario.llm.jaccard import drop_near_duplicates
from erario.llm.language import train_language_model
from erario.llm.packing import pack
from erario.llm.quality import train_quality_model
from erario.llm.quality_views import METADATA_COLUMNS
from erario.llm.queries import read_corpus_table
from erario.llm.repeats import decode_retained_text, remove_repeats
from erario.llm.tokenizer import ByteLevelBpe


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier co-trained on ``docs`` and the ``labels`` table in ``data_dir``.

    Null and empty texts are dropped; documents the classifier is undecided on are kept. Duplicate rows get the same
    result, and nulls in other columns are treated as ordinary values.
    """
    model = train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return unnest_columns(
        model.score(_wrap_with_inputs(docs, "text", *METADATA_COLUMNS)).filter("kept")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents that are confidently identified as one of the languages labelled in ``docs``.

    Texts that are null, empty, contain no letters or tie between two languages are dropped. If no document has a
    language label, all texts with letters are kept. Duplicate rows get the same result, and nulls in other columns
    have no effect.
    """
    return unnest_columns(
        train_language_model(docs)
        .identify(_wrap_with_inputs(docs, "text"))
        .filter("accepted")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Null and empty texts never match other documents and are kept. Identical rows are reduced to one, null ids sort
    last, and ties on id are broken by text hash.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated passages, and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified texts. Rows with a null id or a null or empty text pass through unchanged.
    Duplicate rows count as one document and get the same result. Different texts with the same id are ordered by hash.
    """
    deduped_df = decode_retained_text(
        remove_repeats(
            _wrap_with_inputs(docs, "doc_id", "text").withColumn(
                "row", _row_without_text()
            )
        )
    )
    is_changed = F.size("removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return unnest_columns(
        deduped_df.filter(~is_changed | (F.col("text") != "")).select(row.alias("row"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks of token ids into sequences of 1,024 tokens.

    A null or empty text yields only the end token. Every row is packed, including duplicates and rows with a null id.
    Chunks of equal length are placed in row order.
    """
    return pack(docs, ByteLevelBpe())


STAGES = [
    ("quality", keep_good_documents),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs


def _wrap_with_inputs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Nest all columns in a struct so an operator cannot overwrite them, and expose its inputs at the top level."""
    return set_aside(
        docs, **{name: F.col(name) for name in input_cols if name in docs.columns}
    )


def _row_without_text() -> Column:
    """Return the :func:`_wrap_with_inputs` struct with its text set to null, to avoid shuffling the text twice."""
    return F.col("row").withField("text", F.lit(None).cast("string"))
