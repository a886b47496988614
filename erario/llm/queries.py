"""Queries that run the corpus operators on the tables in a data directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm import bpe, rank_bpe
from erario.llm.jaccard import cluster_near_duplicates
from erario.llm.language import train_language_model
from erario.llm.lexical_search import build_lexical_index
from erario.llm.main_text import extract_main_text
from erario.llm.neighbours import build_index
from erario.llm.packing import pack
from erario.llm.quality import train_quality_model
from erario.llm.repeats import remove_repeats
from erario.llm.semantic_duplicates import semantic_duplicates
from erario.llm.suffix_tree import SuffixTree
from erario.llm.tokenizer import TOKEN_DTYPE, ByteLevelBpe


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 10 nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(embeddings, k=10).search(
        embeddings.filter(F.col("vec_id") % 100 == 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 100-byte passages. Return per-document counts and a digest of the remaining text."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        length=100,
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        removed_bytes.cast("bigint").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document, holding a quarter of them out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    predictions = train_language_model(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("digest")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality probabilities, and whether it passes the filter."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).score(docs)
    return scored.select("doc_id", "score", "kept", "content_score", "metadata_score")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log probability under a suffix tree, holding a seventh of them out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    return (
        SuffixTree(depth=3)
        .score(docs, learn_from=~held_out)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences. Return each chunk's position and a checksum of its token ids."""
    chunks = pack(
        read_corpus_table(spark, data_dir, "documents"),
        ByteLevelBpe(),
        window=1024,
        end_id=0,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and edge count, using a cosine similarity threshold of 0.93 within its label."""
    return semantic_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document. Return its token count and digests of the token ids and decoded text."""
    vocabulary = ByteLevelBpe()
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        vocabulary,
    )
    return _round_trip_digests(bpe.decode(encoded, vocabulary))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 50 documents for each benchmark item by lexical search."""
    index = build_lexical_index(read_corpus_table(spark, data_dir, "documents"))
    return index.search(read_corpus_table(spark, data_dir, "benchmark"), k=50)


def multilingual_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same round trip as :func:`token_round_trip` with a rank-based multilingual vocabulary."""
    vocabulary = rank_bpe.RankedVocabulary.read()
    encoded = rank_bpe.encode(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        vocabulary,
    )
    return _round_trip_digests(rank_bpe.decode(encoded, vocabulary))


def _round_trip_digests(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / TOKEN_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out(folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to the third fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
