"""Exact top-k search over a corpus using Okapi BM25 (k1 = 2, b = 0.5) with integer scores.

The index is partitioned by document rather than by term, so even the most frequent term's posting list is bounded by
the number of documents in a shard. Each task indexes the texts it reads (:mod:`erario.llm.posting_blocks`) without a
shuffle. A search aggregates document frequencies across all shards, broadcasts the weighted queries, and merges the
top-k results from each task.
"""

import string
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.execution import TABLE_OPTIONS, store
from erario.llm.arrays import (
    binary_array,
    chunk_batches,
    list_array,
    lengths_to_parent_indices,
    to_bytes_and_offsets,
    combine_chunks,
)
from erario.llm.frames import prepare_workers, sanitize_text, text_udf, top_per_group
from erario.llm.packed import Layout
from erario.llm.posting_blocks import (
    DICTIONARY_TYPES,
    MAX_SHARD_DOCUMENTS,
    SHARD_TYPES,
    TopKCollector,
    Shard,
    ShardSearch,
    lookup_term_ids,
)
from erario.llm.words import TokenizedTexts

_SHARD_LAYOUT = Layout(**SHARD_TYPES)
_DICTIONARY_LAYOUT = Layout(**DICTIONARY_TYPES)

_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEPARATORS + string.ascii_uppercase.encode(),
    b" " * len(_SEPARATORS) + string.ascii_lowercase.encode(),
)


@dataclass(frozen=True)
class _Queries:
    """A batch of queries. ``terms[offsets[i] : offsets[i + 1]]`` holds the ``vocabulary`` indices of query i."""

    item_ids: pa.Array
    vocabulary: pa.Array
    weights: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index stored as ``shards``. ``documents`` is the number of documents with at least one term."""

    shards: DataFrame
    documents: int

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "LexicalIndex":
        """Load an index saved by :meth:`write`."""
        (num_docs,) = spark.read.parquet(f"{path}/corpus").first()
        return cls(
            spark.read.schema(_SHARD_LAYOUT.ddl).parquet(f"{path}/shards"), num_docs
        )

    def write(self, path: str) -> None:
        """Save the index for reuse by later applications. The directory must not already contain an index.

        The corpus size is written last, so a partially written index cannot be read.
        """
        self.shards.write.options(**TABLE_OPTIONS).parquet(f"{path}/shards")
        corpus_stats = self.shards.sparkSession.range(1, numPartitions=1).select(
            F.lit(self.documents).alias("documents")
        )
        corpus_stats.write.parquet(f"{path}/corpus")

    def search(
        self, queries: DataFrame, k: int = 50, batch_bytes: int = 2**20
    ) -> DataFrame:
        """Return the top ``k`` documents with a positive score for the ``text`` of each ``item_id``.

        The output columns are ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``; ties go to the smaller id.
        Query terms are deduplicated. Rows with the same id, including null, are combined into a single query.
        A query with no indexed terms, such as a null or empty one, returns no rows. Other columns are ignored.

        Queries are broadcast in batches of about ``batch_bytes`` of terms, and each batch scans the index once.
        Results are materialized before the next batch is collected, so only one batch is in memory at a time.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        tokenize_udf = text_udf(queries.sparkSession, _term_lists, "array<string>")
        query_terms = store(
            queries.select(
                "item_id", F.explode(tokenize_udf(sanitize_text())).alias("term")
            ).distinct(),
            "query-terms",
        )
        num_batches = ceil(
            (query_terms.agg(F.sum(F.octet_length("term"))).first()[0] or 1)
            / batch_bytes
        )
        batch_id = F.pmod(F.xxhash64("item_id"), F.lit(num_batches))
        hits = (
            self._leaders(query_terms.filter(batch_id == i), k)
            for i in range(num_batches)
        )
        hits = reduce(DataFrame.unionByName, hits).withColumn(
            "shortfall", -F.col("score")
        )
        ranked = top_per_group(hits, ["item_id"], ["shortfall", "doc_id"], k)
        return ranked.select("item_id", "rank", "doc_id", "score")

    def _leaders(self, query_terms: DataFrame, k: int) -> DataFrame:
        """Return each task's top ``k`` documents for every query in a batch."""
        terms_by_item = (
            query_terms.groupBy("item_id")
            .agg(F.collect_list("term").alias("terms"))
            .toArrow()
        )
        term_lists = combine_chunks(terms_by_item["terms"])
        terms = term_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        indices_and_offsets = terms.indices.to_numpy(), term_lists.offsets.to_numpy()
        queries = _Queries(
            combine_chunks(terms_by_item["item_id"]),
            terms.dictionary,
            self.weights(terms.dictionary),
            *indices_and_offsets,
        )
        output_schema = f"item_id {query_terms.schema['item_id'].dataType.simpleString()}, doc_id bigint, score bigint"
        with self._shared(queries) as broadcast_queries:
            return store(
                self.shards.mapInArrow(
                    partial(_search_shards, queries=broadcast_queries, k=k),
                    output_schema,
                ),
                "leaders",
            )

    @contextmanager
    def _shared(self, value: object) -> Iterator[Broadcast]:
        broadcast = self.shards.sparkSession.sparkContext.broadcast(value)
        try:
            yield broadcast
        finally:
            broadcast.destroy()

    def weights(self, terms: pa.Array) -> np.ndarray:
        """Return each term's corpus-wide inverse document frequency, scaled by 1000. Terms must be distinct."""
        dictionaries = self.shards.select(*_DICTIONARY_LAYOUT.names)
        doc_freqs = np.zeros(len(terms), np.int64)
        with self._shared(terms) as broadcast_terms:
            partial_counts = dictionaries.mapInArrow(
                partial(_count_doc_frequencies, terms=broadcast_terms),
                "term bigint, holders bigint",
            )
            totals = partial_counts.groupBy("term").sum("holders").toArrow().columns
        doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
        return np.array(
            [
                floor(1000 * log((2 * self.documents + 2) / (2 * n + 1)))
                for n in doc_freqs.tolist()
            ],
            np.int64,
        )


def build_lexical_index(
    docs: DataFrame, block_size: int = 32, shard_bytes: int = 4 * 2**20
) -> LexicalIndex:
    """Build an inverted index over the full ``text`` of every row, identified by ``doc_id``.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null or empty texts have
    no terms and never match. Duplicate rows are indexed as separate documents, rows with a null id are dropped,
    and other columns are ignored. Empty input produces an index that returns no results.

    A block holds ``block_size`` postings on average. A shard holds about ``shard_bytes`` of text, or a single longer
    text. Neither setting affects search results.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).dropna(subset="doc_id")
    doc_lengths = texts.select(
        text_udf(docs.sparkSession, _term_counts, "bigint")("text").alias("terms")
    )
    num_docs, total_terms = doc_lengths.agg(
        F.count_if(F.col("terms") > 0), F.zeroifnull(F.sum("terms"))
    ).first()

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_docs in _split_into_shards(batches, shard_bytes):
            tokenized = _tokenize(shard_docs["text"])
            length_norms = np.array(
                [
                    50 + 50 * doc_length * num_docs // max(total_terms, 1)
                    for doc_length in tokenized.counts.tolist()
                ]
            )
            yield _SHARD_LAYOUT.row(
                **vars(
                    Shard.build(
                        shard_docs["doc_id"].to_numpy(),
                        length_norms,
                        tokenized,
                        block_size,
                    )
                )
            )

    return LexicalIndex(
        store(texts.mapInArrow(build_shards, _SHARD_LAYOUT.ddl), "lexical-index"),
        num_docs,
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, shard_bytes):
        for start in range(0, len(batch), MAX_SHARD_DOCUMENTS):
            yield batch[start : start + MAX_SHARD_DOCUMENTS]


def _normalize_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes_and_offsets(texts)
    return (
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
        offsets,
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        binary_array(*_normalize_bytes(texts)).view(pa.large_string())
    )


def _term_lists(texts: pa.Array) -> pa.Array:
    tokenized = _tokenize(texts)
    return list_array(
        tokenized.vocabulary.take(tokenized.ids).cast(pa.string()), tokenized.counts
    )


def _term_counts(texts: pa.Array) -> pa.Array:
    data, offsets = _normalize_bytes(texts)
    in_term = data != ord(" ")
    prev_in_term = np.zeros(len(data) + 1, bool)
    prev_in_term[1:] = in_term
    prev_in_term[offsets] = False
    return pa.array(
        np.diff(np.searchsorted(np.flatnonzero(in_term & ~prev_in_term[:-1]), offsets))
    )


def _count_doc_frequencies(
    batches: Iterator[pa.RecordBatch], terms: Broadcast
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(len(terms.value), np.int64)
    for shard in _DICTIONARY_LAYOUT.each(batches):
        term_ids = lookup_term_ids(
            terms.value, shard["term_bytes"], shard["term_lengths"]
        )
        doc_freqs[term_ids >= 0] += shard["list_sizes"][term_ids[term_ids >= 0]]
    yield pa.record_batch(
        {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], queries: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` hits. Collectors are reused across shards to prune progressively more blocks."""
    query_batch: _Queries = queries.value
    collectors = [TopKCollector(k) for _ in query_batch.item_ids]
    for shard in _SHARD_LAYOUT.each(batches):
        searcher = ShardSearch(Shard(**shard), query_batch.vocabulary)
        for term_ids, collector in zip(
            np.split(query_batch.terms, query_batch.offsets[1:-1]), collectors
        ):
            searcher.search(term_ids, query_batch.weights[term_ids], collector)
    if collectors:
        yield pa.record_batch(
            {
                "item_id": query_batch.item_ids.take(
                    lengths_to_parent_indices(
                        [len(collector.scores) for collector in collectors]
                    )
                ),
                "doc_id": np.concatenate(
                    [collector.doc_ids for collector in collectors]
                ),
                "score": np.concatenate([collector.scores for collector in collectors]),
            }
        )
