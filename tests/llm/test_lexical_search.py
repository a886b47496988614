import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Broadcast
from pyspark.errors import AnalysisException

from erario.llm.lexical_search import LexicalIndex, build_lexical_index
from erario.llm.posting_blocks import TopKCollector, Shard, ShardSearch
from erario.llm.queries import benchmark_matches
from erario.llm.words import TokenizedTexts
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    SYLLABLES,
    write_data_dir,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, sort_rows, values
from tests.support.tables import make_df


def extract_terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_search(docs, queries, k):
    doc_tfs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if doc_id is not None and extract_terms(text)
    ]
    doc_freqs = Counter(term for _, tf in doc_tfs for term in tf)
    total_terms = sum(tf.total() for _, tf in doc_tfs)
    query_terms, rows = defaultdict(set), []
    for item_id, text in queries:
        query_terms[item_id].update(extract_terms(text))

    def score_term(term, tf):
        idf = math.floor(
            1000 * math.log((2 * len(doc_tfs) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 50 + 50 * tf.total() * len(doc_tfs) // total_terms
        return idf * (10**9 * tf[term] // (1000 * tf[term] + 20 * length_norm))

    for item_id, terms in query_terms.items():
        ranking = sorted(
            (-sum(score_term(term, tf) for term in terms & set(tf)), doc_id)
            for doc_id, tf in doc_tfs
        )
        rows += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(ranking[:k], 1)
            if score
        ]
    return sort_rows(rows)


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, BENCHMARK_SCHEMA))


@pytest.mark.parametrize(
    "block_size, shard_bytes, batch_bytes", [(32, 2**22, 2**20), (3, 9_000, 700)]
)
def test_rankings_match_brute_force(spark, block_size, shard_bytes, batch_bytes):
    rng = random.Random(3)
    texts = [
        generate_text(rng, rng.randint(1, 120), lang)
        for lang in SYLLABLES
        for _ in range(200)
    ]
    docs = list(zip(rng.sample(range(5000), 900), texts + [texts[0]] * 300))
    queries = [
        *enumerate(
            generate_text(rng, rng.randint(1, 30), lang) for lang in [*SYLLABLES] * 6
        ),
        (99, texts[0]),
    ]
    index = build_lexical_index(
        documents(spark, rng.sample(docs, len(docs))), block_size, shard_bytes
    )
    assert values(
        index.search(make_benchmark_df(spark, queries), 7, batch_bytes)
    ) == brute_force_search(docs, queries, 7)


def test_blocks_cluster_by_topic_and_summaries_prune_most_documents():
    rng = random.Random(4)
    topics = [[f"t{topic}w{word}" for word in range(12)] for topic in range(8)]
    texts = [" ".join(["news", *rng.choices(topics[n % 8], k=30)]) for n in range(1999)]
    texts = [
        f"{text} {'news ' * rng.randint(0, 9) * (n % 8 == 0)}"
        for n, text in enumerate(texts)
    ]
    shard = Shard.build(
        np.arange(1999),
        np.full(1999, 100),
        TokenizedTexts(pa.array(texts)),
        block_size=16,
    )
    blocks = np.split(
        shard.members[:1999] % 8,
        shard.block_sizes[: shard.block_counts[0] - 1].cumsum(),
    )
    assert sum(np.bincount(block).max() for block in blocks) > 0.95 * 1999

    def search(target_shard):
        collector = TopKCollector(5)
        searcher = ShardSearch(target_shard, pa.array([b"news"], pa.large_binary()))
        for _ in range(2):
            collector.scored = 0
            searcher.search(np.array([0]), np.array([1000]), collector)
        return collector

    pruned = search(shard)
    unpruned = search(replace(shard, summaries=np.full_like(shard.summaries, 255)))
    assert pruned.doc_ids.tolist() == unpruned.doc_ids.tolist()
    assert pruned.scored < 300 and unpruned.scored == 1999


def test_search_handles_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "_-!"),
        (None, "año"),
        (4, "Año_2024"),
        (4, "Año_2024"),
        (5, "AÑO\xa0x año"),
    ]
    docs += [(6, f"{'filler ' * 300_000}needle"), (7, "x" * 300_000)]
    queries = [
        (1, None),
        (2, "unknown"),
        (3, "año, AñO"),
        (3, "needle"),
        (None, "2024"),
        (4, f"aÑo\xa0X {docs[-1][1]}"),
    ]
    actual = values(
        build_lexical_index(documents(spark, docs)).search(
            make_benchmark_df(spark, queries)
        )
    )
    assert actual == brute_force_search(docs, queries, 50)
    assert sorted(doc_id for item_id, _, doc_id, _ in actual if item_id == 3) == [
        4,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_inputs_return_no_matches(spark, tmp_path, docs, items):
    assert (
        benchmark_matches(
            spark, write_data_dir(tmp_path, documents=docs, benchmark=items)
        ).collect()
        == []
    )


def test_saved_index_round_trips_and_rejects_overwrite(spark, tmp_path):
    docs = [(1, "red fox"), (2, "red red hen"), (3, None)]
    queries = [(1, "red"), (2, "fox hen")]
    index = build_lexical_index(documents(spark, docs))
    index.write(str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        index.write(str(tmp_path))
    result_df = LexicalIndex.read(spark, str(tmp_path)).search(
        make_benchmark_df(spark, queries)
    )
    assert values(result_df) == brute_force_search(docs, queries, 50)


def test_query_broadcast_is_destroyed_before_next_batch(spark, monkeypatch):
    docs = [(1, "red fox"), (2, "hen")]
    queries = [(1, "red"), (2, "fox"), (3, "hen"), (4, "owl")]
    events = []
    index = build_lexical_index(documents(spark, docs))
    broadcast = spark.sparkContext.broadcast
    destroy = Broadcast.destroy
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: events.append("sent") or broadcast(value),
    )
    monkeypatch.setattr(
        Broadcast, "destroy", lambda self: events.append("released") or destroy(self)
    )
    assert values(
        index.search(make_benchmark_df(spark, queries), batch_bytes=6)
    ) == brute_force_search(docs, queries, 50)
    assert events == ["sent", "released"] * 4


def test_benchmark_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        benchmark_matches(spark, data_dir), "benchmark_matches", data_dir
    )
