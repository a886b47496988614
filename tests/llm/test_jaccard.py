import random

import numpy as np
import pyarrow as pa
import pytest

from erario.llm import jaccard
from erario.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from erario.llm.minhash import Similarity, compute_signatures
from erario.llm.queries import near_duplicate_documents
from tests.llm.corpus import (
    brute_force_components,
    write_data_dir,
    documents,
    generate_text,
)
from tests.support.compare import values


def shingle_set(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def make_numbered_words(prefix, start, count):
    return " ".join(f"{prefix}{n}" for n in range(start, start + count))


@pytest.mark.parametrize("block_texts", [512, 7], ids=["one block", "many blocks"])
def test_clusters_and_link_counts_match_brute_force(spark, block_texts):
    rng = random.Random(3)
    base = generate_text(rng, 150).split()
    template = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts = [
        " ".join(word if rng.random() > 0.01 else "edit" for word in base)
        for _ in range(60)
    ]
    texts += [f"{template} {generate_text(rng, 30)}" for _ in range(30)]
    texts += [make_numbered_words("chain", start, 104) for start in range(0, 200, 10)]
    # Overlaps of 80 and 79 out of 100 shingles: exactly at the threshold, and just below it.
    texts += [
        make_numbered_words("edge", 0, 104),
        make_numbered_words("edge", 0, 84),
        make_numbered_words("edge", 21, 83),
    ]
    texts += [
        long_text,
        f"{long_text} more",
        long_text[: len(long_text) // 2],
        "Two words",
        "two\n WORDS ",
        "two words more",
    ]
    rng.shuffle(texts)
    shingles = list(map(shingle_set, texts))
    expected = brute_force_components(
        range(len(texts)),
        lambda a, b: 5 * len(shingles[a] & shingles[b])
        >= 4 * len(shingles[a] | shingles[b]),
    )
    result_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), block_texts=block_texts
    )
    assert values(result_df.drop("digest")) == [
        (*row, row[0] == row[1]) for row in expected
    ]


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    similarity = Similarity()
    texts = [
        make_numbered_words(f"w{n}-", 0, size)
        for n in range(300)
        for size in (104, 84, 44)
    ]
    base_indices = np.arange(0, len(texts), 3)
    signatures = compute_signatures(similarity.shingles(pa.array(texts)))
    assert len(similarity.prune(signatures, base_indices, base_indices + 1)[0]) == 300
    assert len(similarity.prune(signatures, base_indices, base_indices + 2)[0]) == 0


def test_recomputes_shingles_only_for_unpruned_candidates(spark, monkeypatch):
    stored, store = {}, jaccard.store
    monkeypatch.setattr(
        jaccard,
        "store",
        lambda df, purpose: stored.setdefault(purpose, store(df, purpose)),
    )
    # Each pair shares 40% of its shingles: enough to collide in an LSH bucket, but too few to pass pruning.
    texts = [
        f"{make_numbered_words('template', 0, 64)} {make_numbered_words(f'own{n}-', 0, 45)}"
        for n in range(60)
    ]
    result_df = cluster_near_duplicates(
        documents(spark, list(enumerate([*texts, f"{texts[0]} more"]))), block_texts=7
    )
    assert values(result_df.filter("n_links > 0"), "doc_id") == [(0,), (60,)]
    assert stored["candidates"].count() > 40 and stored["shingles"].count() == 2


@pytest.mark.parametrize("pairs", [0, 30, 700], ids=["none", "sparse", "dense"])
@pytest.mark.parametrize("universe", [45, 2**40], ids=["overlapping", "disjoint"])
def test_pair_verification_matches_exact_jaccard(pairs, universe):
    rng = random.Random(5)
    sets = [set(rng.sample(range(universe), rng.randint(36, 44))) for _ in range(40)]
    a, b = (indices[:pairs] for indices in np.triu_indices(len(sets), 1))
    expected = [
        (i, j)
        for i, j in zip(a, b)
        if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])
    ]
    assert (
        list(
            zip(
                *Similarity().verify(
                    [np.array(sorted(hashes), np.uint64) for hashes in sets], a, b
                )
            )
        )
        == expected
    )


def test_rejects_threshold_unsupported_by_signatures():
    with pytest.raises(ValueError, match="cannot serve"):
        Similarity(threshold=0.01)


EDGE_CASE_DOCS = [
    (None, "a b"),
    (1, "a b"),
    (1, "a b"),
    (2, None),
    (3, None),
    (4, " \n"),
    (5, "c"),
    (5, "C"),
    (None, "d"),
]


def test_handles_null_blank_and_duplicate_rows(spark, tmp_path):
    assert values(
        near_duplicate_documents(
            spark, write_data_dir(tmp_path, documents=EDGE_CASE_DOCS)
        )
    ) == [
        (None, None, 0, True),
        (None, 1, 2, False),
        *[(1, 1, 2, True)] * 2,
        *((doc_id, doc_id, 0, True) for doc_id in (2, 3, 4)),
        (5, 5, 1, False),
        (5, 5, 1, True),
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "own") for doc_id in (None, 1, 2, 3, 4, 5)
    ]


def test_empty_table_has_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
