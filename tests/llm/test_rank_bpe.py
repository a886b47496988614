import hashlib
import os
import random
from base64 import b64decode
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm import rank_bpe
from erario.llm.arrays import TOKEN_DTYPE
from erario.llm.pair_trees import MinimumTrees
from erario.llm.pieces import PATTERN
from erario.llm.queries import multilingual_round_trip
from erario.llm.rank_bpe import DEFAULT_RANKS, RankedVocabulary
from tests.llm.corpus import write_data_dir, documents, generate_text
from tests.support.compare import sort_rows, values

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 　.,!'stdmé1٣½日😀。́",
    "  ",
    "\n\n",
    "'ll",
    "re",
    "ve",
    "'S",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map(
    "".join
) | st.text(max_size=40)
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), TOKEN_DTYPE
    ).tobytes()


@pytest.fixture(scope="module")
def ranked():
    return RankedVocabulary.read()


@pytest.fixture(scope="module")
def by_library():
    lines = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS).read_text().splitlines()
    return make_reference_encoder(
        {b64decode(token): int(rank) for token, rank in map(str.split, lines)}
    )


def test_tree_roots_equal_leaf_minimum_after_updates():
    rng = np.random.default_rng(0)
    leaves = rng.integers(100, size=(5, 16))
    trees = MinimumTrees(leaves.flatten(), height=4)
    for indices, new_values in zip(
        rng.integers(16, size=(300, 5)), rng.integers(100, size=(300, 5))
    ):
        leaves[np.arange(5), indices] = new_values
        assert (
            trees.update(16 * np.arange(5) + indices, new_values).tolist()
            == leaves.min(axis=1).tolist()
        )


@settings(deadline=None, database=None, max_examples=400)
@given(texts=st.lists(TEXTS | st.none(), max_size=6))
def test_edge_case_texts_match_tiktoken_and_round_trip(ranked, by_library, texts):
    encoded = ranked.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(by_library, texts))
    assert ranked.decode(encoded).to_pylist() == [
        (text or "").encode() for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_assigned_unicode_planes():
    # A line feed or letter merges with any following byte in the same pre-token, so the token IDs expose every split.
    ranks = SINGLE_BYTE_RANKS | {
        bytes([first, byte]): first * 256 + byte
        for first in b"\n1a"
        for byte in range(256)
    }
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    texts = [
        f"a{character}1{character}\n{character}" for character in map(chr, code_points)
    ]
    assert RankedVocabulary(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


@pytest.mark.parametrize("pieces", [3, 400], ids=["one by one", "side by side"])
@pytest.mark.parametrize("seed", range(5))
def test_random_rank_merges_match_tiktoken_with_leftmost_tie_break(pieces, seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)
    )
    ranks = SINGLE_BYTE_RANKS | {
        token: 300 + 2 * rank for rank, token in enumerate(tokens)
    }
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 70))) for _ in range(pieces)]
    assert RankedVocabulary(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_skips_unknown_ids_and_rejects_incomplete_vocabulary():
    ids = np.array([0xC3, 256, 99_999, 65], TOKEN_DTYPE).tobytes()
    assert RankedVocabulary(SINGLE_BYTE_RANKS).decode(
        pa.array([ids, None])
    ).to_pylist() == [b"\xc3A", b""]
    with pytest.raises(ValueError, match="Every byte"):
        RankedVocabulary({b"a": 0})


def test_edge_case_and_very_long_rows_round_trip(spark, ranked, by_library):
    texts = [
        None,
        "",
        "a" * 100_000,
        "日本語" * 5_000,
        " " * 3_000,
        generate_text(random.Random(1), 50_000, "east"),
    ]
    rows = [*enumerate(texts), (None, "same"), (None, "same")]
    result_df = rank_bpe.decode(rank_bpe.encode(documents(spark, rows), ranked), ranked)
    expected = (
        (doc_id, by_library(text), (text or "").encode(), "own")
        for doc_id, text in rows
    )
    assert values(result_df, "doc_id", "ids", "decoded", "rank") == sort_rows(expected)


def test_round_trip_query_hashes_token_ids_and_text_per_document(
    spark, data_dir, tmp_path, by_library
):
    rows = values(pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "text")
    encoded = [(doc_id, by_library(text), text.encode()) for doc_id, text in rows]
    expected = [
        (n, len(ids) // 4, *(hashlib.sha256(x).hexdigest() for x in (ids, text)))
        for n, ids, text in encoded
    ]
    assert values(multilingual_round_trip(spark, data_dir)) == expected
    assert (
        multilingual_round_trip(spark, write_data_dir(tmp_path, documents=[])).collect()
        == []
    )
