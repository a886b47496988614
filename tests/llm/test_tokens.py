import hashlib
import json
import os
import random
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm import bpe
from erario.llm.differencing import (
    partition_balanced,
    pack_windows_with_splits,
    pack_windows,
)
from erario.llm.packing import pack
from erario.llm.queries import packed_sequences, token_round_trip
from erario.llm.tokenizer import TOKEN_DTYPE, ByteLevelBpe
from tests.llm.corpus import write_data_dir, documents, generate_text
from tests.support.compare import sort_rows, values

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 　.,!=/'sé1日😀。",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "aaaa",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=80).map(
    "".join
) | st.text(max_size=60)


def encode_with_reference(library, text):
    return np.array(
        library.encode(text or "", add_special_tokens=False).ids, TOKEN_DTYPE
    ).tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(TEXTS | st.none(), max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]
    assert vocabulary.decode(encoded).to_pylist() == [text or "" for text in texts]


@settings(deadline=None, database=None, max_examples=500)
@given(text=TEXTS, share=st.floats(0, 1))
def test_concat_token_ids_matches_reference_at_any_split_point(
    vocabulary, library, text, share
):
    split_pos = round(share * len(text))
    token_ids = bpe.concat_token_ids(
        vocabulary,
        vocabulary.ids_of(text[:split_pos]),
        vocabulary.ids_of(text[split_pos:]),
    )
    assert token_ids.tobytes() == encode_with_reference(library, text)


def test_decoding_truncated_and_unknown_ids_matches_reference(vocabulary, library):
    ids = [*library.encode("a😀").ids[:-1], 99_999, 50_256]
    decoded = vocabulary.decode(pa.array([np.array(ids, TOKEN_DTYPE).tobytes(), None]))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False), ""]


def test_ignores_truncation_config_and_rejects_non_byte_level_tokenizers(
    library, tmp_path
):
    truncation = {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    (tmp_path / "short.json").write_text(
        json.dumps(json.loads(library.to_str()) | {"truncation": truncation})
    )
    assert len(ByteLevelBpe(tmp_path / "short.json").ids_of("one two three four")) == 4
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_encoding_in_small_chunks_matches_whole_text_encoding(
    spark, vocabulary, library
):
    rng = random.Random(4)
    texts = [
        None,
        "",
        "short",
        "a" * 999,
        " " * 300 + "x",
        "日本語" * 90,
        generate_text(rng, 500, "east"),
    ]
    rows = [
        *enumerate(texts),
        (None, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=900))),
    ] * 2
    round_trip_df = bpe.decode(
        bpe.encode(documents(spark, rows), vocabulary, leaf_chars=7), vocabulary
    )
    expected = (
        (doc_id, encode_with_reference(library, text), text or "", "own")
        for doc_id, text in rows
    )
    assert values(round_trip_df, "doc_id", "ids", "decoded", "tree") == sort_rows(
        expected
    )


def test_token_round_trip_hashes_ids_and_text(spark, tmp_path, library):
    rows = [(1, generate_text(random.Random(5), 40_000, "south")), (2, None)]
    encoded = [
        (doc_id, encode_with_reference(library, text), (text or "").encode())
        for doc_id, text in rows
    ]
    expected = [
        (n, len(ids) // 4, *(hashlib.sha256(x).hexdigest() for x in (ids, text)))
        for n, ids, text in encoded
    ]
    assert (
        values(token_round_trip(spark, write_data_dir(tmp_path, documents=rows)))
        == expected
    )


@pytest.mark.parametrize("query", [token_round_trip, packed_sequences])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_data_dir(tmp_path, documents=[])).collect() == []


def test_differencing_balances_loads_better_than_greedy():
    # Greedily assigning each item to the least-loaded partition would give loads of 17 and 13.
    assert sorted(load for load, _ in partition_balanced([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert len(pack_windows([8, 7, 6, 5, 4], capacity=16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], capacity=15)) == 3


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 64), max_size=120))
def test_pack_windows_assigns_each_item_once_within_capacity(sizes):
    windows = pack_windows(sizes, 64)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in window) <= 64 for window in windows)


@pytest.mark.parametrize("count", [2, 3, 7, 40])
def test_differencing_matches_naive_karmarkar_karp(count):
    for seed in range(30):
        sizes = random.Random(seed).sample(range(1, 10**9), 3 * seed + 1)
        partitions = [[size, *[0] * (count - 1)] for size in sizes]
        while len(partitions) > 1:
            *partitions, left, right = sorted(
                partitions, key=lambda loads: max(loads) - min(loads)
            )
            partitions.append(
                [a + b for a, b in zip(sorted(left), sorted(right, reverse=True))]
            )
        assert sorted(load for load, _ in partition_balanced(sizes, count)) == sorted(
            filter(None, partitions[0])
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 256), max_size=120))
def test_packing_with_splits_covers_all_items_with_near_minimal_window_count(sizes):
    windows = pack_windows_with_splits(sizes, 256)
    covered = [[] for _ in sizes]
    for item, start, length in sorted(
        segment for window in windows for segment in window
    ):
        assert length > 0
        covered[item] += range(start, start + length)
    assert covered == [list(range(size)) for size in sizes]
    assert all(
        0 < sum(segment.length for segment in window) <= 256 for window in windows
    )
    assert (len(windows) - 1) * 253 <= sum(sizes)


@pytest.mark.parametrize(
    "shortest, longest",
    [(n, n) for n in (260, 334, 342, 350, 400, 513, 1000)] + [(350, 450)],
)
def test_similar_length_items_pack_with_little_padding(shortest, longest):
    sizes = random.Random(0).choices(range(shortest, longest + 1), k=6000)
    assert sum(sizes) / 1024 / len(pack_windows_with_splits(sizes, 1024)) >= 0.98


@pytest.mark.parametrize("split_tails, least_fill", [(True, 0.98), (False, 0.93)])
def test_packed_segments_reconstruct_documents_and_meet_fill_ratio(
    spark, vocabulary, library, split_tails, least_fill
):
    rng = random.Random(6)
    texts = [
        None,
        "",
        " a" * 127,
        generate_text(rng, 5000),
        *(generate_text(rng, rng.randint(1, 90)) for _ in range(1200)),
    ]
    segments = pack(
        documents(spark, list(enumerate(texts))),
        vocabulary,
        128,
        split_tails=split_tails,
    ).toArrow()

    by_document = groupby(
        values(segments, "doc_id", "start", "ids", "doc_tokens"),
        lambda segment: segment[0],
    )
    for text, (_, doc_segments) in zip(texts, by_document, strict=True):
        expected = encode_with_reference(library, text) + bytes(4)
        rebuilt = b""
        for _, start, ids, doc_tokens in doc_segments:
            assert (4 * start, 4 * doc_tokens) == (len(rebuilt), len(expected))
            assert split_tails or start % 128 == 0
            rebuilt += ids
        assert rebuilt == expected
    sequence_lengths = {}
    for sequence_id, offset, length in values(
        segments, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    assert (
        max(sequence_lengths.values()) == 128
        and np.mean(list(sequence_lengths.values())) >= least_fill * 128
    )


def test_sequence_ids_are_unique_across_pools_and_partitions_without_shuffle(
    spark, vocabulary, capsys
):
    docs_df = spark.range(50_000, numPartitions=2).selectExpr(
        "id AS doc_id", "'a b' AS text"
    )
    segments_df = pack(docs_df, vocabulary, window=30, pool_tokens=9)
    segments_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert set(
        values(segments_df.groupBy("sequence_id").sum("length"), "sum(length)")
    ) == {(30,)}


def test_packs_rows_with_duplicate_and_null_ids(spark, tmp_path):
    segments_df = packed_sequences(
        spark, write_data_dir(tmp_path, documents=[(1, None), (1, None), (None, "")])
    )
    expected = [(doc_id, 0, 1, zlib.crc32(bytes(4)), 1) for doc_id in (None, 1, 1)]
    assert values(segments_df.drop("sequence_id", "offset")) == expected
    assert values(segments_df, "offset", "doc_id") == [(0, 1), (1, 1), (2, None)]
