import hashlib
import os
import random
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm.arrays import to_bytes_and_offsets
from erario.llm.bwt import sort_suffixes
from erario.llm.queries import repeated_passages
from erario.llm.repeats import decode_retained_text, remove_repeats
from tests.llm.corpus import write_data_dir, documents, generate_text
from tests.support.compare import sort_rows, values

SHORT_STRINGS = st.binary(min_size=1, max_size=40) | st.text(
    "ab", min_size=1, max_size=300
).map(str.encode)


@settings(deadline=None, database=None)
@given(
    st.lists(SHORT_STRINGS | st.just(bytes(range(256))), min_size=1, max_size=8),
    st.integers(1, 5),
)
def test_sort_suffixes_returns_suffix_and_lcp_arrays(strings, num_blocks):
    data, offsets = to_bytes_and_offsets(pa.array(strings))
    suffixes = [text[pos:] for text in strings for pos in range(len(text))]
    starts, lcp = sort_suffixes(
        data, offsets, block_records=(len(data) + len(strings)) // num_blocks + 1
    )
    assert sorted(starts) == list(range(len(data)))
    assert [suffixes[start] for start in starts] == sorted(suffixes)
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(sorted(suffixes))),
    ]


def brute_force_remove_repeats(texts, length):
    """Return the document ID, removed byte ranges and retained bytes for each text."""
    seen, results = set(), []
    for doc_id, text in enumerate(text.encode() for text in texts):
        removed_mask = [False] * len(text)
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                removed_mask[start : start + length] = [True] * length
            seen.add(text[start : start + length])
        spans = [
            list(span)
            for removed, span in groupby(range(len(text)), removed_mask.__getitem__)
            if removed
        ]
        retained = bytes(
            byte for byte, removed in zip(text, removed_mask) if not removed
        )
        results.append(
            (
                doc_id,
                [{"start": span[0], "end": span[-1] + 1} for span in spans],
                retained,
            )
        )
    return results


@pytest.mark.parametrize("length, collection_size", [(100, 2048), (100, 4), (9, 64)])
def test_remove_repeats_matches_brute_force(spark, length, collection_size):
    rng = random.Random(1)
    source = generate_text(rng, 300, "south")
    passage = generate_text(rng, 25)
    long_text = generate_text(rng, 12_000)
    texts = [
        source,
        "x" * 700,
        "ab " * 200,
        long_text,
        long_text[65_400:65_800],
        *[passage] * 40,
    ]
    texts += [
        generate_text(rng, 9) + source[pos : pos + size] + "!"
        for pos, size in enumerate(range(80, 110))
    ]
    texts += [
        f"{generate_text(rng, 5)} {passage} {generate_text(rng, 5)}" for _ in range(40)
    ]
    texts += [source[:pos] + "#" + source[pos + 1 :] for pos in range(0, 1500, 170)]
    rng.shuffle(texts)
    result_df = remove_repeats(
        documents(spark, list(enumerate(texts))).coalesce(2), length, collection_size
    )
    assert values(result_df, "doc_id", "removed", "kept") == brute_force_remove_repeats(
        texts, length
    )


def test_remove_repeats_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (2, "abcdef"),
        (2, "abcdef"),
        (None, "abcdef"),
        (3, None),
        (4, ""),
    ]
    result = remove_repeats(
        documents(spark, [*rows, (5, "uvwxyz1"), (5, "uvwxyz2")]), length=4
    ).toArrow()
    *other_rows, first, second = values(result, "doc_id", "kept")
    assert other_rows == [
        (None, b"abcdef"),
        (1, b"abcdef"),
        (1, b"abcdef"),
        (2, b""),
        (2, b""),
        (3, b""),
        (4, b""),
    ]
    assert sorted([len(first[1]), len(second[1])]) == [1, 7]
    assert set(values(result, "row", "start", "a.b")) == {("own",) * 3}


def test_passages_with_colliding_polynomial_hashes_are_not_deduplicated(spark):
    texts = [
        "".join(letters[n.bit_count() % 2] for n in range(2048))
        for letters in ("ab", "ba")
    ]
    shared = "".join(random.Random(3).choices("cdef", k=40_000))
    texts = [shared[:20_000] + text + shared[20_000:] for text in texts]
    result_df = remove_repeats(
        documents(spark, list(enumerate(texts))), length=len(texts[0])
    )
    assert values(result_df, "removed") == [([],), ([],)]


def test_empty_input_returns_no_rows(spark):
    assert decode_retained_text(remove_repeats(documents(spark, []))).collect() == []


def test_decoding_drops_partially_removed_utf8_characters(spark):
    # "é" and "©" share their last UTF-8 byte; the two emoji share their first three bytes.
    rows = [(1, "éabcd😀"), (2, "x©abcd😁y"), (3, "abcdñ"), (4, None)]
    texts = values(
        decode_retained_text(remove_repeats(documents(spark, rows), length=4)),
        "doc_id",
        "text",
    )
    assert texts == [(1, "éabcd😀"), (2, "xy"), (3, "ñ"), (4, None)]


def test_repeated_passages_hashes_retained_text(spark, tmp_path):
    text = generate_text(random.Random(2), 60)[:100]
    data_dir = write_data_dir(
        tmp_path,
        documents=[(1, text), (2, f"ñ{text}-{text}"), (3, text[:99]), (4, None)],
    )
    expected = [
        (1, 100, 0, 0, text),
        (2, 203, 200, 2, "ñ-"),
        (3, 99, 0, 0, text[:99]),
        (4, 0, 0, 0, ""),
    ]
    hashed_rows = (
        (*counts, hashlib.sha256(retained.encode()).hexdigest())
        for *counts, retained in expected
    )
    assert values(repeated_passages(spark, data_dir)) == sort_rows(hashed_rows)
