import random
from itertools import groupby

import numpy as np
import pytest

import corpus_pipeline
from erario.execution import store
from erario.llm.tokenizer import TOKEN_DTYPE
from tests.llm.corpus import write_data_dir, documents, generate_text
from tests.support.compare import values


def test_each_stage_removes_only_its_target_content(spark, tmp_path, library):
    rng = random.Random(14)
    languages = ["north", "south", "east"] * 30
    clean = {n: generate_text(rng, 120, lang) for n, lang in enumerate(languages)}
    low_quality = {
        100 + n: generate_text(rng, 80).upper().replace(" ", "!! $$$ ")
        for n in range(30)
    }
    greek = {
        200: generate_text(rng, 120).translate(str.maketrans("kaurtineo", "καυρτινεο"))
    }
    duplicates = {300: clean[0], 301: f"{clean[3]} kata"}
    unique_text = generate_text(rng, 100)
    repeated_passages = {400: f"{unique_text}:{clean[6][:300]}", 401: clean[9][100:500]}
    texts = clean | low_quality | greek | duplicates | repeated_passages
    rows = [
        (n, text, languages[n] if n in clean else None, "web", len(text))
        for n, text in texts.items()
    ]
    input_dir = write_data_dir(
        tmp_path, labels=[(n, int(n in clean)) for n in [*clean, *low_quality][::2]]
    )

    docs_df = documents(spark, [*rows, rows[1], (500, None), (None, "")])
    expected_dtypes, remaining_ids = docs_df.dtypes, set(texts)
    for (name, stage), dropped in zip(
        corpus_pipeline.STAGES, [low_quality, greek, duplicates, {401}]
    ):
        docs_df, remaining_ids = store(
            stage(spark, docs_df, input_dir), name
        ), remaining_ids - set(dropped)
        assert docs_df.dtypes == expected_dtypes
        assert set(values(docs_df, "doc_id", "score", "kept", "row")) == {
            (n, "own", "own", "own") for n in remaining_ids
        }, name

    expected = clean | {400: f"{unique_text}:"}
    assert values(docs_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in expected.items()
    ]
    chunks = values(
        corpus_pipeline.pack_sequences(spark, docs_df, input_dir),
        "doc_id",
        "start",
        "ids",
    )
    packed = {
        n: b"".join(ids for *_, ids in doc_chunks)
        for n, doc_chunks in groupby(chunks, lambda chunk: chunk[0])
    }
    assert {
        n: library.decode(np.frombuffer(ids, TOKEN_DTYPE)[:-1].tolist())
        for n, ids in packed.items()
    } == expected


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality", [None, 3, 3, 4, 5]),
        ("language", [None, 3, 3, 4, 5]),
        ("near_duplicates", [None, 1, 2, 3, 4, 5]),
        ("repeated_passages", [None, 1, 2, 3, 3, 4, 5]),
        ("packing", [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    rng = random.Random(16)
    texts = [
        None,
        "",
        generate_text(rng, 40),
        generate_text(rng, 30_000),
        "".join(rng.choices("kaurtineo", k=300_000)),
    ]
    rows = [
        (doc_id, text, "north")
        for doc_id, text in [*enumerate(texts, start=1), (None, generate_text(rng, 40))]
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = documents(spark, [*rows, rows[2]])
    result_df = stage(spark, docs_df, write_data_dir(tmp_path, labels=[]))
    if name == "packing":
        assert values(result_df.filter("start = 0"), "doc_id") == [
            (doc_id,) for doc_id in kept
        ]
    else:
        rows_by_id = {row[0]: row for row in rows}
        assert values(result_df, "doc_id", "text", "lang") == [
            rows_by_id[doc_id] for doc_id in kept
        ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(tmp_path, documents=[], labels=[])
        ).collect()
        == []
    )
