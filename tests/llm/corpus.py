"""Helpers for building small test corpora. All texts, languages and vectors are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support.tables import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
LABELS_SCHEMA = "doc_id bigint, quality int"
BENCHMARK_SCHEMA = "item_id bigint, text string"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

SYLLABLES = {
    "north": "ka kur ta ki nuk tek rok ur kat in".split(),
    "south": "la mo ña li olé mia sel ama do é".split(),
    "east": "жи во на да ро ми ско ве ту ля".split(),
}

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = "row result score kept ids digest node start size block count rank key tree leaf removed guest".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    def generate_word() -> str:
        separator = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + separator

    return "".join(generate_word() for _ in range(num_words)).strip()


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("own") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def documents(spark, rows):
    """Build a documents DataFrame with extra columns whose names collide with those the operators use."""
    return with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))


def write_data_dir(folder, **tables):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "embeddings": EMBEDDINGS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "pages": PAGES_SCHEMA,
    }
    schemas |= {"benchmark": BENCHMARK_SCHEMA, "conversations": CONVERSATIONS_SCHEMA}
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, schemas[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def brute_force_components(ids, has_edge):
    """Return each node's id, the minimum id in its connected component, and its degree."""
    adjacency = [
        [b for b in range(len(ids)) if a != b and has_edge(a, b)]
        for a in range(len(ids))
    ]
    min_ids = list(ids)
    while (
        propagated := [
            min(min_ids[b] for b in [a, *neighbors])
            for a, neighbors in enumerate(adjacency)
        ]
    ) != min_ids:
        min_ids = propagated
    return list(zip(ids, min_ids, map(len, adjacency)))
