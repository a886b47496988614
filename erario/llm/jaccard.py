"""A Jaccard self-join on word shingles, with Bayesian pruning of candidates (Satuluri and Parthasarathy, 2012).

Identical texts are deduplicated into one node. Nodes that share a MinHash bucket are candidate pairs, but Spark never
materializes these pairs. It partitions the nodes into blocks of bounded size, co-locating likely matches, and
replicates each node to one *tile* (a pair of blocks) per block that holds one of its candidates. Each pair falls in
exactly one tile, and each tile is processed twice. The first pass prunes pairs using only the stored signatures. Only
texts that still have a candidate are reread, and each is shingled once however many tiles need it. The second pass
verifies the remaining pairs against these shingles and returns one row per node (:mod:`erario.llm.links`).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.execution import broadcast_if_small, store
from erario.llm.arrays import to_bytes_and_offsets, matrix_to_list_array
from erario.llm.frames import unnest_columns, set_aside, sanitize_text, text_udf
from erario.llm.links import (
    LINK_SUMMARY_SCHEMA,
    assign_clusters,
    numbered,
    summarize_links,
)
from erario.llm.minhash import HASH_DTYPE, NUM_HASHES, Similarity, compute_signatures
from erario.llm.words import WORD_CHARACTER
from erario.operators.membership import probably_among

_BLOCK_BYTES = 4 * 2**20
_TILE_KEYS = ["low", "high"]
# ``partners`` is a bitmap over the tile's remaining candidates, ordered by node. Each pair is set on one side only.
_CANDIDATE_SCHEMA = "low bigint, high bigint, node bigint, partners binary"


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_texts: int = 512
) -> DataFrame:
    """Link documents that meet the similarity threshold and assign each row to its connected component.

    Returns ``doc_id``; ``class_id``, the smallest id in the cluster; ``n_links``, the number of other rows linked
    directly; ``kept``, true for the cluster's representative; and ``digest``, the SHA-256 of the text.

    A text that is null or has no words gets no links and no digest. Duplicate rows count as copies of each other and
    get the same result. If different texts share a cluster's smallest id, the smallest digest is kept. ``class_id``
    is null only if the cluster has no non-null id. Other columns are ignored. ``block_texts`` bounds
    the work per task and does not affect the result.
    """
    spark = docs.sparkSession
    sketch_udf = text_udf(
        spark,
        partial(_compute_sketches, similarity),
        "struct<signature: binary, buckets: array<bigint>>",
    )
    texts = docs.select(
        "doc_id", sanitize_text().alias("text"), _text_digest().alias("digest")
    )
    sketches = texts.dropna(subset="digest").select(
        "doc_id",
        "digest",
        F.octet_length("text").alias("size"),
        sketch_udf("text").alias("sketch"),
    )
    distinct_texts = sketches.groupBy(
        "digest", "size", "sketch.signature", "sketch.buckets"
    ).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    nodes = numbered(distinct_texts, "distinct-texts")

    candidates = _find_candidates(nodes, similarity, block_texts)
    tiles = candidates.join(
        _shingle_candidates(candidates, nodes, texts, similarity), "node"
    ).groupBy(*_TILE_KEYS)
    link_summaries = tiles.applyInArrow(
        lambda tile: _verify_tile(tile, similarity), LINK_SUMMARY_SCHEMA
    )

    clustered_docs = texts.select("doc_id", "digest").join(
        assign_clusters(nodes, link_summaries), "digest", "left"
    )
    class_id = F.coalesce("class_id", "doc_id")
    return clustered_docs.select(
        "doc_id",
        class_id.alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.coalesce("leads", F.lit(True)) & class_id.eqNullSafe(F.col("doc_id"))).alias(
            "kept"
        ),
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows kept by :func:`cluster_near_duplicates` with all their columns, dropping duplicate rows."""

    def build_dedup_key(digest: Column) -> Column:
        return F.concat_ws(":", F.coalesce(F.hex(digest), F.lit("")), "doc_id")

    kept_keys = (
        cluster_near_duplicates(docs, similarity)
        .filter("kept")
        .select(build_dedup_key(F.col("digest")).alias("identity"))
    )
    distinct_docs = set_aside(
        docs, identity=build_dedup_key(_text_digest())
    ).dropDuplicates(["identity"])
    return unnest_columns(
        distinct_docs.join(store(kept_keys.distinct(), "kept-documents"), "identity")
    )


def _text_digest() -> Column:
    return F.when(F.col("text").rlike(WORD_CHARACTER), F.unhex(F.sha2("text", 256)))


def _assign_blocks(nodes: DataFrame, block_texts: int) -> DataFrame:
    """Assign a ``block`` to each node that shares a bucket, and list its candidates' blocks in ``others``.

    Each aggregate is materialized before it is joined back so that adaptive query execution can split skewed keys.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").agg(
        F.min("node").alias("home"), F.count("*").alias("count")
    )
    shared_buckets = store(
        shared_buckets.filter(F.col("count") > 1).drop("count"), "shared-buckets"
    )
    members = store(members.join(shared_buckets, "bucket"), "bucket-members")

    # Near-duplicates almost always share a bucket with their group's smallest node, so they get the same ``home`` key.
    node_groups = (
        members.groupBy("node")
        .agg(F.min("home").alias("home"))
        .join(nodes.select("node", "size"), "node")
    )
    block_fraction = F.greatest(F.col("size") / _BLOCK_BYTES, F.lit(1 / block_texts))
    block_counts = broadcast_if_small(
        node_groups.groupBy("home").agg(F.ceil(F.sum(block_fraction)).alias("parts"))
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("parts")))
    node_blocks = store(
        node_groups.join(block_counts, "home").select("node", block_id.alias("block")),
        "text-blocks",
    )

    member_blocks = members.join(node_blocks, "node")
    bucket_blocks = store(
        member_blocks.groupBy("bucket").agg(F.collect_set("block").alias("blocks")),
        "bucket-blocks",
    )
    candidate_blocks = F.array_distinct(F.flatten(F.collect_list("blocks")))
    return (
        member_blocks.join(bucket_blocks, "bucket")
        .groupBy("node", "block")
        .agg(candidate_blocks.alias("others"))
    )


def _find_candidates(
    nodes: DataFrame, similarity: Similarity, block_texts: int
) -> DataFrame:
    """Return ``_CANDIDATE_SCHEMA`` rows for the nodes that still have a candidate pair in each tile after pruning."""
    blocked_nodes = store(
        _assign_blocks(nodes, block_texts).join(
            nodes.select("node", "signature"), "node"
        ),
        "candidates",
    )
    tile_keys = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    tiles = (
        blocked_nodes.withColumn("other", F.explode("others"))
        .withColumns(tile_keys)
        .drop("other", "others")
        .groupBy(*_TILE_KEYS)
    )
    return store(
        tiles.applyInArrow(
            lambda tile: _prune_tile(tile, similarity), _CANDIDATE_SCHEMA
        ),
        "survivors",
    )


def _shingle_candidates(
    candidates: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``copies`` and ``shingles`` for each candidate node. Other texts are filtered out during the scan."""
    candidate_nodes = nodes.select("node", "digest", "copies", "first_id").join(
        candidates.select("node").distinct(), "node"
    )
    candidate_nodes = store(candidate_nodes, "surviving-texts")
    texts = probably_among(
        texts, candidate_nodes.select(F.col("first_id").alias("doc_id")), "doc_id"
    )
    is_first_copy = (candidate_nodes["digest"] == texts["digest"]) & candidate_nodes[
        "first_id"
    ].eqNullSafe(texts["doc_id"])
    candidate_texts = (
        candidate_nodes.join(texts, is_first_copy)
        .select("node", "copies", "text")
        .dropDuplicates(["node"])
    )
    shingle_udf = text_udf(
        texts.sparkSession,
        lambda batch: _packed(similarity.shingle_sets(batch)),
        "binary",
    )
    return store(
        candidate_texts.select("node", "copies", shingle_udf("text").alias("shingles")),
        "shingles",
    )


def _packed(rows: np.ndarray | list[np.ndarray]) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _compute_sketches(similarity: Similarity, texts: pa.Array) -> pa.Array:
    signatures = compute_signatures(similarity.shingles(texts))
    fields = [_packed(signatures), matrix_to_list_array(similarity.buckets(signatures))]
    return pa.StructArray.from_arrays(fields, ["signature", "buckets"])


def _prune_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    tile = tile.sort_by("node")
    signatures = (
        to_bytes_and_offsets(tile["signature"])[0]
        .view(HASH_DTYPE)
        .reshape(-1, NUM_HASHES)
    )
    buckets = similarity.buckets(signatures)
    block_ids = tile["block"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in _TILE_KEYS
    )
    shares_bucket = (buckets[low_rows, None] == buckets[high_rows]).any(axis=2)
    i, j = np.nonzero(
        np.triu(shares_bucket, 1)
        if tile["low"][0] == tile["high"][0]
        else shares_bucket
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[similarity.prune(signatures, low_rows[i], high_rows[j])] = True
    has_candidate = adjacency.any(axis=0) | adjacency.any(axis=1)
    bitmaps = _packed(np.packbits(adjacency[has_candidate][:, has_candidate], axis=1))
    return (
        tile.select([*_TILE_KEYS, "node"])
        .filter(has_candidate)
        .append_column("partners", bitmaps)
    )


def _verify_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    tile = tile.sort_by("node")
    pairs = np.nonzero(
        np.unpackbits(
            to_bytes_and_offsets(tile["partners"])[0].reshape(len(tile), -1), axis=1
        )
    )
    shingle_sets = [
        np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()
    ]
    return summarize_links(
        tile["node"].to_numpy(),
        tile["copies"].to_numpy(),
        *similarity.verify(shingle_sets, *pairs)
    )
