"""Near-duplicate detection for embeddings by comparison within spherical k-means cells (Abbas et al., 2023).

To avoid missing pairs split by a cell boundary, each vector also probes the cells that may contain a match
(:mod:`erario.llm.cells`). Cells are compared in blocks of bounded size, and each block returns one row per vector
(:mod:`erario.llm.links`). Probes can far outnumber vectors, so cells are processed in multiple shuffle passes, each
about twice the size of the table.
"""

from functools import partial, reduce
from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.execution import store_briefly
from erario.llm.arrays import row_slices, combine_chunks
from erario.llm.cells import fit_cells, assign_cells
from erario.llm.frames import compare_in_tiles, prepare_workers
from erario.llm.links import (
    LINK_SUMMARY_SCHEMA,
    assign_clusters,
    merge_summaries,
    numbered,
    summarize_links,
)
from erario.llm.vectors import (
    BLOCK_VALUES,
    is_valid_embedding,
    embeddings_to_matrix,
    normalize_rows,
    count_shuffle_passes,
)

_GROUP_KEY = ["label", "length"]
_ROWS_PER_CHUNK = 1024


def semantic_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    cell_rows: int = 2048,
    passes: int = 4,
    block_rows: int | None = None,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns, for each row: ``vec_id``; ``n_links``, the number of other rows directly linked to it; ``component_id``,
    the smallest id in its connected component; and ``kept``, whether that id is its own. No link is below the threshold.

    A row has no links if its label or id is null, or if its vector is null, zero or contains a null or non-finite
    value. Vectors of any dimension are accepted, and link only to those of the same dimension. Duplicate rows are
    linked to each other and get the same result. Other columns are ignored, and empty input gives empty output.

    Probing uses exact bounds, so no link is missed regardless of the data distribution. Each label and dimension has
    its own cells of about ``cell_rows`` vectors, fitted by ``passes`` iterations of Lloyd's algorithm over all its
    distinct vectors. ``block_rows`` bounds task size and defaults to the number of rows that hold a million values.
    None of these three parameters affects the result.
    """
    prepare_workers(vectors.sparkSession)
    hashes = (
        F.xxhash64(F.lit(name), "label", "embedding").alias(name)
        for name in ("high", "low")
    )
    digest = F.when(
        is_valid_embedding() & F.col("label").isNotNull(), F.struct(*hashes)
    )
    hashed = vectors.select("vec_id", "label", "embedding", digest.alias("digest"))
    distinct = hashed.dropna(subset="digest").groupBy("digest", "label", "embedding")
    distinct = distinct.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    grouped = distinct.withColumn("length", F.size("embedding")).withColumn(
        "group", F.xxhash64(*_GROUP_KEY)
    )
    with store_briefly(grouped, "distinct-vectors") as stored:
        cells = fit_cells(stored, threshold, cell_rows, passes)
        nodes = numbered(assign_cells(stored, cells, threshold), "located-vectors")
    summaries = _link_cells(nodes, threshold, block_rows)
    component_id = F.coalesce("class_id", "vec_id")
    return hashed.join(assign_clusters(nodes, summaries), "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _link_cells(
    nodes: DataFrame, threshold: float, block_rows: int | None
) -> DataFrame:
    """Summarize links between each cell's own vectors (hosts) and those probing it (guests), by label and dimension."""
    aggregates = F.avg(F.size("cells")), F.sum("length"), F.max("length")
    avg_probes, total_values, max_dim = nodes.agg(
        *(F.coalesce(aggregate, F.lit(1)) for aggregate in aggregates)
    ).first()
    assigned = nodes.select("node", "copies", *_GROUP_KEY, "embedding", "home", "cells")
    num_passes = count_shuffle_passes(1 + avg_probes, total_values)

    def run_pass(pass_id: int) -> DataFrame:
        hosts = assigned.filter(F.col("home") % num_passes == pass_id).withColumns(
            {"cell": F.col("home"), "guest": F.lit(False)}
        )
        guests = assigned.withColumn(
            "cell",
            F.explode(F.filter("cells", lambda cell: cell % num_passes == pass_id)),
        )
        members = hosts.unionByName(
            guests.withColumns({"cells": F.lit(None), "guest": F.lit(True)})
        )
        compare = partial(_link_tile, threshold=threshold)
        rows_per_block = block_rows or ceil(BLOCK_VALUES / max_dim)
        return compare_in_tiles(
            members,
            [*_GROUP_KEY, "cell"],
            "node",
            compare,
            LINK_SUMMARY_SCHEMA,
            rows_per_block,
        )

    return reduce(DataFrame.unionByName, map(run_pass, range(num_passes)))


def _link_tile(guests: pa.Table, hosts: pa.Table, threshold: float) -> pa.Table:
    """Compare a tile chunk by chunk to bound memory, since every pair in it may be a link."""
    chunk_pairs = product(
        row_slices(guests, _ROWS_PER_CHUNK), row_slices(hosts, _ROWS_PER_CHUNK)
    )
    return merge_summaries([_link_chunk(*pair, threshold) for pair in chunk_pairs])


def _link_chunk(guests: pa.Table, hosts: pa.Table, threshold: float) -> pa.Table:
    combined = pa.concat_tables([guests, hosts])
    node_ids, home_cells, copies = (
        combined[name].to_numpy() for name in ("node", "home", "copies")
    )
    unit_vectors = normalize_rows(embeddings_to_matrix(combined["embedding"]))
    guest_idx, host_idx = np.nonzero(
        unit_vectors[: len(guests)] @ unit_vectors[len(guests) :].T >= threshold
    )
    host_idx += len(guests)

    # If the host also probes the guest's cell, the pair is found twice. Count it where the guest has the smaller node id.
    cells = combine_chunks(combined["cells"])
    probed_cells = cells.flatten().to_numpy()
    probe_mask = np.zeros(
        (len(combined), max(home_cells.max(), probed_cells.max(initial=0)) + 1), bool
    )
    probe_mask[pc.list_parent_indices(cells).to_numpy(), probed_cells] = True
    is_canonical = ~probe_mask[host_idx, home_cells[guest_idx]] | (
        node_ids[guest_idx] < node_ids[host_idx]
    )
    return summarize_links(
        node_ids, copies, guest_idx[is_canonical], host_idx[is_canonical]
    )
