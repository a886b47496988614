"""Cluster near duplicates from similar pairs without shuffling the pairs.

Each task reduces its pairs to one row per item: its link count and the root of its local connected component. These
rows define the same components as the pairs, so the row count for a dense group scales with its tiles, not its pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.execution import store
from erario.operators.graphs import connected_components

LINK_SUMMARY_SCHEMA = "node bigint, links bigint, root bigint"


def numbered(items: DataFrame, purpose: str) -> DataFrame:
    """Add a unique ``node`` id to already distinct items, and materialize the result so the ids stay stable."""
    return store(items.withColumn("node", F.monotonically_increasing_id()), purpose)


def summarize_links(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce the index pairs (``left``, ``right``) to ``LINK_SUMMARY_SCHEMA`` rows. Each node represents ``copies`` rows."""
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    link_counts = np.zeros(len(unique_nodes), np.int64)
    np.add.at(link_counts, inverse[left], copies[right])
    np.add.at(link_counts, inverse[right], copies[left])
    roots = unique_nodes[
        _connected_component_roots(len(unique_nodes), inverse[left], inverse[right])
    ]
    return pa.table({"node": unique_nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def merge_summaries(summaries: list[pa.Table]) -> pa.Table:
    """Merge summaries into one row per node, equivalent to running :func:`summarize_links` on all their pairs."""
    nodes, link_counts, roots = (
        column.to_numpy() for column in pa.concat_tables(summaries).columns
    )
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    totals = np.zeros(len(unique_nodes), np.int64)
    np.add.at(totals, inverse, link_counts)
    root_indices = _connected_component_roots(
        len(unique_nodes), inverse, np.searchsorted(unique_nodes, roots)
    )
    return pa.table(
        {"node": unique_nodes, "links": totals, "root": unique_nodes[root_indices]}
    )


def _connected_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    parent = np.arange(num_nodes)
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def assign_clusters(items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Assign each item to a cluster. Items need ``node``, a unique ``digest``, a ``copies`` count and ``first_id``.

    Returns ``digest``; ``n_links``, the number of other rows linked to each copy; ``class_id``, the smallest id in the
    connected component; and ``leads``, true for exactly one item per cluster, whose ``first_id`` is the ``class_id``.
    """
    summaries = store(summaries, "link-summaries")
    degrees = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    members = connected_components(
        items.select("node", "digest", "copies", "first_id").join(
            degrees, "node", "left"
        ),
        summaries.select(F.col("node").alias("a"), F.col("root").alias("b")),
    )
    sort_key = F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "digest")
    # Materialize so that adaptive query execution can split a skewed cluster in the join.
    representatives = store(
        members.groupBy("component").agg(F.min(sort_key).alias("leader")),
        "class-leaders",
    )
    return members.join(representatives, "component").select(
        "digest",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.col("leader.first_id").alias("class_id"),
        (F.col("leader.digest") == F.col("digest")).alias("leads"),
    )
