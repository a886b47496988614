"""Prefix trie over conversation turns, used to find shared prefixes that a trainer or cache can compute only once.

A turn id is the SHA-256 of the turn's role and text, truncated to 128 bits. A conversation key is the big-endian
concatenation of its turn ids. Texts are therefore hashed map-side and never shuffled, and keys sort like id sequences.

Spark range-partitions the distinct keys, which avoids skew when most conversations share their first turn.
Each *run* of consecutive keys is loaded into an adaptive radix tree (:mod:`erario.llm.radix_tree`). That tree branches
on single bytes, so only depths aligned to an id boundary are trie nodes. Nodes on the path to a run's first or last
key are *open*: they may also appear in other runs. These few are merged afterwards, and all other nodes are final.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from erario.execution import broadcast_if_small, store
from erario.llm.arrays import list_array
from erario.llm.frames import prepare_workers, sanitize_text
from erario.llm.radix_tree import Node, common_prefix_length
from erario.llm.words import WORD_CHARACTER
from erario.operators.ordering import aggregate_preceding, running_max

ID_BYTES = 16

_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("node", "parent", "turn_id"), pa.binary()),
        **dict.fromkeys(
            ("depth", "conv_id", "parent_conv_id", *_COUNT_COLUMNS), pa.int64()
        ),
    }
)
_RUN_TYPE = pa.struct(
    {
        "first_key": pa.binary(),
        "first_words": pa.list_(pa.int32()),
        "last_key": pa.binary(),
    }
)
_LOCAL_NODE_SCHEMA = pa.schema(
    [*_NODE_SCHEMA, ("is_open", pa.bool_()), ("run", _RUN_TYPE)]
)
_DIGEST_SCHEMA = pa.schema({"node": pa.binary(), "ends_sha256": pa.string()})
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has one row per distinct prefix of turns, and ``ends`` maps each ``conv_id`` to its final ``node``.

    Each node has its hash ``node``, its ``parent`` hash, the :func:`turn_id` of its last turn and its ``depth``.
    ``n_convs`` counts the conversations that start with the prefix. ``conv_id`` is their minimum id, and
    ``parent_conv_id`` is the same for the parent. ``n_children`` counts direct children. Over the node's subtree,
    including the node itself, ``n_leaves`` counts the leaves, and ``saved_tokens`` sums the word count of each node's
    last turn multiplied by that node's ``n_convs - 1``.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn. Both are null for the root."""
        texts = turns.select(
            turn_id().alias("turn_id"),
            sanitize_text("role").alias("role"),
            sanitize_text().alias("text"),
        )
        return self.nodes.join(
            store(texts.distinct(), "distinct-turns"), "turn_id", "left"
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids of conversations ending there.

        Id ranges are concatenated in parallel. Only the incremental hashing of a node's chunks runs in a single task.
        """
        sorted_ends = self.ends.repartitionByRange(
            "node", "conv_id"
        ).sortWithinPartitions("node", "conv_id")
        chunks = sorted_ends.mapInArrow(
            _concat_ids, "node binary, first_id bigint, ids string"
        )
        chunks = (
            chunks.repartition("node")
            .sortWithinPartitions("node", "first_id")
            .drop("first_id")
        )
        digests = chunks.mapInArrow(_compute_digests, from_arrow_schema(_DIGEST_SCHEMA))
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, run_keys: int = 10_000
) -> PrefixTrie:
    """Build the prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, nulls first, with ties broken by turn id. A null role or text is treated as empty,
    duplicate rows count as repeated turns, and rows with a null ``conv_id`` are dropped. Other columns are ignored.
    Texts are compared in full, regardless of length. A ``conv_id`` in ``conversations`` that has no turns counts only
    towards the root. If there are no conversations, the trie has no nodes, not even a root.

    ``run_keys`` is the maximum number of keys per radix tree and does not affect the result. The turn ids and word
    counts of a single conversation (20 bytes per turn) must fit in a task's memory.
    """
    prepare_workers(turns.sparkSession)
    conv_id = F.col("conv_id").cast("bigint")
    word_count = F.regexp_count(sanitize_text(), F.lit(f"{WORD_CHARACTER}+"))
    hashed = turns.select(
        conv_id,
        F.struct("turn", turn_id().alias("id"), word_count.alias("words")).alias(
            "turn"
        ),
    )
    if conversations is not None:
        hashed = hashed.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    grouped = (
        hashed.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    key = F.unhex(
        F.array_join(F.transform("turns.id", lambda id_bytes: F.hex(id_bytes)), "")
    )
    paths = store(
        grouped.select(
            "conv_id", key.alias("key"), F.col("turns.words").alias("words")
        ),
        "conversation-keys",
    )

    distinct_paths = paths.groupBy("key", "words").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    sorted_paths = distinct_paths.repartitionByRange("key").sortWithinPartitions("key")
    local_nodes = sorted_paths.mapInArrow(
        partial(_build_local_tries, run_keys=run_keys),
        from_arrow_schema(_LOCAL_NODE_SCHEMA),
    )
    ends = paths.select("conv_id", _short_digest(F.col("key")).alias("node"))
    return PrefixTrie(_merge_runs(store(local_nodes, "trie-runs")), ends)


def turn_id() -> Column:
    """Hash a row's ``role`` and ``text`` into an id. The role is length-prefixed to keep the encoding unambiguous."""
    return _short_digest(
        F.concat_ws(
            ":", F.length(sanitize_text("role")), sanitize_text("role"), sanitize_text()
        )
    )


def _short_digest(value: Column) -> Column:
    return F.unhex(F.substring(F.sha2(value, 256), 1, 2 * ID_BYTES))


def _merge_runs(local_nodes: DataFrame) -> DataFrame:
    """Aggregate open nodes across runs, correcting for double counting at run boundaries."""
    runs = local_nodes.where(F.col("run").isNotNull()).select("run.*")
    boundaries = aggregate_preceding(
        runs, [], ["first_key"], before=running_max(F.col("last_key"))
    ).dropna(subset="before")
    boundaries = boundaries.select("before", "first_key", "first_words").mapInArrow(
        _boundary_corrections, from_arrow_schema(_NODE_SCHEMA)
    )
    partial_nodes = (
        local_nodes.where("is_open").select(*_NODE_SCHEMA.names).unionByName(boundaries)
    )
    aggregates = [
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    ]
    merged = store(
        partial_nodes.groupBy("node", "parent", "turn_id", "depth").agg(*aggregates),
        "open-nodes",
    )

    nodes = local_nodes.where(~F.col("is_open")).unionByName(
        merged, allowMissingColumns=True
    )
    open_parents = broadcast_if_small(
        merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("least"))
    )
    nodes = nodes.join(open_parents, "parent", "left")
    return nodes.withColumn(
        "parent_conv_id", F.coalesce("least", "parent_conv_id")
    ).select(*_NODE_SCHEMA.names)


class _Path(NamedTuple):
    """A distinct key with its per-turn word counts, minimum conversation id and conversation count."""

    key: bytes
    words: list[int]
    conv_id: int
    copies: int


class _SubtreeTotals(NamedTuple):
    """Subtree aggregates at a given radix tree depth. ``n_children`` counts the nodes at the next id-aligned depth."""

    conv_id: int
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int


def _build_local_tries(
    batches: Iterator[pa.RecordBatch], run_keys: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in batched(map(_Path._make, _rows(batch)), run_keys):
            yield from _batches(_build_local_nodes(run), _LOCAL_NODE_SCHEMA)


def _build_local_nodes(run: tuple[_Path, ...]) -> Iterator[tuple]:
    """Yield ``_LOCAL_NODE_SCHEMA`` rows for one run of sorted keys, independently of all other runs."""
    root = Node()
    for path in run:
        root.insert(path.key, path)
    totals_by_node = _aligned_totals(root, {path.key: path.words for path in run})
    first = run[0]
    last = run[-1]

    (root_totals,), prefix_hash = totals_by_node.pop(root), hashlib.sha256()
    yield _node_id(prefix_hash), None, None, 0, root_totals.conv_id, None, *root_totals[
        1:
    ], True, (first.key, first.words, last.key)
    stack = [(child, 0, prefix_hash, root_totals.conv_id) for child in root.children()]
    while stack:
        node, depth, prefix_hash, parent_conv_id = stack.pop()
        open_bytes = max(
            common_prefix_length(node.key, first.key),
            common_prefix_length(node.key, last.key),
        )
        for totals in reversed(totals_by_node.pop(node)):
            parent, prefix_hash, depth = (
                _node_id(prefix_hash),
                prefix_hash.copy(),
                depth + 1,
            )
            prefix_hash.update(
                last_turn := node.key[(depth - 1) * ID_BYTES : depth * ID_BYTES]
            )
            node_fields = (
                _node_id(prefix_hash),
                parent,
                last_turn,
                depth,
                totals.conv_id,
                parent_conv_id,
            )
            yield *node_fields, *totals[1:], depth * ID_BYTES <= open_bytes, None
            parent_conv_id = totals.conv_id
        stack += [
            (child, depth, prefix_hash, parent_conv_id) for child in node.children()
        ]


def _aligned_totals(
    root: Node, word_counts: dict[bytes, list[int]]
) -> dict[Node, list[_SubtreeTotals]]:
    """Compute the totals at each id-aligned depth of every radix tree node's compressed path, deepest first."""
    bfs_order = [(root, -1)]
    for node, _ in bfs_order:
        bfs_order += [(child, node.depth) for child in node.children()]

    totals_by_node, pending_totals = {}, {}
    for node, parent_depth in reversed(bfs_order):
        subtotals = [pending_totals.pop(child) for child in node.children()]
        if node.value:
            subtotals.append(
                _SubtreeTotals(
                    node.value.conv_id, node.value.copies, 0, int(not subtotals), 0
                )
            )
        conv_ids, *counts = zip(*subtotals)
        totals, totals_by_node[node] = (
            _SubtreeTotals(min(conv_ids), *map(sum, counts)),
            [],
        )
        for depth in range(node.depth // ID_BYTES, parent_depth // ID_BYTES, -1):
            saved_tokens = totals.saved_tokens + (totals.n_convs - 1) * (
                word_counts[node.key][depth - 1] if depth else 0
            )
            totals_by_node[node].append(_SubtreeTotals(*totals[:-1], saved_tokens))
            totals = _SubtreeTotals(
                totals.conv_id, totals.n_convs, 1, totals.n_leaves, saved_tokens
            )
        pending_totals[node] = totals
    return totals_by_node


def _boundary_corrections(seams: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches(
        chain.from_iterable(
            _shared_node_corrections(*boundary)
            for batch in seams
            for boundary in _rows(batch)
        ),
        _NODE_SCHEMA,
    )


def _shared_node_corrections(
    previous_key: bytes, key: bytes, word_counts: list[int]
) -> Iterator[tuple]:
    """Yield count adjustments for the nodes shared by the last key of one run and the first ``key`` of the next.

    Both runs counted each shared node as a child, and each excluded one conversation's words from ``saved_tokens``.
    If ``previous_key`` ends at a shared node, its run also counted that node as a leaf.
    """
    shared_depth = common_prefix_length(previous_key, key) // ID_BYTES
    prefix_hash = hashlib.sha256()
    parent = None
    suffix_word_counts = list(accumulate(reversed([0, *word_counts[:shared_depth]])))[
        ::-1
    ]
    extra_leaves = int(len(previous_key) == shared_depth * ID_BYTES)
    for depth in range(shared_depth + 1):
        last_turn = key[(depth - 1) * ID_BYTES : depth * ID_BYTES] if depth else None
        prefix_hash.update(last_turn or b"")
        deltas = 0, -int(depth < shared_depth), -extra_leaves, suffix_word_counts[depth]
        yield _node_id(prefix_hash), parent, last_turn, depth, None, None, *deltas
        parent = _node_id(prefix_hash)


def _node_id(prefix_hash: "hashlib._Hash") -> bytes:
    return prefix_hash.digest()[:ID_BYTES]


def _concat_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each node's conversation ids into one comma-separated string per batch. The input must be sorted."""
    for batch in batches:
        nodes = pc.run_end_encode(batch["node"])
        ids = list_array(
            batch["conv_id"], np.diff(nodes.run_ends.to_numpy(), prepend=0)
        )
        joined = pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
        yield pa.record_batch(
            {"node": nodes.values, "first_id": pc.list_element(ids, 0), "ids": joined}
        )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterable[tuple[bytes, str]]) -> str:
        hasher = hashlib.sha256()
        for position, (_, ids) in enumerate(chunks):
            hasher.update(b"," * bool(position) + ids.encode())
        return hasher.hexdigest()

    by_node = groupby(chain.from_iterable(map(_rows, batches)), itemgetter(0))
    return _batches(
        ((node, hash_chunks(chunks)) for node, chunks in by_node), _DIGEST_SCHEMA
    )


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*batch.to_pydict().values())


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(
            [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), schema)
            ],
            schema,
        )
