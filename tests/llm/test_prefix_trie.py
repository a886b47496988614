"""Tests for the conversation prefix trie and radix tree. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm.prefix_trie import build_prefix_trie
from erario.llm.radix_tree import Node
from tests.llm.corpus import CONVERSATIONS_SCHEMA, with_conflicting_columns
from tests.support.compare import sort_rows, values
from tests.support.tables import make_df

NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]


def make_conversations_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, CONVERSATIONS_SCHEMA))


def collect_subtree_nodes(node):
    return [
        node,
        *(
            descendant
            for child in node.children()
            for descendant in collect_subtree_nodes(child)
        ),
    ]


def brute_force_trie(conversations):
    ids_by_prefix, rows = defaultdict(list), []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [path for path in ids_by_prefix if path[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(ids_by_prefix[path]) - 1) * len(path[-1][1].encode().split())
            for path in subtree
            if path
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        counts = (
            len(conv_ids),
            parents.count(prefix),
            len(set(subtree) - set(parents)),
            saved_tokens,
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        rows.append(
            (
                conv_ids[0],
                len(prefix),
                parent_id,
                *counts,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sort_rows(rows)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=3) | st.text("\0ab", max_size=12).map(str.encode),
        max_size=200,
        unique=True,
    )
)
def test_radix_tree_is_sorted_and_path_compressed(keys):
    root = Node()
    for key in keys:
        root.insert(key, [key])
    assert [
        node.value[0] for node in collect_subtree_nodes(root) if node.value
    ] == sorted(keys)
    assert all(
        node.value or len(node.children()) > 1
        for node in collect_subtree_nodes(root)[1:]
    )


def test_node_uses_smallest_capacity_that_fits_its_children():
    root = Node()
    keys = [bytes([7, byte]) for byte in random.Random(0).sample(range(256), 256)]
    root.insert(b"\x07", True)
    for count, key in enumerate(keys, start=1):
        root.insert(key, True)
        (node,) = root.children()
        assert node.branches.capacity == min(
            size for size in (4, 16, 48, 256) if size >= count
        )
        assert [child.key for child in node.children()] == sorted(keys[:count])
        assert [bool(node.branches.get(byte)) for _, byte in keys] == [True] * count + [
            False
        ] * (256 - count)


@pytest.mark.parametrize("run_keys", [1, 7, 10_000])
def test_trie_matches_brute_force_regardless_of_key_partitioning(spark, run_keys):
    rng = random.Random(2)
    messages = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("yes", "no  thanks\n", "¿qué\xa0tal?")
    ]
    conversations = {
        n: rng.choices(messages, [9, 3, 1] * 2, k=rng.randint(0, 6))
        for n in range(-20, 200)
    }
    conversations |= {
        n: [("system", "Be brief and kind."), ("user", f"question {n % 70}")]
        for n in range(990, 1100)
    }
    rows = [
        (n, 10 * i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    conv_ids_df = make_df(spark, [(n,) for n in conversations], "conv_id int")
    trie = build_prefix_trie(
        make_conversations_df(spark, rng.sample(rows, len(rows))), conv_ids_df, run_keys
    )
    assert values(trie.with_end_digests(), *NODE_COLUMNS) == brute_force_trie(
        conversations
    )


def test_handles_null_duplicate_and_long_turns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 5, "a", "bc"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "ab", "c"),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (3, 0, "user", long_text),
        (3, 0, "user", long_text),
        (4, 0, "user", long_text),
        (5, 0, "user", f"{long_text}."),
    ]
    trie = build_prefix_trie(make_conversations_df(spark, rows))
    assert values(
        trie.with_texts(make_conversations_df(spark, rows)),
        "conv_id",
        "depth",
        "role",
        "text",
        "saved_tokens",
    ) == [
        (1, 0, None, None, 200_000),
        (1, 1, "", "", 0),
        (1, 2, "a", "bc", 0),
        (2, 2, "ab", "c", 0),
        (3, 1, "user", long_text, 200_000),
        (3, 2, "user", long_text, 0),
        (5, 1, "user", f"{long_text}.", 0),
    ]


def test_tied_turns_sort_deterministically_and_empty_table_has_no_nodes(spark):
    tied_rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 3, "user", "b"),
        (2, 3, "user", "a"),
    ]
    assert values(
        build_prefix_trie(make_conversations_df(spark, tied_rows)).nodes,
        "depth",
        "n_convs",
    ) == [(0, 2), (1, 2), (2, 2)]
    assert (
        build_prefix_trie(make_conversations_df(spark, [])).with_end_digests().collect()
        == []
    )


def test_handles_many_duplicates_and_very_long_conversation(spark):
    duplicates_df = spark.range(30_000).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'hello' AS text"
    )
    long_conv_df = spark.range(5_000).selectExpr("-1", "id", "'user'", "'hello'")
    nodes = values(
        build_prefix_trie(duplicates_df.union(long_conv_df)).with_end_digests(),
        *NODE_COLUMNS,
    )
    digest = hashlib.sha256(",".join(map(str, range(30_000))).encode()).hexdigest()
    assert len(nodes) == 5_001 and nodes[1] == (-1, 1, -1, 30_001, 1, 1, 30_000, digest)
