"""Tests that the trie matches one built by enumerating all prefixes. The chat turns are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pytest

from slotlake.llm import prefix_trie, queries
from slotlake.llm.prefix_trie import build_trie, compute_end_digests, with_last_turns
from tests.llm.corpus import (
    assert_same_multiset,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import make_df, values

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
]


def brute_force(conversations):
    """Return the expected row for each trie node, given a dict of ID to (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    subtrees = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for path in ids_by_prefix:
        for depth in range(len(path) + 1):
            subtrees[path[:depth]].append(path)
    rows = []
    for path, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(path)
        )
        saved_bytes = (
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
            for node in subtrees[path]
            if node
        )
        rows.append(
            (
                *(
                    ids[0],
                    len(path),
                    ids_by_prefix[path[:-1]][0] if path else None,
                    len(ids),
                ),
                sum(len(node) == len(path) + 1 for node in subtrees[path]),
                sum(len(subtrees[node]) == 1 for node in subtrees[path]),
                sum(saved_bytes),
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return rows


def make_turns_df(spark, conversations):
    rows = [
        {"conv_id": conv_id, "turn": 3 * index, "role": role, "text": text}
        for conv_id, turns in conversations.items()
        for index, (role, text) in enumerate(turns)
    ]
    Random(0).shuffle(rows)
    ids_df = make_df(
        spark, "conv_id bigint", [{"conv_id": conv_id} for conv_id in conversations]
    )
    return make_df(spark, TURNS_SCHEMA, rows), ids_df


def generate_branching_conversations(seed, count):
    """Generate conversations that each extend a prefix of an earlier one; a third are duplicates."""
    rng, conversations = Random(seed), [[]]
    turn_pool = [("user", "a"), ("usera", ""), ("bot", "a"), ("bot", "é🔥"), ("", "")]
    for _ in range(count):
        prefix = rng.choice(conversations)[: rng.randint(0, 12)]
        conversations.append(prefix + rng.choices(turn_pool, k=rng.randint(0, 6)))
    conversations += [conversations[-1]] * (count // 2)
    return dict(
        zip(rng.sample(range(-(10**5), 10**5), len(conversations)), conversations)
    )


@pytest.mark.parametrize("block_turns", [1, 3, 50])
def test_trie_is_independent_of_block_size(spark, block_turns):
    conversations = generate_branching_conversations(block_turns, 200)
    trie = build_trie(*make_turns_df(spark, conversations), block_turns)
    expected = [row[:-1] for row in brute_force(conversations)]
    assert_same_multiset(values(trie.nodes, *NODE_COLUMNS, "saved_bytes"), expected)


def test_handles_skewed_nodes_and_conversations_exceeding_max_group_rows(cluster_like):
    cluster_like.conf.set("spark.slotlake.maxGroupRows", "20")
    long_conv = [("user", str(index)) for index in range(400)]
    conversations = generate_branching_conversations(0, 900) | {
        2**62: long_conv,
        -(2**62): long_conv[:333] + long_conv[:5],
    }
    summary_df = queries.describe_trie(*make_turns_df(cluster_like, conversations))
    assert_same_multiset(
        values(summary_df, *summary_df.columns), brute_force(conversations)
    )


def test_refines_only_blocks_that_diverge_internally(spark):
    texts = {1: "abcdefgh", 2: "abcdefXY", 3: "abcdZ", 4: "Q", 5: "Q"}
    turns_df, ids_df = make_turns_df(
        spark, {conv_id: [("user", c) for c in text] for conv_id, text in texts.items()}
    )
    groups_df = prefix_trie._group_blocks_by_digest(
        prefix_trie._blocks(prefix_trie._hash_turns_with_depth(turns_df, ids_df), 4)
    )
    refined_df = groups_df.where("diverges").selectExpr(
        "conv_id", "turns[0].depth AS first"
    )
    assert (
        groups_df.count(),
        values(refined_df, *refined_df.columns, order="conv_id"),
    ) == (
        6,
        [(1, 5), (2, 5)],
    )


def test_sample_conversations_can_be_reconstructed_from_trie(spark, test_data):
    turns_df = queries.read_table(spark, str(test_data / "sf0.01"), "conversations")
    trie = build_trie(turns_df)
    expected = defaultdict(list)
    for row in (
        read_sample_table(test_data, "conversations").sort_by("turn").to_pylist()
    ):
        expected[row["conv_id"]].append((row["role"], row["text"]))
    node_rows = values(
        with_last_turns(trie.nodes, turns_df), *NODE_COLUMNS[:3], "role", "text"
    )
    nodes = {row[:2]: row[2:] for row in node_rows}
    actual = defaultdict(list)
    for member_id, node_conv_id, end_depth in values(
        trie.ends, "member", "conv_id", "depth"
    ):
        for depth in range(end_depth, 0, -1):
            node_conv_id, role, text = nodes[node_conv_id, depth]
            actual[member_id].insert(0, (role, text))
    assert actual == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", long_text),
        (2, 7, "", ""),
        (2, 8, "user", f"{long_text}!"),
    ]
    rows += [(3, 0, "user", "again")] * 2 + [(None, 0, "user", "nobody's")]
    rows += [
        (4, 1, "x", "tie"),
        (4, 1, "y", "tie"),
        (5, 2, "y", "tie"),
        (5, 2, "x", "tie"),
    ]
    columns = ["conv_id", "turn", "role", "text"]
    turns_df = make_df(spark, TURNS_SCHEMA, [dict(zip(columns, row)) for row in rows])
    summary_df = queries.describe_trie(
        add_conflicting_columns(turns_df, "depth", "content", "position", "node")
    )
    expected = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", f"{long_text}!")],
        3: [("user", "again")] * 2,
        **dict.fromkeys([4, 5], [("x", "tie"), ("y", "tie")]),
    }
    assert_same_multiset(values(summary_df, *summary_df.columns), brute_force(expected))


def test_empty_input_produces_no_root_node(spark):
    trie = build_trie(make_df(spark, TURNS_SCHEMA, []))
    assert trie.nodes.isEmpty() and compute_end_digests(trie.ends).isEmpty()
