"""Compare SimHash fingerprints and near-duplicate groups with a brute-force Python reference."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from slotlake.llm import hamming_trie, queries
from slotlake.llm.hamming_trie import (
    NodePair,
    find_close_pairs,
    find_node_pairs,
    find_spanning_edges,
)
from slotlake.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_groups,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_same_multiset,
    make_documents_df,
    prose,
    read_sample_table,
    add_conflicting_columns,
    words,
)
from tests.support import make_df, get_operator_row_counts, values

MASK = 2**64 - 1


def reference_fingerprint(text, width=3):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + width]).encode(), 42)
        for i in starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def signed(value):
    return value - 2**64 if value >= 2**63 else value


def find_pairs_within_distance(hashes, max_distance):
    pairs = combinations(sorted(hashes, reverse=True), 2)
    return [
        (high, low)
        for high, low in pairs
        if ((high ^ low) & MASK).bit_count() <= max_distance
    ]


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def generate_clustered_hashes(seed, count):
    """Generate distinct 64-bit hashes, most within a few bit flips of another."""
    rng = Random(seed)
    hashes = [0, MASK, 2**63, 2**63 - 1]
    for _ in range(count):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        hashes.append(
            rng.choice([rng.getrandbits(64), *rng.choices(hashes, k=5)]) ^ flip_mask
        )
    return sorted(set(map(signed, hashes)))


def table(spark, hashes):
    return make_df(spark, "value bigint", [{"value": value} for value in hashes])


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference(width, monkeypatch):
    monkeypatch.setattr("slotlake.llm.simhash._SHINGLES_AT_ONCE", 97)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b " * 40,
        *(prose(Random(n), n * n) for n in range(25)),
        None,
    ]
    actual = SimHashConfig(width).fingerprints(pa.array(texts)).tolist()
    assert actual == [signed(reference_fingerprint(text, width)) for text in texts]


@pytest.mark.parametrize(
    ("budget", "max_node_values"), [(0, 999), (3, 999), (3, 25), (6, 90)]
)
def test_trie_finds_each_close_pair_exactly_once(spark, budget, max_node_values):
    hashes = generate_clustered_hashes(budget, 900)
    pairs_df = find_close_pairs(table(spark, hashes), budget, max_node_values)
    assert_same_multiset(
        values(pairs_df, "high", "low"), find_pairs_within_distance(hashes, budget)
    )


def test_dense_cluster_is_split_and_yields_few_edges(cluster_like):
    hashes = sorted(
        {*(n << 50 for n in range(1024)), *generate_clustered_hashes(1, 300)}
    )
    hashes_df = table(cluster_like, hashes)
    max_node_size = F.max(F.greatest(F.size("keys"), F.size("other_keys")))
    assert find_node_pairs(hashes_df, 3, 200).agg(max_node_size).first()[0] <= 200
    edges = values(find_spanning_edges(hashes_df, 3, 200), "high", "low")
    close_pairs = find_pairs_within_distance(hashes, 3)
    assert connected_components(hashes, edges) == connected_components(
        hashes, close_pairs
    )
    assert len(edges) < len(close_pairs) / 2


def test_only_node_pairs_with_an_oversized_node_are_split_further(spark, checkpointed):
    rng = Random(0)
    sparse_hashes = [signed(rng.getrandbits(64)) for _ in range(20_000)]
    dense_hashes = [n << 38 | n << 6 for n in range(1024)]
    node_pairs_df = find_node_pairs(table(spark, sparse_hashes + dense_hashes), 3, 200)
    assert node_pairs_df.agg(F.min("depth"), F.max("depth")).first() == (8, 20)
    assert max(
        get_operator_row_counts(checkpointed[-1], "Exchange", "shuffleRecordsWritten")
    ) < len(dense_hashes)


def test_distance_threshold_prunes_most_node_pairs(monkeypatch):
    keys = np.sort(np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64))
    frontier_sizes = []
    original_children = NodePair._children

    def spy_children(self, pairs, depth):
        frontier_sizes.append(pairs.shape[1])
        return original_children(self, pairs, depth)

    monkeypatch.setattr(NodePair, "_children", spy_children)
    assert not any(len(src) for src, _ in NodePair(keys, 0, 0, 0, 3, False).links())
    assert (
        sum(frontier_sizes) < 30 * len(keys)
        and max(frontier_sizes) <= hamming_trie._MAX_FRONTIER_SIZE
    )


def brute_force(texts):
    """Return (fingerprint, component ID) for each text, using its index as the document ID."""
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = connected_components(
        set(fingerprints), find_pairs_within_distance(set(fingerprints), 3)
    )
    return [
        (value, min(map(fingerprints.index, components[value])))
        for value in fingerprints
    ]


def test_groups_match_brute_force_on_sample_documents(spark, test_data):
    texts = (
        read_sample_table(test_data, "documents").sort_by("doc_id")["text"].to_pylist()
    )
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, (value, component_id) in enumerate(brute_force(texts))
    ]
    groups_df = queries.simhash_groups(spark, str(test_data / "sf0.01"))
    assert values(groups_df, *groups_df.columns, order="doc_id") == expected


def test_near_duplicate_grouping_is_transitive(spark):
    tokens = prose(Random(0), 900).split()
    texts = [" ".join(tokens[start : start + 700]) for start in range(0, 200, 2)]
    expected = brute_force(texts)
    assert (
        max(
            (value ^ expected[component_id][0]).bit_count()
            for value, component_id in expected
        )
        > 6
    )
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimHashConfig(width=3)
    )
    assert values(groups_df, "component_id", order="doc_id") == [
        component_id for _, component_id in expected
    ]


def test_handles_edge_cases_conflicting_columns_and_many_duplicates(cluster_like):
    long_text = prose(Random(0), 150_000)
    texts = [
        None,
        "",
        " \n",
        "Twice",
        "twice",
        "twice",
        "alone",
        "nameless",
        long_text,
        f"{long_text} end",
    ]
    ids = [5, 6, None, 7, 7, 8, 8, None, 10, 9]
    texts = texts + ["one of many copies"] * 900
    ids = ids + list(range(100, 1000))
    docs = add_conflicting_columns(
        make_documents_df(cluster_like, texts, doc_id=ids), "simhash", "value", "root"
    )
    actual = values(find_near_duplicate_groups(docs), "doc_id", "component_id")
    assert_same_multiset(
        actual, list(zip(ids, [5, 5, 5, 7, 7, 7, 8, None, 9, 9] + [100] * 900))
    )
    assert (
        values(with_fingerprints(docs).limit(3), "simhash", "value")
        == [(0, "mine")] * 3
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
