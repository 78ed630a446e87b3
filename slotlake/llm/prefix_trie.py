"""Build a trie of shared conversation prefixes by hashing fixed-size blocks of turns.

Conversations are first grouped by their cumulative block digests. A group whose block shares no
turn with a sibling is a linear chain of nodes and is emitted directly. Only sibling blocks that
share a prefix and then diverge are exploded and regrouped turn by turn.

A prefix digest is the sum of one 92-bit term per turn, derived from the turn's SHA-256 and its
depth. Partial sums can be combined across tasks, so no task needs an entire conversation and the
number of passes is independent of trie depth. Text is hashed map-side and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.llm.columns import empty_if_null
from slotlake.operators.frames import union_by_name, packed_checkpoint
from slotlake.operators.groups import add_row_numbers, add_running_totals, salted_join

TURNS_PER_BLOCK = 4

_HALF_TERM_BITS = 46
_DIGEST_TYPE = "decimal(38,0)"
# Ids that differ only in this many low bits are concatenated into the same chunk.
_ID_CHUNK_BITS = 14
_DIGESTS_PER_BATCH = 10_000

MetricAggregations = Mapping[str, Callable[[str], Column]]


@dataclass(frozen=True)
class PrefixTrie:
    """One node per distinct prefix, plus the terminal node of each conversation.

    A node is keyed by ``conv_id``, the smallest id among conversations with that prefix, and its
    ``depth`` in turns. ``nodes`` also has these columns:

    ``parent_conv_id``  ``conv_id`` of the parent node; null for the root, which has depth 0
    ``n_convs``         number of conversations with this prefix
    ``n_children``      number of direct children
    ``n_leaves``        number of leaves in the subtree, including the node itself if it is a leaf
    ``n_bytes``         UTF-8 size of the last turn's text
    ``saved_bytes``     bytes of text saved in the subtree by storing each node once

    ``ends`` maps each conversation (``member``) to its terminal node's ``conv_id`` and ``depth``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block_turns: int = TURNS_PER_BLOCK,
) -> PrefixTrie:
    """Build the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may supply additional ``conv_id`` values; those with no turns end at the root.
    Turns are ordered by ``turn``, nulls first, with ties broken by SHA-256. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and text is never truncated. Rows with
    a null ``conv_id`` are dropped, and other columns are ignored. With no conversations the trie is
    empty and has no root. ``block_turns`` does not affect the result.
    """
    if block_turns < 1:
        raise ValueError("A block has at least one turn")
    blocks_df = _blocks(_hash_turns_with_depth(turns, conversations), block_turns)
    groups_df = _group_blocks_by_digest(blocks_df)
    nodes_df = packed_checkpoint(
        _build_turn_nodes(
            groups_df, {"conv_id": F.min, "n_convs": F.sum, "longest": F.max}
        )
    )
    shared_df = nodes_df.where("n_convs > 1").select(
        "node", F.col("conv_id").alias("first_member")
    )

    def with_first_member(df: DataFrame, node_col: str) -> DataFrame:
        # An unshared node's only member is the row's own conversation, so fall back to conv_id.
        lookup_df = shared_df.withColumnRenamed("node", node_col)
        joined_df = salted_join(
            df, lookup_df.hint("merge"), [node_col], "left", spread_by=["conv_id"]
        )
        return joined_df.withColumn(
            "first_member", F.coalesce("first_member", "conv_id")
        )

    enriched_df = with_first_member(nodes_df, "parent").join(
        _compute_subtree_stats(nodes_df, groups_df, blocks_df).hint("merge"),
        "node",
        "left",
    )
    last_blocks_df = blocks_df.where(
        F.element_at("turns", -1)["depth"] == F.col("n_turns")
    )
    return PrefixTrie(
        nodes=enriched_df.select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.col("first_member")).alias("parent_conv_id"),
            "n_convs",
            F.zeroifnull("n_children").alias("n_children"),
            F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
            "n_bytes",
            F.zeroifnull("saved_bytes").alias("saved_bytes"),
        ),
        ends=with_first_member(last_blocks_df, "digest").selectExpr(
            "conv_id AS member", "first_member AS conv_id", "n_turns AS depth"
        ),
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn from ``turns``; null for the root.

    The result is the deduplicated corpus, in which each shared turn appears once.
    """
    role = empty_if_null("role").alias("role")
    text = empty_if_null("text").alias("text")
    hashed_df = turns.select(*_turn_columns(), role, text).where("conv_id IS NOT NULL")
    numbered_df = add_row_numbers(hashed_df, ["conv_id"], ["turn", "content"])
    texts_df = numbered_df.select(
        "conv_id", F.col("position").alias("depth"), "role", "text"
    )
    return nodes.drop("role", "text").join(texts_df, ["conv_id", "depth"], "left")


def compute_end_digests(ends: DataFrame) -> DataFrame:
    """Compute ``ends_sha256``, the hash of the sorted ids of conversations ending at each node.

    The hash input is the comma-separated decimal ids, built in parallel in bounded chunks.
    SHA-256 is sequential, so a single task streams through each node's chunks in order.
    """
    ids = F.array_join(
        F.sort_array(F.collect_list("member")).cast("array<string>"), ","
    )
    chunk_index = F.shiftright("member", _ID_CHUNK_BITS).alias("place")
    chunks_df = ends.groupBy("conv_id", "depth", chunk_index).agg(
        ids.cast("binary").alias("ids")
    )

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (conv_id, depth), node_rows in groupby(rows, key=lambda row: row[:2]):
            digest = hashlib.sha256(next(node_rows)[-1])
            for row in node_rows:
                digest.update(b"," + row[-1])
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows)

    sorted_df = chunks_df.repartition("conv_id", "depth").sortWithinPartitions(
        chunks_df.columns[:3]
    )
    return sorted_df.mapInArrow(
        iter_digest_batches, "conv_id long, depth long, ends_sha256 string"
    )


def _turn_columns() -> list[Column]:
    """Return expressions for ``conv_id``, ``turn``, the ``content`` hash and ``n_bytes``."""
    role = empty_if_null("role")
    text = empty_if_null("text")
    hash_input = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return [
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn"),
        F.unhex(F.sha2(hash_input, 256)).alias("content"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    ]


def _hash_turns_with_depth(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Hash the turns and add their ``depth``, prepending an empty root turn at depth 0."""
    hashed_df = packed_checkpoint(turns.select(_turn_columns()))
    ids_df = hashed_df.select("conv_id")
    if conversations is not None:
        ids_df = ids_df.union(conversations.select(F.col("conv_id").cast("long")))
    roots_df = ids_df.distinct().withColumn("n_bytes", F.lit(0))
    all_turns_df = union_by_name(hashed_df, roots_df).where("conv_id IS NOT NULL")
    numbered_df = add_row_numbers(
        all_turns_df, ["conv_id"], [F.isnotnull("content"), "turn", "content"]
    )
    return numbered_df.withColumns(
        {"depth": F.col("position") - 1, "n_turns": F.col("group_size") - 1}
    )


def _digest_term() -> Column:
    high, low = (
        F.shiftrightunsigned(F.xxhash64(*hash_cols), 64 - _HALF_TERM_BITS).cast(
            "decimal(14,0)"
        )
        for hash_cols in (("content", "depth"), ("depth", "content"))
    )
    return (high * 2**_HALF_TERM_BITS + low).cast(_DIGEST_TYPE)


def _blocks(numbered_df: DataFrame, block_turns: int) -> DataFrame:
    """Group each conversation's ``turns`` into blocks with cumulative ``digest`` and ``bytes``."""
    block = F.call_function("div", F.col("depth") + block_turns - 1, F.lit(block_turns))
    blocks_df = packed_checkpoint(
        numbered_df.withColumn("term", _digest_term())
        .groupBy("conv_id", "n_turns", block.alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("depth", "term", "n_bytes"))).alias(
                "turns"
            ),
            F.sum("term").alias("digest"),
            F.sum("n_bytes").alias("bytes"),
        )
    )
    for name in ("digest", "bytes"):
        running_df = add_running_totals(
            blocks_df.drop("total"), ["conv_id"], ["block"], F.col(name)
        )
        blocks_df = running_df.drop(name).withColumnRenamed("running", name)
    return packed_checkpoint(blocks_df.withColumnRenamed("total", "all_bytes"))


def _group_blocks_by_digest(blocks_df: DataFrame) -> DataFrame:
    """Return one row per ``digest``, with ``diverges`` set if a sibling has the same first turn."""
    groups_df = packed_checkpoint(
        blocks_df.groupBy("digest", "turns", "bytes")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("n_turns").alias("longest"),
        )
        .withColumn(
            "opening", F.col("digest") - _sum_after("term", F.lit(0), _DIGEST_TYPE)
        )
    )
    diverging_df = (
        groups_df.groupBy("opening")
        .agg((F.count("*") > 1).alias("diverges"))
        .where("diverges")
    )
    flagged_df = salted_join(
        groups_df, diverging_df.hint("merge"), ["opening"], "left", spread_by=["digest"]
    )
    return packed_checkpoint(flagged_df.fillna({"diverges": False}).drop("opening"))


def _sum_after(field: str, index: Column, data_type: str) -> Column:
    """Sum ``field`` over the turns in a block that come after ``index``."""
    later_values = F.slice(F.col("turns")[field], index + 2, F.size("turns"))
    return F.aggregate(later_values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def _build_turn_nodes(
    groups_df: DataFrame, aggregations: MetricAggregations
) -> DataFrame:
    """Explode blocks into nodes, applying ``aggregations`` across the groups that share a node.

    Only turns from diverging blocks are shuffled.
    """
    index = F.col("index")
    node_digest = F.col("digest") - _sum_after("term", index, _DIGEST_TYPE)
    bytes_before = (
        F.col("bytes") - _sum_after("n_bytes", index, "long") - F.col("n_bytes")
    )
    node_cols = ["node", "parent", "depth", "n_bytes", "bytes_before"]
    turns_df = (
        groups_df.select("*", F.posexplode("turns").alias("index", "turn"))
        .select("*", "turn.*")
        .withColumns({"node": node_digest, "bytes_before": bytes_before})
        .withColumn("parent", F.col("node") - F.col("term"))
    )
    agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    aggregated_df = turns_df.where("diverges").groupBy(node_cols).agg(*agg_exprs)
    return (
        turns_df.where("NOT diverges")
        .select(*node_cols, *aggregations)
        .union(aggregated_df)
    )


def _compute_subtree_stats(
    nodes_df: DataFrame, groups_df: DataFrame, blocks_df: DataFrame
) -> DataFrame:
    """Compute ``n_children`` per ``node``, plus ``n_leaves`` and ``saved_bytes`` for shared nodes.

    This avoids a level-by-level traversal. Each node is attributed to its smallest ``conv_id``, so
    a subtree sum becomes a sum over the conversations passing through the subtree's root. Each one
    except the smallest saves the bytes it shares with a lower-id conversation from that node on.
    """
    conv_stats_df = nodes_df.groupBy("conv_id").agg(
        F.sum("n_bytes").alias("own_bytes"),
        F.count_if(F.col("depth") == F.col("longest")).alias("n_leaves"),
    )
    shared_bytes = F.col("all_bytes") - F.zeroifnull("own_bytes")
    digest_stats_df = (
        salted_join(
            blocks_df,
            conv_stats_df.hint("merge"),
            ["conv_id"],
            "left",
            spread_by=["block"],
        )
        .groupBy("digest")
        .agg(
            F.sum("n_leaves").alias("n_leaves"),
            F.sum(shared_bytes).alias("all_shared"),
            F.min(shared_bytes).alias("first_shared"),
        )
    )
    group_stats_df = groups_df.where("diverges OR n_convs > 1").join(
        digest_stats_df.hint("merge"), "digest"
    )
    aggregations = {
        "n_convs": F.sum,
        "n_leaves": F.sum,
        "all_shared": F.sum,
        "first_shared": F.min,
    }
    saved_bytes = F.expr(
        "all_shared - first_shared - (n_convs - 1) * bytes_before"
    ).alias("saved_bytes")
    totals_df = _build_turn_nodes(group_stats_df, aggregations).select(
        "node", "n_leaves", saved_bytes
    )
    children_df = nodes_df.select(
        F.col("parent").alias("node"), F.lit(1).alias("n_children")
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_bytes")
    )
    return union_by_name(totals_df, children_df).groupBy("node").agg(*sum_exprs)
