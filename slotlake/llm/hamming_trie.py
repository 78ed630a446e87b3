"""Find all pairs of 64-bit values within a Hamming distance, using a binary trie self-join.

Node pairs are traversed one bit at a time. Each pair tracks the Hamming distance between its
prefixes and is pruned, along with its subtrees, once that distance exceeds ``budget``.

If two values differ in at most ``budget`` bits, one of their halves differs in at most
``budget // 2``. The search therefore uses two tries, each starting with a different half and
allowing only that many mismatches in it. With a budget of three, this cuts the candidates for a
node at depth *d* from about *d*^3/6 to about *d*, without missing any pair.

Spark expands the upper levels as a DataFrame of node pairs until every node fits in a task. Dense
branches are thus split further than sparse ones, and only their values and those of the nodes
paired with them are carried to the next level. The lower levels are traversed locally in each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.operators.frames import union_by_name, packed_checkpoint
from slotlake.operators.sparse import sparse_join
from slotlake.session import write_with_metrics

BITS = 64
MAX_NODE_VALUES = 2**16

_HALF_BITS = BITS // 2
# Number of trie levels that Spark expands per step. Must divide ``_HALF_BITS``.
_STRIDE_BITS = 4
# Maximum number of node pairs that a task expands at once.
_MAX_FRONTIER_SIZE = 2**15

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def find_close_pairs(
    values_df: DataFrame, budget: int, max_node_values: int = MAX_NODE_VALUES
) -> DataFrame:
    """Return each pair of values within Hamming distance ``budget`` exactly once.

    ``values_df`` must be materialized and have no duplicates in its ``value`` column. Each result
    row has the larger value as ``high`` and the smaller as ``low``.
    """
    return _search_node_pairs(
        values_df, budget, max_node_values, lambda pair: pair.links()
    )


def find_spanning_edges(
    values_df: DataFrame, budget: int, max_node_values: int = MAX_NODE_VALUES
) -> DataFrame:
    """Return (``high``, ``low``) edges with the same connectivity as :func:`find_close_pairs`.

    Each node pair produces fewer edges than it has values, regardless of density.
    """
    return _search_node_pairs(
        values_df, budget, max_node_values, lambda pair: pair.forest()
    )


@dataclass(frozen=True)
class NodePair:
    """Two trie nodes at the same ``depth`` whose prefixes differ in ``errors`` bits.

    ``keys`` holds the sorted keys of the first node, followed by those of the second node starting
    at offset ``second``. For a node paired with itself, the keys appear once and ``second`` is 0.
    """

    keys: np.ndarray
    second: int
    depth: int
    errors: int
    budget: int
    is_swapped: bool

    def links(self) -> PairBatches:
        """Yield the index pairs of all matching keys under the two nodes, in bounded batches."""
        size = len(self.keys)
        root_pair = np.array(
            [[0], [self.second or size], [self.second], [size], [self.errors]]
        )
        stack = [(self.depth, root_pair)]
        while stack:
            depth, pairs = stack.pop()
            left_start, left_end, right_start, right_end, _ = pairs
            is_leaf_pair = (left_end - left_start == 1) & (right_end - right_start == 1)
            yield self._close(left_start[is_leaf_pair], right_start[is_leaf_pair])
            if not is_leaf_pair.all():
                children = self._children(pairs[:, ~is_leaf_pair], depth)
                for offset in range(0, children.shape[1], _MAX_FRONTIER_SIZE):
                    stack.append(
                        (depth + 1, children[:, offset : offset + _MAX_FRONTIER_SIZE])
                    )

    def forest(self) -> PairBatches:
        """Run union-find and yield each non-root key index with its component's lowest index."""
        roots = np.arange(len(self.keys))
        for left, right in self.links():
            while (is_disjoint := roots[left] != roots[right]).any():
                left = roots[left[is_disjoint]]
                right = roots[right[is_disjoint]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while ((grandparents := roots[roots]) != roots).any():
                    roots = grandparents
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield non_roots, roots[non_roots]

    def _children(self, pairs: np.ndarray, depth: int) -> np.ndarray:
        """Return the child pairs that are non-empty and within the distance budget."""
        left_start, left_end, right_start, right_end, errors = pairs
        left_split = self._first_one(
            left_start, depth, 0, self.second or len(self.keys)
        )
        right_split = self._first_one(right_start, depth, self.second, len(self.keys))
        max_errors = _allowed(self.budget, depth + 1)
        children = []
        for left_bit, (left_lo, left_hi) in enumerate(
            [(left_start, left_split), (left_split, left_end)]
        ):
            for right_bit, (right_lo, right_hi) in enumerate(
                [(right_start, right_split), (right_split, right_end)]
            ):
                child_errors = errors + (left_bit != right_bit)
                is_valid = (
                    (left_lo < left_hi) & (right_lo < right_hi) & (left_lo <= right_lo)
                )
                indexes = np.flatnonzero(is_valid & (child_errors <= max_errors))
                children.append(
                    [
                        arr[indexes]
                        for arr in (left_lo, left_hi, right_lo, right_hi, child_errors)
                    ]
                )
        return np.concatenate(children, axis=1)

    def _first_one(
        self, starts: np.ndarray, depth: int, lo: int, hi: int
    ) -> np.ndarray:
        """For each node in ``starts``, binary search for the first key whose next bit is 1."""
        shift = np.uint64(BITS - 1 - depth)
        lower_bounds = ((self.keys[starts] >> shift) | np.uint64(1)) << shift
        return lo + np.searchsorted(self.keys[lo:hi], lower_bounds)

    def _close(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter leaf pairs by their full Hamming distance, skipping the remaining levels.

        To avoid duplicates, a pair that both tries would find is emitted only by the first.
        """
        diff_bits = self.keys[left] ^ self.keys[right]
        errors = np.bitwise_count(diff_bits)
        prefix_errors = np.bitwise_count(diff_bits >> np.uint64(_HALF_BITS))
        is_close = (
            (left != right)
            & (errors <= self.budget)
            & (prefix_errors <= self.budget // 2)
        )
        if self.is_swapped:
            is_close &= errors - prefix_errors > self.budget // 2
        return left[is_close], right[is_close]


def find_node_pairs(
    values_df: DataFrame, budget: int, max_node_values: int
) -> DataFrame:
    """Return the node pairs that are within ``budget`` and fit in a task, with their keys."""
    if not 0 <= budget < BITS or max_node_values < 1:
        raise ValueError(
            "The budget is from 0 to 63 bits, and a node holds at least one value"
        )
    value = F.col("value")
    swapped = F.shiftleft(value, _HALF_BITS).bitwiseOR(
        F.shiftrightunsigned(value, _HALF_BITS)
    )
    keys = values_df.select(F.posexplode(F.array(value, swapped)).alias("trie", "key"))

    pairs = values_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS trie", "0L AS node", "0L AS other", "0 AS errors"
    )
    result_dfs = []
    for depth in range(_STRIDE_BITS, BITS + 1, _STRIDE_BITS):
        node_keys = keys.withColumn("node", F.shiftrightunsigned("key", BITS - depth))
        node_sizes = node_keys.groupBy("trie", "node").agg(F.count("*").alias("size"))
        sized_pairs = _join_both_nodes(
            _expand_node_pairs(pairs, _allowed(budget, depth)), node_sizes, "size"
        )
        fits_in_task = F.greatest("size", "other_size") <= max_node_values
        level_df, metrics = write_with_metrics(
            sized_pairs.select(
                *pairs.columns, fits_in_task.alias("fits"), F.lit(depth).alias("depth")
            ),
            packed_checkpoint,
            fitting=F.count_if("fits"),
            crowded=F.count_if(~F.col("fits")),
        )
        small_pairs = level_df.where("fits")
        pairs = level_df.where("NOT fits").drop("fits", "depth")
        if not metrics.crowded:
            # Every node is paired with itself, so no oversized pairs means no oversized nodes.
            result_dfs.append(_with_keys(small_pairs, node_keys))
            break
        if metrics.fitting:
            result_dfs.append(
                _with_keys(small_pairs, _get_member_keys(node_keys, small_pairs))
            )
            keys = packed_checkpoint(_get_member_keys(node_keys, pairs).drop("node"))
    return union_by_name(*result_dfs)


def _allowed(budget: int, depth: int) -> int:
    return budget // 2 if depth <= _HALF_BITS else budget


def _expand_node_pairs(pairs: DataFrame, max_errors: int) -> DataFrame:
    """Expand node pairs by one stride, keeping those that differ in at most ``max_errors`` bits."""

    def explode_children(col_name: str) -> Column:
        first_child = F.shiftleft(col_name, _STRIDE_BITS)
        return F.explode(F.sequence(first_child, first_child + (2**_STRIDE_BITS - 1)))

    child_pairs = pairs.withColumn("node", explode_children("node")).withColumn(
        "other", explode_children("other")
    )
    errors = F.bit_count(F.col("node").bitwiseXOR(F.col("other")))
    # Flip the sign bit to compare the values as unsigned integers.
    node, other = (
        F.col(name).bitwiseXOR(F.lit(-(2**63))) for name in ("node", "other")
    )
    return child_pairs.withColumn("errors", errors).where(
        (F.col("errors") <= max_errors) & (node <= other)
    )


def _join_both_nodes(
    pairs: DataFrame, node_attrs: DataFrame, col_name: str
) -> DataFrame:
    """Inner join ``node_attrs`` on both nodes, adding ``col_name`` and ``other_<col_name>``."""
    other_attrs = node_attrs.withColumnsRenamed(
        {"node": "other", col_name: f"other_{col_name}"}
    )
    joined = pairs.join(node_attrs.hint("merge"), ["trie", "node"])
    return joined.join(other_attrs.hint("merge"), ["trie", "other"])


def _get_member_keys(node_keys: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the keys that belong to either node of any pair."""
    paired_nodes = pairs.select(
        "trie", F.explode(F.array("node", "other")).alias("node")
    ).distinct()
    return sparse_join(node_keys, paired_nodes, ["trie", "node"], spread_by=["key"])


def _with_keys(pairs: DataFrame, node_keys: DataFrame) -> DataFrame:
    keys_by_node = node_keys.groupBy("trie", "node").agg(
        F.collect_list("key").alias("keys")
    )
    return _join_both_nodes(pairs, keys_by_node, "keys")


def _search_node_pairs(
    values_df: DataFrame,
    budget: int,
    max_node_values: int,
    search_fn: Callable[[NodePair], PairBatches],
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trie, depth, errors, keys, other_keys in zip(*batch.columns):
                left, right = (
                    np.sort(side.values.to_numpy().view(np.uint64))
                    for side in (keys, other_keys)
                )
                keys_and_offset = (
                    (np.concatenate([left, right]), len(left))
                    if errors.as_py()
                    else (left, 0)
                )
                pair = NodePair(
                    *keys_and_offset,
                    depth.as_py(),
                    errors.as_py(),
                    budget,
                    bool(trie.as_py()),
                )
                shift = np.uint64(_HALF_BITS)
                unswapped = (
                    (pair.keys << shift) | (pair.keys >> shift)
                    if pair.is_swapped
                    else pair.keys
                )
                for indexes in search_fn(pair):
                    low, high = np.sort(
                        unswapped.view(np.int64)[np.stack(indexes)], axis=0
                    )
                    if len(low):
                        yield pa.record_batch({"high": high, "low": low})

    pairs = find_node_pairs(values_df, budget, max_node_values)
    search_df = pairs.select("trie", "depth", "errors", "keys", "other_keys")
    return search_df.mapInArrow(search_partition, "high long, low long")
