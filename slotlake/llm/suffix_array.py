"""Find all occurrences of many short patterns in a text using a suffix array."""

from __future__ import annotations

import numpy as np

from slotlake.llm.batches import concat_ranges, stable_argsort


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first ``depth`` symbols of each suffix.

    Symbols must be positive. This is prefix doubling, except that each pass packs as many
    consecutive ranks into one sort key as fit alongside a position. Three passes usually reach a
    depth of sixteen.
    """
    is_used = np.zeros(symbols.max(initial=0) + 1, bool)
    is_used[symbols] = True
    ranks, prefix_length = np.cumsum(is_used)[symbols], 1
    while True:
        rank_bits = int(ranks.max(initial=1)).bit_length()
        ranks_per_key = max((63 - len(ranks).bit_length()) // rank_bits, 2)
        keys = np.zeros(len(ranks), np.int64)
        for shifted_ranks in (
            ranks[step * prefix_length :] for step in range(ranks_per_key)
        ):
            keys <<= rank_bits
            keys[: len(shifted_ranks)] += shifted_ranks
        order, prefix_length = stable_argsort(keys), prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order.astype(np.int32)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) > 0)


def find_occurrences(
    symbols: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and pattern index of every match of a row of ``patterns``.

    Symbols must be positive, and rows are right-padded with zeros. The suffixes that start with a
    pattern form a contiguous range of the suffix array. A vectorized binary search narrows the
    ranges of all patterns together, one symbol at a time.
    """
    num_patterns, depth = patterns.shape
    suffix_array = build_suffix_array(symbols, depth)
    padded_symbols = np.pad(symbols, (0, depth))

    def bisect_right(
        low: np.ndarray, high: np.ndarray, offset: int, targets: np.ndarray
    ) -> np.ndarray:
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_greater = padded_symbols[suffix_array[middle] + offset] > targets[active]
            high[active[is_greater]] = middle[is_greater]
            low[active[~is_greater]] = middle[~is_greater] + 1
        return low

    low = np.zeros(num_patterns, np.int64)
    high = np.where(patterns[:, 0] > 0, len(symbols), 0)
    for offset in range(depth):
        rows = np.flatnonzero((patterns[:, offset] > 0) & (low < high))
        targets = patterns[rows, offset]
        low[rows] = bisect_right(low[rows], high[rows], offset, targets - 1)
        high[rows] = bisect_right(low[rows], high[rows], offset, targets)
    match_counts = high - low
    return suffix_array[concat_ranges(low, match_counts)], np.repeat(
        np.arange(num_patterns, dtype=np.int32), match_counts
    )
