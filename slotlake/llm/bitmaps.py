"""Parity bitmap filter for pruning dissimilar pairs of sets (Sandes, Teodoro and Melo, 2017).

Each element flips one bit of its set's bitmap. Shared elements flip the same bits, so the Hamming
distance between two bitmaps is a lower bound on the size of the sets' symmetric difference. A
bitmap takes about one bit per element, a small fraction of the text's size.
"""

from __future__ import annotations

import numpy as np


def build_parity_bitmap(
    hashes: np.ndarray, threshold_pct: int, bits_per_diff: int = 3
) -> bytes:
    """Build a set's bitmap, with ``bits_per_diff`` bits per element in which a match may differ.

    More bits make it possible to prune pairs that are only just below the similarity threshold.
    """
    max_diff = 2 * len(hashes) * (100 - threshold_pct) // (100 + threshold_pct)
    width = 2 ** max((bits_per_diff * max_diff).bit_length(), 6)
    return np.packbits(np.bincount(hashes & (width - 1), minlength=width) & 1).tobytes()


def find_candidate_groups(
    sizes: list[int], bitmaps: list[bytes], threshold_pct: int
) -> list[list[int]]:
    """Group the indexes of sets that could meet the similarity threshold.

    The sets must be sorted by ascending size. Sets in different groups cannot meet the threshold,
    and sets with no candidate match are omitted.
    """
    groups = [[index] for index in range(len(sizes))]
    for i, (size, bitmap) in enumerate(zip(sizes, bitmaps)):
        bits = int.from_bytes(bitmap)
        for j in range(i + 1, len(sizes)):
            if threshold_pct * sizes[j] > 100 * size:
                break
            if groups[i] is groups[j]:
                continue
            distance = (bits ^ _fold_bitmap(bitmaps[j], len(bitmap))).bit_count()
            if (100 + threshold_pct) * distance <= (100 - threshold_pct) * (
                size + sizes[j]
            ):
                merged = groups[i] + groups[j]
                for index in merged:
                    groups[index] = merged
    return [
        group
        for index, group in enumerate(groups)
        if len(group) > 1 and group[0] == index
    ]


def has_cross_group_candidate(
    sizes: np.ndarray, bitmaps: list[bytes], groups: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Flag each set that could meet the similarity threshold with a set from another group."""
    bitsets = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
    widths = np.array([len(bitset) for bitset in bitsets])
    has_candidate = np.zeros(len(sizes), bool)
    for width in np.unique(widths):
        within_size_bound = threshold_pct * sizes <= 100 * sizes[widths == width].max()
        others = np.flatnonzero((widths >= width) & within_size_bound)
        folded = np.array(
            [np.bitwise_xor.reduce(bitsets[j].reshape(-1, width)) for j in others]
        )
        for i in np.flatnonzero(widths == width):
            distances = np.bitwise_count(folded ^ bitsets[i]).sum(
                axis=1, dtype=np.int64
            )
            max_distances = (
                (100 - threshold_pct)
                * (sizes[i] + sizes[others])
                // (100 + threshold_pct)
            )
            candidates = others[
                (distances <= max_distances) & (groups[others] != groups[i])
            ]
            has_candidate[candidates] = True
            has_candidate[i] |= len(candidates) > 0
    return has_candidate


def _fold_bitmap(bitmap: bytes, length: int) -> int:
    """XOR-fold a bitmap to ``length`` bytes, which is equivalent to building it at that length."""
    bits = 0
    for start in range(0, len(bitmap), length):
        bits ^= int.from_bytes(bitmap[start : start + length])
    return bits
