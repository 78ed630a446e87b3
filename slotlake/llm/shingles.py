"""Word shingle sets and a corpus-wide, rarest-first shingle ordering for prefix filtering.

Under any fixed ordering, two similar sets share an element in their prefixes. The ordering only
affects how many dissimilar sets do too. It can therefore be derived from fixed-size approximate
counts, which avoids shuffling every shingle while keeping the results exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from slotlake.llm.batches import (
    WordBatch,
    counts_to_offsets,
    split_batch,
    sanitize_utf8,
)

# Number of hashed counters used for shingle and word frequencies.
_NUM_SHINGLE_COUNTERS = 2**22
_NUM_WORD_COUNTERS = 2**18
_NUM_COUNTERS = _NUM_SHINGLE_COUNTERS + _NUM_WORD_COUNTERS
_NUM_COUNTER_PARTITIONS = 64
_COUNTER_PARTITION_SCHEMA = "part long, counts binary"

# Bit layout of a rank, from high to low: shingle frequency level, mean word frequency level, hash.
_HASH_BITS = 54
_WORD_LEVEL_BITS = 6
_MAX_SHINGLE_LEVEL = 7

# Ranks at or above this value belong to shingles whose counts exceed the counters' noise floor.
FIRST_FREQUENT_RANK = 2 ** (_HASH_BITS + _WORD_LEVEL_BITS)


def build_shingle_sets(
    texts: pa.Array, width: int, levels: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as a sorted integer array.

    ASCII letters are lowercased. A text shorter than ``width`` words yields one shingle, and a text
    with no words yields none. Values are hashes or, if corpus frequency ``levels`` are given, ranks
    that sort rare shingles first and break ties by word rarity.
    """
    words = _hash_and_pad_words(texts, width)
    starts, counts = words.window_starts(width)
    shingles = words.window_hashes(width)[starts]
    if levels is not None:
        prefix_sums = counts_to_offsets(levels[_word_counter_index(words.hashes)])
        level = (
            levels[_shingle_counter_index(shingles)].astype(np.int64)
            << _WORD_LEVEL_BITS
        )
        level += (prefix_sums[starts + width] - prefix_sums[starts]) // width
        shingles = (level << _HASH_BITS) + (
            shingles >> np.uint64(64 - _HASH_BITS)
        ).view(np.int64)
    return [
        _sorted_distinct(text_shingles)
        for text_shingles in np.split(shingles, counts_to_offsets(counts)[1:-1])
    ]


def compute_frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """Estimate shingle and word frequency levels. The result is 4.5 MB for any corpus size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_COUNTERS, np.uint32)
        for batch in batches:
            for texts in split_batch(batch[0]):
                words = _hash_and_pad_words(texts, width)
                shingles = words.window_hashes(width)[words.window_starts(width)[0]]
                np.add.at(counts, _shingle_counter_index(shingles), np.uint32(1))
                np.add.at(counts, _word_counter_index(words.hashes), np.uint32(1))
        yield _serialize_counts(
            dict(enumerate(np.split(counts, _NUM_COUNTER_PARTITIONS)))
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_counts(_sum_counts(batches))

    partial_counts = docs.select(sanitize_utf8("text").alias("text")).mapInArrow(
        count_partition, _COUNTER_PARTITION_SCHEMA
    )
    num_tasks = min(
        docs.sparkSession.sparkContext.defaultParallelism, _NUM_COUNTER_PARTITIONS
    )
    totals = (
        partial_counts.repartition("part")
        .coalesce(num_tasks)
        .mapInArrow(merge_counts, _COUNTER_PARTITION_SCHEMA)
        .toArrow()
    )
    counts = np.zeros(
        (_NUM_COUNTER_PARTITIONS, _NUM_COUNTERS // _NUM_COUNTER_PARTITIONS), np.float32
    )
    for partition_id, values in _sum_counts(totals.to_batches()).items():
        counts[partition_id] = values
    return _counts_to_levels(*np.split(counts.ravel(), [_NUM_SHINGLE_COUNTERS]))


def _counts_to_levels(
    shingle_counts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Quantize counts to log-scale levels. Shingle counts within the noise floor get level 0."""
    p16, median = np.quantile(shingle_counts, [0.16, 0.5]).tolist()
    excess = np.maximum(shingle_counts - median, 1) / (4 * (median - p16) + 8)
    shingle_levels = np.clip(np.ceil(np.log2(excess) / 2), 0, _MAX_SHINGLE_LEVEL)
    word_levels = np.minimum(2 * np.log2(word_counts + 1), 2**_WORD_LEVEL_BITS - 1)
    return np.concatenate([shingle_levels, word_levels]).astype(np.uint8)


def _serialize_counts(partitions: dict[int, np.ndarray]) -> pa.RecordBatch:
    non_empty = {
        partition_id: counts
        for partition_id, counts in partitions.items()
        if counts.any()
    }
    saturated = (
        np.minimum(counts, 2**32 - 1).astype("<u4") for counts in non_empty.values()
    )
    blobs = pa.array(
        [zstandard.compress(counts.tobytes(), 1) for counts in saturated], pa.binary()
    )
    return pa.record_batch(
        {"part": pa.array(list(non_empty), pa.int64()), "counts": blobs}
    )


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals = defaultdict(
        lambda: np.zeros(_NUM_COUNTERS // _NUM_COUNTER_PARTITIONS, np.int64)
    )
    for batch in batches:
        for partition_id, blob in zip(batch["part"].to_pylist(), batch["counts"]):
            totals[partition_id] += np.frombuffer(
                zstandard.decompress(blob.as_py()), "<u4"
            )
    return totals


def _hash_and_pad_words(texts: pa.Array, width: int) -> WordBatch:
    """Hash the lowercased words, zero-padding non-empty texts to at least ``width`` words."""
    words = WordBatch.of(pc.ascii_lower(texts))
    counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    pad_lengths = counts - words.counts
    hashes = np.insert(
        words.hashes, np.repeat(counts_to_offsets(words.counts)[1:], pad_lengths), 0
    )
    return replace(words, hashes=hashes, counts=counts)


def _shingle_counter_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_SHINGLE_COUNTERS - 1)


def _word_counter_index(hashes: np.ndarray) -> np.ndarray:
    return _NUM_SHINGLE_COUNTERS + (hashes.view(np.int64) & (_NUM_WORD_COUNTERS - 1))


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]
