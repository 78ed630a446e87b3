"""Near-duplicate detection with SimHash (Charikar, 2002).

A text's fingerprint is the bitwise majority vote over its word shingle hashes, so a small edit
flips few bits. Texts are read once and never shuffled. Fingerprints are deduplicated before
:mod:`slotlake.llm.hamming_trie` finds all pairs within the Hamming distance threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.llm import hamming_trie
from slotlake.llm.batches import (
    group_sums,
    counts_to_offsets,
    concat_ranges,
    with_text_metrics,
)
from slotlake.llm.hamming_trie import BITS, MAX_NODE_VALUES
from slotlake.operators.components import find_connected_components
from slotlake.operators.frames import packed_checkpoint
from slotlake.operators.groups import salted_join

# Maximum number of shingles materialized as strings at a time, regardless of text length.
_SHINGLES_AT_ONCE = 2**17
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash parameters. Shingles of ``width`` words are hashed with XXH64 using ``seed``.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``max_node_values``
    limits how many fingerprints a task holds for one trie node, and does not affect the result.
    """

    width: int = 5
    max_distance: int = 3
    seed: int = 42
    max_node_values: int = MAX_NODE_VALUES

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("A shingle has at least one word")

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Compute the fingerprint of each text in a batch as a signed 64-bit integer."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        flat_tokens = tokens.flatten().cast(pa.large_binary())
        is_word = pc.binary_length(flat_tokens).to_numpy() > 0
        n_words = group_sums(is_word, pc.list_value_length(tokens).to_numpy())
        words = flat_tokens.filter(is_word)

        widths = np.minimum(n_words, self.width)
        n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
        starts = concat_ranges(counts_to_offsets(n_words)[:-1], n_shingles)
        text_indices = np.repeat(np.arange(len(texts)), n_shingles)
        votes = np.zeros((len(texts), BITS), np.int64)
        for offset in range(0, len(starts), _SHINGLES_AT_ONCE):
            chunk_indices = text_indices[offset : offset + _SHINGLES_AT_ONCE]
            hashes = self._hashes(
                words,
                starts[offset : offset + len(chunk_indices)],
                widths[chunk_indices],
            )
            votes[chunk_indices[0] : chunk_indices[-1] + 1] += _count_set_bits(
                hashes, chunk_indices - chunk_indices[0]
            )
        majority = np.packbits(
            2 * votes > n_shingles[:, None], axis=1, bitorder="little"
        )
        return majority.view("<i8").ravel()

    def _hashes(
        self, words: pa.Array, starts: np.ndarray, widths: np.ndarray
    ) -> np.ndarray:
        shingle_words = pa.LargeListArray.from_arrays(
            counts_to_offsets(widths), words.take(concat_ranges(starts, widths))
        )
        shingles = pc.binary_join(shingle_words, pa.scalar(b" ", words.type))
        shingle_bytes = shingles.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh64_intdigest, shingle_bytes, repeat(self.seed)),
            "<u8",
            len(shingle_bytes),
        )


def with_fingerprints(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add a 64-bit ``simhash`` column computed from each row's full ``text``.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than the
    shingle width is treated as one shingle. A null text or a text with no words has fingerprint 0,
    and tied bits are set to 0. An existing ``simhash`` column is replaced.
    """
    return with_text_metrics(
        docs,
        "text",
        lambda texts: {"simhash": config.fingerprints(texts)},
        "simhash long",
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``simhash`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, including its own. Texts
    with no words are matched like any others. Duplicate rows are preserved, and sharing an id does
    not connect two rows. A null id is used only if the component has no other id. Only ``doc_id``
    and ``text`` are read, and empty input gives an empty result.
    """
    hashed = with_fingerprints(docs.select("doc_id", "text"), config)
    fingerprints = packed_checkpoint(
        hashed.select("doc_id", F.col("simhash").alias("value"))
    )
    distinct_fingerprints = packed_checkpoint(
        fingerprints.groupBy("value").agg(F.min("doc_id").alias("first_id"))
    )
    edges = hamming_trie.find_spanning_edges(
        distinct_fingerprints, config.max_distance, config.max_node_values
    )
    components = find_connected_components(edges).toDF("value", "root")

    root = F.coalesce("root", "value")
    with_roots = distinct_fingerprints.join(
        components.hint("merge"), "value", "left"
    ).withColumn("root", root)
    with_roots = packed_checkpoint(with_roots)
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labels = salted_join(
        with_roots, component_ids.hint("merge"), ["root"], spread_by=["value"]
    )
    labelled = salted_join(
        fingerprints, labels.hint("merge"), ["value"], spread_by=["doc_id"]
    )
    return labelled.select("doc_id", F.col("value").alias("simhash"), "component_id")


def _count_set_bits(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Count, per text, the hashes that have each bit set. ``text_indices`` must be ascending."""
    num_bins = 256 * (text_indices[-1] + 1)
    bin_offsets = 256 * text_indices
    counts_per_byte = (
        np.bincount(bin_offsets + byte_values, minlength=num_bins).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    )
    return np.hstack(list(counts_per_byte))
