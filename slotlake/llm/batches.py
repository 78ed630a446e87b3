"""Apply NumPy code to a text column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotlake.operators.frames import unique_column_name

# Intermediate arrays use tens of bytes per byte of text, so this limit bounds worker memory.
MAX_SLICE_BYTES = 2**20

MetricsFn = Callable[[pa.Array], dict]

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, since Parquet does not enforce valid UTF-8."""
    return F.make_valid_utf8(text)


def split_batch(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a batch into slices of about ``max_bytes``. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = np.cumsum(sizes) // max_bytes
    boundaries = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
    for start, end in zip(boundaries[:-1].tolist(), boundaries[1:].tolist()):
        yield texts[start:end]


def with_text_metrics(
    df: DataFrame,
    text: Column | str,
    metrics_fn: MetricsFn,
    schema: str,
    max_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, which ``metrics_fn`` returns as a dict for a batch of texts.

    Only the text column is sent to Python. Existing columns with the same names are replaced.
    """
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_schema(fields))

    def to_struct_array(metrics: dict) -> pa.Array:
        columns = [pa.array(metrics[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        results = [
            to_struct_array(metrics_fn(chunk))
            for chunk in split_batch(texts, max_bytes)
        ]
        return pa.concat_arrays(results or [pa.array([], pa.struct(arrow_fields))])

    # Mark the UDF nondeterministic so that Spark does not inline it into each filter on its result.
    metrics_udf = F.arrow_udf(compute_metrics, fields).asNondeterministic()
    temp_column = unique_column_name(df, "_measures")
    return (
        df.withColumn(temp_column, metrics_udf(sanitize_utf8(text)))
        .withColumns({field: F.col(temp_column)[field] for field in fields.names})
        .drop(temp_column)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of ``starts`` and ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative keys; several times faster if key and index pack into 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = (keys.astype(np.int64) << index_bits) + np.arange(len(keys))
    packed.sort()
    return packed & (2**index_bits - 1)


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum ``values`` in consecutive groups of sizes ``counts``. Empty groups sum to 0."""
    sums = np.zeros(len(counts), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into groups of sizes ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_code_points(texts: list[str]) -> np.ndarray:
    """Return the Unicode code points of the concatenated texts."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def extend_hash(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Update each 64-bit sequence hash with one more element."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += next_values
    return mixed


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, dictionary-encoded and flattened in text order."""

    vocabulary: pa.Array
    ids: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split texts into words. Null texts are treated as empty."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        counts = group_sums(is_word, pc.list_value_length(token_lists).to_numpy())
        encoded = tokens.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        ids = encoded.indices.to_numpy()[is_word]
        return cls(encoded.dictionary, ids, hashes[ids], counts)

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``width``-word window within a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(counts_to_offsets(self.counts)[:-1], counts), counts

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-word window at each position, including those that span texts."""
        hashes = self.hashes
        for offset in range(1, width):
            hashes = extend_hash(hashes[:-1], self.hashes[offset:])
        return hashes

    def totals(self, values: pa.Array) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the words of each text."""
        return group_sums(values.to_numpy(zero_copy_only=False)[self.ids], self.counts)

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """Count the words in each text covered by a ``width``-word window repeated in that text."""
        starts, counts = self.window_starts(width)
        text_ids = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
        window_keys = extend_hash(self.window_hashes(width)[starts], text_ids)
        order = np.argsort(window_keys)
        duplicates = np.flatnonzero(np.diff(window_keys[order]) == 0)
        repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
        is_covered = np.zeros(len(self.hashes), bool)
        for offset in range(width):
            is_covered[repeated_starts + offset] = True
        return group_sums(is_covered, self.counts)
