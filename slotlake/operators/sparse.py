"""Selective joins between a large table and a batch, with a cost that scales with the batch.

A small batch is broadcast. For a larger one, a size-bounded Bloom filter of its join keys is
applied to the table scan before any shuffle. Only rows that pass the filter enter the exact join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.operators.groups import salted_join, estimate_total_bytes
from slotlake.session import FILTER_SIZE_SETTING, configure, get_size_setting_bytes

_WORD_BITS = 64
_MAX_PROBES = 8
# The false positive rate is lowest at about this many probes per word, summed over its keys.
_PROBES_PER_WORD = 28
# Above this many keys per word, the false positive rate is too high to justify building a filter.
_MAX_KEYS_PER_WORD = 32

RegroupFn = Callable[[DataFrame], DataFrame]


def might_match(keys: DataFrame, count: int) -> Column:
    """Build a Bloom filter predicate for ``keys``, sized for ``count`` keys.

    The predicate has no false negatives. It uses a blocked Bloom filter (Putze, Sanders and
    Singler, 2007): all of a key's bits are in one word, so each row costs one lookup. One word is
    allocated per key, up to ``spark.slotlake.maxFilterBytes``. The false positive rate is about
    1 in 30,000 at one key per word, and 1 in 150 at four keys per word.
    """
    spark = configure(keys.sparkSession)
    num_words = max(
        min(
            count, get_size_setting_bytes(spark, FILTER_SIZE_SETTING) * 8 // _WORD_BITS
        ),
        1,
    )
    if count > num_words * _MAX_KEYS_PER_WORD:
        return F.lit(True)
    num_probes = min(max(_PROBES_PER_WORD * num_words // max(count, 1), 1), _MAX_PROBES)
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, F.lit(num_words)).cast("int")
    probe_hash = F.xxhash64(key_hash)
    bit_offsets = (
        F.shiftright(probe_hash, 6 * i).bitwiseAND(_WORD_BITS - 1)
        for i in range(num_probes)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset.cast("int"))
        for offset in bit_offsets
    )
    mask = reduce(Column.bitwiseOR, bits)

    nonzero_words = (
        keys.groupBy(word_index.alias("index"))
        .agg(F.bit_or(mask).alias("word"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["index"].to_numpy()] = nonzero_words["word"].to_numpy()
    # A scalar subquery ships the bit array with the tasks without inlining it in the plan string.
    bloom_filter = spark.createDataFrame(
        pa.table({"words": pa.ListArray.from_arrays([0, num_words], words)})
    )
    return F.get(bloom_filter.scalar(), word_index).bitwiseAND(mask) == mask


def bloom_join(
    table: DataFrame,
    batch: DataFrame,
    on: Sequence[str],
    how: str = "left_semi",
    *,
    count: int | None = None,
    spread_by: Sequence[Column | str] = (),
    regroup: RegroupFn = lambda df: df,
) -> DataFrame:
    """Join ``table`` with ``batch``, using a Bloom filter to avoid shuffling most unmatched rows.

    Supports ``inner``, ``left_semi``, ``left`` and ``left_anti`` joins. Both sides may be read more
    than once, so they should be materialized. ``count`` is the batch's row count, if known.
    ``spread_by`` is passed to ``salted_join``, and ``regroup`` is applied only to shuffled rows.
    """
    # Cast the join keys to the table's types, since equal values of different types hash differently.
    key_types = {name: table.schema.toNullable()[name].dataType for name in on}
    keys = batch.select(
        *(batch[name].cast(dtype).alias(name) for name, dtype in key_types.items())
    )
    is_candidate = might_match(keys, batch.count() if count is None else count)
    joined = regroup(
        salted_join(table.where(is_candidate), batch, on, how, spread_by=spread_by)
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(table.where(~is_candidate), allowMissingColumns=True)


def sparse_join(
    table: DataFrame,
    batch: DataFrame,
    on: Sequence[str],
    how: str = "left_semi",
    *,
    at_most: int | None = None,
    spread_by: Sequence[Column | str] = (),
    regroup: RegroupFn = lambda df: df,
) -> DataFrame:
    """Use a broadcast join if ``batch`` fits the broadcast threshold, otherwise :func:`bloom_join`.

    The batch size is estimated first, unless ``at_most``, a known upper bound on its
    ``estimate_total_bytes``, is already within the threshold.
    """
    broadcast_threshold = get_size_setting_bytes(
        table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    if at_most is None or at_most > max(broadcast_threshold, 0):
        count, at_most = batch.agg(
            F.count("*"), estimate_total_bytes(*batch.columns)
        ).first()
        if at_most > max(broadcast_threshold, 0):
            options = {"count": count, "spread_by": spread_by, "regroup": regroup}
            return bloom_join(table, batch.hint("merge"), on, how, **options)
    return table.join(F.broadcast(batch) if at_most else batch.limit(0), list(on), how)
