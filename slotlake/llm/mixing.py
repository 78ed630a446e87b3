"""Weighted source mixing, with shards that are each representative of the overall mix.

1. Compute each source's target word count: its weighted share of the budget, capped by max epochs.
2. Shuffle each source's documents with a seed, repeat them until the target is reached, and split
   them into blocks. The number of blocks is the source's exact quota.
3. Allocate the quotas to shards using a splitting tree of multivariate hypergeometric draws.
4. Assign each shard a disjoint range of each source's permuted blocks, then shuffle the documents
   within the shard.

Planning shuffles only ids and sizes, and scales to any number of sources, up to one per document.
Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlake.llm.columns import document_key, first_words, word_count
from slotlake.llm.splitting_tree import allocate_blocks_to_shards
from slotlake.operators.frames import (
    packed_checkpoint,
    get_shuffle_partitions,
    unique_column_name,
)
from slotlake.operators.groups import lookup_join, add_row_numbers
from slotlake.session import checkpoint

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_PRIME = 2**61 - 1


@dataclass(frozen=True)
class MixConfig:
    """Source weights, word budget and sharding settings for a mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a list that
    is cycled over the sources in code point order, nulls last. The mix contains ``budget`` times
    the corpus word count. Each source is capped at ``max_epochs`` times its own word count, and
    any shortfall is redistributed to the other sources by weight. The mix falls short of the
    budget only if every weighted source is exhausted.

    With ``whole_documents``, a document copy is included if its midpoint is within the target, so
    a source deviates from its target by at most half its largest document. Otherwise, each
    source's last copy is truncated after the word that reaches the target.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    whole_documents: bool = True
    block_words: int = 8192
    shard_blocks: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0:
            raise ValueError("A mix needs weights and a budget, none of them negative")
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise ValueError(
                "max_epochs, block_words and shard_blocks must be at least 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """Mix metadata without the text. ``row`` is a struct of ``source``, ``document``, ``repeat``.

    ``sources``   per source: ``source``, ``weight``, ``source_size``, ``target`` and ``quota``
    ``rows``      per input row: ``row``, ``size``, ``source_size`` and ``target``
    ``schedule``  per document copy in the mix: ``row``, ``size``, ``taken`` (words used),
                  ``epoch``, ``shard`` and ``position``
    """

    sources: DataFrame
    rows: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return the number of words ``taken`` from each input row and the ``shards`` it is in."""
        usage_df = self.schedule.groupBy("row").agg(
            F.sum("taken").alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        return self.rows.join(usage_df.hint("merge"), "row", "left").select(
            "row.document.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "row.source",
            F.coalesce("shards", F.array().cast("array<long>")).alias("shards"),
        )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampled rows of ``docs`` with their ``epoch``, ``shard`` and shard ``position``.

    Existing columns with these names are overwritten. Each shard is sorted within one partition,
    ready for ``write.partitionBy("shard")``. Among rows with the same id, source and text, an
    arbitrary one is used for all copies. See :func:`plan_mix` for other edge cases.
    """
    key_col = unique_column_name(docs, "_document")
    copy_col = unique_column_name(docs, "_copy")
    placement_cols = ["epoch", "shard", "position"]
    cutoff = F.when(F.col("taken") < F.col("size"), F.col("taken")).alias("cut")
    copies_df = plan_mix(docs, config).schedule.select(
        F.struct("row.source", "row.document").alias(key_col),
        F.struct(cutoff, *placement_cols).alias(copy_col),
    )
    word_limit = F.col(copy_col)["cut"]
    text = F.when(word_limit.isNull(), F.col("text")).otherwise(
        first_words("text", word_limit)
    )
    return (
        docs.withColumn(key_col, F.struct("source", document_key().alias("document")))
        .dropDuplicates([key_col])
        .join(copies_df.hint("merge"), key_col)
        .withColumns(
            {"text": text} | {name: F.col(copy_col)[name] for name in placement_cols}
        )
        .drop(key_col, copy_col)
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan the copies and placement of each row of ``docs`` (``doc_id``, ``source``, ``text``).

    A null source is treated as a regular source, and ids may be null. Duplicate rows are counted
    separately. Texts with no words have size 0 and are never sampled. Other columns are ignored.
    The plan depends only on the rows and the config, not on row order or partitioning.
    """
    documents_df = checkpoint(
        docs.select(
            "source", document_key().alias("document"), word_count("text").alias("size")
        )
        .groupBy("source", "document", "size")
        .agg(F.count("*").alias("repeats"))
    )
    sources_df = _compute_source_targets(documents_df, config)
    num_blocks = sources_df.agg(F.zeroifnull(F.sum("quota"))).first()[0]
    num_shards = max(math.ceil(num_blocks / config.shard_blocks), 1)

    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("name")
    source_stats_df = sources_df.select(join_key, "source_no", "source_size", "target")
    rows_df = (
        lookup_join(
            documents_df.select("*", join_key),
            source_stats_df,
            ["name"],
            spread_by=["document"],
        )
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
        .select(
            F.struct("source", "document", "repeat").alias("row"),
            *("source_no", "size", "source_size", "target"),
        )
    )
    sort_key = F.xxhash64(F.lit(config.seed), "row", "epoch")
    position = F.row_number().over(
        Window.partitionBy("shard").orderBy(sort_key, "row", "epoch")
    )
    # Force a sort-merge join: the block count grows with the corpus, but the blocks are exploded
    # from so few rows that Spark would broadcast them.
    block_shards_df = _assign_blocks_to_shards(
        sources_df, num_shards, config.seed
    ).hint("merge")
    schedule_df = (
        _assign_copies_to_blocks(rows_df, config)
        .join(block_shards_df, ["source_no", "block"])
        .select(
            "row", "size", "taken", "epoch", "shard", (position - 1).alias("position")
        )
    )
    return MixPlan(sources_df.drop("source_no"), rows_df.drop("source_no"), schedule_df)


def _compute_source_targets(documents_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's index in code point order, ``weight``, ``target`` and ``quota``."""
    source_size = F.sum(F.col("size") * F.col("repeats")).alias("source_size")
    sizes_df = packed_checkpoint(
        documents_df.groupBy("source").agg(source_size, F.lit(0).alias("corpus"))
    )
    weighted_df = packed_checkpoint(
        add_row_numbers(sizes_df, ["corpus"], [F.asc_nulls_last("source")])
        .select("source", "source_size", (F.col("position") - 1).alias("source_no"))
        .withColumn("weight", _source_weight(config.weights))
    )
    max_words = F.col("source_size").cast("double") * config.max_epochs
    target = F.least(
        max_words,
        F.col("weight") * _solve_words_per_weight(weighted_df, max_words, config),
    )
    return weighted_df.withColumns(
        {"target": target, "quota": F.ceil(target / config.block_words)}
    )


def _solve_words_per_weight(
    sources_df: DataFrame, max_words: Column, config: MixConfig
) -> float:
    """Solve for the words per unit of weight, with each source capped at ``max_words``.

    Each iteration redistributes the budget left by exhausted sources, which may exhaust others.
    This is Newton's method on a concave function, so it converges in a few iterations. Each one
    collects two exact sums per weight to the driver.
    """
    words_per_weight = 0.0
    while True:
        groups = (
            sources_df.groupBy(
                "weight",
                (max_words <= F.col("weight") * words_per_weight).alias("is_spent"),
            )
            .agg(F.count("*").alias("sources"), F.sum("source_size").alias("words"))
            .collect()
        )
        budget = config.budget * sum(group.words for group in groups)
        remaining = budget - config.max_epochs * sum(
            group.words for group in groups if group.is_spent
        )
        active_weight = math.fsum(
            group.weight * group.sources for group in groups if not group.is_spent
        )
        if not active_weight or remaining / active_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = remaining / active_weight


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(k), float(v)) for k, v in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    weight_index = (F.col("source_no") % len(weights)).cast("int")
    return F.lit([float(weight) for weight in weights])[weight_index]


def _assign_copies_to_blocks(rows_df: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each source's rows per epoch and assign them to blocks by cumulative word offset.

    Each source is bucketed by the leading bits of its rows' seeded hash. Running totals are
    computed per bucket, so no task has to process an entire source.
    """
    bucket_bits = (8 * get_shuffle_partitions(rows_df)).bit_length()
    bucket_keys = ["source_no", "stretch"]
    bucketed_df = (
        rows_df.where("size > 0")
        .withColumn("order", F.xxhash64(F.lit(config.seed), "row"))
        .withColumn("stretch", F.shiftright("order", 64 - bucket_bits))
    )
    bucket_offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.sum("size").alias("size"))
        .select(
            *bucket_keys,
            _cumulative_word_offset(["source_no"], ["stretch"]).alias("start"),
        )
    )
    size = F.col("size")
    start_offset = F.col("offset") + F.col("epoch") * F.col("source_size")
    remaining_words = F.col("target") - start_offset
    if config.whole_documents:
        words_taken = F.when(size / 2 < remaining_words, size)
    else:
        words_taken = F.least(size, F.round(remaining_words).cast("long"))
    block = F.call_function("div", start_offset, F.lit(config.block_words))
    return (
        bucketed_df.join(bucket_offsets_df, bucket_keys)
        .withColumn(
            "offset",
            F.col("start") + _cumulative_word_offset(bucket_keys, ["order", "row"]),
        )
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
        )
        .select(
            "row",
            "size",
            words_taken.alias("taken"),
            "epoch",
            "source_no",
            block.alias("block"),
        )
        .where("taken > 0")
    )


def _cumulative_word_offset(partition_cols: list[str], order_cols: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum("size").over(window))


def _assign_blocks_to_shards(
    sources_df: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Map each ``block`` to a ``shard`` by applying a per-source permutation to shard ranges."""
    shift = F.xxhash64(F.lit(seed), "source_no")
    block = F.pmod(F.col("draw").cast("decimal(19)") * _PRIME + shift, F.col("quota"))
    draws = F.sequence("first", F.col("first") + F.col("count") - 1)
    return (
        allocate_blocks_to_shards(sources_df, num_shards, seed)
        .withColumn("draw", F.explode(draws))
        .select("source_no", block.cast("long").alias("block"), "shard")
    )
