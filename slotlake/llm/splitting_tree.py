"""Allocate exact block quotas to shards, matching a global shuffle without performing one.

If all blocks were shuffled and split into equal shards, the per-source counts in the first half of
the shards would follow a multivariate hypergeometric distribution. The same holds recursively
within each half (Sanders et al., "Efficient Parallel Random Sampling", 2018). Each node of this
tree is a row, and each level is one projection. All random draws are hashes of the seed and the
node, so task retries are deterministic.

Each row holds a bounded *bundle* of sources. Merging sources preserves the distribution, so only
totals are needed for the rest: the source range is bisected down to the bundle, and each sibling
range becomes one *placeholder*. Bundles repeat the same draws for their common ancestor ranges, so
they stay consistent without exchanging data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions.binding import let
from slotlake.operators.frames import get_shuffle_partitions
from slotlake.operators.groups import salted_join

# Number of tree levels to expand between repartitions.
_LEVELS_PER_STAGE = 4


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of ``successes`` in ``draws`` from ``population``; all are long columns.

    Uses the Gumbel-max trick, computing each outcome's log-probability from the previous one.
    Outcomes too far from the mean for a 64-bit seed ever to reach are skipped (their total
    probability is below 1e-21 by Hoeffding's bound).
    """
    mean = F.try_divide(draws.cast("double") * successes, population)
    margin = 5 * F.sqrt(F.least(successes, draws))
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - margin)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + margin))

    def make_state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(acc: Column, k: Column) -> Column:
        numerator = (successes - k + 1.0) * (draws - k + 1.0)
        denominator = k * (population - successes - draws + k + 0.0)
        log_weight = F.when(acc["weight"].isNull(), 0.0).otherwise(
            acc["weight"] + F.log(numerator / denominator)
        )
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, k), 12) + 0.5) / 2.0**52
        best = F.greatest(
            acc["best"], make_candidate(log_weight - F.log(-F.log(uniform)), k)
        )
        return make_state(log_weight, best)

    initial_state = make_state(
        F.lit(None).cast("double"),
        F.lit(None).cast("struct<score:double,outcome:long>"),
    )
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_state
    )["best"]["outcome"]


def allocate_blocks_to_shards(
    quotas: DataFrame, num_shards: int, seed: int, bundle_size: int = 256
) -> DataFrame:
    """Distribute each ``source_no``'s ``quota`` of blocks across ``num_shards`` shards.

    Shard sizes differ by at most one block. Each output row assigns a ``shard`` a range of
    ``count`` blocks from a source's ``quota``, starting at ``first``. A source's ranges are
    disjoint and cover its quota exactly. Sources are numbered from 0 and there may be any number
    of them; a tree node holds at most ``bundle_size``.
    """
    root = _make_tree_node(
        F.lit(0).cast("long"), F.lit(num_shards).cast("long"), F.col("shares")
    )
    bundles = _build_source_bundles(quotas.where("quota > 0"), bundle_size)
    nodes = bundles.select("bundle", root.alias("root")).select("bundle", "root.*")
    children = _children(seed)
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(get_shuffle_partitions(nodes), "bundle", "shard")
        nodes = nodes.select("bundle", F.inline_outer(children))
    return nodes.select("shard", F.inline("shares")).where("source_no >= 0")


def _build_source_bundles(quotas: DataFrame, bundle_size: int) -> DataFrame:
    """Build each ``bundle``'s ``shares``: placeholders (widest range first), then its own sources.

    Source ranges use binary heap indexing: 1 covers all sources, and n has children 2n and
    2n + 1. A placeholder's ``source_no`` is the negated index of its range.
    """
    depth = (
        quotas.agg(F.zeroifnull(F.max("source_no"))).first()[0] // bundle_size
    ).bit_length()
    bundle_id = 2**depth + F.call_function(
        "div", F.col("source_no"), F.lit(bundle_size)
    )
    bundles = quotas.groupBy(bundle_id.alias("bundle")).agg(
        F.sort_array(F.collect_list(_full_quota_share(F.col("source_no")))).alias(
            "shares"
        ),
        F.sum("quota").alias("quota"),
    )
    if not depth:
        return bundles

    enclosing_ranges = F.array(
        *(F.shiftright("bundle", levels_up) for levels_up in range(depth))
    )
    ranges = bundles.select(
        "bundle", "quota", F.explode(enclosing_ranges).alias("range")
    )
    sibling_ranges = (
        ranges.groupBy("range")
        .agg(F.sum("quota").alias("quota"))
        .select(F.col("range").bitwiseXOR(1), _full_quota_share(-F.col("range")))
        .toDF("range", "stand_in")
    )
    placeholders = (
        salted_join(ranges, sibling_ranges, ["range"], "left", spread_by=["bundle"])
        .groupBy("bundle")
        .agg(F.sort_array(F.collect_list("stand_in"), asc=False).alias("stand_ins"))
    )
    return (
        bundles.join(placeholders, "bundle")
        .withColumn("shares", F.concat("stand_ins", "shares"))
        .repartition(get_shuffle_partitions(quotas), F.xxhash64("bundle"))
    )


def _full_quota_share(source_no: Column) -> Column:
    """Build a share struct that covers the row's entire ``quota``."""
    quota = F.col("quota")
    fields = {"source_no": source_no, "quota": quota, "first": F.lit(0), "count": quota}
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _make_tree_node(shard: Column, width: Column, shares: Column) -> Column:
    """Build a node for ``width`` shards starting at ``shard``, dropping empty shares."""
    non_empty_shares = F.filter(shares, lambda share: share["count"] > 0)
    return F.struct(
        shard.alias("shard"), width.alias("width"), non_empty_shares.alias("shares")
    )


def _children(seed: int) -> Column:
    """Return the child nodes that hold blocks from the bundle's own sources.

    A leaf node (a single shard) is passed through unchanged.
    """
    shard = F.col("shard")
    width = F.col("width")
    shares = F.col("shares")
    left_width = F.shiftright(width, 1)

    def sample_left_counts(total: Column) -> Column:
        # The first shards each get one extra block when the blocks do not divide evenly.
        capacity = left_width * F.call_function("div", total, width) + F.least(
            total % width, left_width
        )
        node_seed = F.xxhash64(F.lit(seed), shard, width)
        return _sample_multivariate_hypergeometric(shares, total, capacity, node_seed)

    def skip_blocks(share: Column, n: Column) -> Column:
        return share.withField("first", share["first"] + n).withField(
            "count", share["count"] - n
        )

    def split_node(left_counts: Column) -> Column:
        left = F.zip_with(
            shares, left_counts, lambda share, n: share.withField("count", n)
        )
        right = F.zip_with(shares, left_counts, skip_blocks)
        nodes = F.array(
            _make_tree_node(shard, left_width, left),
            _make_tree_node(shard + left_width, width - left_width, right),
        )
        return F.filter(
            nodes, lambda node: F.array_max(node["shares"]["source_no"]) >= 0
        )

    total = F.aggregate(
        shares, F.lit(0).cast("long"), lambda acc, share: acc + share["count"]
    )
    children = let(let(total, sample_left_counts), split_node)
    return F.when(width > 1, children).otherwise(
        F.array(_make_tree_node(shard, width, shares))
    )


def _sample_multivariate_hypergeometric(
    shares: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of ``draws`` blocks come from each share, conditional on earlier shares."""

    def make_state(
        population: Column, remaining_draws: Column, counts: Column
    ) -> Column:
        return F.struct(
            population.alias("population"),
            remaining_draws.alias("draws"),
            counts.alias("drawn"),
        )

    def update_state(acc: Column, share: Column) -> Column:
        population = acc["population"]
        remaining_draws = acc["draws"]
        return let(
            _sample_share_count(share, population, remaining_draws, seed),
            lambda n: make_state(
                population - share["count"],
                remaining_draws - n,
                F.concat(acc["drawn"], F.array(n)),
            ),
        )

    return F.aggregate(
        shares, make_state(total, draws, F.array().cast("array<long>")), update_state
    )["drawn"]


def _sample_share_count(
    share: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of ``draws`` come from one share.

    A split between sibling ranges is always sampled for the lower one and seeded by the parent
    range's index, so that the rows on both sides compute the same result.
    """
    source_no = share["source_no"]
    count = share["count"]
    seed_key = F.when(
        source_no < 0, F.call_function("div", source_no, F.lit(2))
    ).otherwise(source_no)
    is_upper_half = source_no % 2 == -1
    successes = F.when(is_upper_half, population - count).otherwise(count)
    return let(
        sample_hypergeometric(population, successes, draws, F.xxhash64(seed, seed_key)),
        lambda n: F.when(is_upper_half, draws - n).otherwise(n),
    )
