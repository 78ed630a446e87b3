"""An exact self-join of documents on the Jaccard similarity of their word shingles.

This is the size-aware join of Deng, Tao and Li (2018), applied to each set's prefix of rarest
shingles:

1. Identical sets are deduplicated. Two similar sets share at least one shingle in their prefixes,
   and at least two if each prefix is extended by one.
2. *Small* sets are indexed by their 2-subsets of those shingles, which unrelated sets rarely share.
   *Large* sets would have too many subsets, so they go on the posting list of each shingle. The
   size threshold between the two minimizes the estimated total cost.
3. Size and positional filters prune each posting list. Lists with the same first set (the *pivot*)
   are merged into a *neighbourhood*, so that near-duplicates, which share most of their lists, are
   compared only a few times.
4. A bitmap filter drops the sets that merely share a passage, before any text is fetched.
5. Neighbourhoods are split into tiles of bounded size. A matrix product gives a tile's intersection
   sizes. If a neighbourhood spans many tiles, they are first filtered with wider bitmaps, and each
   text is shuffled only to the tiles in which it may have a match.

Candidate pairs are never materialized as rows. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlake.llm.batches import sanitize_utf8, with_text_metrics
from slotlake.llm.bitmaps import (
    has_cross_group_candidate,
    build_parity_bitmap,
    find_candidate_groups,
)
from slotlake.llm.columns import get_columns, document_key
from slotlake.llm.shingles import (
    FIRST_FREQUENT_RANK,
    compute_frequency_levels,
    build_shingle_sets,
)
from slotlake.operators.components import find_connected_components
from slotlake.operators.frames import packed_checkpoint, unique_column_name
from slotlake.operators.groups import salted_join, exclude_keys
from slotlake.operators.sparse import bloom_join
from slotlake.session import materialize

# Cost of a posting list entry relative to a subset. It is higher because of more false positives.
LIST_ENTRY_COST = 4

# Candidate size thresholds are the powers of this number.
_SIZE_BUCKET_RATIO = 1.25
_MAX_MATRIX_CELLS = 2**22
_MAX_SCREENED_SHINGLES = 2**26
_ROW_HASH_BITS = 55
_WIDE_BITMAP_BITS_PER_DIFF = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard self-join.

    Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent``. The other settings affect only performance. A neighbourhood chunk is limited to
    roughly ``chunk_sets`` sets and ``chunk_shingles`` shingles. Sets of size ``boundary`` or more
    count as large; by default this threshold is chosen by estimated cost.
    """

    width: int = 5
    percent: int = 80
    chunk_sets: int = 512
    chunk_shingles: int = 2**18
    boundary: int | None = None

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")


@dataclass(frozen=True)
class SimilarityGraph:
    """The similarity graph of a corpus, with identical sets collapsed to avoid redundant pairs.

    ``members``  for each row: ``doc_id``, ``n_shingles``, and the lowest id with the same set, its
                 ``representative``
    ``pairs``    matching representatives ``low`` < ``high``, with ``intersection`` and ``union``
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the lowest id in the row's connected component. Texts that are null or have
    no words have no shingles and match nothing. Rows that share an id are one node, and a row with
    a null id has a null component. Other columns are ignored.

    Sets that are already known to be connected are not compared. The cost of a huge group of
    near-duplicates is therefore its size times the number of members still unconnected after the
    within-chunk pass.
    """
    profiles = _build_set_profiles(docs, similarity)
    neighbours = _build_neighbourhoods(docs, profiles, similarity)
    duplicates = _members(profiles).where("representative < doc_id")
    edges = duplicates.select(
        F.col("doc_id").alias("high"), F.col("representative").alias("low")
    )
    roots = find_connected_components(
        edges.union(_find_tile_edges(_build_diagonal_tiles(neighbours), similarity))
    )

    multi_chunk = neighbours.where("chunks > 1")
    if not multi_chunk.isEmpty():
        tiles = _build_candidate_tiles(
            _flag_outside_largest_component(multi_chunk, roots), similarity
        )
        roots = find_connected_components(
            roots.union(_find_tile_edges(tiles, similarity))
        )
    return _with_component_id(
        profiles.select("doc_id", F.col("size").alias("n_shingles")), roots
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityGraph:
    """Return all matching pairs of distinct shingle sets.

    Empty texts and null or duplicate ids are handled as in :func:`find_similar_groups`. Prefer that
    function if groups are enough, since a group of near-duplicates has quadratically many pairs.
    """
    profiles = _build_set_profiles(docs, similarity)
    neighbours = _build_neighbourhoods(docs, profiles, similarity)
    singleton_columns = {"is_stray": F.lit(True), "component_id": F.col("doc_id")}
    tiles = _build_candidate_tiles(
        neighbours.withColumns(singleton_columns), similarity
    )

    def extract_pairs(
        ids: np.ndarray,
        intersection: np.ndarray,
        union: np.ndarray,
        is_match: np.ndarray,
    ) -> dict:
        low, high = indices = np.nonzero(is_match & (ids[:, None] < ids))
        return {
            "low": ids[low],
            "high": ids[high],
            "intersection": intersection[indices],
            "union": union[indices],
        }

    schema = "low long, high long, intersection long, union long"
    return SimilarityGraph(
        _members(profiles),
        _compare(tiles, similarity, extract_pairs, schema).distinct(),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows of ``docs`` with the lowest id of their group in :func:`find_similar_groups`.

    Rows that share that id, and rows with a null id, are deduplicated by text.
    """
    groups = packed_checkpoint(find_similar_groups(docs, similarity))
    deduplicated = exclude_keys(
        docs, groups.where("doc_id > component_id"), "doc_id", spread_by=["text"]
    )
    if not groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        key = unique_column_name(docs, "_document")
        deduplicated = deduplicated.withColumn(key, document_key()).dropDuplicates(
            [key]
        )
    return deduplicated.select(get_columns(docs))


def _row_hash() -> Column:
    """Return a compact row hash. Collisions are harmless: both rows are then compared."""
    return F.shiftrightunsigned(
        F.xxhash64("doc_id", "text"), 64 - _ROW_HASH_BITS
    ).alias("handle")


def _build_set_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's ``size``, ``digest``, ``bitmap`` and prefix (``first``).

    ``n_rare`` is the number of rare shingles in the prefix.
    """
    frequency_levels = docs.sparkSession.sparkContext.broadcast(
        compute_frequency_levels(docs, similarity.width)
    )

    def compute_profiles(texts: pa.Array) -> dict:
        sets = build_shingle_sets(texts, similarity.width, frequency_levels.value)
        prefixes = [
            shingles[: len(shingles) * (100 - similarity.percent) // 100 + 2]
            for shingles in sets
        ]
        return {
            "size": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "bitmap": [
                build_parity_bitmap(shingles, similarity.percent) for shingles in sets
            ],
            "first": prefixes,
            "n_rare": [
                int(prefix.searchsorted(FIRST_FREQUENT_RANK)) for prefix in prefixes
            ],
        }

    rows = docs.select(F.col("doc_id").cast("long"), _row_hash(), "text")
    schema = "size long, digest binary, bitmap binary, first array<long>, n_rare long"
    return materialize(
        with_text_metrics(rows, "text", compute_profiles, schema).drop("text"),
        "shingle-sets",
    )


def _members(profiles: DataFrame) -> DataFrame:
    rows = profiles.select("doc_id", "size", "digest")
    min_ids = (
        rows.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("lowest"))
    )
    representative = F.when(F.col("doc_id").isNotNull(), F.coalesce("lowest", "doc_id"))
    return salted_join(rows, min_ids, ["digest"], "left", spread_by=["doc_id"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        representative.alias("representative"),
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, identified by ``member``.

    The low bits of ``member`` hold the representative's row hash. The high bits hold ``n_rare``, so
    sets with few rare shingles, which are the centres of their groups, sort first.
    """
    representative = F.min_by(
        F.struct("handle", "size", "first", "n_rare"), F.struct("doc_id", "handle")
    )
    member_id = F.shiftleft(F.least("n_rare", F.lit(255)), _ROW_HASH_BITS) + F.col(
        "handle"
    )
    return (
        profiles.where("size > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(representative.alias("lowest"))
        .select("lowest.*")
        .withColumn("member", member_id)
    )


def _prefix_length(similarity: SimilarityConfig) -> Column:
    """Return the prefix length that guarantees a shared shingle with every matching set."""
    return F.expr(f"size * {100 - similarity.percent} div 100 + 1").cast("int")


def choose_size_threshold(profiles: DataFrame, similarity: SimilarityConfig) -> int:
    """Return the threshold between small and large sets that minimizes the estimated total cost.

    The cost of a small set is its number of subsets. The cost of a large set is that of its posting
    list entries, plus a comparison of all its shingles if one of those lists is known to be long.
    """
    prefix_length = _prefix_length(similarity).cast("double")
    comparison_cost = F.when(F.col("n_rare") < prefix_length, F.col("size")).otherwise(
        0
    )
    costs = (
        profiles.where("size > 0")
        .groupBy(F.floor(F.log(_SIZE_BUCKET_RATIO, "size")).alias("step"))
        .agg(
            F.sum(prefix_length * (prefix_length + 1) / 2),
            F.sum(prefix_length * LIST_ENTRY_COST + comparison_cost),
        )
    )
    best, savings = (0.0, 0), 0.0
    for bucket, small_cost, large_cost in sorted(costs.collect()):
        savings += large_cost - small_cost
        best = max(best, (savings, int(np.ceil(_SIZE_BUCKET_RATIO ** (bucket + 1)))))
    return best[1]


def _build_inverted_index(
    sets: DataFrame, boundary: int, similarity: SimilarityConfig
) -> DataFrame:
    """Index small sets by the 2-subsets of their prefix, and large sets by its single shingles.

    A small set is also indexed by single shingles if it may match a large set, or a set with which
    it shares only one shingle. ``reach`` is the maximum size of a matching set that shares no
    earlier shingle.
    """
    size, percent = F.col("size"), similarity.percent

    def build_entries(rows: DataFrame, key: Column, n_skipped: Column) -> DataFrame:
        max_match_size = (
            F.call_function("div", (size - n_skipped) * (100 + percent), F.lit(percent))
            - size
        )
        is_rare = F.col("at") < F.col("n_rare")
        return rows.select(
            key.alias("key"),
            "member",
            "size",
            max_match_size.alias("reach"),
            is_rare.alias("is_rare"),
        )

    base_columns = ["member", "size", "n_rare"]
    later_shingles = F.slice("first", F.col("at") + 2, F.size("first"))
    subsets = (
        sets.where(size < boundary)
        .select(*base_columns, "first", F.posexplode("first").alias("at", "shingle"))
        .select(
            *base_columns,
            "at",
            "shingle",
            F.posexplode(later_shingles).alias("gap", "second"),
        )
    )
    prefix_shingles = sets.where(
        (100 * size >= percent * boundary) | (percent * size <= 100)
    ).select(
        *base_columns,
        F.posexplode(F.slice("first", 1, _prefix_length(similarity))).alias(
            "at", "shingle"
        ),
    )
    return build_entries(
        subsets, F.xxhash64("shingle", "second"), F.col("at") + F.col("gap")
    ).union(build_entries(prefix_shingles, F.col("shingle"), F.col("at")))


def _filter_short_posting_lists(entries: DataFrame) -> DataFrame:
    """Keep the sets that may match the next set or an earlier one, ordering each list by size."""
    by_size = Window.partitionBy("key").orderBy("size", "member")
    preceding = by_size.rowsBetween(Window.unboundedPreceding, -1)
    has_candidate = (F.lead("size").over(by_size) <= F.col("reach")) | (
        F.max("reach").over(preceding) >= F.col("size")
    )
    pivot = F.coalesce(F.first("member").over(preceding), "member")
    flagged = entries.select(
        pivot.alias("pivot"), "member", "size", has_candidate.alias("is_kept")
    )
    return flagged.where("is_kept").drop("is_kept")


def _filter_long_posting_lists(entries: DataFrame) -> DataFrame:
    """Filter lists too long for one task, using each list's minimum size and maximum ``reach``."""
    entries = packed_checkpoint(entries)
    list_stats = entries.groupBy("key").agg(
        F.min("member").alias("pivot"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        F.count("*").alias("length"),
    )
    return (
        salted_join(
            entries, list_stats.where("length > 1"), ["key"], spread_by=["member"]
        )
        .where("smallest <= reach AND farthest >= size")
        .select("pivot", "member", "size")
    )


def _build_neighbourhoods(
    docs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the texts of each ``pivot``'s neighbourhood. Any two matching sets share one."""
    boundary = similarity.boundary
    if boundary is None:
        boundary = choose_size_threshold(profiles, similarity)
    sets = _deduplicate_sets(profiles)
    short_lists = _build_inverted_index(sets, boundary, similarity).where("is_rare")
    frequent_prefix_sets = _deduplicate_sets(
        profiles.where(F.col("n_rare") < F.size("first"))
    )
    long_lists = _build_inverted_index(
        frequent_prefix_sets, boundary, similarity
    ).where("NOT is_rare")
    candidates = packed_checkpoint(
        _filter_short_posting_lists(short_lists)
        .union(_filter_long_posting_lists(long_lists))
        .distinct()
    )
    members = packed_checkpoint(
        _split_by_bitmap_filter(candidates, profiles, similarity)
    )

    chunk_counts = members.groupBy("pivot").agg(
        _chunk_count(similarity).alias("chunks")
    )
    members_with_counts = salted_join(
        members, chunk_counts, ["pivot"], spread_by=["member"]
    )
    member_lookup = packed_checkpoint(_with_row_hash(members_with_counts)).hint(
        "shuffle_hash"
    )
    texts = docs.select(
        _row_hash(), F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    member_texts = bloom_join(
        texts.where("doc_id IS NOT NULL"), member_lookup, ["handle"], "inner"
    )
    return packed_checkpoint(member_texts.distinct().drop("handle"))


def _with_row_hash(members: DataFrame) -> DataFrame:
    return members.withColumn("handle", F.col("member") % 2**_ROW_HASH_BITS)


def _split_by_bitmap_filter(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split each neighbourhood whose bitmaps fit in one task into groups of candidate matches.

    A group's lowest member becomes its pivot. Near-duplicates that share passages with many
    unrelated sets thus collapse into a single neighbourhood, and the unrelated sets are dropped.
    """

    def split_neighbourhoods(
        id_lists: pa.Array, size_lists: pa.Array, bitmap_lists: pa.Array
    ) -> pa.Array:
        results = []
        for ids, sizes, bitmaps in zip(
            id_lists.to_pylist(), size_lists.to_pylist(), bitmap_lists.to_pylist()
        ):
            groups = find_candidate_groups(sizes, bitmaps, similarity.percent)
            results.append([[(ids[i], sizes[i]) for i in group] for group in groups])
        member_type = pa.struct({"member": pa.int64(), "size": pa.int64()})
        return pa.array(results, pa.list_(pa.list_(member_type)))

    fits_in_task = (F.count("*") <= similarity.chunk_sets) & (
        F.sum("size") <= _MAX_SCREENED_SHINGLES
    )
    pivot_stats = members.groupBy("pivot").agg(
        fits_in_task.alias("fits"), F.count("*").alias("sets")
    )
    flagged = salted_join(
        members, pivot_stats.where("sets > 1"), ["pivot"], spread_by=["member"]
    )
    split_udf = F.arrow_udf(
        split_neighbourhoods, "array<array<struct<member: long, size: long>>>"
    )
    regrouped = (
        _with_row_hash(flagged.where("fits"))
        .join(profiles.select("handle", "bitmap").distinct(), "handle")
        .groupBy("pivot")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "member", "bitmap"))).alias(
                "sets"
            )
        )
        .select(
            F.explode(split_udf("sets.member", "sets.size", "sets.bitmap")).alias(
                "group"
            )
        )
        .select(F.array_min("group.member").alias("pivot"), F.inline("group"))
    )
    return regrouped.union(
        flagged.where("NOT fits").select(regrouped.columns)
    ).distinct()


def _chunk_count(similarity: SimilarityConfig) -> Column:
    required_chunks = F.greatest(
        F.count("*") / similarity.chunk_sets, F.sum("size") / similarity.chunk_shingles
    )
    return F.least(F.ceil(required_chunks), F.count("*"))


def _chunk_id(count: str) -> Column:
    return F.pmod(F.xxhash64("member"), F.col(count))


def _all_chunk_ids(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _build_diagonal_tiles(neighbours: DataFrame) -> DataFrame:
    """Build one tile per chunk. The pivot is replicated to every tile to connect their groups."""
    is_pivot = F.col("member") == F.col("pivot")
    tiles = F.when(is_pivot, _all_chunk_ids("chunks")).otherwise(
        F.array(_chunk_id("chunks"))
    )
    return neighbours.withColumn("tile", F.explode(tiles))


def _flag_outside_largest_component(
    neighbours: DataFrame, roots: DataFrame
) -> DataFrame:
    """Add ``is_stray``, true for the sets outside the largest component of their neighbourhood."""
    labelled = packed_checkpoint(_with_component_id(neighbours, roots))
    component_sizes = labelled.groupBy("pivot", "component_id").count()
    largest = component_sizes.groupBy("pivot").agg(
        F.max(F.struct("count", "component_id")).alias("largest")
    )
    return salted_join(labelled, largest, ["pivot"], spread_by=["member"]).withColumn(
        "is_stray", F.col("component_id") != F.col("largest.component_id")
    )


def _build_cross_tiles(
    neighbours: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each chunk of a neighbourhood's ``is_stray`` sets with each chunk of all its sets."""
    flagged_by_pivot = neighbours.where("is_stray").groupBy("pivot")
    chunk_counts = flagged_by_pivot.agg(_chunk_count(similarity).alias("stray_chunks"))
    n_columns = F.col("chunks")
    column_id = _chunk_id("chunks")
    row_id = _chunk_id("stray_chunks")
    column_tiles = F.transform(
        _all_chunk_ids("stray_chunks"), lambda row: row * n_columns + column_id
    )
    row_tiles = F.transform(
        _all_chunk_ids("chunks"), lambda column: row_id * n_columns + column
    )
    tiles = F.when(F.col("is_stray"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    joined = salted_join(neighbours, chunk_counts, ["pivot"], spread_by=["member"])
    return joined.withColumn("tile", F.explode(tiles))


def _build_candidate_tiles(
    neighbours: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each text to the tiles in which it may match a set from another component.

    The tiles come from :func:`_build_cross_tiles`.
    """

    def compute_bitmaps(texts: pa.Array) -> dict:
        sets = (
            shingles.view(np.int64)
            for shingles in build_shingle_sets(texts, similarity.width)
        )
        bitmaps = [
            build_parity_bitmap(
                shingles, similarity.percent, _WIDE_BITMAP_BITS_PER_DIFF
            )
            for shingles in sets
        ]
        return {"bitmap": bitmaps}

    def filter_tile(tile: pa.Table) -> pa.Table:
        sizes, component_ids = (
            tile[name].to_numpy() for name in ("size", "component_id")
        )
        has_candidate = has_cross_group_candidate(
            sizes, tile["bitmap"].to_pylist(), component_ids, similarity.percent
        )
        return tile.select(["pivot", "member", "tile"]).filter(has_candidate)

    sketches = with_text_metrics(
        neighbours, "text", compute_bitmaps, "bitmap binary"
    ).drop("text")
    by_tile = _build_cross_tiles(packed_checkpoint(sketches), similarity).groupBy(
        "pivot", "tile"
    )
    candidates = by_tile.applyInArrow(filter_tile, "pivot long, member long, tile long")
    return neighbours.join(candidates.hint("merge"), ["pivot", "member"])


def _find_tile_edges(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return an edge from each document to the lowest id it is connected to within a tile."""

    def extract_edges(
        ids: np.ndarray,
        _intersection: np.ndarray,
        _union: np.ndarray,
        is_match: np.ndarray,
    ) -> dict:
        root_ids = ids.copy()
        is_unvisited = is_match.any(axis=0)
        for start in np.argsort(ids):
            frontier = [start] if is_unvisited[start] else []
            while len(frontier):
                root_ids[frontier], is_unvisited[frontier] = ids[start], False
                frontier = np.flatnonzero(is_match[frontier].any(axis=0) & is_unvisited)
        return {"high": ids[root_ids < ids], "low": root_ids[root_ids < ids]}

    return _compare(tiles, similarity, extract_edges, "high long, low long")


def _compare(
    tiles: DataFrame,
    similarity: SimilarityConfig,
    report: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Apply ``report`` to each tile's ids and its intersection, union and match matrices."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        sets = build_shingle_sets(tile["text"].combine_chunks(), similarity.width)
        sizes = np.array([len(shingles) for shingles in sets])
        intersection = _compute_intersection_sizes(sets, sizes)
        union = sizes[:, None] + sizes - intersection
        is_match = 100 * intersection >= similarity.percent * np.maximum(union, 1)
        return pa.table(
            report(tile["doc_id"].to_numpy(), intersection, union, is_match)
        )

    by_tile = tiles.select("pivot", "tile", "doc_id", "text").groupBy("pivot", "tile")
    return by_tile.applyInArrow(compare_tile, schema)


def _compute_intersection_sizes(
    sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes from a 0/1 matrix of the shingles in multiple sets.

    Only the off-diagonal entries are meaningful.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order]
    is_repeat = np.concatenate(([False], shingles[1:] == shingles[:-1], [False]))
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    intersection = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    block_width = max(_MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_columns, block_width):
        block = slice(*columns.searchsorted([start, start + block_width]))
        matrix = np.zeros((len(sets), min(block_width, n_columns - start)), np.float32)
        matrix[set_indices[block], columns[block] - start] = 1
        intersection += (matrix @ matrix.T).astype(np.int64)
    return intersection


def _with_component_id(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("high", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("low", "doc_id")).drop("low")
