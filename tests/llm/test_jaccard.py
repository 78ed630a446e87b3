"""Check that the similarity join finds exactly the same pairs as a brute-force comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from slotlake.llm import jaccard, queries
from slotlake.llm.bitmaps import build_parity_bitmap, find_candidate_groups
from slotlake.llm.jaccard import (
    SimilarityConfig,
    choose_size_threshold,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_same_multiset,
    make_documents_df,
    prose,
    read_sample_table,
    add_conflicting_columns,
    words,
)
from tests.support import make_df, values


def shingles(text, width):
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def all_links(sets, percent):
    for (low, left), (high, right) in combinations(enumerate(sets), 2):
        if left and 100 * min(len(left), len(right)) >= percent * max(
            len(left), len(right)
        ):
            intersection = len(left & right)
            if 100 * intersection >= percent * (
                union := len(left) + len(right) - intersection
            ):
                yield low, high, intersection, union


def brute_force(texts, similarity):
    sets = [shingles(text, similarity.width) for text in texts]
    labels = list(range(len(texts)))
    for low, high, _, _ in all_links(sets, similarity.percent):
        if (min_label := min(labels[low], labels[high])) != (
            max_label := max(labels[low], labels[high])
        ):
            labels = [min_label if label == max_label else label for label in labels]
    return [(len(shingle_set), label) for shingle_set, label in zip(sets, labels)]


def apply_random_edits(random, text, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        pos = random.randrange(len(tokens) + 1)
        tokens[pos : pos + random.randint(0, 1)] = prose(
            random, random.randint(0, 1)
        ).split()
    return " ".join(tokens)


def families(seed):
    """Generate shuffled texts of many lengths, each with a chain of successively edited variants."""
    random = Random(seed)
    texts = list(EDGE_CASE_TEXTS)
    for size in [1, 2, 3, 4, 5, 6, 8, 11, 12, 20, 21, 30, 45, 60, 90, 150, 400]:
        texts.append(prose(random, size))
        for _ in range(9):
            texts.append(
                apply_random_edits(random, texts[-1], random.randint(0, 1 + size // 60))
            )
    random.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 90),
        SimilarityConfig(5, 80, boundary=0),
        SimilarityConfig(2, 75, boundary=1000),
        SimilarityConfig(1, 50, boundary=10, chunk_sets=3),
        SimilarityConfig(1, 100),
    ],
    ids=["by cost", "all large", "all small", "tiled", "equal sets"],
)
def test_finds_all_similar_pairs_of_distinct_sets(spark, similarity):
    texts = families(similarity.percent)
    sets = [shingles(text, similarity.width) for text in texts]
    representatives = [
        sets.index(shingle_set) if shingle_set else id
        for id, shingle_set in enumerate(sets)
    ]
    pairs = all_links(sets, similarity.percent)
    expected = [
        pair
        for pair in pairs
        if (representatives[pair[0]], representatives[pair[1]]) == pair[:2]
    ]

    result = find_similar_pairs(make_documents_df(spark, texts), similarity)
    assert (
        sorted(values(result.pairs, "low", "high", "intersection", "union")) == expected
    )
    assert values(result.members, "representative", order="doc_id") == representatives


def test_groups_that_span_many_chunks_match_brute_force(cluster_like):
    random = Random(1)
    similarity = SimilarityConfig(3, 90, chunk_sets=16)
    base_text = prose(random, 150)
    texts = [
        apply_random_edits(random, base_text, random.randint(1, 4)) for _ in range(300)
    ]
    texts += [apply_random_edits(random, text, 1) for text in texts[:100]] + [
        prose(random, 40)
    ] * 300
    texts += families(0)
    groups_df = find_similar_groups(make_documents_df(cluster_like, texts), similarity)
    actual = values(groups_df, "n_shingles", "component_id", order="doc_id")
    assert actual == brute_force(texts, similarity)


def test_sample_documents_match_brute_force(spark, test_data):
    texts = (
        read_sample_table(test_data, "documents").sort_by("doc_id")["text"].to_pylist()
    )
    groups_df = queries.similar_documents(spark, str(test_data / "sf0.01"))
    actual = values(groups_df, "n_shingles", "component_id", order="doc_id")
    assert actual == brute_force(texts, SimilarityConfig(3, 90))
    assert {dtype for _, dtype in groups_df.dtypes} == {"bigint"}


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_bitmap_filter_prunes_unrelated_sets_without_false_negatives(percent):
    random = np.random.default_rng(0)
    for size in range(100, 3000, 100):
        full_set, unrelated_set = random.integers(0, 2**62, (2, size))
        sets = [full_set[: size * percent // 100], unrelated_set, full_set]
        bitmaps = [build_parity_bitmap(hashes, percent) for hashes in sets]
        [group] = find_candidate_groups([*map(len, sets)], bitmaps, percent)
        assert {0, 2} <= set(group)
        # At a low threshold, a bitmap folded to a much smaller set's width is too saturated to prune.
        assert 1 not in group or percent == 50


def test_neighbourhoods_include_concatenated_near_duplicates_once_and_exclude_their_parts(
    spark,
):
    parts = [prose(Random(seed), 200) for seed in range(60)]
    docs_df = make_documents_df(
        spark, [*parts, " ".join(parts), " ".join([*parts, "more"])]
    )
    neighbours_df = jaccard._build_neighbourhoods(
        docs_df,
        jaccard._build_set_profiles(docs_df, SimilarityConfig()),
        SimilarityConfig(),
    )
    assert values(neighbours_df, "doc_id", order="doc_id") == [60, 61]


def test_size_threshold_increases_with_long_posting_lists(spark):
    def get_threshold(n_rare):
        rows = [{"size": size, "n_rare": n_rare} for size in range(1, 1000)]
        return choose_size_threshold(
            make_df(spark, "size bigint, n_rare bigint", rows), SimilarityConfig(3, 90)
        )

    assert 30 < get_threshold(n_rare=1000) < 100 < get_threshold(n_rare=0) < 400


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = prose(Random(0), 60_000)
    rows = [
        (1, "a b c d e f g h i", 1),
        (2, "A B C D E F G H I j", 1),
        (3, "a b c d e f g k", 3),
        (4, "É", 4),
        (5, "é", 5),
        (5, "é", 5),
        (6, long_text, 6),
        (7, f"{long_text} more", 6),
        (7, "shared id", 6),
        (8, "shared id", 6),
        (9, None, 9),
        (10, "", 10),
        (None, "shared id", None),
    ]
    docs_df = make_documents_df(
        spark, [row[1] for row in rows], doc_id=[row[0] for row in rows]
    )
    docs_df = add_conflicting_columns(
        docs_df, "size", "handle", "component_id", "low", "_document", "_salt"
    )
    groups = values(
        find_similar_groups(docs_df, SimilarityConfig(1, 90)), "doc_id", "component_id"
    )
    assert_same_multiset(groups, [(id, component) for id, _, component in rows])

    deduplicated_df = drop_near_duplicates(docs_df, SimilarityConfig(1, 90))
    assert deduplicated_df.columns == docs_df.columns
    assert_same_multiset(
        values(deduplicated_df, "doc_id"), [1, 3, 4, 5, 6, 9, 10, None]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_templated_page_texts_are_not_replicated_to_every_tile(spark, monkeypatch):
    def generate_pages(count):
        """Yield template pages with a third of the slots changed. Every tenth has a near-duplicate."""
        random = Random(0)
        template = prose(Random(0), 150).split()
        for index in range(count):
            slots = random.sample(range(2, 150, 5), 10)
            page = " ".join(
                "other" if pos in slots else word for pos, word in enumerate(template)
            )
            yield from [page] if index % 10 else [page, f"{page} again"]

    original_compare = jaccard._compare
    tile_row_counts = []

    def compare_and_count(tiles_df, *args):
        tile_row_counts[-1] += tiles_df.count()
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(jaccard, "_compare", compare_and_count)
    similarity = SimilarityConfig(3, 90, chunk_sets=16, boundary=0)
    for texts in (list(generate_pages(100)), list(generate_pages(400))):
        tile_row_counts.append(0)
        groups_df = find_similar_groups(make_documents_df(spark, texts), similarity)
        actual = values(groups_df, "n_shingles", "component_id", order="doc_id")
        assert actual == brute_force(texts, similarity)
        assert len(texts) / 2 < len({component for _, component in actual}) < len(texts)
    assert tile_row_counts[1] <= 5 * tile_row_counts[0]
