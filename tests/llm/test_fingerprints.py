"""Check sketch estimates against exact values computed from the full shingle sets."""

from random import Random

import pyarrow.parquet as pq
import pytest

from slotlake.llm.fingerprints import (
    Sketcher,
    estimate_containment,
    deserialize_sketch,
    estimate_jaccard,
    serialize_sketch,
    with_sketches,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_documents_df,
    prose,
    add_conflicting_columns,
    words,
)
from tests.support import make_df, physical_plan, collect_records, values


def shingles(text):
    tokens = words(text.lower())
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def compare_sketches(spark, sketcher, pairs):
    rows = [
        {"id": id, "left": left, "right": right}
        for id, (left, right) in enumerate(pairs)
    ]
    sketches_df = make_df(spark, "id int, left string, right string", rows).withColumns(
        {name: sketcher.sketch(name) for name in ("left", "right")}
    )
    comparison_cols = {
        "likeness": estimate_jaccard("left", "right"),
        "containment": sketcher.containment("left", "right"),
        "merged": sketcher.merge("left", "right"),
    }
    return collect_records(sketches_df.withColumns(comparison_cols).orderBy("id"))


def test_jaccard_similarity_of_edited_sample_texts(spark, test_data):
    texts = pq.read_table(test_data / "sf0.001/documents.parquet")["text"].to_pylist()
    pairs = list(zip(texts, texts[1:]))
    pairs += [
        (text, text[: 3 * len(text) // 4] + other[: len(text) // 4])
        for text, other in pairs
    ]
    exact_rows, sampled_rows = (
        compare_sketches(spark, Sketcher(scale=scale), pairs) for scale in (1, 8)
    )
    for pair, exact, estimate in zip(pairs, exact_rows, sampled_rows):
        left, right = map(shingles, pair)
        assert exact["likeness"] == len(left & right) / len(left | right)
        left = set(estimate["left"])
        right = set(estimate["right"])
        assert estimate["likeness"] == len(left & right) / len(left | right)


@pytest.mark.parametrize(("scale", "tolerance"), [(1, 1e-12), (8, 0.08)])
def test_estimates_are_accurate_for_very_different_text_lengths(
    spark, scale, tolerance
):
    random = Random(0)
    long_text = prose(random, 100_000)
    excerpt = " ".join(long_text.split()[5000:7000])
    pairs = [
        (excerpt, long_text),
        (f"{excerpt} {prose(random, 2000)}", long_text),
        (long_text, excerpt),
    ]
    pairs += [
        (excerpt, f"{excerpt[:6000]} {prose(random, 900)}"),
        (excerpt, prose(random, 2000)),
    ]
    for pair, row in zip(pairs, compare_sketches(spark, Sketcher(scale=scale), pairs)):
        left, right = map(shingles, pair)
        intersection = len(left & right)
        assert row["containment"] == pytest.approx(
            intersection / len(left), abs=tolerance
        )
        assert row["likeness"] == pytest.approx(
            intersection / len(left | right), abs=tolerance
        )


def test_sketch_keeps_exactly_the_hashes_up_to_threshold(spark):
    sketcher = Sketcher()
    docs_df = make_documents_df(spark, [prose(Random(1), 4000)])
    [all_hashes] = values(with_sketches(docs_df, Sketcher(scale=1)), "sketch")
    [sketch] = values(with_sketches(docs_df, sketcher), "sketch")
    assert sketch == [value for value in all_hashes if value <= sketcher.max_hash]
    assert len(sketch) == pytest.approx(500, rel=0.15)


def test_merged_sketches_of_overlapping_chunks_equal_full_text_sketch(spark):
    token_lists = [prose(Random(size), size).split() for size in (6, 7, 8, 9, 12, 500)]
    chunk_pairs = [
        (" ".join(t[: len(t) // 2 + 2]), " ".join(t[len(t) // 2 - 2 :]))
        for t in token_lists
    ]
    expected_df = with_sketches(
        make_documents_df(spark, [" ".join(tokens) for tokens in token_lists])
    )
    merged = [row["merged"] for row in compare_sketches(spark, Sketcher(), chunk_pairs)]
    assert merged == values(expected_df, "sketch", order="doc_id")


def test_distinguishes_short_and_empty_texts(spark):
    pairs = [
        (None, " "),
        ("", "one"),
        ("one", "ONE\n"),
        ("one", "two"),
        ("a bc", "ab c"),
    ]
    rows = compare_sketches(spark, Sketcher(scale=10**9), pairs)
    assert [row["likeness"] for row in rows] == [1, 0, 1, 0, 0]
    assert {row["containment"] for row in rows} == {None}


def test_edge_case_sketches_round_trip_and_need_no_shuffle(spark):
    docs_df = make_documents_df(
        spark, EDGE_CASE_TEXTS * 2, doc_id=[None, 1] * len(EDGE_CASE_TEXTS)
    )
    sketches_df = with_sketches(add_conflicting_columns(docs_df, "sketch"))
    rows = collect_records(
        sketches_df.withColumn("again", deserialize_sketch(serialize_sketch("sketch")))
    )
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(row["sketch"] == row["again"] for row in rows)
    assert all(bool(row["sketch"]) == bool(words(row["text"])) for row in rows)
    assert_native_plan(sketches_df)
    assert "Exchange" not in physical_plan(sketches_df)
    assert with_sketches(make_documents_df(spark, [])).isEmpty()


def test_estimates_containment_in_corpus(spark):
    first, second, unseen = (prose(Random(seed), 1500) for seed in range(3))
    docs_df = make_documents_df(
        spark, [f"{first} {second}", f"{first} {unseen}", unseen, None]
    )
    result_df = estimate_containment(
        docs_df, make_documents_df(spark, [first, second, first, None])
    )
    containments = values(result_df, "containment", order="doc_id")
    assert containments == [
        pytest.approx(1, abs=0.02),
        pytest.approx(0.5, abs=0.08),
        0,
        None,
    ]
