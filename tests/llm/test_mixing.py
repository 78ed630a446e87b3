"""Tests for per-source targets, shard allocation by the splitting tree, and the mixed output."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from slotlake.llm import queries
from slotlake.llm.mixing import MixConfig, mix, plan_mix
from slotlake.llm.splitting_tree import allocate_blocks_to_shards, sample_hypergeometric
from slotlake.operators.groups import MAX_GROUP_ROWS_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    assert_same_multiset,
    make_documents_df,
    read_sample_table,
    add_conflicting_columns,
    words,
)
from tests.support import make_df, physical_plan, collect_records, values


def reference_targets(sizes):
    """Split a 150% budget by weights 5, 2, 1, cap sources at two epochs and redistribute the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}, {}
    while weights:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
    return targets


def assert_usage(usage_rows, input_rows, whole_documents=True):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for row in input_rows:
        sizes[row["source"]] += len(words(row["text"]))
        max_doc_sizes[row["source"]] = max(
            max_doc_sizes[row["source"]], len(words(row["text"]))
        )
    targets = reference_targets(sizes)
    assert_same_multiset(
        [(row["doc_id"], row["source"], row["size"]) for row in usage_rows],
        [(row["doc_id"], row["source"], len(words(row["text"]))) for row in input_rows],
    )
    for row in usage_rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        truncated_docs[row["source"]] += row["taken"] not in (
            0,
            row["size"],
            2 * row["size"],
        )
        sampled_words[row["source"]] += row["taken"]
    for source, target in targets.items():
        assert (
            abs(sampled_words[source] - target)
            <= (max_doc_sizes[source] if whole_documents else 1) / 2 + 1e-6
        )
        assert truncated_docs[source] <= (0 if whole_documents else 1)


def test_sample_documents_meet_source_targets(spark, test_data):
    usage_df = queries.mixed_sources(spark, str(test_data / "sf0.01"))
    assert_usage(
        collect_records(usage_df),
        read_sample_table(test_data, "documents").to_pylist(),
        False,
    )
    assert [dtype for _, dtype in usage_df.dtypes[:5]] == ["bigint"] * 3 + [
        "double",
        "bigint",
    ]
    assert_native_plan(usage_df)


def test_mix_plan_for_edge_case_rows_is_independent_of_partitioning(
    spark, cluster_like
):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 50_000,
        *("w " * rng.randint(1, 60) for _ in range(900)),
    ]
    source_names = ["hot"] * 6 + ["B", "a", "￮", "\U0001f525", "", None]
    columns = {
        "source": ["no words"] * 3 + [rng.choice(source_names) for _ in texts[3:]],
        "doc_id": [rng.choice([None, 1, doc_id]) for doc_id in range(len(texts))],
    }
    config = MixConfig(
        (5, 2, 1), budget=1.5, max_epochs=2, block_words=200, shard_blocks=100
    )
    docs_df = make_documents_df(spark, texts, **columns)
    usage_rows = collect_records(plan_mix(docs_df, config).usage())
    assert_usage(usage_rows, collect_records(docs_df))

    cluster_like.conf.set("spark.sql.shuffle.partitions", "3")
    repartitioned_plan = plan_mix(
        make_documents_df(cluster_like, texts, **columns).repartition(5), config
    )
    assert_same_multiset(collect_records(repartitioned_plan.usage()), usage_rows)


def test_mixes_high_cardinality_sources_without_broadcast(cluster_like):
    rng = Random(0)
    sources = [f"site-{n}" for n in range(12_000)] + ["hot"] * 6000 + [None] * 9
    texts = ["w " * rng.randint(1, 40) for _ in sources]
    docs_df = make_documents_df(cluster_like, texts, source=sources)
    cluster_like.conf.set(MAX_GROUP_ROWS_SETTING, "1000")
    config = MixConfig(
        (5, 2, 1), budget=1.5, max_epochs=2, whole_documents=False, shard_blocks=2000
    )
    usage_df = plan_mix(docs_df, config).usage()
    assert "Broadcast" not in physical_plan(
        usage_df
    ) and "SinglePartition" not in physical_plan(usage_df)
    assert_usage(
        collect_records(usage_df), collect_records(docs_df), whole_documents=False
    )


def test_millions_of_blocks_are_not_broadcast_at_default_threshold(spark):
    docs_df = make_documents_df(
        spark, ["w " * 500_000] * 4, source=["a", "a", "b", "c"]
    )
    plan = plan_mix(
        docs_df, MixConfig((5, 2, 1), budget=1.5, max_epochs=2, block_words=1)
    )
    assert plan.sources.agg(F.sum("quota")).first()[0] >= 3_000_000
    joins = re.findall(r"(\w+Join) \[([^\]]*)\]", physical_plan(plan.usage()))
    assert {strategy for strategy, keys in joins if re.search("block#|row#", keys)} == {
        "SortMergeJoin"
    }


def test_oversized_budget_caps_weighted_sources_at_max_epochs(spark):
    docs_df = make_documents_df(
        spark, ["a b c", "d e", "f"], source=["x", None, "unnamed"]
    )
    plan = plan_mix(docs_df, MixConfig({"x": 0.1, None: 0.7}, budget=9, max_epochs=2))
    assert dict(values(plan.sources, "source", "target")) == {
        "x": 6,
        None: 4,
        "unnamed": 0,
    }


def test_shards_are_balanced_shuffled_and_representative(spark):
    sources = ["web"] * 1500 + ["books"] * 400 + ["unnamed"] * 100
    docs_df = make_documents_df(spark, ["ten words " * 5] * 2000, source=sources)
    docs_df = add_conflicting_columns(
        docs_df, "size", "row", "_copy", "_document", "shard"
    )
    config = MixConfig(
        {"web": 1, "books": 1}, max_epochs=3, block_words=10, shard_blocks=400
    )
    rows = collect_records(mix(docs_df, config))
    assert Counter(row["source"] for row in rows) == {"web": 1000, "books": 1000}
    assert len({(row["doc_id"], row["epoch"]) for row in rows}) == 2000
    assert {(row["size"], row["_copy"], row["a.b"]) for row in rows} == {("mine",) * 3}
    for shard in range(5):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert [row["position"] for row in shard_rows] == list(range(400))
        assert 160 < sum(row["source"] == "web" for row in shard_rows) < 240
        assert (
            160
            < sum(
                a["source"] != b["source"] for a, b in zip(shard_rows, shard_rows[1:])
            )
            < 240
        )


def test_truncates_last_copy_to_meet_target(spark):
    docs_df = make_documents_df(spark, [" one\ttwo\n\nthree four five "])
    mixed_df = mix(
        docs_df, MixConfig((1,), budget=1.6, max_epochs=2, whole_documents=False)
    )
    assert values(mixed_df, "text", order="epoch") == [
        docs_df.first().text,
        " one\ttwo\n\nthree",
    ]


@pytest.mark.parametrize("bundle_sources", [256, 2, 1])
def test_allocates_each_block_once_across_balanced_shards(spark, bundle_sources):
    quotas = [60_000, 1, 0, 29_000, 1234]
    num_shards = 301
    rows = [
        {"source_no": source_no, "quota": quota}
        for source_no, quota in enumerate(quotas)
    ]
    allocation_df = allocate_blocks_to_shards(
        make_df(spark, "source_no int, quota bigint", rows),
        num_shards,
        1,
        bundle_sources,
    )
    assert_native_plan(allocation_df)
    allocated, shard_sizes, first_source_counts = (
        [0] * len(quotas),
        defaultdict(int),
        [],
    )
    for row in collect_records(allocation_df.orderBy("shard")):
        assert row["first"] == allocated[row["source_no"]]
        allocated[row["source_no"]] += row["count"]
        shard_sizes[row["shard"]] += row["count"]
        first_source_counts += [row["count"]] * (row["source_no"] == 0)
    assert allocated == quotas
    assert sorted(shard_sizes) == list(range(num_shards)) and set(
        shard_sizes.values()
    ) == {299, 300}

    share = quotas[0] / sum(quotas)
    variance = (
        sum((count - quotas[0] / num_shards) ** 2 for count in first_source_counts)
        / num_shards
    )
    assert variance == pytest.approx(300 * share * (1 - share), rel=0.25)


def test_samples_follow_hypergeometric_distribution(spark):
    population, successes, draws = (F.lit(value).cast("long") for value in (20, 14, 9))
    sample_col = sample_hypergeometric(population, successes, draws, F.col("id")).alias(
        "drawn"
    )
    counts = Counter(values(spark.range(20_000).select(sample_col), "drawn"))
    assert set(counts) <= set(range(3, 10))
    for k in range(3, 10):
        expected_probability = math.comb(14, k) * math.comb(6, 9 - k) / math.comb(20, 9)
        assert counts[k] / 20_000 == pytest.approx(expected_probability, abs=0.012)


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_empty_or_blank_input_returns_no_rows(spark, texts):
    assert mix(make_documents_df(spark, texts), queries.MIX_CONFIG).isEmpty()


@pytest.mark.parametrize(
    "settings", [{"weights": ()}, {"weights": (1, -1)}, {"max_epochs": 0}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**{"weights": (1,), **settings})
