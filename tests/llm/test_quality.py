"""Tests for both quality filters: exact counts, held-out accuracy, calibration and site priors."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from slotlake.llm import quality_rules, queries, site_quality
from slotlake.llm.logistic import (
    LinearModel,
    SparseMatrix,
    fit_calibrated,
    sample_labelled_documents,
    sigmoid,
)
from slotlake.llm.site_quality import (
    SiteColumns,
    estimate_prior_strength,
    add_site_priors,
)
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_same_multiset,
    make_documents_df,
    generate_labeled_texts,
    make_labels_df,
    prose,
    read_sample_table,
    add_conflicting_columns,
    words,
)
from tests.support import make_df, physical_plan, collect_records, values

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def by_rules(docs, examples, known):
    return quality_rules.apply_rules(docs, quality_rules.train(examples, known))


def by_site(docs, examples, known):
    model = site_quality.train(examples, known)
    return site_quality.classify(docs, model, queries.get_site_columns())


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens),
    )


def test_counts_match_reference_on_sample_documents(spark, test_data):
    texts = (
        read_sample_table(test_data, "documents").sort_by("doc_id")["text"].to_pylist()
    )
    scored_df = queries.quality_by_rules(spark, str(test_data / "sf0.01"))
    assert values(scored_df, *COUNT_COLUMNS, order="doc_id") == [
        reference_counts(text) for text in texts
    ]
    assert [dtype for _, dtype in scored_df.dtypes[:8]] == ["bigint"] * 6 + [
        "boolean"
    ] * 2


def test_counts_match_reference_on_edge_cases(spark):
    numbers = " ".join(map(str, range(39)))
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a a",
        "a b c d e",
        "a b c d e",
        "<#>\n \n \n<#>\n<#> \n<#>",
    ]
    texts += [f"a b c d e {numbers} {extra_word} a b c d e" for extra_word in ("", "x")]
    texts += [prose(Random(0), 300_000)]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts, doc_id=[None] * 99), "kept", "n_words"
    )
    scored_df = by_rules(docs, docs, make_labels_df(spark, []))
    assert values(scored_df, *COUNT_COLUMNS) == [
        reference_counts(text) for text in texts
    ]
    assert values(scored_df, "kept") == [False] * (len(texts) - 2) + [True] * 2
    assert "Exchange" not in physical_plan(scored_df)


@pytest.mark.parametrize("judge", [by_rules, by_site])
def test_held_out_accuracy_on_synthetic_texts(spark, judge):
    (texts, labels), (test_texts, test_labels) = generate_labeled_texts(
        0, 200
    ), generate_labeled_texts(1, 400)
    scored_df = judge(
        make_documents_df(spark, test_texts),
        make_documents_df(spark, texts),
        make_labels_df(spark, labels),
    )
    assert (
        np.mean(np.array(values(scored_df, "kept", order="doc_id")) == test_labels)
        >= 0.98
    )


@pytest.mark.parametrize("judge", [by_rules, by_site])
def test_held_out_accuracy_on_sample_documents(spark, test_data, judge):
    data_dir = str(test_data / "sf0.01")
    docs, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = judge(docs, docs, labels_df.where("doc_id % 2 = 0"))
    long_enough_df = docs.where("regexp_count(text, '[^ \n]+') >= 10").select("doc_id")
    held_out_df = scored_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").join(
        long_enough_df, "doc_id"
    )
    confusion_matrix = Counter(values(held_out_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


@pytest.mark.parametrize("judge", [by_rules, by_site])
def test_empty_input_returns_no_rows(spark, judge):
    assert judge(
        make_documents_df(spark, []),
        make_documents_df(spark, []),
        make_labels_df(spark, []),
    ).isEmpty()


def test_probabilities_are_calibrated_under_strong_regularization():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 4))
    true_probs = sigmoid(features @ [2.0, -1.0, 0.5, 0.0] + 1)
    labels = (rng.random(6000) < true_probs).astype(float)
    model = fit_calibrated(SparseMatrix.of(features), labels, penalty=2000)
    assert (
        np.abs(sigmoid(features @ model.weights + model.bias) - true_probs).mean()
        < 0.02
    )


def test_training_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = make_documents_df(spark, ["a", "a", " ", None, "b", "c"])
    pairs = [
        (0, 1),
        (1, 0),
        (2, 1),
        (3, 1),
        (4, None),
        (5, 1),
        (5, 1),
        (None, 1),
        (77, 0),
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [{"doc_id": doc_id, "quality": label} for doc_id, label in pairs],
    )
    assert dict(
        values(sample_labelled_documents(docs, labels_df, 99), "text", "label")
    ) == {"a": 0.5, "c": 1}
    texts, labels = generate_labeled_texts(0, 50)
    assert (
        sample_labelled_documents(
            make_documents_df(spark, texts), make_labels_df(spark, labels), 7
        ).count()
        == 7
    )


def test_site_priors_decide_only_uncertain_documents(spark):
    def make_site_rows(host, path, n_good, n_bad):
        log_odds = [6.0] * n_good + [-6.0] * n_bad + [0.0]
        return [(0, host, path, value) for value in log_odds]

    rows = [
        row
        for n in range(10)
        for p in "ab"
        for row in make_site_rows(f"good{n}", p, 28, 2)
    ]
    rows += [
        row
        for n in range(5)
        for p in "ab"
        for row in make_site_rows(f"bad{n}", p, 2, 28)
    ]
    rows += (
        make_site_rows("good0", "spam", 0, 30)
        + make_site_rows("bad0", "new", 0, 0)
        + make_site_rows("good1", "new", 0, 0)
    )
    rows += make_site_rows("unknown", "a", 0, 0) + make_site_rows("sparse", "a", 0, 1)
    scores_df = spark.createDataFrame(
        rows, "doc_id long, host string, path string, log_odds double"
    )
    posteriors = collect_records(add_site_priors(scores_df, base_rate=0.5))

    uncertain = {
        (r["host"], r["path"]): r["probability"]
        for r in posteriors
        if r["log_odds"] == 0
    }
    corpus_mean = np.mean([row["text_probability"] for row in posteriors])
    assert uncertain["unknown", "a"] == pytest.approx(corpus_mean, abs=0.01)
    assert uncertain["bad1", "a"] < 0.15 < uncertain["sparse", "a"] < corpus_mean
    assert uncertain["good0", "spam"] < 0.2 and uncertain["good0", "a"] > 0.8
    assert uncertain["bad0", "new"] < 0.2 and uncertain["good1", "new"] > 0.8
    assert all(
        (r["probability"] > 0.5) == (r["log_odds"] > 0)
        for r in posteriors
        if r["log_odds"]
    )


def reference_posteriors(rows, base_rate):
    """Yield the host quality, prior and posterior for each (host, path, log-odds) row."""

    def logit(p):
        return math.log(p / (1 - p))

    def estimate_strength(groups):
        groups = [(probs, mean) for probs, mean in groups if len(probs) > 1]
        excess_variance = sum(
            (sum(probs) - len(probs) * m) ** 2 / len(probs) - m * (1 - m)
            for probs, m in groups
        )
        return (
            sum((len(probs) - 1) * m * (1 - m) for probs, m in groups) / excess_variance
            - 1
        )

    text_probs = [1 / (1 + math.exp(-row[2])) for row in rows]
    by_host = defaultdict(list)
    by_path = {}
    for (host, path, _), prob in zip(rows, text_probs):
        by_host[host].append(prob)
        by_path.setdefault((host, path), []).append(prob)
    corpus_mean = (sum(text_probs) + 1) / (len(text_probs) + 2)
    host_strength = estimate_strength(
        (probs, corpus_mean) for probs in by_host.values()
    )

    def smoothed_mean(probs):
        return (sum(probs) + host_strength * corpus_mean) / (len(probs) + host_strength)

    siblings_by_path = {
        key: [
            prob
            for row, prob in zip(rows, text_probs)
            if row[0] == key[0] and row[1] != key[1]
        ]
        for key in by_path
    }
    path_strength = estimate_strength(
        (by_path[key], smoothed_mean(probs))
        for key, probs in siblings_by_path.items()
        if probs
    )
    for (*key, log_odds), prob in zip(rows, text_probs):
        path_probs = by_path[tuple(key)]
        sibling_probs = siblings_by_path[tuple(key)]
        pseudo_count = 1 / (
            1 / path_strength + 1 / (len(sibling_probs) + host_strength)
        )
        prior = (
            sum(path_probs) - prob + pseudo_count * smoothed_mean(sibling_probs)
        ) / (len(path_probs) - 1 + pseudo_count)
        odds = math.exp(log_odds + logit(prior) - logit(base_rate))
        yield smoothed_mean(by_host[key[0]]), prior, odds / (1 + odds)


def test_posteriors_match_reference(spark):
    rng, rows = Random(0), []
    for host in [None, *map(str, range(25))]:
        host_mean = rng.gauss(1, 2)
        for path in rng.sample([None, "a", "b", "c"], rng.randint(1, 4)):
            path_mean = rng.gauss(host_mean, 2)
            rows += [
                (host, path, rng.gauss(path_mean, 6))
                for _ in range(rng.choice([1, 3, 40]))
            ]
    schema = "doc_id long, host string, path string, log_odds double"
    scores_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    posteriors_df = add_site_priors(scores_df, base_rate=0.7)
    actual = values(
        posteriors_df, "host_quality", "path_quality", "probability", order="doc_id"
    )
    assert np.array(actual) == pytest.approx(
        np.array(list(reference_posteriors(rows, 0.7)))
    )


def test_ngram_score_matches_reference(spark):
    model = LinearModel(
        np.random.default_rng(0).normal(size=5 * 2**14), bias=0.3, base_rate=0.5
    )

    def hash_char_ngram(ngram):
        hashed = 0
        for character in ngram:
            hashed = (hashed + ord(character)) * 0x9E3779B1 % 2**32
        return hashed >> 18

    def reference_probability(text):
        hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word in words(text)]
        ends = range(1, len(text) + 1)
        feature_groups = [
            [hash_char_ngram(text[:end][-size:]) for end in ends] for size in (1, 2, 3)
        ]
        feature_groups += [[word_hash >> 50 for word_hash in hashes]]
        feature_groups += [
            [
                (current - previous) % 2**64 >> 50
                for previous, current in zip([0, *hashes], hashes)
            ]
        ]
        weights = model.weights.reshape(5, -1)
        score = sum(
            group_weights[buckets].mean()
            for group_weights, buckets in zip(weights, feature_groups)
            if buckets
        )
        return 1 / (1 + math.exp(-score - model.bias))

    texts = [*EDGE_CASE_TEXTS, *generate_labeled_texts(0, 20)[0]]
    scored_df = quality_rules.apply_rules(make_documents_df(spark, texts), model)
    expected = [reference_probability(text or "") for text in texts]
    assert values(scored_df, "probability") == pytest.approx(expected, abs=1e-6)


def test_site_classifier_separates_similar_styles_by_vocabulary(spark):
    rng = Random(0)
    labels = [i % 2 for i in range(300)]
    texts = [
        prose(rng, 80).replace("ba", "ba" if is_good else "zy") for is_good in labels
    ]
    training_data = make_documents_df(spark, texts[:200]), make_labels_df(
        spark, labels[:200]
    )
    scored_df = by_site(make_documents_df(spark, texts[200:]), *training_data)
    assert values(scored_df, "kept", order="doc_id") == labels[200:]


@pytest.mark.parametrize("strength", [3, 30])
def test_prior_strength_estimate_recovers_true_value(spark, strength):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 80, 3000)
    good_counts = rng.binomial(sizes, rng.beta(0.7 * strength, 0.3 * strength, 3000))
    rows = [{"n": int(n), "good": int(count)} for n, count in zip(sizes, good_counts)]
    estimate = estimate_prior_strength(
        make_df(spark, "n int, good int", rows), F.lit(0.7)
    )
    assert estimate == pytest.approx(strength, rel=0.15)


def test_parses_host_and_path_from_url(spark):
    urls = [
        "https://WWW.Example.org/news/1?x=/y/",
        "http://example.org/page",
        "no url ::",
        None,
    ]
    site = SiteColumns.of_url("url")
    df = make_df(spark, "url string", [{"url": url} for url in urls])
    actual = values(
        df.select(site.host.alias("host"), site.path.alias("path")), "host", "path"
    )
    assert actual == [
        ("example.org", "news"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]


def test_drops_rejected_and_blank_rows_and_preserves_columns(cluster_like):
    texts, labels = generate_labeled_texts(0, 600)
    model = site_quality.train(
        make_documents_df(cluster_like, texts), make_labels_df(cluster_like, labels)
    )
    good_text = prose(Random(1), 100_000)
    texts, labels = [*texts, None, "", " ", good_text, good_text], [
        *labels,
        0,
        0,
        0,
        1,
        1,
    ]
    site_columns = {"source": ["hot", "hot", None] * 202, "lang": [None, "en"] * 303}
    docs = make_documents_df(cluster_like, texts, doc_id=[None] * 605, **site_columns)
    docs = add_conflicting_columns(docs, "_row", "kept", "host", "_salt")
    filtered_df = site_quality.drop_rejected(docs, model, queries.get_site_columns())
    assert filtered_df.columns == docs.columns
    assert_same_multiset(
        values(filtered_df, "text"),
        [text for text, is_good in zip(texts, labels) if is_good],
    )
