"""Site-aware quality classification using hierarchical empirical Bayes.

Two calibrated classifiers score each text, one on word and character n-grams and one on style
features. The fraction of high-quality documents is then modelled as a beta variable for each host,
centred on the corpus rate, and for each path, centred on its host's rate. The prior strength at
both levels is estimated from all documents by the method of moments. Sites with few documents are
thus shrunk towards their parent, while large sites are dominated by their own data.

A document's prior is the leave-one-out estimate for its path, which Bayes' rule combines with the
text score. Confident predictions keep their class, while borderline ones are decided by the prior.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.llm import quality_rules
from slotlake.llm.batches import WordBatch, group_sums, with_text_metrics
from slotlake.llm.columns import get_columns
from slotlake.llm.logistic import (
    LinearModel,
    SparseMatrix,
    fit_calibrated,
    sample_labelled_documents,
)
from slotlake.llm.quality_rules import ngram_log_odds
from slotlake.operators.frames import unique_column_name
from slotlake.operators.groups import salted_join
from slotlake.operators.sparse import bloom_join
from slotlake.session import checkpoint

# Character classes whose relative frequencies are used as style features.
_CHARACTER_CLASSES = (
    r"\p{Lu}",
    r"\p{N}",
    r"[.,;:]",
    r"[!?]",
    r"[^\p{L}\p{M}\p{N}.,;:!?]",
)
_REPEAT_WINDOWS = (2, 5)
_NUM_STYLE_FEATURES = 2 * (len(_CHARACTER_CLASSES) + len(_REPEAT_WINDOWS) + 3)
_STYLE_L2_PENALTY = 0.3

# Bounds on the prior strength, as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e6
# Clamp priors away from 0 and 1 so that the site alone never makes a prediction certain.
_MIN_PRIOR = 1e-3


@dataclass(frozen=True)
class SiteColumns:
    """Column expressions for a document's ``host`` and ``path`` (the section within that host)."""

    host: Column
    path: Column

    @classmethod
    def of_url(cls, url: Column | str) -> SiteColumns:
        """Extract the host (without ``www.``) and top-level directory. Invalid URLs give nulls."""
        host = F.regexp_replace(
            F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", ""
        )
        return cls(
            host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)
        )


@dataclass(frozen=True)
class TextModel:
    """Text-only ensemble of the ``ngrams`` and ``style`` classifiers.

    Both score the same text, so their log-odds are averaged; summing would double-count evidence.
    """

    ngrams: LinearModel
    style: LinearModel

    @property
    def base_rate(self) -> float:
        """The fraction of high-quality documents that the log-odds are calibrated to."""
        return (self.ngrams.base_rate + self.style.base_rate) / 2

    def log_odds(self, texts: pa.Array) -> pa.Array:
        """Return the log-odds that each text is high quality, or null if it has no words."""
        words = WordBatch.of(texts)
        ngram_scores = ngram_log_odds(
            self.ngrams, texts.fill_null("").to_pylist(), words
        )
        style_scores = (_extract_style_features(words) * self.style.weights).sum(
            axis=1
        ) + self.style.bias
        return pa.array((ngram_scores + style_scores) / 2, mask=words.counts == 0)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_ngram_examples: int = 3000,
) -> TextModel:
    """Train the style and n-gram models on at most ``max_examples`` labelled documents.

    The n-gram model is further limited to ``max_ngram_examples``, because its features take about
    10 KB per text, compared with twenty values for style. See :mod:`slotlake.llm.logistic` for
    label edge cases.
    """
    ngram_model = quality_rules.train(
        docs, labels, min(max_examples, max_ngram_examples)
    )
    return TextModel(ngram_model, _train_style_model(docs, labels, max_examples))


def _train_style_model(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> LinearModel:
    def featurize(texts: pa.Array) -> dict:
        return {"style": _extract_style_features(WordBatch.of(texts)).tolist()}

    sample = sample_labelled_documents(docs, labels, max_examples)
    featurized = with_text_metrics(sample, "text", featurize, "style array<double>")
    examples = featurized.drop("text").toArrow().sort_by("key")
    features = (
        pc.list_flatten(examples["style"]).to_numpy().reshape(-1, _NUM_STYLE_FEATURES)
    )
    mean = features.sum(axis=0) / max(len(features), 1)
    std = np.sqrt(((features - mean) ** 2).sum(axis=0) / max(len(features), 1)) + 0.01
    standardized = SparseMatrix.of((features - mean) / std)
    model = fit_calibrated(
        standardized, examples["label"].to_numpy(), _STYLE_L2_PENALTY
    )
    weights = model.weights / std
    return LinearModel(weights, model.bias - float(mean @ weights), model.base_rate)


def _extract_style_features(words: WordBatch) -> np.ndarray:
    """Return each text's character-level and word-level ratios, along with their square roots."""
    vocabulary = words.vocabulary
    sum_per_text = words.totals
    starts, n_bigrams = words.window_starts(2)
    char_counts = [
        sum_per_text(pc.count_substring_regex(vocabulary, c))
        for c in _CHARACTER_CLASSES
    ]
    word_counts = [
        sum_per_text(pc.invert(pc.match_substring_regex(vocabulary, r"[\p{L}\p{N}]"))),
        sum_per_text(pc.less_equal(pc.utf8_length(vocabulary), 3)),
        group_sums(words.ids[starts] == words.ids[starts + 1], n_bigrams),
        *(words.in_repeated_windows(width) for width in _REPEAT_WINDOWS),
    ]
    n_chars = np.maximum(sum_per_text(pc.utf8_length(vocabulary)), 1)
    ratios = np.vstack(
        [char_counts / n_chars, word_counts / np.maximum(words.counts, 1)]
    ).T
    return np.hstack([ratios, np.sqrt(ratios)])


def classify(
    docs: DataFrame, model: TextModel, site: SiteColumns, min_probability: float = 0.5
) -> DataFrame:
    """Return one row per row of ``docs``, with ``doc_id``, ``host``, ``path`` and:

    ``text_probability``  probability that the document is high quality, given only its text
    ``host_quality``      posterior fraction of high-quality documents on its host
    ``path_quality``      the same for its path, excluding the document itself; used as its prior
    ``probability``       probability that the document is high quality, given its text and site
    ``kept``              whether ``probability`` is at least ``min_probability``

    A null text or a text with no words gets 0 for both probabilities and does not contribute to
    site statistics. A null host or path forms its own group. Ids may be null or duplicated, and
    duplicate rows are each counted. Other columns are ignored.
    """
    return _classify(docs, model, site, min_probability).drop("row")


def drop_rejected(
    docs: DataFrame, model: TextModel, site: SiteColumns, min_probability: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`classify` keeps, preserving the input columns."""
    key_col = unique_column_name(docs, "_row")
    rejected = _classify(docs, model, site, min_probability).where("NOT kept")
    rejected_keys = checkpoint(rejected.select(F.col("row").alias(key_col)).distinct())
    # Rejected keys grow with the corpus and are too large to broadcast. A hash join avoids a sort.
    keyed = docs.withColumn(key_col, _row(site))
    return bloom_join(
        keyed, rejected_keys.hint("shuffle_hash"), [key_col], "left_anti"
    )[get_columns(docs)]


def _row(site: SiteColumns) -> Column:
    """Build a join key from ``doc_id`` and a hash of the fields that determine the prediction."""
    content_hash = F.xxhash64(
        site.host, site.host.isNull(), site.path, site.path.isNull(), "text"
    )
    return F.struct("doc_id", content_hash.alias("content"))


def _classify(
    docs: DataFrame, model: TextModel, site: SiteColumns, min_probability: float
) -> DataFrame:
    def score(texts: pa.Array) -> dict:
        return {"log_odds": model.log_odds(texts)}

    inputs = docs.select(
        "doc_id",
        site.host.alias("host"),
        site.path.alias("path"),
        _row(site).alias("row"),
        "text",
    )
    scored = checkpoint(
        with_text_metrics(inputs, "text", score, "log_odds double").drop("text")
    )
    with_priors = add_site_priors(scored, model.base_rate).drop("log_odds")
    return with_priors.withColumn("kept", F.col("probability") >= min_probability)


def add_site_priors(scored: DataFrame, base_rate: float) -> DataFrame:
    """Add the probability and site quality columns described in :func:`classify`.

    ``scored`` must have ``doc_id``, ``host``, ``path`` and ``log_odds``. The log-odds may come from
    any calibrated classifier whose training examples had a positive rate of ``base_rate``.
    Computing the priors shuffles only per-path sums and collects a few totals to the driver.
    """
    text_probability = _sigmoid(F.col("log_odds"))
    key_col = unique_column_name(scored, "_place")
    prior_col = unique_column_name(scored, "_prior")
    keyed = scored.withColumn(key_col, F.struct("host", "path"))
    path_stats = checkpoint(
        keyed.groupBy(F.col(key_col).alias("place"))
        .agg(
            F.count(text_probability).alias("n"),
            F.zeroifnull(F.sum(text_probability)).alias("good"),
        )
        .withColumn("host", F.struct("place.host"))
    )
    priors = _compute_path_posteriors(path_stats).toDF(key_col, prior_col)

    leave_one_out_good = F.col(prior_col)["good"] - F.zeroifnull(text_probability)
    leave_one_out_n = F.col(prior_col)["n"] - text_probability.isNotNull().cast("int")
    clamped_prior = F.least(
        F.greatest("path_quality", F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR)
    )
    log_odds_shift = F.log(clamped_prior / (1 - clamped_prior)) - math.log(
        base_rate / (1 - base_rate)
    )
    return (
        salted_join(keyed, priors, [key_col], spread_by=["doc_id", "log_odds"])
        .withColumn("text_probability", F.zeroifnull(text_probability))
        .withColumn("host_quality", F.col(prior_col)["host_quality"])
        .withColumn("path_quality", leave_one_out_good / leave_one_out_n)
        .withColumn(
            "probability", F.zeroifnull(_sigmoid(F.col("log_odds") + log_odds_shift))
        )
        .drop(key_col, prior_col)
    )


def _compute_path_posteriors(path_stats: DataFrame) -> DataFrame:
    """Compute each ``place``'s beta posterior as ``good`` out of ``n``, including pseudo-counts."""
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")
    )
    n, good = path_stats.agg(
        F.zeroifnull(F.sum("n")), F.zeroifnull(F.sum("good"))
    ).first()
    corpus_quality = (good + 1) / (n + 2)
    host_strength = estimate_prior_strength(host_stats, F.lit(corpus_quality))

    def shrink_to_corpus(good: Column, n: Column) -> Column:
        return (good + host_strength * corpus_quality) / (n + host_strength)

    host_n = F.col("host_n")
    host_good = F.col("host_good")
    host_totals = host_stats.toDF("host", "host_n", "host_good")
    path_stats = checkpoint(
        salted_join(path_stats, host_totals, ["host"], spread_by=["place"])
    )
    # Base a path's prior only on its host's other paths to avoid double-counting its documents.
    prior_mean = shrink_to_corpus(host_good - F.col("good"), host_n - F.col("n"))
    path_strength = estimate_prior_strength(
        path_stats.where(host_n > F.col("n")), prior_mean
    )
    # Combine two sources of uncertainty: the host's rate and the path's deviation from that rate.
    pseudo_count = 1 / (1 / path_strength + 1 / (host_n - F.col("n") + host_strength))
    posterior = F.struct(
        (F.col("good") + pseudo_count * prior_mean).alias("good"),
        (F.col("n") + pseudo_count).alias("n"),
        shrink_to_corpus(host_good, host_n).alias("host_quality"),
    )
    return path_stats.select("place", posterior)


def estimate_prior_strength(groups: DataFrame, prior_mean: Column) -> float:
    """Estimate the pseudo-count of ``prior_mean`` from groups with ``good`` out of ``n`` documents.

    In the beta-binomial model, the intraclass correlation is 1 / (strength + 1). It is estimated
    from the overdispersion of the groups relative to binomial variance.
    """
    n = F.col("n").cast("double")
    variance = prior_mean * (1 - prior_mean)
    excess_variance = F.sum((F.col("good") - n * prior_mean) ** 2 / n - variance)
    max_excess_variance = F.sum((n - 1) * variance)
    correlation = (
        groups.where(n > 1)
        .agg(F.try_divide(excess_variance, max_excess_variance))
        .first()[0]
    )
    if not correlation or correlation < 0:
        return _MAX_STRENGTH
    return min(max(1 / correlation - 1, _MIN_STRENGTH), _MAX_STRENGTH)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
