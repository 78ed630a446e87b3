"""Quality filtering with length and repetition thresholds and a calibrated n-gram classifier.

The classifier is a logistic regression on the relative frequencies of hashed word and character
n-grams. Scoring therefore reduces to averaging weights, with no need to build a feature vector.
The rules and the classifier run in a single pass over Arrow batches, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.llm.batches import (
    WordBatch,
    to_list_array,
    to_code_points,
    group_sums,
    counts_to_offsets,
    with_text_metrics,
)
from slotlake.llm.logistic import (
    LinearModel,
    SparseMatrix,
    fit_calibrated,
    sample_labelled_documents,
    sigmoid,
)

# Window size, in words, used to detect repetition.
REPEAT_WINDOW = 5

_ASCII_WHITESPACE = " \t\n\v\f\r"
_SYMBOL_PATTERN = "[#*$%&|<>]"

# Each character n-gram length up to this one gets its own hash buckets, as do word unigrams and
# word bigrams.
_MAX_CHAR_NGRAM = 3
_BUCKET_BITS = 14
_NUM_BUCKETS = 2**_BUCKET_BITS
_NUM_FEATURES = (_MAX_CHAR_NGRAM + 2) * _NUM_BUCKETS

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, probability double"""


@dataclass(frozen=True)
class QualityThresholds:
    """Word count, repetition and classifier probability thresholds a text must meet to be kept."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 3000,
    l2_penalty: float = 0.1,
) -> LinearModel:
    """Train the classifier on at most ``max_examples`` labelled documents.

    Executors read the full texts. Only the n-gram frequencies are collected to the driver, about
    10 KB for a typical text. See :mod:`slotlake.llm.logistic` for label edge cases.
    """
    features, targets = _collect_training_data(
        sample_labelled_documents(docs, labels, max_examples)
    )
    # Arrow would otherwise retain the memory of the collected batches during training.
    pa.default_memory_pool().release_unused()
    # Divide each bucket by the square root of its mean frequency to roughly equalize sampling noise.
    means = features.column_sums(np.ones(len(targets))) / max(len(targets), 1)
    scales = ((means + 1e-3) ** -0.5).astype(np.float32)
    np.multiply(features.values, scales[features.columns], out=features.values)
    model = fit_calibrated(features, targets, l2_penalty)
    return LinearModel(model.weights * scales, model.bias, model.base_rate)


def _collect_training_data(sample: DataFrame) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the n-gram frequencies and labels of a sample, sorted by key."""
    schema = "buckets array<int>, shares array<float>"
    examples = (
        with_text_metrics(sample, "text", _compute_ngram_frequencies, schema)
        .drop("text")
        .toArrow()
    )
    order = pc.sort_indices(examples["key"]).to_numpy()

    def flatten_column(name: str, dtype: type) -> np.ndarray:
        arrays = (examples[name][i].values.to_numpy() for i in order.tolist())
        return np.concatenate([np.empty(0, dtype), *arrays])

    counts = pc.list_value_length(examples["buckets"]).to_numpy()[order]
    features = SparseMatrix(
        flatten_column("buckets", np.int32),
        flatten_column("shares", np.float32),
        counts,
        _NUM_FEATURES,
    )
    return features, examples["label"].to_numpy()[order]


def apply_rules(
    docs: DataFrame,
    model: LinearModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the following columns to ``docs``, replacing any existing columns of the same name:

    ``n_words``, ``word_chars``  number of words, and total code points in those words
    ``n_symbols``                number of characters in the set ``#*$%&|<>``
    ``n_dup_lines``              number of non-blank lines that duplicate an earlier line
    ``n_repeat_words``           number of words in five-word windows that occur more than once
    ``probability``              calibrated probability that the text is high quality
    ``base_failed``              whether the text has too few words or too much repetition
    ``kept``                     whether the text passes both the base rules and the classifier

    All values depend only on ``text``. A null or empty text has counts of 0, so it fails the
    minimum word count.
    """

    def compute_metrics(texts: pa.Array) -> dict:
        words = WordBatch.of(texts)
        strings = texts.fill_null("").to_pylist()
        probability = sigmoid(ngram_log_odds(model, strings, words))
        return {**_compute_base_counts(strings, words), "probability": probability}

    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    passes_classifier = F.col("probability") >= thresholds.min_probability
    return (
        with_text_metrics(docs, "text", compute_metrics, _METRICS_SCHEMA)
        .withColumn("base_failed", (n_words < thresholds.min_words) | is_repetitive)
        .withColumn("kept", ~F.col("base_failed") & passes_classifier)
    )


def ngram_log_odds(
    model: LinearModel, texts: list[str], words: WordBatch
) -> np.ndarray:
    """Return the calibrated log-odds that each text, tokenized as ``words``, is high quality."""
    weights = model.weights.astype(np.float32).reshape(-1, _NUM_BUCKETS)
    return model.bias + sum(
        group_sums(bucket_weights.take(buckets), counts) / np.maximum(counts, 1)
        for bucket_weights, (buckets, counts) in zip(
            weights, _hash_ngrams(texts, words)
        )
    )


def _compute_base_counts(texts: list[str], words: WordBatch) -> dict:
    lines_per_text = (
        [line for line in text.split("\n") if line.strip(_ASCII_WHITESPACE)]
        for text in texts
    )
    return {
        "n_words": words.counts,
        "word_chars": words.totals(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.totals(
            pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": words.in_repeated_windows(REPEAT_WINDOW),
    }


def _hash_ngrams(
    texts: list[str], words: WordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each n-gram type, the bucket of every occurrence and the n-gram count per text.

    One n-gram of each length ends at every character or word. N-grams at the start of a text are
    truncated.
    """
    code_points = to_code_points(texts)
    lengths = np.array([len(text) for text in texts])
    hashes = np.zeros(len(code_points), np.uint32)
    for _ in range(_MAX_CHAR_NGRAM):
        hashes = (_lag_within_text(hashes, lengths) + code_points) * np.uint32(
            0x9E3779B1
        )
        yield hashes >> (32 - _BUCKET_BITS), lengths
    # Hash a bigram as the difference of its word hashes, so all doubled words share one bucket.
    for hashes in (
        words.hashes,
        words.hashes - _lag_within_text(words.hashes, words.counts),
    ):
        yield (hashes >> (64 - _BUCKET_BITS)).view(np.int64), words.counts


def _lag_within_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Lag ``values`` by one position, filling the start of each text with 0."""
    shifted = np.roll(values, 1)
    shifted[counts_to_offsets(counts)[:-1][counts > 0]] = 0
    return shifted


def _compute_ngram_frequencies(texts: pa.Array) -> dict:
    """Return each text's non-empty buckets and their relative frequencies per n-gram type."""
    flat_indices, frequencies = [], []
    for ngram_type, (buckets, counts) in enumerate(
        _hash_ngrams(texts.to_pylist(), WordBatch.of(texts))
    ):
        offsets = np.arange(len(counts)) * _NUM_FEATURES + ngram_type * _NUM_BUCKETS
        unique_indices, occurrences = np.unique(
            np.repeat(offsets, counts) + buckets, return_counts=True
        )
        flat_indices.append(unique_indices)
        frequencies.append(occurrences / counts[unique_indices // _NUM_FEATURES])
    order = np.argsort(flat_indices := np.concatenate(flat_indices))
    text_indices, buckets = np.divmod(flat_indices[order], _NUM_FEATURES)
    counts = np.bincount(text_indices, minlength=len(texts))
    return {
        "buckets": to_list_array(buckets.astype(np.int32), counts),
        "shares": to_list_array(
            np.concatenate(frequencies, dtype=np.float32)[order], counts
        ),
    }
