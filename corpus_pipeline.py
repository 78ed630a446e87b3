"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last return the columns of ``docs``,
regardless of their names. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.llm import jaccard, line_dedup, mixing, pieces, remnants, site_quality
from slotlake.llm.columns import WORD_PATTERN, get_columns, apply_preserving_columns
from slotlake.llm.piece_model import PieceModel
from slotlake.llm.queries import MIX_CONFIG, read_table, get_site_columns
from slotlake.operators.frames import unique_column_name
from slotlake.session import materialize

NEAR_DUPLICATE_SIMILARITY = jaccard.SimilarityConfig(width=5, percent=80)
ENCODING_COLUMNS = ("token_ids", "n_tokens", "round_trips")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    Ids, sources and languages may be null. Duplicate rows are either all kept or all dropped.
    """
    model = site_quality.train(docs, read_table(spark, sf_dir, "labels"))
    return site_quality.drop_rejected(docs, model, get_site_columns())


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line spans and boilerplate, drop blank texts and recompute ``n_chars``.

    A near duplicate that loses spans is dropped entirely; otherwise its edited lines would pass the
    next stage as a distinct document. Null ids sort first, and rows with the same id and text are
    treated as one document.
    """
    deletions = line_dedup.find_repeated_lines(
        docs, boilerplate=line_dedup.BoilerplateThreshold()
    )
    near_duplicates = remnants.find_near_duplicates(
        docs, deletions, NEAR_DUPLICATE_SIMILARITY
    )
    cleaned = apply_preserving_columns(
        docs,
        line_dedup.REPORT_COLUMNS,
        lambda df: line_dedup.delete_lines(df, deletions, near_duplicates),
    )
    recounted = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return recounted.where(F.col("text").rlike(WORD_PATTERN)).select(get_columns(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of texts with 80% Jaccard similarity on five-word shingles.

    Null and blank texts never match. Duplicate rows are reduced to one, and rows with a null id are
    deduplicated by text.
    """
    return jaccard.drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source mix and return them shuffled, in shard order.

    Null is treated as a regular source. Duplicate rows count separately; blank texts are excluded.
    """
    added_columns = ["epoch", "shard", "position"]
    return apply_preserving_columns(
        docs, added_columns, lambda df: mixing.mix(df, MIX_CONFIG)
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, replacing ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips``.

    A null text has no tokens. Input columns with conflicting names are prefixed with ``input_``.
    """
    conflicting_columns = (
        name for name in docs.columns if name.lower() in ENCODING_COLUMNS
    )
    aliases = {
        name: unique_column_name(docs, f"input_{name.lower()}")
        for name in conflicting_columns
    }
    encoded = pieces.encode(
        docs.withColumnsRenamed(aliases), PieceModel.load(), verify=True
    )
    return encoded.drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    # Fail fast if the tokenizer is missing, rather than in the last stage.
    PieceModel.load()
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
