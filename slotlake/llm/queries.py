"""Queries that run each corpus operator over a full table, as functions of (spark, data_dir).

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality), ``pages`` (page_id, url, html), ``conversations`` (conv_id, turn, role, text)
and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.llm import (
    clustering,
    jaccard,
    licenses,
    line_dedup,
    main_text,
    mixing,
    pieces,
    prefix_trie,
    quality_rules,
    simhash,
    site_quality,
    warc,
)
from slotlake.llm.piece_model import PieceModel
from slotlake.operators.frames import fits_one_task
from slotlake.session import configure, materialize, new_work_folder

MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)

# Full-text rows are wide, so use small batches unless the session overrides these settings.
_BATCH_SIZE_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning across all cores if it fits in one task."""
    df = configure(spark, _BATCH_SIZE_CONF).read.parquet(f"{data_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return df.repartition(parallelism, df.columns[0]) if fits_one_task(df) else df


def get_site_columns() -> site_quality.SiteColumns:
    """Use ``source`` as the host and ``lang`` as the path, since documents have no URL."""
    return site_quality.SiteColumns(host=F.col("source"), path=F.col("lang"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    archive_dir = new_work_folder(spark, "web-archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    records = warc.read_archives(
        warc.list_archives(spark, archive_dir), with_content=False
    )
    return warc.resolve_revisits(materialize(records, "web-records")).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the notices that declare them."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "notices")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen line runs and boilerplate removed."""
    cleaned = line_dedup.delete_runs_and_boilerplate(
        read_table(spark, data_dir, "documents")
    )
    n_deleted_lines = F.size("deleted_lines").cast("long").alias("n_deleted_lines")
    return cleaned.select(
        "doc_id", "text", n_deleted_lines, "deleted_lines", "boilerplate_lines"
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = pieces.encode(docs, PieceModel.load(model_path), verify=True)
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation to shards when ``MIX_CONFIG`` is met exactly."""
    exact_config = replace(MIX_CONFIG, whole_documents=False)
    return mixing.plan_mix(
        read_table(spark, data_dir, "documents"), exact_config
    ).usage()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 90% over word trigrams."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.find_similar_groups(
        docs, jaccard.SimilarityConfig(width=3, percent=90)
    )


def quality_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability given its text and site, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    model = site_quality.train(docs, read_table(spark, data_dir, "labels"))
    return site_quality.classify(docs, model, get_site_columns())


def quality_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and the results of the rules and n-gram classifier."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_rules.train(docs, read_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = quality_rules.apply_rules(docs, model)
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "probability")


def describe_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each node of the turns' prefix trie with a digest of the conversations ending there.

    Each byte of text counts as one token.
    """
    trie = prefix_trie.build_trie(turns, conversations)
    digests = prefix_trie.compute_end_digests(trie.ends).hint("merge")
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-trigram SimHash and its group at Hamming distance 3 or less."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(
        docs, simhash.SimHashConfig(width=3, max_distance=3)
    )
    fingerprint = F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's k-means cluster (k=8), cluster and total inertia, and centroid digest."""
    config = clustering.KMeansConfig(
        dimensions=64, clusters=8, rounds=10, scale=1024, seed=3
    )
    result = clustering.cluster_vectors(
        read_table(spark, data_dir, "embeddings"), config
    )
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    clusters = result.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(result.inertia).cast("long").alias("inertia"),
        digest.alias("centroid_sha256"),
    )
    # Safe to broadcast: there is only one row per cluster.
    joined = result.members.join(F.broadcast(clusters), "cluster")
    return joined.select(*result.members.columns, *clusters.columns[1:])
