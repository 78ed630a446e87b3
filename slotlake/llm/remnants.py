"""Near copies of which deleting repeated lines would leave only the lines that were changed.

Such a remnant no longer resembles its original, so no later search for near duplicates would find
it. Each document that loses runs is therefore compared, whole, with the one document that most of
them came from. Only those texts are shingled, and only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.llm.columns import document_key
from slotlake.llm.fingerprints import Sketcher
from slotlake.llm.jaccard import SimilarityConfig
from slotlake.operators.groups import salted_join
from slotlake.operators.sparse import bloom_join
from slotlake.session import checkpoint, materialize


def find_near_duplicates(
    docs: DataFrame, deletions: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Each ``document`` of :func:`line_dedup.repeated_lines` that is similar to its ``original``.

    An exact copy is not listed, since it loses all its lines anyway.
    """
    pairs = deletions.where("document.text_hash != original.text_hash")
    wanted = pairs.select(
        F.explode(F.array("document", "original")).alias("key")
    ).distinct()
    texts = docs.select(document_key().alias("key"), "text")
    every_shingle = Sketcher(similarity.width, scale=1).sketch("text")
    sets = materialize(
        bloom_join(texts, checkpoint(wanted).hint("merge"), ["key"])
        .dropDuplicates(["key"])
        .select("key", every_shingle.alias("shingles"))
        .withColumn("size", F.size("shingles").cast("long")),
        "remnant-shingles",
    )

    def with_both(rows: DataFrame, name: str) -> DataFrame:
        facts = sets.select("key", name).hint("merge")
        of_original = facts.toDF("original", f"original_{name}")
        joined = salted_join(rows, of_original, ["original"], spread_by=["document"])
        return joined.join(facts.toDF("document", name), "document")

    sizes = (F.col("size"), F.col("original_size"))
    percent = similarity.percent
    sized = with_both(pairs.select("document", "original"), "size")
    plausible = checkpoint(
        sized.where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
    )
    shared = F.size(F.array_intersect("shingles", "original_shingles")).cast("long")
    is_similar = (100 + percent) * shared >= percent * sum(sizes)
    return with_both(plausible, "shingles").where(is_similar).select("document")
