"""Threshold-scaled sketches of texts (FracMinHash; Irber et al., 2022).

A sketch keeps every shingle whose hash lies in the lowest fraction of the hash range. All texts
thus sample the same shingles, and a sketch grows with its text. Unlike with sketches of a fixed
size, a page can be looked for in a book, and the sketches of parts merge into that of the whole.

Only built-in functions are used, and fingerprinting shuffles nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions.binding import let
from slotlake.llm.columns import document_key, words
from slotlake.operators.groups import salted_join
from slotlake.session import checkpoint


@dataclass(frozen=True)
class Sketcher:
    """Sketches that keep one in ``scale`` of the shingles of ``width`` lower-cased words.

    A sketch is a sorted array of distinct, non-negative hashes. Sketches can be compared only if
    they were made with the same settings.
    """

    width: int = 5
    scale: int = 8

    def __post_init__(self) -> None:
        if self.width < 1 or self.scale < 1:
            raise ValueError("width and scale must be at least 1")

    @property
    def max_hash(self) -> int:
        """The largest hash that is retained."""
        return (2**63 - 1) // self.scale

    def sketch(self, text: Column | str) -> Column:
        """The sketch of a whole text; empty if it is null or has no words.

        Fewer than ``width`` words make one shingle. A text too short to have a hash below the
        threshold is represented by its smallest hash, so that short texts do not all look alike.
        """

        def shingle_hashes(all_words: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(all_words) - self.width + 1, F.lit(1))
            )
            hashes = F.transform(
                starts,
                lambda at: F.shiftrightunsigned(
                    F.xxhash64(F.slice(all_words, at, self.width)), 1
                ),
            )
            return F.when(F.size(all_words) > 0, hashes).otherwise(
                F.array().cast("array<long>")
            )

        return self._reduce(let(words(F.lower(text)), shingle_hashes))

    def merge(self, *sketches: Column | str) -> Column:
        """The sketch of all shingles of the given sketches' texts."""
        return self._reduce(F.concat(*sketches))

    def retained(self, sketch: Column | str) -> Column:
        """The hashes below the threshold: an unbiased sample of the text's shingles."""
        return F.filter(sketch, lambda value: value <= self.max_hash)

    def containment(self, part: Column | str, whole: Column | str) -> Column:
        """The estimated share of ``part``'s shingles that ``whole`` has.

        It is null if ``part`` has no hash below the threshold. The size of ``whole`` does not
        affect the accuracy.
        """
        return let(
            self.retained(part),
            lambda sample: F.try_divide(
                F.size(F.array_intersect(sample, whole)), F.size(sample)
            ),
        )

    def _reduce(self, hashes: Column) -> Column:
        def or_smallest(all_hashes: Column) -> Column:
            smallest = F.array_compact(F.array(F.array_min(all_hashes)))
            return F.sort_array(F.array_union(self.retained(all_hashes), smallest))

        return let(hashes, or_smallest)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """The estimated Jaccard similarity of two sketches' texts; 1 if neither has words."""
    shared = F.size(F.array_intersect(left, right))
    share = let(
        shared, lambda both: F.try_divide(both, F.size(left) + F.size(right) - both)
    )
    return F.coalesce(share, F.lit(1.0))


def serialize_sketch(sketch: Column | str) -> Column:
    """A sketch as hexadecimal numbers between spaces, for stores that have no arrays."""
    return F.array_join(F.transform(sketch, lambda value: F.hex(value)), " ")


def deserialize_sketch(text: Column | str) -> Column:
    """The sketch that :func:`to_text` wrote."""
    return F.transform(words(text), lambda value: F.conv(value, 16, 10).cast("long"))


def with_sketches(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Every row of ``docs`` with the ``sketch`` of its ``text``, replacing any such column.

    A sketch depends on the text alone, so ids and other columns may be null or repeated.
    """
    return docs.withColumn("sketch", sketcher.sketch("text"))


def estimate_containment(
    docs: DataFrame, corpus: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """For each document, ``doc_id`` and the estimated share of it that is anywhere in ``corpus``.

    The corpus's merged sketch is kept as rows, so it may be of any size. ``containment`` is null
    where ``n_sampled`` is 0. Rows with the same id and text are one document.
    """
    sample = sketcher.retained(sketcher.sketch("text"))
    merged = corpus.select(F.explode_outer(sample).alias("hash")).distinct()
    sampled = checkpoint(
        docs.select(document_key().alias("document"), sample.alias("sample"))
        .select("document", F.explode_outer("sample").alias("hash"))
        .distinct()
    )
    found = merged.withColumn("found", F.lit(True))
    return (
        salted_join(sampled, found, ["hash"], "left", spread_by=["document"])
        .groupBy("document")
        .agg(F.count("hash").alias("n_sampled"), F.count("found").alias("n_found"))
        .withColumn("containment", F.try_divide("n_found", "n_sampled"))
        .select("document.doc_id", "n_sampled", "containment")
    )
