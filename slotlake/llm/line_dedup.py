"""Deleting runs of lines that occurred earlier in a corpus, by winnowing over line hashes.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the smallest hash of every window. All
copies of a run that fills a window select the same line, so positions are joined on the selected
lines only. Each match is then extended to the lines before and after it.

A line such as a cookie notice may be selected in millions of unrelated places. So matches are not
extended pair by pair: all positions of a line are extended at once, and grouped by what they
reach. The result is exact and the work is linear, however often a line repeats.

Boilerplate that is too short to be a run is found apart from this, by counting every line.

Only built-in functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions.binding import let
from slotlake.llm.columns import WORD_PATTERN, document_key, empty_if_null
from slotlake.operators.frames import unique_column_name
from slotlake.operators.groups import salted_join
from slotlake.session import checkpoint, materialize

# The columns that deleting adds.
REPORT_COLUMNS = ("deleted_lines", "boilerplate_lines")

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"


@dataclass(frozen=True)
class BoilerplateThreshold:
    """A line of any length is boilerplate if the corpus has a copy ``per`` so many documents.

    As a rate, that means the same at every size. ``min_copies`` keeps chance repeats in a small
    corpus out of it. A line without a letter or digit, such as a closing brace, is structure.
    """

    per: int = 1000
    min_copies: int = 10

    def copies(self, documents: int) -> int:
        """The copies that make a line boilerplate among this many documents."""
        return max(math.ceil(documents / self.per), self.min_copies)


@dataclass(frozen=True)
class MinRunLength:
    """A repeated run is deleted if it has this many ``lines``, or fewer with this many ``chars``.

    Shorter repeats, such as a heading or a greeting, are normal in unrelated texts. With
    ``lines=1`` every repeated line goes. The work per match grows with the square of ``lines``.
    """

    lines: int = 3
    chars: int = 200

    def __post_init__(self) -> None:
        if self.lines < 1:
            raise ValueError("A run has at least one line")

    @property
    def span(self) -> int:
        """The most lines that a match is extended to. Two are needed to enclose blank lines."""
        return max(self.lines, 2)


def delete_repeated_runs(
    docs: DataFrame,
    minimum: MinRunLength = MinRunLength(),
    boilerplate: BoilerplateThreshold | None = None,
) -> DataFrame:
    """``docs`` with later repeated runs deleted from ``text``, and their ``deleted_lines``.

    Lines end at line feeds, are compared exactly and are numbered from 0. Of equal runs, that with
    the lowest ``doc_id`` (null first) and then the lowest line number stays, also within one text.
    Blank lines neither count in a run nor break it, and go only from inside a deleted run.
    With ``boilerplate``, the later copies of such lines go too; those that no run explains are also
    listed as ``boilerplate_lines``.

    Every row is returned, with its other columns as they were. A text that loses all its lines
    becomes empty; null and empty texts stay as they are. Rows with the same id and text are one
    document and get the same result. Rows that share only the id are ordered by their text's hash.
    """
    return delete_lines(docs, find_repeated_lines(docs, minimum, boilerplate))


def delete_lines(
    docs: DataFrame, deletions: DataFrame, whole: DataFrame | None = None
) -> DataFrame:
    """Apply :func:`repeated_lines` to ``docs``. Those of its documents in ``whole`` go entirely."""
    if whole is not None:
        marked = whole.withColumn("goes", F.lit(True)).hint("merge")
        deletions = deletions.join(marked, "document", "left")
    key = unique_column_name(docs, "_document")
    found = unique_column_name(docs, "_lines")
    facts = F.struct(*deletions.drop("document", "original").columns)
    packed = deletions.select(F.col("document").alias(key), facts.alias(found))
    # A hash join leaves the texts unsorted; its table is a few numbers for each text of the task.
    joined = docs.join(
        packed.hint("shuffle_hash"), document_key() == F.col(key), "left"
    )
    if whole is not None:
        joined = joined.where(F.col(found)["goes"].isNull())
    none = F.array().cast("array<int>")
    deleted, in_runs = (
        F.coalesce(F.col(found)[name], none) for name in ("lines", "in_runs")
    )
    text = F.when(F.col(found).isNull(), F.col("text")).otherwise(
        _remove_line_numbers(deleted)
    )
    report = zip(REPORT_COLUMNS, (deleted, F.array_except(deleted, in_runs)))
    return joined.withColumns({"text": text, **dict(report)}).drop(key, found)


def delete_runs_and_boilerplate(docs: DataFrame) -> DataFrame:
    """:func:`delete_repeated_runs`, which here also deletes the later copies of frequent lines."""
    return delete_repeated_runs(docs, boilerplate=BoilerplateThreshold())


def find_repeated_lines(
    docs: DataFrame,
    minimum: MinRunLength = MinRunLength(),
    boilerplate: BoilerplateThreshold | None = None,
) -> DataFrame:
    """For each ``document`` that loses any, the sorted numbers of those ``lines``.

    ``in_runs`` are those that are not just boilerplate, and most of them come from ``original``.
    """
    positions = materialize(winnow(docs, minimum), "line-fingerprints")
    shared = positions.groupBy("fingerprint").count().where("count > 1").drop("count")
    matches = salted_join(
        positions,
        shared,
        ["fingerprint"],
        "left_semi",
        spread_by=["document", "numbers"],
    )
    runs = _extend_matches(matches, minimum).withColumns(
        {"min_copies": F.lit(2), "is_run": F.lit(True)}
    )
    if boilerplate is not None:
        runs = runs.unionByName(
            _find_frequent_lines(docs, boilerplate.copies(docs.count()))
        )
    runs = checkpoint(runs)

    place = F.struct("document", "first_line")
    originals = (
        runs.groupBy("run", "min_copies")
        .agg(F.min(place).alias("original"), F.count("*").alias("copies"))
        .where("copies >= min_copies")
        .select("run", "original")
    )
    later = salted_join(
        runs, originals, ["run"], spread_by=["document", "first_line"]
    ).where(place > F.col("original"))
    is_run = F.col("is_run")
    return checkpoint(
        later.withColumn("line", F.explode(F.sequence("first_line", "last_line")))
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set("line")).alias("lines"),
            F.collect_set(F.when(is_run, F.col("line"))).alias("in_runs"),
            F.mode(F.when(is_run, F.col("original.document")), True).alias("original"),
        )
    )


def winnow(docs: DataFrame, minimum: MinRunLength = MinRunLength()) -> DataFrame:
    """One row for each line whose hash, its ``fingerprint``, is the smallest of some window.

    A window is the shortest run from a line that is long enough to be deleted. ``hashes``,
    ``lengths`` and ``numbers`` describe the non-blank lines that a match can be extended to; the
    selected line is at index ``own`` of them.
    """
    reach = minimum.span - 1

    def window_minimum(lines: Column, start: Column) -> Column:
        """The index of the smallest line in the window from ``start``; null past the end."""
        candidates = []
        chars = F.lit(0)
        chosen = F.when(F.lit(False), F.lit(None).cast("int"))
        for step in range(minimum.lines):
            line = F.get(lines, start + step)
            candidates.append(
                F.struct(line["hash"].alias("hash"), (start + step).alias("index"))
            )
            chars = chars + line["length"]
            is_full = (
                chars.isNotNull()
                if step + 1 == minimum.lines
                else chars >= minimum.chars
            )
            chosen = chosen.when(is_full, F.array_min(F.array(*candidates))["index"])
        return chosen

    def with_surroundings(lines: Column, index: Column) -> Column:
        own = F.least(index, F.lit(reach))
        around = F.slice(lines, index - own + 1, own + 1 + reach)
        return F.struct(own.alias("own"), around.alias("around"))

    def selected(lines: Column) -> Column:
        minima = F.transform(lines, lambda _, start: window_minimum(lines, start))
        indexes = F.array_distinct(F.array_compact(minima))
        return F.transform(indexes, lambda index: with_surroundings(lines, index))

    return (
        docs.select(
            document_key().alias("document"), let(_lines(), selected).alias("selected")
        )
        .select("document", F.inline_outer("selected"))
        .where("own IS NOT NULL")
        .select(
            "document",
            F.col("around")[F.col("own")]["hash"].alias("fingerprint"),
            "own",
            F.col("around.hash").alias("hashes"),
            F.col("around.length").alias("lengths"),
            F.col("around.number").alias("numbers"),
        )
    )


def _lines(holding: str = WORD_PATTERN) -> Column:
    """The hash, length and number of every line that holds this pattern."""

    def described(line: Column, number: Column) -> Column:
        facts = {"hash": F.xxhash64(line), "length": F.length(line), "number": number}
        return F.when(
            line.rlike(holding), F.struct(*(v.alias(k) for k, v in facts.items()))
        )

    return F.array_compact(F.transform(F.split(empty_if_null("text"), "\n"), described))


def _find_frequent_lines(docs: DataFrame, copies: int) -> DataFrame:
    """Each place of the lines that may have so many ``copies``, as a ``run`` of one line.

    Equal rows are one document, so their places are given once, and must be counted again.
    """
    worded = F.inline_outer(_lines(_LETTER_OR_DIGIT))
    described = docs.select(document_key().alias("document"), worded)
    lines = materialize(
        described.where("hash IS NOT NULL").drop("length"), "line-hashes"
    )
    frequent = (
        lines.groupBy("hash").count().where(F.col("count") >= copies).drop("count")
    )
    places = salted_join(
        lines, frequent, ["hash"], "left_semi", spread_by=["document", "number"]
    )
    return places.distinct().select(
        F.col("hash").alias("run"),
        "document",
        F.col("number").alias("first_line"),
        F.col("number").alias("last_line"),
        F.lit(copies).alias("min_copies"),
        F.lit(False).alias("is_run"),
    )


def _extend_matches(matches: DataFrame, minimum: MinRunLength) -> DataFrame:
    """Extend each match backwards and forwards to every ``run`` that is long enough to delete.

    Extensions stop at ``minimum.span``: a longer run is the union of such overlapping ones, each
    of which holds a selected line.
    """
    shapes = [
        F.struct(F.lit(back).alias("back"), F.lit(size).alias("size"))
        for size in range(1, minimum.span + 1)
        for back in range(size)
    ]
    first = F.col("own") - F.col("back")
    size = F.col("size")
    chars = sum(
        F.when(size > step, F.get("lengths", first + step)).otherwise(0)
        for step in range(minimum.span)
    )
    return (
        matches.select("*", F.inline(F.array(*shapes)))
        .where((first >= 0) & (first + size <= F.size("hashes")))
        .where((size >= minimum.lines) | (chars >= minimum.chars))
        .select(
            F.xxhash64("back", F.slice("hashes", first + 1, size)).alias("run"),
            "document",
            F.get("numbers", first).alias("first_line"),
            F.get("numbers", first + size - 1).alias("last_line"),
        )
    )


def _remove_line_numbers(numbers: Column) -> Column:
    def joined(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    return let(F.split("text", "\n"), joined)
