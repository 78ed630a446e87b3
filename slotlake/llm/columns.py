"""Column expressions shared by the corpus operators. All run in the JVM, without Python UDFs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.operators.frames import unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split ``text`` into words on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``. Null yields 0."""
    return F.size(words(text)).cast("long")


def first_words(text: Column | str, count: Column) -> Column:
    """Truncate ``text`` to its first ``count`` words, preserving the original whitespace."""
    tokens = F.regexp_extract_all(text, F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0)
    return F.array_join(F.slice(tokens, 1, count.cast("int")), "")


def document_key() -> Column:
    """Build a composite key that identifies a document and sorts by ``doc_id``, nulls first.

    The key is never null, and distinguishes rows with the same id but different text.
    """
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def get_columns(df: DataFrame) -> list[Column]:
    """Return all columns of ``df``, quoting their names to handle special characters."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def apply_preserving_columns(
    df: DataFrame,
    added_columns: Sequence[str],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``operator`` and drop its ``added_columns``, preserving same-named input columns."""
    aliases = {
        name: unique_column_name(df, f"_own_{name}".lower())
        for name in df.columns
        if name.lower() in added_columns
    }
    result = operator(df.withColumnsRenamed(aliases)).drop(*added_columns)
    restored = result.withColumnsRenamed(
        {alias: name for name, alias in aliases.items()}
    )
    return restored.select(get_columns(df))
