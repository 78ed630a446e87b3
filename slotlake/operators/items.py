"""Parse and access the fields of the JSON item stored in the ``raw`` column."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions import json_text

DETAILS_FIELD = "details"


@dataclass(frozen=True)
class DetailField:
    """Element ``index`` of an item's ``details`` array, if it has at least ``min_length`` elements."""

    index: int
    min_length: int = 0


Field = str | DetailField


def parse_item_fields(
    df: DataFrame, fields: Iterable[Field] = (), only_if: Column | None = None
) -> DataFrame:
    """Parse the given fields of ``raw`` in one pass, into columns that :func:`field` reads.

    Fields are null unless ``raw`` is exactly one valid JSON object, as indicated by ``is_object``.
    Rows that do not satisfy ``only_if`` are not parsed and also get null fields.
    """
    field_names = sorted(
        {DETAILS_FIELD, *(name for name in fields if isinstance(name, str))}
    )
    parser = json_text.StrictJsonParser.object_with(field_names)
    columns = [_safe_column_name(name) for name in field_names]
    raw = F.col("raw") if only_if is None else F.when(only_if, F.col("raw"))
    item = parser.value(F.col("_parsed"))
    return (
        df.drop(*columns)
        .withColumn("_parsed", parser.parse(raw))
        # The generator blocks pushdown of field filters, each of which would re-parse the JSON.
        .select("*", F.inline(F.array(item)).alias(*columns))
        .withColumns({"is_object": item.isNotNull(), "_details": details()})
        .drop("_parsed")
    )


@cache
def field(name: Field | None) -> Column:
    """Return a parsed field as a string; null if missing, JSON null, or ``name`` is ``None``."""
    if name is None:
        return F.lit(None).cast("string")
    if isinstance(name, str):
        return F.col(_safe_column_name(name))
    value = F.get("_details", name.index)
    if name.min_length > name.index + 1:
        return F.when(F.array_size("_details") >= name.min_length, value)
    return value


@cache
def details() -> Column:
    """Return the elements of the parsed item's ``details``, or null if it is not an array."""
    is_array = json_text.is_array_field(
        F.col("raw"), DETAILS_FIELD, field(DETAILS_FIELD)
    )
    return F.when(is_array, json_text.elements(field(DETAILS_FIELD)))


def _safe_column_name(name: str) -> str:
    """Return the column name for a field, hex-encoding names that are not lowercase identifiers.

    JSON keys are case-sensitive but Spark column names are not, so ``Date`` and ``date`` would
    otherwise collide.
    """
    is_safe = name.isidentifier() and name.islower()
    return f"_field_{name}" if is_safe else f"_field{name.encode().hex()}"
