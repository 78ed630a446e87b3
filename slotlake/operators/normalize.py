"""Map raw items of any shape to the bronze schema. Invalid values never drop an item."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions.dates import parse_numeric_date, parse_slot_times
from slotlake.functions.text import parse_int, null_if_empty, pieces, trim_whitespace
from slotlake.operators.items import Field, field, parse_item_fields
from slotlake.sites import BUILT_IN_SITES, DEFAULT_ALIASES, SiteRegistry


def resolve_fields(items: DataFrame, sites: SiteRegistry = BUILT_IN_SITES) -> DataFrame:
    """Add the common text columns, each from its first alias that is neither null nor empty."""
    fields = sites.fields(
        lambda rules: chain(*DEFAULT_ALIASES.values(), *rules.aliases.values())
    )
    columns = {name: _resolve_field(name, sites) for name in DEFAULT_ALIASES}
    return parse_item_fields(items, fields).withColumns(columns)


@lru_cache
def _resolve_field(name: str, sites: SiteRegistry) -> Column:
    def coalesce_aliases(field_config: tuple[Sequence[Field], str | None]) -> Column:
        aliases, default = field_config
        candidates = [null_if_empty(field(alias)) for alias in aliases]
        return F.coalesce(*candidates, F.lit(default).cast("string"))

    return sites.choose(
        lambda rules: (
            rules.aliases.get(name, DEFAULT_ALIASES[name]),
            rules.defaults.get(name),
        ),
        coalesce_aliases,
    )


def add_parsed_counts(items: DataFrame, column: str = "occupancy_text") -> DataFrame:
    """Parse ``3 / 8``, ``3/8`` or ``3 of 8`` into ``spots_available`` and ``capacity``.

    Both are null unless the text is exactly two integers. Implausible numbers are kept.
    """
    parts = pieces(F.replace(F.col(column), F.lit(" of "), F.lit("/")), "/")
    is_valid = (
        (F.array_size("_sides") == 2) & F.isnotnull("_left") & F.isnotnull("_right")
    )
    return (
        items.withColumn("_sides", parts)
        .withColumns(
            {
                "_left": parse_int(trim_whitespace(F.get("_sides", 0))),
                "_right": parse_int(trim_whitespace(F.get("_sides", 1))),
            }
        )
        .withColumns(
            {
                "capacity": F.when(is_valid, F.col("_right")),
                "spots_available": F.when(is_valid, F.col("_left")),
            }
        )
        .drop("_sides", "_left", "_right")
    )


def add_slot_times(
    items: DataFrame, date_column: str = "date_text", time_column: str = "time_text"
) -> DataFrame:
    """Parse a numeric date and a 24-hour time slot into ``start_ts`` and ``end_ts``."""
    start, end = parse_slot_times(F.col("_date"), F.col(time_column))
    return (
        items.withColumn("_date", parse_numeric_date(F.col(date_column)))
        .withColumns({"start_ts": start, "end_ts": end})
        .drop("_date")
    )


def normalize(items: DataFrame, sites: SiteRegistry = BUILT_IN_SITES) -> DataFrame:
    """Add all bronze columns derived from the raw item. Requires ``source`` and ``raw``."""
    return add_slot_times(add_parsed_counts(resolve_fields(items, sites)))
