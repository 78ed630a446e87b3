"""Clean, deduplicate and filter observations using the raw text scraped from each site.

Silver keeps one state per class. Occupancy analysis needs every observation, and reads the raw
item because many sites' dates and counts are null in the stored columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions.dates import parse_date, swap_day_and_month
from slotlake.functions.occupancy import COUNT_SEPARATOR
from slotlake.functions.text import (
    parse_int,
    parse_int_part,
    extract_first_number,
    get_split_part,
    trim_whitespace,
)
from slotlake.operators.frames import compute_once
from slotlake.operators.groups import get_latest_per_group, add_row_numbers, recency
from slotlake.operators.items import field, parse_item_fields
from slotlake.session import checkpoint
from slotlake.sites import (
    BUILT_IN_SITES,
    MODAL,
    ListingFields,
    SiteRules,
    SiteRegistry,
    matches_source_prefix,
)

CLASS_COLUMNS = ("source", "class_date", "slot", "title", "detail")


def add_raw_text_fields(
    df: DataFrame, sites: SiteRegistry = BUILT_IN_SITES
) -> DataFrame:
    """Add the item's ``date_text``, ``slot`` and ``occupancy`` exactly as scraped.

    The other fields used in this module are parsed in the same pass.
    """

    def get_required_fields(rules: SiteRules) -> list[str]:
        listing = rules.listing
        listing_fields = (
            (listing.title, listing.detail, *listing.readable_key) if listing else ()
        )
        return [
            "date",
            "instructor",
            "scraped_at",
            rules.slot,
            rules.occupancy,
            *listing_fields,
        ]

    return parse_item_fields(df, sites.fields(get_required_fields)).withColumns(
        {
            "date_text": field("date"),
            "slot": sites.choose(lambda rules: rules.slot, field),
            "occupancy": sites.choose(lambda rules: rules.occupancy, field),
        }
    )


def add_class_date(df: DataFrame) -> DataFrame:
    """Add ``class_date``, parsed from ``date_text``; null if no supported format matches."""
    trimmed = df.withColumn("_trimmed", trim_whitespace(F.col("date_text")))
    class_date = parse_date(F.col("_trimmed"), F.col("scraped_at"))
    return compute_once(trimmed, "class_date", class_date).drop("_trimmed")


def repair_swapped_dates(df: DataFrame) -> DataFrame:
    """Add ``fixed_text`` (``date_text`` with day and month swapped) and a ``changed`` flag."""
    return df.withColumn(
        "fixed_text", swap_day_and_month(F.col("date_text"))
    ).withColumn("changed", ~F.col("fixed_text").eqNullSafe(F.col("date_text")))


def add_lenient_counts(df: DataFrame) -> DataFrame:
    """Add the leading, left and right counts from ``occupancy``, each parsed independently."""
    without_spaces = F.replace("occupancy", F.lit(" "))
    return df.withColumns(
        {
            "leading_count": extract_first_number(F.col("occupancy")),
            "left_count": parse_int(get_split_part(without_spaces, "/", 0)),
            "right_count": parse_int(get_split_part(without_spaces, "/", 1)),
        }
    )


def _build_listing_column(
    sites: SiteRegistry, build_column: Callable[[ListingFields], Column]
) -> Column:
    return sites.choose(
        lambda rules: rules.listing,
        lambda listing: (
            build_column(listing) if listing else F.lit(None).cast("string")
        ),
    )


def add_readable_key(df: DataFrame, sites: SiteRegistry = BUILT_IN_SITES) -> DataFrame:
    """Add ``readable_key`` from ``class_date`` and the site's key fields; null if any is null."""

    def build_key_suffix(listing: ListingFields) -> Column:
        return F.concat(
            *(F.concat(F.lit("_"), field(name)) for name in listing.readable_key)
        )

    key = F.concat(
        F.col("class_date").cast("string"),
        _build_listing_column(sites, build_key_suffix),
    )
    return df.withColumn("readable_key", key)


def get_latest_per_class(
    df: DataFrame, sites: SiteRegistry = BUILT_IN_SITES, ties: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the latest observation of each listed class, with its ``observations`` count.

    Classes are keyed by parsed date and raw text fields, so the same date in two formats maps to
    one class. Timestamp ties are broken by the lowest values in the ``ties`` columns.
    """
    listings = add_class_date(
        add_raw_text_fields(df.where(sites.has_listing()), sites)
    ).withColumns(
        {
            "title": _build_listing_column(sites, lambda listing: field(listing.title)),
            "detail": _build_listing_column(
                sites, lambda listing: field(listing.detail)
            ),
        }
    )
    return get_latest_per_group(
        listings,
        CLASS_COLUMNS,
        [*ties, "occupancy", "scraped_at"],
        F.count("*").alias("observations"),
        ties=ties,
    )


def get_latest_non_null_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest non-null value of each of ``columns``, grouped by ``keys``.

    Rows with a null key are dropped. A result row may combine values from several observations.
    """
    latest_values = [
        F.min_by(name, F.when(F.isnotnull(name), recency())).alias(name)
        for name in columns
    ]
    grouped = df.dropna(subset=list(keys)).groupBy(*keys)
    return grouped.agg(
        *latest_values,
        F.max("scraped_at").alias("last_scraped_at"),
        F.count("*").alias("observations"),
    )


def get_latest_pop_up_values(snapshots: DataFrame) -> DataFrame:
    """Return the latest non-null values for pop-up classes, whose fields are sometimes missing."""
    parsed = add_raw_text_fields(
        snapshots.where(matches_source_prefix(MODAL))
    ).withColumns(
        {
            "instructor": field("instructor"),
            "description": field("description"),
            "seen_text": field("scraped_at"),
        }
    )
    keys = ["source", "date_text", "slot", "instructor"]
    return get_latest_non_null_values(
        parsed, keys, ["occupancy", "description", "seen_text"]
    )


def prefer_titled_rows(latest: DataFrame) -> DataFrame:
    """Where rows from :func:`get_latest_per_class` share a slot, keep only those with a title.

    Adds ``slot_rows``, the number of rows in the slot before filtering.
    """
    numbered = add_row_numbers(
        checkpoint(latest), ["source", "class_date", "slot"], ["id"]
    )
    return (
        numbered.where((F.col("group_size") == 1) | F.isnotnull("title"))
        .drop("position")
        .withColumnRenamed("group_size", "slot_rows")
    )


def filter_observations(
    df: DataFrame, before: date | None = None, **filters: object
) -> DataFrame:
    """Filter observations by column equality and, optionally, ``class_date`` < ``before``."""
    for name, value in filters.items():
        df = df.where(F.col(name) == F.lit(value))
    return df if before is None else df.where(F.col("class_date") < before)


def filter_at_capacity(df: DataFrame, class_date: date | None = None) -> DataFrame:
    """Keep observations with an ``occupancy`` like ``5 / 5``. Adds ``places``, ``class_date``."""
    count, capacity = (
        parse_int_part(F.col("occupancy"), COUNT_SEPARATOR, index) for index in (0, 1)
    )
    at_capacity = add_class_date(
        df.where(count == capacity).withColumn("places", capacity)
    )
    return (
        at_capacity
        if class_date is None
        else at_capacity.where(F.col("class_date") == class_date)
    )
