"""Deterministic keys and ids for the classes observed in snapshots."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions.json_text import unescape_emoji
from slotlake.functions.text import null_if_empty, trim_whitespace
from slotlake.operators.frames import compute_once
from slotlake.operators.groups import get_latest_per_group
from slotlake.operators.items import Field, field, parse_item_fields
from slotlake.sites import (
    BUILT_IN_SITES,
    DEFAULT_SITE_RULES,
    STABLE_GRID,
    SiteRules,
    SiteRegistry,
    matches_source_prefix,
)
from slotlake.tables import PAYLOAD_COLUMNS

UNKNOWN = "unknown"
ID_HEX_DIGITS = 32


def add_class_key(
    snapshots: DataFrame, sites: SiteRegistry = BUILT_IN_SITES
) -> DataFrame:
    """Add ``class_key``: the values of the key fields, lower-cased, trimmed and joined by ``|``.

    A field that is missing or empty in the item falls back to the column of the same name.
    """
    key_values, class_key = _build_key_columns(sites)
    parsed = parse_item_fields(snapshots, sites.fields(lambda rules: rules.key))
    # Computing the values and the key in one step generates a method too large to compile.
    return (
        compute_once(parsed, "_values", key_values)
        .withColumn("class_key", class_key)
        .drop("_values")
    )


@lru_cache
def _build_key_columns(sites: SiteRegistry) -> tuple[Column, Column]:
    """Return expressions for the array of key field values and the key built from ``_values``."""

    def resolve_field(name: Field) -> Column:
        item_value = F.when(~field(name).isin("", "[]"), field(name))
        return F.coalesce(item_value, *_fallback_column_text(name), F.lit(UNKNOWN))

    key_values = sites.choose(
        lambda rules: rules.key,
        lambda key_fields: F.array(*map(resolve_field, key_fields)),
    )
    max_key_fields = max(
        len(rules.key) for rules in (DEFAULT_SITE_RULES, *sites.families)
    )
    key_parts = (
        trim_whitespace(unescape_emoji(F.get("_values", index)))
        for index in range(max_key_fields)
    )
    return key_values, F.lower(F.concat_ws("|", *key_parts))


def _fallback_column_text(name: Field) -> list[Column]:
    if name in ("start_ts", "end_ts"):
        return [F.date_format(name, "yyyy-MM-dd HH:mm:ssxxx")]
    return (
        [null_if_empty(F.col(name).cast("string"))]
        if name in ("item_uid", *PAYLOAD_COLUMNS)
        else []
    )


def add_class_id(
    snapshots: DataFrame, sites: SiteRegistry = BUILT_IN_SITES
) -> DataFrame:
    """Add ``class_key`` and ``class_id``, which combines the source with a digest of the key.

    Call this before applying repairs, which must not change ids.
    """
    digest = F.substring(F.sha2("class_key", 256), 1, ID_HEX_DIGITS)
    keyed = add_class_key(snapshots, sites)
    return compute_once(keyed, "class_id", F.concat("source", F.lit(":"), digest))


def source_from_class_id() -> Column:
    """Extract the source prefix from ``class_id``."""
    return F.left("class_id", F.length("class_id") - ID_HEX_DIGITS - 1)


def compare_keys(
    snapshots: DataFrame,
    rules: SiteRules = STABLE_GRID,
    sites: SiteRegistry = BUILT_IN_SITES,
) -> DataFrame:
    """Re-key a site family's classes using ``rules`` and count the old ids for each new id."""
    with_stable_id = add_class_id(
        snapshots.where(matches_source_prefix(rules)), SiteRegistry((rules,))
    )
    with_both_ids = add_class_id(
        with_stable_id.withColumnRenamed("class_id", "stable_id"), sites
    )
    per_old_id = get_latest_per_group(
        with_both_ids,
        ["stable_id", "source", "class_id"],
        ["id", "scraped_at"],
        F.count("*").alias("observations"),
    )
    return get_latest_per_group(
        per_old_id,
        ["stable_id", "source"],
        ["id"],
        F.sum("observations").alias("observations"),
        F.count("*").alias("default_ids"),
    ).withColumnRenamed("id", "latest_snapshot_id")


def recompute_class_ids(
    silver: DataFrame, sites: SiteRegistry = BUILT_IN_SITES
) -> DataFrame:
    """Recompute each silver row's ``class_id`` from its snapshot data, keeping the ``old_id``.

    Rows without snapshot lineage, such as manually entered ones, keep their existing id.
    """
    as_snapshots = silver.withColumnRenamed("class_id", "old_id").withColumns(
        {"raw": F.col("raw_data"), "item_uid": F.lit(None).cast("string")}
    )
    has_lineage = F.isnotnull("raw_data") & F.isnotnull("source_snapshot_id")
    class_id = F.when(has_lineage, F.col("class_id")).otherwise(F.col("old_id"))
    rekeyed = add_class_id(as_snapshots, sites).withColumn("class_id", class_id)
    return rekeyed.select(*silver.columns, "old_id")


def merge_duplicate_classes(rekeyed: DataFrame) -> DataFrame:
    """Deduplicate by ``class_id``, keeping the latest row and breaking ties by lowest ``old_id``.

    The retained row's ``old_id`` becomes ``kept_id``. ``first_seen_at`` is the earliest in the
    group, and ``merged_rows`` is the group's row count.
    """
    sort_key = F.struct((-F.unix_micros("last_scraped_at")).alias("age"), "old_id")
    row_values = F.struct(*rekeyed.drop("class_id", "first_seen_at").columns)
    merged = rekeyed.groupBy("class_id").agg(
        F.min_by(row_values, sort_key).alias("kept"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.count("*").alias("merged_rows"),
    )
    return (
        merged.select("*", "kept.*").drop("kept").withColumnRenamed("old_id", "kept_id")
    )
