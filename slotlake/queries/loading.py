"""Queries that read extracted items and saved capture files, and load them into bronze."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.operators import captures, dashboard
from slotlake.operators.frames import deduplicate_by_key
from slotlake.operators.identity import add_class_id
from slotlake.operators.items import details, field, parse_item_fields
from slotlake.operators.normalize import normalize, resolve_fields
from slotlake.plans import ingest, reporting, silver
from slotlake.queries.inputs import AS_OF, read, read_captures
from slotlake.sites import (
    BUILT_IN_SITES,
    DEFAULT_ALIASES,
    GRID,
    SiteRules,
    matches_source_prefix,
)
from slotlake.sources.store import Store
from slotlake.tables import (
    BRONZE,
    BRONZE_WITH_ORIGIN,
    PAYLOAD_COLUMNS,
    RAW_ITEMS,
    SILVER,
)

# Example of user-defined rules for sites without built-in support.
CLUB_SITES = SiteRules(
    prefix="club-",
    aliases={
        "item_uid": ("ref",),
        "class_name": ("lesson",),
        "instructor": ("coach",),
        "location": ("room",),
        "date_text": ("day",),
        "time_text": ("slot",),
        "occupancy_text": ("places",),
    },
    defaults={"class_name": "Club Class"},
    key=("day", "slot", "lesson", "room"),
)


def resolve_item_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each item's raw fields to the canonical column names, without parsing the values."""
    items = deduplicate_by_key(read(spark, data_dir, RAW_ITEMS), "id")
    return resolve_fields(items).select("id", "source", *DEFAULT_ALIASES)


def save_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the pending items to an empty bronze table and return it."""
    store = Store.scratch(spark)
    ingest.save_items(store, read(spark, data_dir, RAW_ITEMS))
    return store.read(BRONZE)


def ingest_custom_source(
    spark: SparkSession, data_dir: str, rules: SiteRules = CLUB_SITES
) -> DataFrame:
    """Normalize all items and assign class IDs, using ``rules`` alongside the built-in rules."""
    sites = BUILT_IN_SITES.register(rules)
    snapshots = normalize(
        deduplicate_by_key(read(spark, data_dir, RAW_ITEMS), "id"), sites
    )
    return add_class_id(snapshots, sites).select(
        "id",
        "source",
        "class_id",
        "item_uid",
        "class_name",
        "instructor",
        "location",
        "start_ts",
        "end_ts",
        "capacity",
        "spots_available",
    )


def capture_file_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the run record of each capture file, with source and time parsed from its name."""
    return captures.build_file_runs(read_captures(spark, data_dir)).select(
        "file_path",
        "file_name",
        "source",
        "scraped_at",
        "time_from",
        "is_valid",
        "git_sha",
        "run_id",
    )


def read_capture_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items of all capture files, with their JSON container and field names."""
    field_names = F.sort_array(F.array_distinct(F.json_object_keys("raw"))).alias(
        "field_names"
    )
    items = captures.file_items(read_captures(spark, data_dir))
    return items.select("file_path", "pos", "container", field_names, "raw")


def flatten_week_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the grid sites' capture files to one row per class, with its day label and date."""
    items = captures.class_items(read_captures(spark, data_dir)).where(
        matches_source_prefix(GRID)
    )
    fields = ("week_day", "date", "status")
    return parse_item_fields(items, fields).select(
        "file_path",
        "pos",
        "source",
        *(field(name).alias(name) for name in fields),
        details().alias("details"),
    )


def _import_into_scratch_store(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark)
    ingest.import_files(store, read_captures(spark, data_dir))
    return store


def import_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the capture files into an empty bronze table and return it."""
    bronze = _import_into_scratch_store(spark, data_dir).read(BRONZE_WITH_ORIGIN)
    return bronze.select(
        "file_path",
        "pos",
        "run_id",
        "source",
        "item_uid",
        *PAYLOAD_COLUMNS,
        "scraped_at",
        "raw",
    )


def files_to_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the capture files through bronze and silver, and compute occupancy KPIs per studio."""
    store = _import_into_scratch_store(spark, data_dir)
    silver.rebuild(store, as_of, ties=["file_path", "pos"])
    kpis = dashboard.compute_kpis(store.read(SILVER))
    return kpis.where(F.col("scope") == "source").drop("scope", "cancelled_pct")


def file_study_latest_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation of each class in the capture files, without ingesting them."""
    report = reporting.build_capture_file_report(read_captures(spark, data_dir))
    return report["latest_classes"].select(
        "source",
        "class_date",
        "slot",
        "title",
        "detail",
        "occupancy",
        "scraped_at",
        "file_path",
        "observations",
    )
