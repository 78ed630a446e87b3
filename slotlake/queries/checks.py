"""Data quality checks for raw items, bronze and silver."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.operators import (
    bookings,
    classes,
    duplicates,
    merge,
    observations,
    outages,
    quality,
)
from slotlake.operators.frames import union_by_name
from slotlake.operators.items import field
from slotlake.operators.repair import repair
from slotlake.plans import reporting
from slotlake.queries.inputs import AS_OF, read, read_for_parsing
from slotlake.queries.studies import clean_class_dates
from slotlake.sites import CARD, matches_source_prefix
from slotlake.tables import (
    BRONZE,
    RAW_ITEMS,
    REFRESH_LOG,
    REFRESH_LOG_32_BIT,
    RUNS,
    SILVER,
)


def silver_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing names, missing times and invalid counts in silver, per studio."""
    return reporting.build_silver_audit_report(read(spark, data_dir, SILVER))["defects"]


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each silver column, per studio."""
    return quality.compute_completeness(read(spark, data_dir, SILVER))


def duplicate_class_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate classes stored in silver under different IDs."""
    return duplicates.find_duplicate_groups(read(spark, data_dir, SILVER))


def link_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link silver rows that likely represent the same class with changed labels."""
    return duplicates.link_classes(read(spark, data_dir, SILVER))


def sample_classes_per_source(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample three random classes per studio for inspection."""
    return classes.sample_per_source(read(spark, data_dir, SILVER), seed=seed).select(
        "source",
        "sample_no",
        "class_id",
        "class_name",
        "instructor",
        "location",
        "start_ts",
        "capacity",
        "spots_available",
    )


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all card observations with a duplicate source, name, date and hour."""
    cards = read_for_parsing(spark, data_dir, BRONZE).where(matches_source_prefix(CARD))
    keys = ["source", "title", "date_text", "slot"]
    parsed_cards = observations.add_raw_text_fields(cards).withColumn(
        "title", field("name")
    )
    return duplicates.find_duplicate_rows(
        parsed_cards.select("id", *keys, "instructor", "scraped_at"), keys
    )


def missing_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required fields missing from the items of each pending capture."""
    return quality.missing_fields(read(spark, data_dir, RAW_ITEMS))


def raw_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift: each site's raw fields, their frequency and first/last seen times."""
    return quality.profile_field_drift(read_for_parsing(spark, data_dir, BRONZE))


def unparsable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date strings that fail to parse, with occurrence counts per studio."""
    return quality.find_unparsable_dates(clean_class_dates(spark, data_dir))


def flag_short_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size of each capture run with the typical run size for its source."""
    return quality.flag_short_captures(
        read(spark, data_dir, RUNS), read(spark, data_dir, BRONZE)
    )


def capture_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find each source's data gaps longer than a day, and count the classes starting in them."""
    gaps = outages.find_delivery_gaps(
        read(spark, data_dir, BRONZE), read(spark, data_dir, RUNS), as_of
    )
    return outages.add_affected_class_counts(gaps, read(spark, data_dir, SILVER))


def reconcile_latest_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver against bronze for each slot."""
    return quality.reconcile(
        read(spark, data_dir, SILVER), read(spark, data_dir, BRONZE)
    )


def missed_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find classes that are missing or stale in silver because of late-arriving captures."""
    high_water_mark = merge.get_high_water_mark(
        read(spark, data_dir, REFRESH_LOG), as_of
    )
    snapshots = read_for_parsing(spark, data_dir, BRONZE)
    runs = read(spark, data_dir, RUNS)
    silver = read(spark, data_dir, SILVER)
    return merge.find_missed_snapshots(
        silver, merge.filter_registered_snapshots(snapshots, runs), high_water_mark
    )


def count_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each site counts booked or free places, going by how its counts move."""
    repaired = repair(read_for_parsing(spark, data_dir, BRONZE))
    return bookings.infer_count_direction(bookings.filter_pre_start_readings(repaired))


def recent_refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent refreshes and the five most recent failures."""
    refresh_log = REFRESH_LOG_32_BIT.conform(read(spark, data_dir, REFRESH_LOG)).select(
        "id",
        "run_id",
        "started_at",
        "completed_at",
        "status",
        "records_processed",
        "records_inserted",
        "records_updated",
        "records_cancelled",
        "error_message",
    )
    run_lists = {
        "recent": quality.recent_refreshes(refresh_log, 10),
        "failed": quality.recent_refreshes(refresh_log, 5, status="failed"),
    }
    return union_by_name(
        *(
            df.select(F.lit(name).alias("list_name"), "*")
            for name, df in run_lists.items()
        )
    )
