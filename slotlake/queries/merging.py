"""Queries that run bronze-to-silver transformations, merge jobs and table maintenance."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.operators import history, identity, merge, repair
from slotlake.plans import derived, ingest, maintenance, retraction, silver
from slotlake.queries.inputs import AS_OF, read, read_for_parsing, create_scratch_store
from slotlake.session import new_work_folder
from slotlake.sources import csv_export
from slotlake.sources.folder import TableFolder
from slotlake.sources.store import Store
from slotlake.tables import BRONZE, RAW_ITEMS, REFRESH_LOG, RUNS, SILVER, STORED_TABLES

ARCHIVE_BEFORE = datetime(2025, 6, 16, tzinfo=UTC)
FAULTY_LOAD_DAY = date(2025, 6, 30)


def new_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the snapshots that the next refresh will process."""
    high_water_mark = merge.get_high_water_mark(
        read(spark, data_dir, REFRESH_LOG), as_of
    )
    batch = merge.get_new_snapshots(
        read(spark, data_dir, BRONZE), read(spark, data_dir, RUNS), high_water_mark
    )
    return batch.select(
        "id", "run_id", "source", "scraped_at", "run_started_at", "git_sha"
    )


def assign_class_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class key and class ID of each snapshot."""
    snapshots = identity.add_class_id(read_for_parsing(spark, data_dir, BRONZE))
    return snapshots.select("id", "source", "class_key", "class_id")


def rekey_grid_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group grid classes by their stable key and count the default IDs each was split into."""
    return identity.compare_keys(read_for_parsing(spark, data_dir, BRONZE))


def repair_snapshot_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each snapshot's start and end times, and flag the rows that needed it."""
    repaired = repair.repair_times(read_for_parsing(spark, data_dir, BRONZE))
    return repaired.selectExpr(
        "id", "source", "start_ts", "end_ts", "times_repaired AS repaired"
    )


def repair_snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each snapshot's capacity and available spots, and flag the rows that changed."""
    repaired = repair.repair_counts(read_for_parsing(spark, data_dir, BRONZE))
    return repaired.selectExpr(
        "id", "source", "capacity", "spots_available", "counts_repaired AS repaired"
    )


def refresh_silver(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run an incremental refresh and return silver with each row's merge action."""
    return silver.refresh(
        create_scratch_store(spark, data_dir, *STORED_TABLES), as_of
    ).classes


def refresh_silver_first_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return silver after an initial refresh, which has no prior state and reads one day of bronze."""
    store = create_scratch_store(spark, data_dir, BRONZE, RUNS)
    silver.refresh(store, as_of)
    return store.read(SILVER)


def save_refresh_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run one scheduled cycle: save pending items, refresh silver and count changes per source."""
    store = create_scratch_store(spark, data_dir, *STORED_TABLES)
    ingest.save_items(store, read(spark, data_dir, RAW_ITEMS))
    return merge.count_changes_by_source(silver.refresh(store, as_of).classes, as_of)


def catch_up_silver(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge late-arriving captures and return silver with each row's merge action."""
    return silver.catch_up(
        create_scratch_store(spark, data_dir, *STORED_TABLES), as_of
    ).classes


def refresh_gold_weekly(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build weekly metrics and trends per studio from silver, then update them after a refresh."""
    store = create_scratch_store(spark, data_dir, *STORED_TABLES)
    derived.update_gold(store)
    silver.refresh(store, as_of)
    derived.update_gold(store)
    return store.read(derived.GOLD_METRICS)


def class_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the class history (SCD Type 2): one row per change, with its validity interval."""
    store = create_scratch_store(spark, data_dir, BRONZE)
    derived.build_history(store)
    return store.read(derived.CLASS_HISTORY)


def migrate_class_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate silver to deterministic IDs, merging the duplicates caused by legacy IDs."""
    return maintenance.migrate_class_ids(create_scratch_store(spark, data_dir, SILVER))


def backfill_silver(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill an empty silver table by replaying bronze in weekly chunks."""
    store = create_scratch_store(spark, data_dir, BRONZE, RUNS)
    silver.backfill(store, as_of)
    return store.read(SILVER)


def backfill_chunk_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Dry-run a backfill into an empty silver table and report the changes per weekly chunk."""
    start_time = (
        read(spark, data_dir, BRONZE).agg(F.min("scraped_at")).first()[0] or as_of
    )
    snapshots = merge.filter_registered_snapshots(
        read_for_parsing(spark, data_dir, BRONZE), read(spark, data_dir, RUNS)
    )
    latest_per_chunk = history.get_latest_per_chunk(
        snapshots, start_time.astimezone(UTC)
    )
    return history.build_chunk_report(
        history.add_sequential_actions(latest_per_chunk, as_of)
    )


def rebuild_silver_latest(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild silver from the latest observation of each class."""
    store = create_scratch_store(spark, data_dir, BRONZE, RUNS)
    silver.rebuild(store, as_of)
    return store.read(SILVER)


def replay_daily_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate one refresh per day over all of bronze, without writing any tables."""
    return history.replay_daily(read_for_parsing(spark, data_dir, BRONZE))


def purge_demo_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the demo rows from silver, and count the deleted and remaining rows."""
    return maintenance.purge_runs(create_scratch_store(spark, data_dir, SILVER))


def archive_old_snapshots(
    spark: SparkSession, data_dir: str, before: datetime = ARCHIVE_BEFORE
) -> DataFrame:
    """Archive the runs started earlier than ``before``, and count the live and archived rows."""
    store = create_scratch_store(spark, data_dir, BRONZE, RUNS)
    archive = Store.scratch(spark)
    maintenance.archive_runs(store, archive, before)
    return maintenance.count_live_and_archived(store, archive)


def copy_store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the four stored tables to a new store and summarize the copies."""
    target = Store.scratch(spark)
    maintenance.copy_tables(TableFolder(spark, data_dir), target)
    return maintenance.describe_tables(target)


def retract_capture_runs(
    spark: SparkSession,
    data_dir: str,
    day: date = FAULTY_LOAD_DAY,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Retract the runs that started on ``day`` and return silver with each row's action."""
    store = create_scratch_store(spark, data_dir, *STORED_TABLES)
    return retraction.retract_runs(store, F.to_date("started_at") == day, as_of).classes


def export_processed_classes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    day: date = AS_OF.date(),
) -> DataFrame:
    """Export silver as dated CSV files per source, and read the files back."""
    target = target or new_work_folder(spark, "export")
    csv_export.export_classes(read(spark, data_dir, SILVER), target, day)
    return csv_export.read_export(spark, target, day)
