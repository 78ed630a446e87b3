"""Table maintenance jobs: purge demo rows, migrate ids, archive, copy and compact."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.operators.frames import union_by_name, repartition_small_scan
from slotlake.operators.groups import lookup_join, salted_join, exclude_keys
from slotlake.operators.identity import merge_duplicate_classes, recompute_class_ids
from slotlake.plans.silver import replace_silver
from slotlake.session import checkpoint, materialize
from slotlake.sites import BUILT_IN_SITES, SiteRegistry
from slotlake.sources.database import Database
from slotlake.sources.folder import TableFolder
from slotlake.sources.store import (
    Store,
    log_changed_weeks,
    get_partition_periods,
    get_class_weeks,
)
from slotlake.tables import (
    ARCHIVED_RUNS,
    BRONZE,
    BRONZE_WITH_ORIGIN,
    CHANGED_WEEKS,
    CLASS_ID_MAP,
    REFRESH_LOG,
    REFRESH_LOG_32_BIT,
    RUNS,
    RUNS_WITH_ORIGIN,
    SILVER,
    STORED_TABLES,
    Table,
)

DEMO_RUN_PREFIX = "demo_run_"
WRITE_MODES = ("append", "overwrite")


def purge_runs(
    store: Store, prefix: str = DEMO_RUN_PREFIX, replacements: DataFrame | None = None
) -> DataFrame:
    """Delete the silver rows whose ``source_run_id`` starts with ``prefix``.

    ``replacements`` are inserted in the same transaction, which fails if any ``class_id`` would be
    null or duplicated. Returns ``deleted`` and ``remaining`` counts for each source that had rows
    before the purge.
    """
    if not prefix:
        raise ValueError("An empty prefix would purge every run")
    is_purged = F.coalesce(F.col("source_run_id").startswith(prefix), F.lit(False))
    with store.change() as txn:
        silver_before = txn.read(SILVER)
        changed_rows = silver_before.where(is_purged)
        if months := get_partition_periods(changed_rows, SILVER):
            txn.replace(
                SILVER, txn.read(SILVER, periods=months).where(~is_purged), months
            )
        if replacements is not None:
            changed_rows = changed_rows.union(txn.append(SILVER, replacements))
            id_counts = txn.read(SILVER).groupBy("class_id").count()
            if not id_counts.where(
                (F.col("count") > 1) | F.isnull("class_id")
            ).isEmpty():
                raise ValueError("Every replacement row needs a class_id of its own")
        log_changed_weeks(txn, get_class_weeks(changed_rows))
        silver_after = txn.read(SILVER)
    return (
        union_by_name(
            silver_before.select("source", is_purged.alias("purged")),
            silver_after.select("source"),
        )
        .groupBy("source")
        .agg(
            F.count("purged").alias("before"),
            F.count_if("purged").alias("deleted"),
            F.count_if(F.isnull("purged")).alias("remaining"),
        )
        .where(F.col("before") > 0)
        .drop("before")
    )


def migrate_class_ids(store: Store, sites: SiteRegistry = BUILT_IN_SITES) -> DataFrame:
    """Migrate silver to deterministic class ids and merge the duplicates caused by legacy ids.

    ``CLASS_ID_MAP`` maps every previous id to the current one, across any number of migrations.
    Returns the migrated silver table with each row's ``kept_id`` and ``merged_rows``.
    """
    with store.change() as txn:
        rekeyed = materialize(
            recompute_class_ids(
                repartition_small_scan(txn.read(SILVER), "class_id"), sites
            ),
            "new-ids",
        )
        merged = merge_duplicate_classes(rekeyed)
        replace_silver(txn, SILVER.by_period(merged))

        new_mappings = rekeyed.select(CLASS_ID_MAP.columns)
        existing_mappings = txn.read(CLASS_ID_MAP)
        aliased_mappings = existing_mappings.toDF("first_id", "old_id")
        chained_mappings = salted_join(
            aliased_mappings, new_mappings, ["old_id"], "left", spread_by=["first_id"]
        )
        identity_mappings = existing_mappings.select(
            F.col("class_id").alias("old_id"), "class_id"
        )
        added_mappings = new_mappings.join(
            identity_mappings.distinct(), CLASS_ID_MAP.columns, "left_anti"
        )
        updated_mappings = chained_mappings.select(
            "first_id", F.coalesce("class_id", "old_id")
        )
        txn.replace(CLASS_ID_MAP, added_mappings.union(updated_mappings).distinct())
        migrated = txn.read(SILVER)
    lineage = merge_duplicate_classes(
        rekeyed.select("class_id", "old_id", "first_seen_at", "last_scraped_at")
    )
    return migrated.join(
        lineage.select("class_id", "kept_id", "merged_rows"), "class_id"
    )


def archive_runs(store: Store, archive: Store, cutoff: datetime) -> None:
    """Move the runs that started before ``cutoff``, and all their snapshots, to ``archive``.

    The archive is committed first. If the job fails after that, a rerun skips the rows already
    archived and only deletes them from the live tables. Weekly partitions without such runs are
    not rewritten. The store records the archived run ids so that they are not loaded again.
    """
    with store.change() as live_txn:
        runs = live_txn.read(RUNS_WITH_ORIGIN)
        expired_runs = runs.where(F.col("started_at") < cutoff)
        if expired_runs.isEmpty():
            return

        expired_run_ids = expired_runs.select(
            "run_id", F.lit(True).alias("is_old")
        ).distinct()
        capture_times = live_txn.read(BRONZE).select("run_id", "scraped_at").distinct()
        weeks = get_partition_periods(
            capture_times.join(expired_run_ids, "run_id", "left_semi"), BRONZE
        )
        snapshots = live_txn.read(BRONZE_WITH_ORIGIN, periods=weeks)
        flagged_snapshots = lookup_join(
            snapshots, expired_run_ids, ["run_id"], "left", spread_by=["id"]
        )
        flagged_snapshots = checkpoint(flagged_snapshots.fillna({"is_old": False}))
        with archive.change() as archive_txn:
            archived_ids = archive_txn.read(BRONZE, periods=weeks).select(
                "run_id", "id"
            )
            archived_ids = lookup_join(
                archived_ids, expired_run_ids, ["run_id"], "left_semi", spread_by=["id"]
            )
            archive_txn.append(
                BRONZE_WITH_ORIGIN,
                exclude_keys(flagged_snapshots.where("is_old"), archived_ids, "id"),
            )
            unarchived_runs = expired_runs.join(
                archive_txn.read(RUNS), "run_id", "left_anti"
            )
            archive_txn.append(RUNS_WITH_ORIGIN, unarchived_runs)

        live_txn.replace(
            BRONZE_WITH_ORIGIN, flagged_snapshots.where("NOT is_old"), weeks
        )
        live_txn.replace(RUNS_WITH_ORIGIN, runs.where(F.col("started_at") >= cutoff))
        live_txn.append(ARCHIVED_RUNS, expired_runs)


def count_live_and_archived(store: Store, archive: Store) -> DataFrame:
    """Count runs and snapshots per source in the live tables and in the archive."""
    live = store.current()
    archived = archive.current()
    dfs_by_label = {
        "kept_runs": live.read(RUNS),
        "archived_runs": archived.read(RUNS),
        "kept_snapshots": live.read(BRONZE),
        "archived_snapshots": archived.read(BRONZE),
    }
    labeled_dfs = (
        df.select("source", F.lit(label).alias("part"))
        for label, df in dfs_by_label.items()
    )
    count_aggs = (
        F.count_if(F.col("part") == label).alias(label) for label in dfs_by_label
    )
    return union_by_name(*labeled_dfs).groupBy("source").agg(*count_aggs)


def copy_tables(
    source: TableFolder | Store | Database,
    target: Store | Database,
    mode: str = "overwrite",
    tables: Iterable[Table] = STORED_TABLES,
) -> None:
    """Copy tables in full. Nothing is written unless every table has its declared columns."""
    if mode not in WRITE_MODES:
        raise ValueError(f"Unknown write mode {mode!r}; choose from {WRITE_MODES}")
    reader = source.current() if isinstance(source, Store) else source
    resolved_tables = (_resolve_table_schema(source, table) for table in tables)
    target.write({table: reader.read(table) for table in resolved_tables}, mode)


def _resolve_table_schema(
    source: TableFolder | Store | Database, table: Table
) -> Table:
    """Return the table definition to copy with, preserving a refresh log's 32-bit counters."""
    if table == REFRESH_LOG and isinstance(source, TableFolder):
        if ("records_processed", "int") in source.spark.read.parquet(
            source.location(table)
        ).dtypes:
            return REFRESH_LOG_32_BIT
    return table


def describe_tables(
    source: TableFolder | Store | Database, tables: Iterable[Table] = STORED_TABLES
) -> DataFrame:
    """Return row counts, null counts and time ranges per table and source, to validate a copy."""

    def compute_row_stats(table: Table) -> DataFrame:
        null_count_expr = " + ".join(f"int({name} IS NULL)" for name in table.columns)
        time_col = "last_scraped_at" if table is SILVER else table.time_column
        return source.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "source",
            f"{null_count_expr} AS null_cells",
            f"{time_col} AS time",
        )

    return (
        union_by_name(*map(compute_row_stats, tables))
        .groupBy("table_name", "source")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("null_cells").alias("null_cells"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )


def compact(store: Store, *extra_tables: Table) -> None:
    """Compact partitions fragmented by many small appends, without changing any rows.

    Covers the store's built-in tables and any ``extra_tables``, such as those written by streams.
    """
    builtin_tables = (
        RUNS_WITH_ORIGIN,
        BRONZE_WITH_ORIGIN,
        SILVER,
        REFRESH_LOG,
        ARCHIVED_RUNS,
    )
    with store.change() as txn:
        for table in (*builtin_tables, CHANGED_WEEKS, *extra_tables):
            if table.grain is None and len(txn.folders.get(table.name, [])) > 1:
                txn.replace(table, txn.read(table))
            elif periods := txn.split_periods(table):
                txn.replace(table, txn.read(table, periods=periods), periods)
