"""Retract a faulty load, such as one produced by a broken extractor."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions.dates import week_start
from slotlake.operators import merge, retraction
from slotlake.operators.frames import repartition_small_scan
from slotlake.operators.groups import estimate_total_bytes, exclude_keys
from slotlake.operators.sparse import sparse_join
from slotlake.plans.silver import write_decisions
from slotlake.session import checkpoint, write_with_metrics
from slotlake.sites import BUILT_IN_SITES, SiteRegistry
from slotlake.sources.store import Transaction, Store
from slotlake.tables import (
    BRONZE,
    BRONZE_WITH_ORIGIN,
    REFRESH_LOG,
    RUNS,
    RUNS_WITH_ORIGIN,
    SILVER,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetractionResult:
    """Counts of deleted runs and snapshots, and the updated silver with each row's ``action``."""

    runs: int
    snapshots: int
    classes: DataFrame


def retract_runs(
    store: Store,
    condition: Column,
    as_of: datetime,
    sites: SiteRegistry = BUILT_IN_SITES,
) -> RetractionResult:
    """Delete the runs matching ``condition`` and their snapshots, and revert their silver changes.

    Runs, bronze and silver are updated in one transaction that rewrites only affected partitions.
    The high-water mark is unchanged, so later snapshots are left for the next refresh. The call
    is idempotent, and the captures can be reloaded once the fault is fixed.
    """
    with store.change() as txn:
        runs = txn.read(RUNS_WITH_ORIGIN)
        is_retracted = condition.eqNullSafe(True)
        run_ids, metrics = write_with_metrics(
            runs.where(is_retracted).select("run_id"),
            runs=F.count("*"),
            bytes=estimate_total_bytes("run_id"),
        )
        if not metrics.runs:
            unchanged = txn.read(SILVER).withColumn("action", F.lit(merge.UNCHANGED))
            return RetractionResult(0, 0, unchanged)
        txn.replace(RUNS_WITH_ORIGIN, runs.where(~is_retracted))
        join_retracted_runs = partial(
            sparse_join,
            batch=run_ids,
            on=["run_id"],
            at_most=metrics.bytes,
            spread_by=["id"],
        )
        is_within_hwm = F.col("scraped_at") <= merge.get_high_water_mark(
            txn.read(REFRESH_LOG), as_of
        )
        summary = _summarize_captures(txn.read(BRONZE), is_within_hwm)
        deleted_summary, deleted_count = _delete_snapshots(
            txn, summary, join_retracted_runs
        )

        remaining_summary = checkpoint(
            join_retracted_runs(summary.where(is_within_hwm), how="left_anti")
        )
        registered_summary = merge.filter_registered_snapshots(
            remaining_summary, txn.read(RUNS)
        )
        unregistered_ids = remaining_summary.select("run_id").subtract(
            registered_summary.select("run_id")
        )
        snapshots = repartition_small_scan(txn.read(BRONZE).where(is_within_hwm), "id")
        registered_snapshots = exclude_keys(
            snapshots, unregistered_ids, "run_id", spread_by=["id"]
        )
        decisions = retraction.decide(
            txn.read(SILVER),
            run_ids,
            deleted_summary,
            registered_summary,
            registered_snapshots,
            as_of,
            sites,
        )
        result = write_decisions(txn, decisions, as_of)
    logger.info("Retracted %d runs with %d snapshots", metrics.runs, deleted_count)
    return RetractionResult(metrics.runs, deleted_count, result.classes)


def _summarize_captures(bronze: DataFrame, is_within_hwm: Column) -> DataFrame:
    """Pre-aggregate bronze so that all lookups of runs and capture times share a single scan.

    Returns one row per run, source, week and side of the high-water mark, with the ``snapshots``
    count, the latest ``scraped_at`` and the minimum ``id``.
    """
    summary = bronze.groupBy(
        "run_id", "source", week_start("scraped_at"), is_within_hwm
    ).agg(
        F.max("scraped_at").alias("scraped_at"),
        F.min("id").alias("id"),
        F.count("*").alias("snapshots"),
    )
    return checkpoint(
        summary.select("run_id", "source", "scraped_at", "id", "snapshots")
    )


def _delete_snapshots(
    txn: Transaction, summary: DataFrame, join_retracted_runs: Callable[..., DataFrame]
) -> tuple[DataFrame, int]:
    """Delete the retracted runs' snapshots by rewriting the affected weekly bronze partitions.

    Returns the ``summary`` rows of those runs and the number of deleted snapshots.
    """
    deleted_summary, metrics = write_with_metrics(
        join_retracted_runs(summary),
        weeks=F.collect_set(BRONZE.period()),
        snapshots=F.zeroifnull(F.sum("snapshots")),
    )
    if metrics.weeks:
        remaining = join_retracted_runs(
            txn.read(BRONZE_WITH_ORIGIN, periods=metrics.weeks), how="left_anti"
        )
        txn.replace(BRONZE_WITH_ORIGIN, remaining, metrics.weeks)
    return deleted_summary, metrics.snapshots
